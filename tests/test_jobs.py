"""Batch job outputs, failure recovery and idempotency."""

import csv
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketstar import cli
from marketstar.jobs import daily, snapshots, upkeep
from marketstar.plans import crawl_health, delivery
from marketstar.schema import BRAND, PRODUCT, RECORD_TYPES, SHOP
from marketstar.sources.database import (
    Database,
    configured_database,
    temporary_database,
)
from marketstar.sources.messages import decode_json
from marketstar.sources.publishing import PublishError
from marketstar.sources.responses import read_crawl
from marketstar.sources.snapshots import read_snapshot
from marketstar.sources.tables import (
    SCHEMAS,
    create_catalog_tables,
    empty_star,
    read_star,
    read_table,
    write_star,
)
from marketstar.sources.topics import FileTopics
from tests import market
from tests.market import DAY, timestamp_at
from tests.support import (
    assert_matches_reference_query,
    assert_same_rows,
    make_crawl,
    rows,
    settings,
    run_reference_query,
    table,
)

NEXT_DAY = DAY + timedelta(days=1)


def read_csv_rows(directory) -> list[list[str]]:
    """Read the rows of a directory's CSV files in filename order, skipping headers."""
    files = sorted(Path(directory).glob("*.csv"))
    return [
        row for file in files for row in list(csv.reader(file.open(newline="")))[1:]
    ]


@pytest.fixture(scope="module")
def worked_stars(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("stars"))
    return daily.build_daily_stars(
        make_crawl(spark, market.example_crawl()), output_dir
    )


def test_example_crawl_matches_hand_computed_star_tables(worked_stars):
    star = worked_stars.tables()
    assert rows(
        star.products, "product_id", "price", "quantity_sold", "shop_id", "date_id"
    ) == [
        (1, 100, 10, 10, 1961),
        (2, 300, 30, 20, 790),
        (3, 50, 0, 10, 1596),
        (4, 70, None, None, None),
        (8, 20, 40000, 20, 1),
    ]
    assert rows(star.shops, "shop_id") == [(10,), (20,)]
    assert star.dates.count() == 1961
    assert rows(worked_stars.rejects(PRODUCT), "product_id", "reason") == [
        (1, "repeat"),
        (2, "key_conflict"),
        (5, "no_detail"),
        (6, "unknown_shop"),
        (7, "invalid"),
    ]


def test_page_coverage_reports_missing_pages(spark):
    coverage_df = crawl_health.page_coverage(
        make_crawl(spark, market.example_crawl()).listings
    )
    assert rows(coverage_df, "page_no", "state") == [
        (1, "landed"),
        (2, "landed"),
        (3, "missing"),
    ]


def test_star_rerun_overwrites_only_its_date_partition(spark, tmp_path, odd_dir):
    first_run = daily.build_daily_stars(read_crawl(spark, odd_dir), str(tmp_path))
    assert (NEXT_DAY, 1, "key_conflict") in rows(
        first_run.rejects(BRAND), "as_of", "brand_id", "reason"
    )
    assert (NEXT_DAY, 30, "too_long") in rows(
        first_run.rejects(SHOP), "as_of", "shop_id", "reason"
    )
    other_date_rows = rows(first_run.tables().products.where(f"as_of <> '{NEXT_DAY}'"))

    empty_crawl = make_crawl(
        spark,
        {"listing_responses": [market.make_listing_response(1, [], day=NEXT_DAY)]},
    )
    second_run = daily.build_daily_stars(empty_crawl, str(tmp_path), [NEXT_DAY])
    assert rows(second_run.tables().products) == other_date_rows
    assert second_run.rejects(SHOP).where(f"as_of = '{NEXT_DAY}'").isEmpty()


def test_daily_snapshots_are_sorted_and_overwritten_on_rerun(
    spark, tmp_path, small_data_dir, as_if_large
):
    run_date = date(2023, 5, 23)
    output_dir = Path(tmp_path)
    for _ in range(2):
        daily.snapshot_crawl(
            read_crawl(spark, small_data_dir), str(output_dir), run_dates=[run_date]
        )
    for record_type in RECORD_TYPES:
        (partition_dir,) = (output_dir / record_type.file_name).glob("as_of=*")
        ids = [int(row[0]) for row in read_csv_rows(partition_dir)]
        assert ids and ids == sorted(ids)
        header = min(partition_dir.glob("*.csv")).read_text().splitlines()[0]
        assert header.split(",") == [field.wire for field in record_type.fields]


def test_publish_resumes_from_last_offset_without_duplicates(spark, tmp_path, odd_dir):
    crawl = read_crawl(spark, odd_dir)
    topics = FileTopics(spark, str(tmp_path))
    daily.publish_crawl(crawl, topics, [DAY])
    first_day_rows = rows(topics.read())
    daily.publish_crawl(crawl, topics, [DAY, NEXT_DAY])
    assert (
        rows(topics.read().where(F.col("msg_time") == timestamp_at(0)))
        == first_day_rows
    )

    audit_df = delivery.delivery_audit(topics.receipts(), topics.read())
    issues_df = audit_df.where(
        "missing + unclaimed + redelivered > 0 OR last_offset + 1 <> landed"
    )
    assert issues_df.isEmpty()
    assert (
        topics.receipts().select("send_id").distinct().count() == topics.read().count()
    )


def test_failed_sends_are_logged_without_blocking_other_topics(
    spark, tmp_path, odd_dir
):
    class FailingTopics(FileTopics):
        def send(self, messages, sends):
            value = F.expr(
                "if(topic = 'Shop', raise_error('made-up outage'), msg_value)"
            )
            super().send(messages.withColumn("msg_value", value), sends)

    crawl = read_crawl(spark, odd_dir)
    topics = FileTopics(spark, str(tmp_path))
    with pytest.raises(PublishError, match="Shop"):
        daily.publish_crawl(crawl, FailingTopics(spark, str(tmp_path)), [NEXT_DAY])
    failures_df = topics.receipts().where(
        "msg_offset IS NULL AND error_text IS NOT NULL"
    )
    assert rows(failures_df.groupBy("topic").count()) == [("Shop", 3)]

    daily.publish_crawl(crawl, topics, [NEXT_DAY])
    counts_df = topics.read().where("topic <> 'Date'").groupBy("topic").count()
    run_dates = run_reference_query(odd_dir, "extract_products")["as_of"].to_pylist()
    assert rows(counts_df) == [
        ("Brand", 4),
        ("Product", run_dates.count(NEXT_DAY)),
        ("Shop", 3),
    ]
    assert delivery.find_offset_gaps(topics.receipts(), topics.read()).isEmpty()
    outcomes = rows(topics.publisher.outcomes(), "attempt", "topic", "outcome")
    assert [row for row in outcomes if row[1] in ("Brand", "Shop")] == [
        (1, "Brand", "sent"),
        (1, "Shop", "failed"),
        (2, "Brand", "skipped"),
        (2, "Shop", "sent"),
    ]


@pytest.mark.parametrize("after_sending", [False, True])
def test_each_message_has_one_receipt_after_crash_recovery(
    spark, tmp_path, after_sending
):
    class CrashingTopics(FileTopics):
        def send(self, messages, sends):
            if after_sending:
                super().send(messages, sends)
            raise KeyboardInterrupt

    crawl = make_crawl(spark, market.example_crawl())
    topics = FileTopics(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt):
        daily.publish_crawl(crawl, CrashingTopics(spark, str(tmp_path)))
    daily.publish_crawl(crawl, topics)
    position_columns = ("topic", "msg_partition", "msg_offset")
    assert rows(
        topics.receipts().where("error_text IS NULL"), *position_columns
    ) == rows(topics.read(), *position_columns)
    assert topics.read().where("topic = 'Date'").count() == 1961
    outcomes = rows(topics.publisher.outcomes().select("attempt", "outcome").distinct())
    assert outcomes == (
        [(1, "sent"), (2, "skipped")] if after_sending else [(1, "failed"), (2, "sent")]
    )


def test_replay_reads_plain_csv_and_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "Brand.csv").write_bytes(
        b"brandID,brand_name\r\n1,Acme \r\n\r\n2\r\n1,Twice\r\n"
    )
    assert rows(
        read_snapshot(spark, str(tmp_path)), "file_name", "line_no", "line_text"
    )[1:3] == [
        ("Brand.csv", 2, "1,Acme \r"),
        ("Brand.csv", 3, "\r"),
    ]
    topics = FileTopics(spark, f"{tmp_path}/topics")
    for _ in range(2):
        rejected_df = snapshots.replay_snapshot(
            spark, str(tmp_path), topics, str(tmp_path), timestamp_at(0)
        )
    assert rows(rejected_df, "line_no", "line_text", "reason") == [
        (4, "2", "malformed")
    ]
    sent_df = decode_json(topics.read())
    assert rows(sent_df, "msg_partition", "brand_name") == [(0, "Twice"), (1, "Acme ")]


def test_merge_keeps_latest_snapshot_and_preserves_line_breaks(spark, tmp_path):
    name = 'Two\nlines,\r\n\n"quoted"\n'
    price_by_day = {DAY: 100, NEXT_DAY: 200}
    tables = {
        "listing_responses": [
            market.make_listing_response(1, [market.item(1, name, p)], day=d)
            for d, p in price_by_day.items()
        ],
        "detail_responses": [
            market.make_detail_response(1, day=day) for day in price_by_day
        ],
    }
    daily.snapshot_crawl(make_crawl(spark, tables), f"{tmp_path}/csv")
    lines_df = read_snapshot(spark, f"{tmp_path}/csv")
    result = snapshots.merge_snapshot(lines_df, empty_star(spark), f"{tmp_path}/merged")
    assert rows(result.star.products, "product_name", "price") == [(name, 200)]
    assert rows(result.rejects.select("reason").distinct()) == [("superseded",)]


def test_snapshot_with_invalid_header_raises(spark, tmp_path):
    (tmp_path / "Brand.csv").write_text("brandID,name\n1,Acme\n")
    with pytest.raises(ValueError, match="brand_name"):
        read_snapshot(spark, str(tmp_path))


def test_republished_product_is_restored_from_archive(spark, tmp_path):
    def run_retirement(*events):
        messages = [
            market.make_message("Product", n, market.product_json(i), 24 * day)
            for n, (i, day) in enumerate(events)
        ]
        existing_df = table(spark, PRODUCT.schema, [market.make_product_fact(9)])
        return upkeep.retire_products(
            table(spark, SCHEMAS["topic_messages"], messages),
            existing_df,
            str(tmp_path),
            2,
        )

    events = [(1, 0), (2, 0), (2, 5), (2, 6)]
    assert rows(run_retirement(*events).archive, "product_id", "missed_days") == [
        (1, 2)
    ]
    current_df = run_retirement(*events, (1, 5)).current
    assert rows(current_df, "product_id", "status") == [
        (1, "listed"),
        (2, "listed"),
        (9, "unseen"),
    ]


def test_snapshot_merge_is_idempotent(spark, tmp_path, odd_dir):
    lines_df = read_table(spark, odd_dir, "snapshot_lines")
    first_run = snapshots.merge_snapshot(
        lines_df, read_star(spark, odd_dir), f"{tmp_path}/first"
    )
    second_run = snapshots.merge_snapshot(
        lines_df, read_star(spark, f"{tmp_path}/first"), f"{tmp_path}/second"
    )
    for record_type in RECORD_TYPES:
        assert_same_rows(second_run.star[record_type], first_run.star[record_type])
    assert rows(second_run.actions.select("merge_action").distinct()) == [
        ("unchanged",)
    ]
    shop_df = first_run.star.shops.where("shop_id = 10")
    assert rows(shop_df, "avg_rating_point") == [(Decimal("4.6679"),)]
    assert rows(first_run.rejects.where("snapshot_id = 2"), "line_no", "reason") == [
        (3, "superseded")
    ]


def test_connection_count_and_commit_size_are_configurable(spark):
    with temporary_database(spark) as temp_db:
        options = {"url": temp_db.url, "connections": "2", "rows_per_commit": "3"}
        with settings(
            spark, {f"spark.marketstar.jdbc.{name}": v for name, v in options.items()}
        ):
            database = configured_database(spark)
        assert database == Database(temp_db.url, {}, 2, 3)
        database.create_tables(spark)
        brands_df = table(spark, BRAND.schema, [(n, "a") for n in range(10)]).coalesce(
            1
        )
        database.append(brands_df, BRAND)
        assert_same_rows(database.read(spark, BRAND), brands_df)


def test_catalog_tables_reflect_latest_write(spark, tmp_path, odd_dir):
    for star in (empty_star(spark), read_star(spark, odd_dir)):
        write_star(star, str(tmp_path))
        create_catalog_tables(spark, str(tmp_path), "default")
        for record_type in RECORD_TYPES:
            assert_same_rows(
                spark.table(f"default.{record_type.table}"), star[record_type]
            )


def test_cli_runs_jobs_and_queries(spark, tmp_path, odd_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    cli.main(
        f"publish --data {odd_dir} --topics {tmp_path}/topics --run-date {DAY}".split()
    )
    load_command = f"load --source {tmp_path}/topics --topic Brand --out {tmp_path}/out"
    cli.main(f"{load_command} --checkpoint {tmp_path}/checkpoint".split())
    brands_df = spark.read.parquet(f"{tmp_path}/out/dim_brand/batch_id=0")
    assert rows(brands_df, *BRAND.columns) == [(1, "Acme"), (2, "Bolt ")]
    cli.main(f"export --star {tmp_path}/out --out {tmp_path}/csv".split())
    assert read_csv_rows(tmp_path / "csv" / "Brand.csv") == [
        ["1", "Acme"],
        ["2", "Bolt "],
    ]

    cli.main(
        f"query --name shop_share --data {odd_dir} --save-to {tmp_path}/shares".split()
    )
    assert_matches_reference_query(
        spark.read.parquet(f"{tmp_path}/shares"), odd_dir, "shop_share"
    )
