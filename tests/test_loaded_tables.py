"""Reading tables during a streaming load, and the I/O cost of reads and micro-batches."""

import random
import re
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from marketstar.schema import BRAND, DATE, PRODUCT, SHOP
from marketstar.sources.tables import write_star
from marketstar.streaming.brand_sales import BrandSalesStream
from marketstar.streaming.latest import build_version_changelog
from tests.market import (
    DAY,
    make_date_row,
    make_product_fact,
    make_message,
    product_json,
    make_shop_row,
)
from tests.support import arrow_table, rows, make_star

HOUR = timedelta(hours=1)


class FakeClock:
    def __init__(self):
        self.seconds = 0.0

    def __call__(self) -> float:
        return self.seconds


def make_product_message(hours: int, product_id: int, **overrides) -> tuple:
    return make_message(
        "Product",
        1000 * hours + product_id,
        product_json(product_id, **overrides),
        hours,
    )


def make_brand_message(hours: int, brand_id: int, name: str = "Acme") -> tuple:
    record = {"brandID": brand_id, "brand_name": name}
    return make_message("Brand", 1000 * hours + brand_id, record, hours)


def make_stored_star(spark, num_products: int):
    facts = [
        make_product_fact(n, quantity_sold=10, shop_id=10, date_id=1961)
        for n in range(num_products)
    ]
    dimensions = {
        BRAND: [(1, "Acme")],
        SHOP: [make_shop_row(10, "North")],
        DATE: [make_date_row(DAY)],
    }
    return make_star(spark, {PRODUCT: facts, **dimensions})


def list_versions(landing, table: str) -> list[int]:
    return sorted(
        int(path.name.split("=")[1]) for path in Path(landing.target, table).glob("b*")
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_changelog_emits_new_versions_and_retracts_superseded_ones(spark, landing):
    schema = "id BIGINT, sent BIGINT, value BIGINT"
    rng = random.Random(1)
    ids = [0] * 20 + [-(2**63), 2**63 - 1, *range(30)]
    latest_by_id = {}
    emitted = []
    for _ in range(3):
        samples = [(rng.choice(ids), rng.randrange(-9, 9)) for _ in range(60)]
        batch = [(i, seq, 2**62 + seq) for i, seq in samples]
        previous_by_id = dict(latest_by_id)
        for version in batch:
            latest_by_id[version[0]] = max(
                latest_by_id.get(version[0], version), version
            )
        landing.land("versions", arrow_table(schema, batch))
        stream_df = spark.readStream.schema(schema).parquet(
            f"{landing.folder}/versions.parquet"
        )
        writer = build_version_changelog(stream_df, "id", ["sent"], cells=5).writeStream
        writer.foreachBatch(lambda changes_df, _: emitted.append(rows(changes_df)))
        writer.option("checkpointLocation", landing.checkpoint).trigger(
            availableNow=True
        )
        writer.start().awaitTermination()
        old, new = set(previous_by_id.values()), set(latest_by_id.values())
        assert emitted[-1] == sorted(
            [(*v, -1) for v in old - new] + [(*v, 1) for v in new - old]
        )


def test_brand_sales_batch_with_scattered_ids_reads_no_fact_files(
    spark, landing, tmp_path
):
    stored_star = write_star(make_stored_star(spark, 900), f"{tmp_path}/stored")

    def process_and_report(*messages: tuple) -> list[tuple]:
        landing.send(*messages)
        job = BrandSalesStream(spark, landing.target, stored_star)
        return rows(
            job.run(landing.topics, landing.checkpoint).report().drop("avg_sold")
        )

    assert process_and_report(make_brand_message(0, 2, "Bolt")) == [("Acme", 900, 9000)]
    shutil.rmtree(tmp_path / "stored")
    for file in get_file_mtimes(Path(landing.target, "seed")):
        file.write_bytes(b"made-up damage")
    brand_changes = [
        make_product_message(5, n, brand_id=2, quantity_sold=1)
        for n in range(0, 1000, 100)
    ]
    assert process_and_report(*brand_changes) == [("Acme", 891, 8910), ("Bolt", 10, 10)]
    late_update = make_product_message(4, 100, quantity_sold=999)
    no_sales_update = make_product_message(6, 200, brand_id=2)
    assert process_and_report(late_update, no_sales_update, *brand_changes) == [
        ("Acme", 891, 8910),
        ("Bolt", 10, 9),
    ]
