"""Daily jobs that extract landed responses into topics, CSV files or a star schema.

Each job processes the given run dates in a single pass, defaulting to all landed run dates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.days import utc_midnight
from marketstar.operators.versions import latest_per_key
from marketstar.plans.calendar import build_calendars
from marketstar.plans.extract import (
    Extract,
    accepted,
    validate_extract,
    filter_rejected,
)
from marketstar.schema import PRODUCT, RECORD_TYPES, RecordType, Star
from marketstar.scratch import kept_for_block, materialize, scratch_scope
from marketstar.session import run_concurrently
from marketstar.sources.dated import read_run_date_partitions, replace_run_dates
from marketstar.sources.files import collect_distinct_days, empty_table, matching
from marketstar.sources.journal import SendAttempt
from marketstar.sources.messages import encode
from marketstar.sources.publishing import Outbox
from marketstar.sources.responses import ITEM_ORDER, Crawl
from marketstar.sources.snapshots import csv_writer, read_csv
from marketstar.sources.topics import TopicSink

RunDates = Sequence[date] | None


def publish_crawl(
    crawl: Crawl | Outbox, topics: TopicSink, run_dates: RunDates = None
) -> None:
    """Publish each run date's Product, Brand, Shop and Date records without validation.

    Messages are timestamped at UTC midnight of their run date. A rerun sends only changed ids.
    To retry without re-extracting, pass the outbox from `outbox_of` instead of the crawl.
    """
    if isinstance(crawl, Outbox):
        if run_dates is not None:
            raise ValueError(
                "An outbox is published whole; give the run dates to outbox_of"
            )
        topics.publisher.publish(crawl)
        return
    with scratch_scope(crawl.listings.sparkSession):
        extract = Extract.of(crawl.on(run_dates))
        _publish_records(
            extract.records(), topics, _get_dates_to_replace(extract, run_dates)
        )


@contextmanager
def outbox_of(crawl: Crawl, run_dates: RunDates = None) -> Iterator[Outbox]:
    """Yield an outbox that is extracted, encoded and sorted once for all retries in the block."""
    spark = crawl.listings.sparkSession
    with ExitStack() as stack:
        with scratch_scope(spark):
            messages = _encode_messages(Extract.of(crawl.on(run_dates)).records())
            outbox = stack.enter_context(
                kept_for_block(
                    spark, lambda: Outbox.of(messages, store_first=True).in_send_order()
                )
            )
        yield outbox


@dataclass(frozen=True)
class CorrectionResult:
    """A correction's send attempts and detected `changes`, plus all ids `withdrawn` to date."""

    sends: Sequence[SendAttempt]
    changes: DataFrame
    withdrawn: DataFrame


def correct_crawl(
    crawl: Crawl, topics: TopicSink, output_dir: str, run_dates: RunDates = None
) -> CorrectionResult:
    """Republish all records for each id whose record set changed due to late-arriving responses.

    Changes are detected against what was already published, so a rerun sends nothing. Corrections
    keep their run date's timestamp and so never overwrite a record from a later date. Topics don't
    carry deletes, so removed ids are written to `output_dir/withdrawn`. Unlike `publish_crawl`,
    this skips ids whose records were only reordered.
    """
    spark = crawl.listings.sparkSession
    publisher = topics.publisher
    with scratch_scope(spark):
        extract = Extract.of(crawl.on(run_dates))
        dates = _get_dates_to_replace(extract, run_dates)
        messages = _encode_messages(extract.records())
        attempts = publisher.publish(
            messages, dates, order_counts=False, store_first=True
        )
    change_history = publisher.changes(publisher.journal.read(map(str, dates)))
    latest = latest_per_key(
        change_history.where("attempt > 1"),
        ["as_of", "topic", "record_id"],
        ["attempt"],
    )
    withdrawals = latest.where("change_kind = 'withdrawn'").drop("change_kind")
    replace_run_dates(withdrawals, f"{output_dir}/withdrawn", dates)
    schema = "topic STRING, record_id BIGINT, attempt INT"
    all_withdrawals = read_run_date_partitions(spark, f"{output_dir}/withdrawn", schema)
    return CorrectionResult(attempts, publisher.changes(attempts), all_withdrawals)


def snapshot_crawl(
    crawl: Crawl,
    output_dir: str,
    topics: TopicSink | None = None,
    run_dates: RunDates = None,
) -> None:
    """Write each run date's records, sorted by id, to `output_dir/Product.csv/as_of=<date>` etc.

    If `topics` is given, the same records are also published.
    """
    spark = crawl.listings.sparkSession
    with scratch_scope(spark):
        extract = Extract.of(crawl.on(run_dates))
        records = extract.records()
        dates = _get_dates_to_replace(extract, run_dates)

        def write_table(kind: RecordType) -> None:
            # Sort by all columns so that even a single id's records can be split across files.
            sorted_df = (
                records[kind]
                .select("as_of", *kind.columns)
                .orderBy("as_of", *kind.columns)
            )
            writer = partial(csv_writer, kind=kind)
            replace_run_dates(
                sorted_df, f"{output_dir}/{kind.file_name}", dates, writer
            )

        actions = [partial(write_table, kind) for kind in RECORD_TYPES]
        if topics is not None:
            actions.append(partial(_publish_records, records, topics, dates))
        run_concurrently(spark, *actions)


def read_daily_snapshots(spark: SparkSession, snapshot_dir: str) -> Star:
    """Read the tables written by `snapshot_crawl`, including the `as_of` partition column."""

    def read_table(kind: RecordType) -> DataFrame:
        if not matching(spark, f"{snapshot_dir}/{kind.file_name}/as_of=*"):
            return empty_table(spark, f"{kind.schema}, as_of DATE")
        return read_csv(spark, f"{snapshot_dir}/{kind.file_name}", kind, "as_of DATE")

    return Star.build(read_table)


@dataclass(frozen=True)
class DailyStars:
    """Reader for the output of `build_daily_stars`. Every table is partitioned by `as_of`."""

    spark: SparkSession
    folder: str

    def tables(self) -> Star:
        return Star.build(
            lambda kind: read_run_date_partitions(
                self.spark, f"{self.folder}/{kind.table}", kind.schema
            )
        )

    def rejects(self, kind: RecordType) -> DataFrame:
        """Return the rejected items, Brand records or Shop records, each with its `reason`."""
        item_fields = (
            "category BIGINT, page_no INT, item_position INT, "
            if kind is PRODUCT
            else ""
        )
        schema = f"{item_fields}{kind.schema}, reason STRING"
        return read_run_date_partitions(
            self.spark, f"{self.folder}/rejects/{kind.table}", schema
        )


def build_daily_stars(
    crawl: Crawl, output_dir: str, run_dates: RunDates = None
) -> DailyStars:
    """Write a validated star schema per run date, along with rejected rows and their reasons."""
    spark = crawl.listings.sparkSession
    with scratch_scope(spark):
        extract = Extract.of(crawl.on(run_dates))
        validation = validate_extract(extract)
        dates = _get_dates_to_replace(extract, run_dates)
        validated_dfs = (
            materialize(validation.items),
            validation.brands,
            validation.shops,
        )
        star = Star(*map(accepted, validated_dfs), build_calendars(extract.run_dates))
        outputs = {
            kind.table: star[kind].select("as_of", *kind.columns)
            for kind in RECORD_TYPES
        }
        for kind, df in zip(RECORD_TYPES, validated_dfs):
            outputs[f"rejects/{kind.table}"] = filter_rejected(df)
        run_concurrently(
            spark,
            *(
                partial(replace_run_dates, df, f"{output_dir}/{name}", dates)
                for name, df in outputs.items()
            ),
        )
    return DailyStars(spark, output_dir)


def _publish_records(records: Star, topics: TopicSink, dates: Sequence[date]) -> None:
    publisher = topics.publisher
    publisher.publish(
        _encode_messages(records), store_first=not publisher.has_delivered(dates)
    )


def _encode_messages(records: Star) -> DataFrame:
    # Loaders keep the latest message per id, so send the record from the id's first item last.
    reverse_item_order = [
        F.bitwise_not(f"first_item.{name}").alias(name) for name in ITEM_ORDER
    ]

    def encode_table(kind: RecordType) -> DataFrame:
        send_order = F.struct(*reverse_item_order, F.col(kind.key).alias("id"))
        return encode(records[kind], kind, utc_midnight("as_of"), send_order)

    return reduce(DataFrame.union, map(encode_table, RECORD_TYPES))


def _get_dates_to_replace(extract: Extract, run_dates: RunDates) -> Sequence[date]:
    return (
        collect_distinct_days(extract.run_dates, F.col("as_of"))
        if run_dates is None
        else run_dates
    )
