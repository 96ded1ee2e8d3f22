"""Batch queries on the message log: audits, compaction and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar.jobs import warehouse
from marketstar.plans import delivery, history
from marketstar.scratch import new_scratch_path
from marketstar.sources.files import overwrite_parquet
from marketstar.sources.tables import read_table


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile producer receipts with the message log, per topic and partition."""
    return delivery.delivery_audit(
        _read_receipts(spark, data_dir), _read_messages(spark, data_dir)
    )


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that are missing from the log."""
    return delivery.find_offset_gaps(
        _read_receipts(spark, data_dir), _read_messages(spark, data_dir)
    )


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields that producers send, to detect misspelled, extra and missing ones."""
    return delivery.field_drift(_read_messages(spark, data_dir))


def compact_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest valid message for each record."""
    compacted = warehouse.compact_log(
        _read_messages(spark, data_dir), new_scratch_path(spark, "compacted")
    )
    return compacted.selectExpr(
        "topic",
        "record_id",
        "msg_partition",
        "msg_offset",
        "msg_time",
        "CAST(msg_value AS STRING) AS payload",
        "versions",
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a price history with validity periods, built from the records resent each day."""
    periods = history.build_price_history(_read_messages(spark, data_dir))
    return overwrite_parquet(periods, new_scratch_path(spark, "price-history"))


def brand_totals_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time brand totals as of the end of each load day."""
    facts = read_table(spark, data_dir, "fact_product")
    return history.brand_totals_by_load_day(_read_messages(spark, data_dir), facts)


def approx_daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of each day's ids and estimate daily and cumulative distinct counts."""
    sketches = delivery.build_daily_id_sketches(_read_messages(spark, data_dir))
    return delivery.estimate_distinct_ids_by_day(
        overwrite_parquet(sketches, new_scratch_path(spark, "id-sketches"))
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def _read_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "send_receipts")
