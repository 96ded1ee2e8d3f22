"""Message log audits: lost messages, payload schema drift and distinct record counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.days import utc_day
from marketstar.operators.ordered import sort_and_index, with_previous, with_row_number
from marketstar.operators.records import by_topic_sql
from marketstar.schema import RECORD_TYPES
from marketstar.scratch import materialize
from marketstar.sources.messages import (
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    filter_topics,
    decode_valid_records,
    with_payload_keys,
)

_PARTITION_KEYS = ["topic", "msg_partition"]
# Sketches retain 2^14 hashes: counts are exact up to that size, with a 0.8% standard error above it.
_SKETCH_LG_NOM_ENTRIES = 14


def delivery_audit(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile sent and delivered messages per partition. Failed sends have a null partition."""
    is_delivered = F.col("deliveries") > 0
    is_acked = F.expr("sends > 0 AND msg_offset IS NOT NULL")
    delivered_offset = F.when(is_delivered, F.col("msg_offset"))
    return (
        _reconcile_offsets(receipts, messages)
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.sum("sends").alias("sends"),
            F.count_if(is_acked).alias("acknowledged"),
            F.count_if(is_delivered).alias("landed"),
            F.count_if(is_acked & ~is_delivered).alias("missing"),
            F.count_if(is_delivered & ~is_acked).alias("unclaimed"),
            (F.sum("deliveries") - F.count_if(is_delivered)).alias("redelivered"),
            F.min(delivered_offset).alias("first_offset"),
            F.max(delivered_offset).alias("last_offset"),
        )
    )


def find_offset_gaps(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the gaps between delivered offsets, with the number of acknowledged offsets in each."""
    offsets = _reconcile_offsets(receipts, messages).where("msg_offset IS NOT NULL")
    numbered = with_row_number(
        sort_and_index(offsets.drop("sends"), *POSITION_COLUMNS), "row_no"
    )
    # Any rows between two consecutive delivered offsets are the acknowledged offsets in that gap.
    delivered = with_previous(
        numbered.where("deliveries > 0"),
        ["msg_offset", "msg_time", "row_no"],
        "below",
        _PARTITION_KEYS,
    )
    return delivered.where("msg_offset - 1 > below.msg_offset").selectExpr(
        *_PARTITION_KEYS,
        "below.msg_offset + 1 AS gap_start",
        "msg_offset - 1 AS gap_end",
        "msg_offset - below.msg_offset - 1 AS gap_size",
        "row_no - below.row_no - 1 AS acknowledged",
        "below.msg_time AS time_before",
        "msg_time AS time_after",
    )


def field_drift(messages: DataFrame) -> DataFrame:
    """Report whether each top-level JSON key of a topic is expected, and how often and when it occurs."""
    payloads = with_payload_keys(filter_topics(messages, RECORD_TYPES)).where(
        "keys IS NOT NULL"
    )
    key_set_stats = materialize(
        payloads.select(*POSITION_COLUMNS, "msg_time", "keys")
        .distinct()
        .groupBy("topic", "keys")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    topic_totals = key_set_stats.groupBy("topic").agg(
        F.sum("messages").alias("all_messages")
    )
    field_stats = (
        key_set_stats.withColumn("field_name", F.explode("keys"))
        .groupBy("topic", "field_name")
        .agg(
            F.sum("messages").alias("present"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    is_expected_sql = by_topic_sql(
        RECORD_TYPES,
        lambda record_type: f"field_name IN {tuple(field.wire for field in record_type.fields)}",
    )
    # `topic_totals` has one row per record type, so it is safe to broadcast.
    return field_stats.join(F.broadcast(topic_totals), "topic").selectExpr(
        "topic",
        "field_name",
        f"{is_expected_sql} AS expected",
        "present",
        "all_messages - present AS absent",
        "first_seen",
        "last_seen",
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest valid message per record, with its `record_id` and number of `versions`."""
    message = F.struct(*MESSAGE_ORDER, "msg_key", "msg_value")
    latest = (
        decode_valid_records(messages)
        .groupBy("topic", "record_id")
        .agg(
            F.max_by(message, F.struct(*MESSAGE_ORDER)).alias("latest"),
            F.count_distinct("msg_partition", "msg_offset").alias("versions"),
        )
    )
    return latest.select("topic", "record_id", "latest.*", "versions")


def build_daily_id_sketches(messages: DataFrame) -> DataFrame:
    """Build a theta sketch (at most 128 KiB) of the valid record ids per topic and UTC day.

    A sketch retains the smallest hashes, so it is unaffected by duplicates and row order.
    """
    grouped = decode_valid_records(messages).groupBy(
        "topic", utc_day("msg_time").alias("load_day")
    )
    return grouped.agg(
        F.theta_sketch_agg("record_id", _SKETCH_LG_NOM_ENTRIES).alias("sketch")
    )


def estimate_distinct_ids_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct id counts per topic."""
    running_window = Window.partitionBy("topic").orderBy("load_day")
    return sketches.select(
        "topic",
        "load_day",
        F.theta_sketch_estimate("sketch").alias("ids_that_day"),
        F.theta_sketch_estimate(
            F.theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES).over(running_window)
        ).alias("ids_so_far"),
    )


def estimate_distinct_ids_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate the distinct id count per topic over a date range, using only the sketches."""
    sketches_in_range = sketches.where(F.col("load_day").between(first_day, last_day))
    estimate = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
    )
    return sketches_in_range.groupBy("topic").agg(estimate.alias("ids"))


def _reconcile_offsets(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Return `sends`, `deliveries` and `msg_time` per position. Failed sends have a null position."""
    is_acked_sql = "msg_partition IS NOT NULL AND msg_offset IS NOT NULL"
    sent = receipts.selectExpr(
        "topic",
        f"if({is_acked_sql}, msg_partition, NULL) AS msg_partition",
        f"if({is_acked_sql}, msg_offset, NULL) AS msg_offset",
    )
    return (
        sent.unionByName(
            messages.select(*POSITION_COLUMNS, "msg_time"), allowMissingColumns=True
        )
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.count_if(F.isnull("msg_time")).alias("sends"),
            F.count("msg_time").alias("deliveries"),
            F.max("msg_time").alias("msg_time"),
        )
    )
