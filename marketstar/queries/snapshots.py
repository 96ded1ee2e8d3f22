"""Queries that read, validate, replay, merge and export CSV snapshots."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.jobs import snapshots
from marketstar.operators.records import summarize_records
from marketstar.plans import quality
from marketstar.schema import PRODUCT, RECORD_TYPES
from marketstar.scratch import materialize, new_scratch_path
from marketstar.sources.messages import POSITION_COLUMNS, decode_json
from marketstar.sources.snapshots import (
    parse_data_lines,
    read_csv,
    with_export_row_number,
)
from marketstar.sources.tables import read_star, read_table, table_path
from marketstar.sources.topics import FileTopics, TopicLog

# Placeholder: snapshot lines have no timestamp, and no result depends on the message time.
_SENT_AT = datetime.fromtimestamp(0, UTC)


def read_product_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse product lines into typed rows, each labelled `ok`, `mistyped` or `malformed`."""
    state_expr = "CASE reason WHEN 'malformed' THEN reason WHEN 'bad_type' THEN 'mistyped' ELSE 'ok' END"
    records = parse_data_lines(_lines(spark, data_dir), [PRODUCT])
    return records.selectExpr("line_id", f"{state_expr} AS state", *PRODUCT.columns)


def strict_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot values that the database's narrower column types would reject."""
    return quality.strict_type_violations(_lines(spark, data_dir))


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot lines that are missing a field required by the warehouse."""
    return quality.required_field_violations(_lines(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot lines that would violate a primary key in a plain append."""
    return quality.primary_key_violations(
        _lines(spark, data_dir), read_star(spark, data_dir)
    )


def replay_snapshot_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every parseable snapshot line and return the resulting topic messages."""
    scratch_dir = new_scratch_path(spark, "replay")
    topics = FileTopics(spark, f"{scratch_dir}/topics")
    lines_path = table_path(data_dir, "snapshot_lines")
    snapshots.replay_snapshot(spark, lines_path, topics, scratch_dir, _SENT_AT)
    return summarize_records(decode_json(topics.read()), RECORD_TYPES)


def publish_with_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish snapshot lines to existing topics and join each line's receipt to its message."""
    scratch_dir = new_scratch_path(spark, "receipts")
    lines_path = table_path(data_dir, "snapshot_lines")
    existing_log = TopicLog(spark, table_path(data_dir, "topic_messages"))
    topics = FileTopics(spark, f"{scratch_dir}/topics", earlier=existing_log)
    unreadable = snapshots.replay_snapshot(
        spark, lines_path, topics, scratch_dir, _SENT_AT, in_line_order=True
    )
    receipts = topics.receipts().selectExpr(
        "origin AS line_id", "'sent' AS outcome", *POSITION_COLUMNS
    )
    delivered = decode_json(
        materialize(topics.read().join(receipts, list(POSITION_COLUMNS)))
    )
    sent = summarize_records(
        delivered, RECORD_TYPES, "line_id", "outcome", "msg_partition", "msg_offset"
    )
    unsent = unreadable.selectExpr(
        "line_id",
        "substring_index(file_name, '.', 1) AS topic",
        "'unreadable' AS outcome",
    )
    return unsent.unionByName(sent, allowMissingColumns=True)


def merge_snapshot_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots into a warehouse copy and return each fact with its merge action."""
    existing_star = read_star(spark, data_dir)
    output_dir = new_scratch_path(spark, "merge")
    merge_result = snapshots.merge_snapshot(
        _lines(spark, data_dir), existing_star, output_dir
    )
    product_actions = merge_result.actions.where(F.col("topic") == PRODUCT.topic)
    actions_by_product = product_actions.selectExpr(
        f"record_id AS {PRODUCT.key}", "merge_action"
    )
    facts = merge_result.star.products.join(actions_by_product, PRODUCT.key, "left")
    return facts.fillna({"merge_action": "untouched"})


def export_warehouse_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four tables as CSV sorted by id, then read the products back with row numbers."""
    output_dir = new_scratch_path(spark, "export")
    snapshots.export_star(read_star(spark, data_dir), output_dir)
    exported = read_csv(spark, f"{output_dir}/{PRODUCT.file_name}", PRODUCT)
    numbered = with_export_row_number(exported, "row_no")
    return numbered.select(PRODUCT.key, "row_no", *PRODUCT.columns[1:])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_lines")
