"""CSV jobs: export the warehouse, import files, and replay or merge a snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.records import IS_TYPED, IS_VALID, select_records_of_type
from marketstar.operators.versions import first_per_key, upsert
from marketstar.schema import RECORD_TYPES, RecordType, Star
from marketstar.scratch import materialize, scratch_scope
from marketstar.session import parallel_map, run_concurrently
from marketstar.sources.csv_files import IN_WIRE_ORDER, read_records
from marketstar.sources.files import overwrite_parquet
from marketstar.sources.messages import encode
from marketstar.sources.snapshots import (
    csv_writer,
    parse_data_lines,
    read_snapshot,
    parse_stored_lines,
)
from marketstar.sources.tables import table_path, write_star
from marketstar.sources.topics import TopicSink

_REJECTED_LINE_COLUMNS = (
    "line_id",
    "snapshot_id",
    "file_name",
    "line_no",
    "line_text",
    "reason",
)


def export_star(star: Star, output_dir: str) -> None:
    """Write each table to `output_dir/Product.csv` etc., globally sorted by id."""

    def write_table(kind: RecordType) -> None:
        sorted_df = star[kind].select(*kind.columns).orderBy(kind.key)
        csv_writer(sorted_df, kind).mode("overwrite").save(
            f"{output_dir}/{kind.file_name}"
        )

    parallel_map(star.products.sparkSession, write_table, RECORD_TYPES)


@dataclass(frozen=True)
class ImportResult:
    """The imported tables with each row's source `path`, plus the rejected files and records."""

    star: Star
    refused_files: DataFrame
    rejects: DataFrame


def import_csv(
    spark: SparkSession, files: Mapping[RecordType, Sequence[str]], output_dir: str
) -> ImportResult:
    """Load each record type's CSV files into tables in `output_dir`, replacing any earlier import.

    Columns are mapped by each file's header, and quoted line breaks are preserved. A file is
    rejected if its header omits or duplicates a wire-format field. Keys are not validated.
    """
    with scratch_scope(spark):
        read_result = read_records(spark, files)
        lines = read_result.records.where(
            r"line_no > 1 AND line_text NOT IN ('', '\r')"
        )

        def parse_table(kind: RecordType) -> DataFrame:
            topic_lines = lines.where(F.col("topic") == kind.topic).drop("line_id")
            return parse_stored_lines(topic_lines, kind, IN_WIRE_ORDER)

        records = Star(*parallel_map(spark, parse_table, RECORD_TYPES))
        validated_dfs = (
            records[k].select("path", "line_no", "line_text", "reason")
            for k in RECORD_TYPES
        )
        rejects = reduce(DataFrame.union, validated_dfs).where(f"NOT {IS_VALID}")

        def write_table(kind: RecordType) -> DataFrame:
            valid_df = select_records_of_type(
                records[kind].where(IS_VALID), kind, "path"
            )
            return overwrite_parquet(valid_df, table_path(output_dir, kind.table))

        return ImportResult(
            *run_concurrently(
                spark,
                lambda: Star(*parallel_map(spark, write_table, RECORD_TYPES)),
                lambda: overwrite_parquet(
                    read_result.refused, f"{output_dir}/refused_files"
                ),
                lambda: overwrite_parquet(rejects, f"{output_dir}/rejected_records"),
            )
        )


def replay_snapshot(
    spark: SparkSession,
    snapshot_path: str,
    topics: TopicSink,
    output_dir: str,
    sent_at: datetime,
    in_line_order: bool = False,
) -> DataFrame:
    """Publish a snapshot's parseable lines. Write the rest to `output_dir/unreadable`; return them.

    Validation of required fields, lengths and keys is left to the loaders. Messages are timestamped
    with `sent_at`, which is treated as UTC if naive. A rerun sends only undelivered messages. Each
    delivery receipt records the source `line_id` as its `origin`.

    Loaders keep the latest message per id, whereas a merge keeps the first line. To get the same
    result, lines are sent in reverse order unless `in_line_order` is set.
    """
    msg_time = F.lit(sent_at if sent_at.tzinfo else sent_at.replace(tzinfo=UTC))
    line_order = F.col("line_id") if in_line_order else F.bitwise_not("line_id")
    send_order = F.struct("snapshot_id", line_order.alias("line"))
    with scratch_scope(spark):
        records = _materialize_records(
            read_snapshot(spark, snapshot_path), keep_text=f"NOT {IS_TYPED}"
        )
        malformed_df = records.where(f"NOT {IS_TYPED}").select(*_REJECTED_LINE_COLUMNS)

        def encode_table(kind: RecordType) -> DataFrame:
            typed_df = select_records_of_type(
                records.where(IS_TYPED), kind, "snapshot_id", "line_id"
            )
            return encode(typed_df, kind, msg_time, send_order, origin="line_id")

        quarantined_df, _ = run_concurrently(
            spark,
            lambda: overwrite_parquet(malformed_df, f"{output_dir}/unreadable"),
            lambda: topics.publisher.publish(
                reduce(DataFrame.union, map(encode_table, RECORD_TYPES))
            ),
        )
    return quarantined_df


@dataclass(frozen=True)
class MergeResult:
    """The merged tables, the `merge_action` per topic and id, and the rejected lines."""

    star: Star
    actions: DataFrame
    rejects: DataFrame


def merge_snapshot(lines: DataFrame, target: Star, output_dir: str) -> MergeResult:
    """Upsert snapshot lines into a copy of `target`, written to a separate `output_dir`.

    Valid lines are deduplicated by id, keeping the first line of the latest snapshot and marking
    the rest `superseded`. `target` is never modified, so a failed merge is safe to rerun.
    """
    spark = lines.sparkSession
    with scratch_scope(spark):
        records = _materialize_records(lines, keep_text="true")
        valid_df = records.where(IS_VALID).drop("line_text")
        newest_first = [F.bitwise_not("snapshot_id"), "line_id"]
        updates = materialize(
            first_per_key(valid_df, ["topic", "record_id"], newest_first)
        )

        merged = Star.build(
            lambda kind: upsert(
                target[kind], select_records_of_type(updates, kind), kind.key
            )
        )
        actions = reduce(
            DataFrame.union,
            (
                _classify_merge_actions(
                    select_records_of_type(updates, kind), target[kind], kind
                )
                for kind in RECORD_TYPES
            ),
        )
        unapplied_df = records.join(updates.select("line_id"), "line_id", "left_anti")
        rejects = unapplied_df.fillna({"reason": "superseded"}).select(
            *_REJECTED_LINE_COLUMNS
        )
        return MergeResult(
            *run_concurrently(
                spark,
                lambda: write_star(merged, output_dir),
                lambda: overwrite_parquet(actions, f"{output_dir}/merge_actions"),
                lambda: overwrite_parquet(rejects, f"{output_dir}/rejected_lines"),
            )
        )


def _materialize_records(lines: DataFrame, keep_text: str) -> DataFrame:
    line_text = F.expr(f"if({keep_text}, line_text, NULL)")
    return materialize(parse_data_lines(lines).withColumn("line_text", line_text))


def _classify_merge_actions(
    updates: DataFrame, target: DataFrame, kind: RecordType
) -> DataFrame:
    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.col(kind.key).alias("record_id"), F.struct(*kind.columns).alias(alias)
        )

    # Semi-join first to avoid shuffling the whole target table when the snapshot is small.
    matched_df = target.join(updates.select(kind.key), kind.key, "left_semi")
    return (
        to_keyed_struct(updates, "new")
        .join(to_keyed_struct(matched_df, "old"), "record_id", "left")
        .selectExpr(
            f"'{kind.topic}' AS topic",
            "record_id",
            """CASE WHEN old IS NULL THEN 'inserted'
                WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS merge_action""",
        )
    )
