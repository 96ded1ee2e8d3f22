"""Archival streams: a dead-letter queue, a record log and a CSV archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.records import IS_TYPED, IS_VALID, flat_schema
from marketstar.schema import PRODUCT, RECORD_TYPES, RecordType
from marketstar.session import run_concurrently
from marketstar.sources.files import empty_table
from marketstar.sources.messages import decode_json, clear_valid_payloads
from marketstar.sources.snapshots import csv_writer, read_csv
from marketstar.sources.topics import LOG_COLUMNS, TOPICS, TopicSource
from marketstar.streaming.job import StreamJob, cached
from marketstar.streaming.logs import (
    BatchLog,
    create_message_log,
    create_quarantine_log,
)


class DeadLetterStream(StreamJob):
    """Quarantines each invalid message exactly once, with its raw bytes and rejection reason."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.quarantine = create_quarantine_log(spark, target)

    def read(self, source: TopicSource) -> DataFrame:
        decoded = decode_json(source.subscribe(TOPICS))
        return decoded.where(f"NOT {IS_VALID}").select(*LOG_COLUMNS, "reason")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.quarantine.add(batch, batch_id)


class RecordLogStream(StreamJob):
    """Stores every message exactly once: as a typed record if valid, otherwise in quarantine."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.records = create_message_log(
            spark, f"{target}/records", flat_schema(RECORD_TYPES)
        )
        self.quarantine = create_quarantine_log(spark, target)

    def read(self, source: TopicSource) -> DataFrame:
        return clear_valid_payloads(decode_json(source.subscribe(TOPICS)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            run_concurrently(
                self.spark,
                lambda: self.records.add(batch.where(IS_VALID), batch_id),
                lambda: self.quarantine.add(batch.where(f"NOT {IS_VALID}"), batch_id),
            )

    def summary(self) -> DataFrame:
        """Return loaded and quarantined counts and the offset range for each topic partition."""
        position_columns = ["topic", "msg_partition", "msg_offset"]
        stored_messages = (
            self.records.read()
            .select(*position_columns, "record_id")
            .unionByName(
                self.quarantine.read().select(*position_columns),
                allowMissingColumns=True,
            )
        )
        return stored_messages.groupBy("topic", "msg_partition").agg(
            F.count("record_id").alias("loaded"),
            F.count_if(F.isnull("record_id")).alias("quarantined"),
            F.count_distinct("record_id").alias("record_ids"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )


class CsvArchiveStream(StreamJob):
    """Appends a CSV row for every delivery whose values parse, even if it fails validation."""

    def __init__(self, spark: SparkSession, target: str, kind: RecordType = PRODUCT):
        super().__init__(spark, target)
        self.kind = kind
        self.files = BatchLog(spark, f"{target}/{kind.file_name}", kind.wire_schema)
        self.quarantine = create_quarantine_log(spark, target)

    def read(self, source: TopicSource) -> DataFrame:
        return clear_valid_payloads(
            decode_json(source.subscribe([self.kind.topic]), [self.kind])
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            typed_records = batch.where(IS_TYPED).select(*self.kind.columns)
            self.files.save(csv_writer(typed_records, self.kind), batch_id)
            self.quarantine.add(batch.where(f"NOT {IS_TYPED}"), batch_id)

    def archived(self) -> DataFrame:
        folders = [self.files.path(batch_id) for batch_id in self.files.batch_ids()]
        if not folders:
            return empty_table(self.spark, self.kind.schema)
        return read_csv(self.spark, folders, self.kind)
