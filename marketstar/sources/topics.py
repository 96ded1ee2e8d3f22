"""Publish/subscribe topics backed by a Parquet message log.

Like the `kafka` source, they expose the columns of the `topic_messages` table, so every loader
works with either.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.days import utc_day
from marketstar.schema import RECORD_TYPES
from marketstar.session import SPARK_ERRORS
from marketstar.sources import offsets
from marketstar.sources.commits import CommitLog
from marketstar.sources.files import (
    build_glob,
    get_folder_mtimes,
    matching,
    read_folders,
    stream_parquet,
)
from marketstar.sources.journal import (
    SendAttempt,
    attempt_number_column,
    lookup_by_unit,
)
from marketstar.sources.publishing import Publisher
from marketstar.sources.tables import SCHEMAS

TOPICS = tuple(kind.topic for kind in RECORD_TYPES)
LOG_COLUMNS = (
    "topic",
    "msg_partition",
    "msg_offset",
    "msg_time",
    "msg_key",
    "msg_value",
)

_SENT_MESSAGE_SCHEMA = (
    f"{SCHEMAS['topic_messages']}, attempt INT, send_no BIGINT, origin BIGINT"
)


class TopicSource(Protocol):
    def subscribe(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the given topics (all by default), starting from the earliest message."""


class TopicSink(Protocol):
    publisher: Publisher


class TopicLog:
    """An externally written message log, read from a Parquet file, folder or glob.

    `stream_options` are passed to Spark's file source; `maxBytesPerTrigger` limits micro-batch size.
    """

    def __init__(self, spark: SparkSession, location: str, **stream_options: str | int):
        self.spark = spark
        self.location = location
        self.stream_options = stream_options

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["topic_messages"]).parquet(self.location)

    def subscribe(self, topics: Sequence[str] | None = None) -> DataFrame:
        stream = stream_parquet(
            self.spark, self.location, SCHEMAS["topic_messages"], **self.stream_options
        )
        return (
            stream
            if topics is None
            else stream.where(F.col("topic").isin(list(topics)))
        )


class DailyTopicLog(TopicLog):
    """A log stored directly in the folders under `root` matching `days`, e.g. `day=2023-05-22`.

    Spark's file source lists all its input paths on every trigger, so a job is given only the
    folders whose modification time has changed since it last processed them. A late-arriving file
    updates that time, however old its partition. If the store has no folder modification times,
    all folders are included.
    """

    def __init__(
        self, spark: SparkSession, root: str, days: str = "day=*", **options: str | int
    ):
        super().__init__(spark, f"{root}/{days}", recursiveFileLookup="true", **options)
        self.root = root
        self.days = days

    def read(self) -> DataFrame:
        folders = matching(self.spark, self.location)
        return read_folders(self.spark, folders, SCHEMAS["topic_messages"])

    def arrivals(self, checkpoint: str) -> LogChanges:
        """Return the part of the log that may have new files for the job using `checkpoint`."""
        progress_log = CommitLog(self.spark, f"{checkpoint}/drained_folders")
        processed_versions = progress_log.latest() or {}
        versions = self._stamps()
        changed_folders = [
            name
            for name, version in versions.items()
            if not version or version != processed_versions.get(name)
        ]
        pruned_log = copy(self)
        pruned_log.location = build_glob(self.root, changed_folders)
        return LogChanges(pruned_log, changed_folders, versions, progress_log)

    def _stamps(self) -> dict[str, int]:
        """Return a version for each day folder that changes with its files, or 0 if unknown."""
        return get_folder_mtimes(self.spark, self.root, self.days)


@dataclass(frozen=True)
class LogChanges:
    """A `log` pruned to its changed `folders`, with all folder versions (`stamps`) before the read."""

    log: TopicLog
    folders: Sequence[str]
    stamps: Mapping[str, int]
    drained: CommitLog

    def mark_drained(self) -> None:
        self.drained.append(self.stamps)


class FileTopics(DailyTopicLog):
    """File-backed topics, stored as a log with one subfolder per topic and day.

    The log can continue from a read-only `earlier` log. The `offsets` module assigns messages to
    partitions, keeping them balanced regardless of key skew. Offsets are reserved in a commit
    before use, so none is assigned twice; an interrupted send leaves a gap. Sends also record their
    own folder versions, so jobs list only changed days even on an object store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        num_partitions: int = 4,
        earlier: TopicLog | None = None,
        **stream_options: str | int,
    ):
        super().__init__(spark, f"{folder}/log", "to=*/day=*", **stream_options)
        self.partitions = num_partitions
        self.earlier = earlier
        self.reserved = CommitLog(spark, f"{folder}/ends")
        self.stamped = CommitLog(spark, f"{folder}/stamps")
        self.publisher = Publisher(spark, self, folder)

    def read(self) -> DataFrame:
        return (
            self.earlier.read().union(super().read())
            if self.earlier
            else super().read()
        )

    def subscribe(self, topics: Sequence[str] | None = None) -> DataFrame:
        stream = super().subscribe(topics)
        return self.earlier.subscribe(topics).union(stream) if self.earlier else stream

    def receipts(self) -> DataFrame:
        return self.publisher.receipts()

    def ends(self, topics: Sequence[str]) -> dict[str, dict[str, int]]:
        end_offsets = self._all_ends()
        partition_ids = [str(partition) for partition in range(self.partitions)]
        return {
            topic: {p: end_offsets.get(topic, {}).get(p, 0) for p in partition_ids}
            for topic in topics
        }

    def send(self, messages: DataFrame, attempts: Sequence[SendAttempt]) -> None:
        previous_offsets, end_offsets, segments = (
            self._all_ends(),
            self.ends([attempt.topic for attempt in attempts]),
            [],
        )
        for attempt in attempts:
            segments.append(
                [
                    segment._asdict()
                    for segment in offsets.build_offset_segments(
                        end_offsets[attempt.topic]
                    )
                ]
            )
            end_offsets[attempt.topic] = offsets.advance_end_offsets(
                end_offsets[attempt.topic], attempt.due
            )
        end_offsets = {
            topic: previous_offsets.get(topic, {}) | new_offsets
            for topic, new_offsets in end_offsets.items()
        }
        self.reserved.append(previous_offsets | end_offsets)

        unit_segments = lookup_by_unit(attempts, segments, offsets.OFFSET_SEGMENTS_TYPE)
        segment = offsets.find_offset_segment(
            F.col("send_no") - 1, unit_segments, self.partitions
        )
        assigned_df = messages.withColumn("stretch", segment)
        assigned_df = assigned_df.withColumns(
            offsets.assign_partition_and_offset("send_no - 1", "stretch")
        )
        output_df = assigned_df.selectExpr(
            *LOG_COLUMNS, "attempt", "send_no", "origin", "topic `to`", "day"
        )
        self._stamp({_partition_folder(attempt): 0 for attempt in attempts})
        try:
            output_df.write.partitionBy("to", "day").mode("append").parquet(self.root)
        except SPARK_ERRORS:
            used_offsets = {
                a.topic: end_offsets[a.topic]
                for a in attempts
                if not self.landed([a]).isEmpty()
            }
            self.reserved.append(previous_offsets | used_offsets)
            raise
        self._stamp(
            {_partition_folder(attempt): attempt.attempt for attempt in attempts}
        )

    def landed(self, attempts: Sequence[SendAttempt]) -> DataFrame:
        folders = matching(
            self.spark, build_glob(self.root, list(map(_partition_folder, attempts)))
        )
        # A literal IN filter is pushed down to Parquet, skipping the files of other attempts.
        attempt_filter = F.col("attempt").isin(
            [attempt.attempt for attempt in attempts]
        )
        messages = read_folders(self.spark, folders, _SENT_MESSAGE_SCHEMA).where(
            attempt_filter
        )
        messages_with_day = messages.withColumn(
            "day", utc_day("msg_time").cast("string")
        )
        return messages_with_day.where(
            F.col("attempt") == attempt_number_column(attempts)
        )

    def _stamp(self, versions: Mapping[str, int]) -> None:
        self.stamped.append((self.stamped.latest() or {}) | versions)

    def _stamps(self) -> dict[str, int]:
        recorded_versions = CommitLog(self.spark, self.stamped.folder).latest() or {}
        return {
            name: mtime or recorded_versions.get(name, 0)
            for name, mtime in super()._stamps().items()
        }

    def _all_ends(self) -> dict[str, dict[str, int]]:
        """Return the end offsets of all topics. The `earlier` log is scanned only once."""
        end_offsets = self.reserved.latest()
        if end_offsets is None and self.earlier:
            end_offsets = {}
            by_partition = self.earlier.read().groupBy("topic", "msg_partition")
            for topic, partition, max_offset in by_partition.max(
                "msg_offset"
            ).collect():
                end_offsets.setdefault(topic, {})[str(partition)] = max_offset + 1
            self.reserved.append(end_offsets)
        return end_offsets or {}


def _partition_folder(send: SendAttempt) -> str:
    return f"to={send.topic}/day={send.day}"
