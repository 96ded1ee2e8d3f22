"""Streaming sinks that write one folder per micro-batch.

Spark replays a batch if the job stopped before committing it. The replay overwrites the same
folder, and readers see only completed folders, so every row is stored exactly once.
A batch locates earlier data by batch id or through a small index, without listing the full history.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketstar.functions.days import utc_day
from marketstar.session import parallel_map
from marketstar.sources.commits import CommitLog
from marketstar.sources.files import BATCH_WRITE_OPTIONS, exists, matching, read_folders
from marketstar.sources.messages import POSITION_COLUMNS
from marketstar.sources.tables import SCHEMAS
from marketstar.streaming.retention import Retention, Sweeper


class BatchLog:
    """A log that stores each batch's output in its own `batch_id=<n>` folder."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def batch_ids(self) -> list[int]:
        """Return the ids of completed batches in ascending order."""
        return sorted(
            map(
                _parse_batch_id,
                matching(self.spark, f"{self.folder}/batch_id=*/_SUCCESS"),
            )
        )

    def is_finished(self, batch_id: int) -> bool:
        return exists(self.spark, f"{self.path(batch_id)}/_SUCCESS")

    def latest_id(self, through: int | None = None) -> int | None:
        return max(
            (n for n in self.batch_ids() if through is None or n <= through),
            default=None,
        )

    def days_of(self, batch_id: int) -> list[date]:
        """Return the partition dates of a batch that was partitioned by `day`."""
        folders = matching(self.spark, f"{self.path(batch_id)}/day=*")
        return [date.fromisoformat(folder.rpartition("=")[2]) for folder in folders]

    def read(self, through: int | None = None) -> DataFrame:
        """Read all completed batches, optionally up to and including batch `through`."""
        return self.read_batches(
            [n for n in self.batch_ids() if through is None or n <= through]
        )

    def read_latest(self) -> DataFrame:
        """Read the latest completed batch, or return an empty DataFrame if there is none."""
        return self.read_batches(self.batch_ids()[-1:])

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the batch preceding `batch_id`, or return an empty DataFrame for batch 0."""
        return self.read_batches([batch_id - 1] if batch_id else [])

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return read_folders(self.spark, [self.path(n) for n in batch_ids], self.schema)

    def write(self, df: DataFrame, batch_id: int, *partition_by: str) -> DataFrame:
        """Write a batch as Parquet and return a DataFrame over the written files."""
        self.save(df.write.format("parquet").partitionBy(*partition_by), batch_id)
        return self.read_batches([batch_id])

    def save(self, writer: DataFrameWriter, batch_id: int) -> None:
        writer.options(**BATCH_WRITE_OPTIONS).mode("overwrite").save(
            self.path(batch_id)
        )


class VersionLog(BatchLog):
    """A versioned table in which each batch folder holds a full snapshot.

    Superseded versions written by this instance are deleted once their `retention` expires.
    Versions left by earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        retention: Retention = Retention(),
    ):
        super().__init__(spark, folder, schema)
        self.sweeper = Sweeper(spark, retention)
        self._last_written: set[str] = set()

    def save(self, writer: DataFrameWriter, batch_id: int) -> None:
        super().save(writer, batch_id)
        written_paths = {self.path(batch_id)}
        self.sweeper.advance(
            batch_id, written_paths, self._last_written - written_paths
        )
        self._last_written = written_paths


class DailyVersionLog(BatchLog):
    """A table partitioned by day, in which each batch rewrites only the affected partitions.

    After writing its partitions, a batch commits an index mapping each day to the batch that last
    wrote it. As in `VersionLog`, only expired partitions written by this instance are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        day: Column,
        retention: Retention = Retention(),
    ):
        super().__init__(spark, folder, schema)
        self.day = day
        self.sweeper = Sweeper(spark, retention)

    def read_days(self, days: Sequence[date], before: int) -> DataFrame:
        """Read the partitions for `days` as they were prior to batch `before`."""
        return read_folders(
            self.spark, self._parts(self._writers(before - 1), days), self.schema
        )

    def replace_days(self, df: DataFrame, days: Sequence[date], batch_id: int) -> None:
        """Replace the partitions for `days` with `df`, unless the batch is already committed."""
        index = self._index()
        if (index.latest() or {}).get("batch_id") == batch_id:
            return
        self.write(df.withColumn("day", self.day), batch_id, "day")
        old_writers = self._writers(batch_id - 1)
        written_days = self.days_of(batch_id)
        affected_days = map(str, days)
        unchanged_writers = {
            day: old_writers[day] for day in old_writers.keys() - affected_days
        }
        new_writers = unchanged_writers | dict.fromkeys(
            map(str, written_days), batch_id
        )
        index.append({"batch_id": batch_id, "writers": new_writers})
        self.sweeper.advance(
            batch_id,
            self._parts(new_writers, written_days),
            self._parts(old_writers, days),
        )

    def read_latest(self) -> DataFrame:
        writers = (self._index().latest() or {}).get("writers", {})
        return read_folders(self.spark, self._parts(writers, writers), self.schema)

    def _index(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/_days")

    def _writers(self, batch_id: int) -> dict[str, int]:
        if batch_id < 0:
            return {}
        for commit in self._index().history():
            if commit["batch_id"] == batch_id:
                return commit["writers"]
        raise FileNotFoundError(f"{self.folder} has no commit of batch {batch_id}")

    def _parts(self, writers: dict[str, int], days: Iterable[date | str]) -> list[str]:
        return [
            f"{self.path(writers[day])}/day={day}"
            for day in map(str, days)
            if day in writers
        ]


class DeduplicatedLog(BatchLog):
    """A log that stores each key once, regardless of redeliveries or late arrival.

    Streaming deduplication needs either a watermark, which drops late rows, or unbounded state.
    This log instead relies on duplicates sharing their `day` and `serial`, a sequence number that
    mostly increases within each `lane` (e.g. an offset within a topic partition). A per-day index
    records each batch's min and max `serial` per lane, so a new batch is compared only with the
    stored partitions whose ranges overlap its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        day: Column,
        serial: str,
        lane: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema)
        self.keys = list(keys)
        self.day = day
        self.serial = serial
        self.lane = F.concat_ws("/", *lane)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the rows whose keys are in no earlier batch. Evaluates `df` twice."""
        new_rows = df.select(*self.columns).dropDuplicates(self.keys)
        if batch_id > 0:
            overlapping_paths = [
                self._part(day, stored_batch_id)
                for day, new_ranges in self._ranges(df).items()
                for stored_batch_id, stored_ranges in self._parts(
                    day, batch_id - 1
                ).items()
                if any(
                    _ranges_overlap(new_ranges[lane], stored_ranges[lane])
                    for lane in new_ranges.keys() & stored_ranges.keys()
                )
            ]
            existing_rows = read_folders(self.spark, overlapping_paths, self.schema)
            new_rows = new_rows.join(
                existing_rows.select(*self.keys), self.keys, "left_anti"
            )
        inserted_rows = self.write(
            new_rows.withColumn("day", self.day), batch_id, "day"
        )
        ranges = self._ranges(inserted_rows)

        def update_index(day: str) -> None:
            self._index(day).append(
                self._parts(day, batch_id - 1) | {batch_id: ranges[day]}
            )

        parallel_map(self.spark, update_index, ranges)
        return inserted_rows

    def read_through(self, batch_id: int) -> DataFrame:
        """Read batches up to and including `batch_id`, finding non-empty folders in the index."""
        days = [
            path.rpartition("/")[2]
            for path in matching(self.spark, f"{self.folder}/_days/*")
        ]
        return self.read_days(days, batch_id)

    def read_days(self, days: Sequence[date | str], through: int) -> DataFrame:
        folders = [
            self._part(day, n) for day in days for n in self._parts(day, through)
        ]
        return read_folders(self.spark, folders, self.schema)

    def _ranges(self, df: DataFrame) -> dict[str, dict[str, list[int]]]:
        """Return the min and max `serial` per day and lane. There are few enough to collect."""
        ranges = defaultdict(dict)
        grouped = df.groupBy(self.day.cast("string"), self.lane)
        for day, lane, *bounds in grouped.agg(
            F.min(self.serial), F.max(self.serial)
        ).collect():
            ranges[day][lane] = bounds
        return ranges

    def _index(self, day: date | str) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/_days/{day}")

    def _part(self, day: date | str, batch_id: int) -> str:
        return f"{self.path(batch_id)}/day={day}"

    def _parts(self, day: date | str, through: int) -> dict[int, dict[str, list[int]]]:
        ranges_by_batch = self._index(day).latest() if through >= 0 else None
        return {
            int(n): ranges
            for n, ranges in (ranges_by_batch or {}).items()
            if int(n) <= through
        }


def create_message_log(
    spark: SparkSession, folder: str, columns: str
) -> DeduplicatedLog:
    """Create a log with one row per message: its position, timestamp and the extra `columns`."""
    schema = f"topic STRING, msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, {columns}"
    return _create_position_keyed_log(spark, folder, schema)


def create_quarantine_log(spark: SparkSession, target: str) -> DeduplicatedLog:
    """Create a log of rejected messages with their raw bytes and rejection reason."""
    schema = f"{SCHEMAS['topic_messages']}, reason STRING"
    return _create_position_keyed_log(spark, f"{target}/quarantine", schema)


def _create_position_keyed_log(
    spark: SparkSession, folder: str, schema: str
) -> DeduplicatedLog:
    *partition_columns, offset_column = POSITION_COLUMNS
    return DeduplicatedLog(
        spark,
        folder,
        schema,
        POSITION_COLUMNS,
        utc_day("msg_time"),
        offset_column,
        partition_columns,
    )


def _ranges_overlap(first: Sequence[int], second: Sequence[int]) -> bool:
    return first[0] <= second[1] and second[0] <= first[1]


def _parse_batch_id(path: str) -> int:
    return int(re.findall(r"/batch_id=(\d+)/", path)[-1])
