"""Base class for streaming jobs: starting, draining and resuming queries."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketstar.scratch import scratch_scope
from marketstar.sources.files import exists, matching
from marketstar.sources.topics import DailyTopicLog


class StreamJob(ABC):
    """A streaming job that writes micro-batches to `BatchLog`s under one `target` folder.

    A target is tied to one checkpoint because its folders are named by that checkpoint's batch ids.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target
        self._checkpoint: str | None = None

    @abstractmethod
    def read(self, source: Any) -> DataFrame:
        """Return the decoded stream, pruned to the rows and columns that `process` needs."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def start(
        self, source: Any, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. With an `interval`, e.g. "1 minute", it runs until stopped."""
        self._check_belongs_to(checkpoint)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return self._writer(source, checkpoint).trigger(**trigger).start()

    def run(self, source: Any, checkpoint: str) -> Self:
        """Process all available data not yet committed to the checkpoint, then stop."""
        if not isinstance(source, DailyTopicLog):
            self.start(source, checkpoint).awaitTermination()
            return self
        self._check_belongs_to(checkpoint)
        arrivals = source.arrivals(checkpoint)
        writer = self._writer(arrivals.log, checkpoint).trigger(availableNow=True)

        def drain() -> bool:
            writer.start().awaitTermination()
            last_started_id = self._last_batch(f"{checkpoint}/offsets")
            return last_started_id == self._last_batch(f"{checkpoint}/commits")

        # A query stopped between two batches looks complete, so confirm with a second pass.
        if drain() and arrivals.folders and drain():
            arrivals.mark_drained()
        return self

    def follow(self, source: Any, checkpoint: str, interval: str) -> None:
        """Poll the source at the given `interval` until an error or a signal stops the job."""
        if not isinstance(source, DailyTopicLog):
            self.start(source, checkpoint, interval).awaitTermination()
            return
        # A running query can't change its input paths, so each poll starts a new run.
        (poll_interval,) = self.spark.sql(f"SELECT INTERVAL '{interval}'").first()
        while True:
            next_poll_time = time.monotonic() + poll_interval.total_seconds()
            self.run(source, checkpoint)
            time.sleep(max(next_poll_time - time.monotonic(), 0))

    def _writer(self, source: Any, checkpoint: str) -> DataStreamWriter:
        writer = self.read(source).writeStream.foreachBatch(self._process_in_scope)
        return writer.option("checkpointLocation", checkpoint)

    def _last_batch(self, log_path: str) -> int:
        entries = matching(self.spark, f"{log_path}/[0-9]*")
        return max((int(path.rpartition("/")[2]) for path in entries), default=-1)

    def _process_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, batch_id)

    def _check_belongs_to(self, checkpoint: str) -> None:
        if checkpoint == self._checkpoint:
            return
        has_output = exists(self.spark, f"{self.target}/*/batch_id=*")
        if has_output and not exists(self.spark, f"{checkpoint}/offsets/*"):
            raise ValueError(
                f"{self.target} was written with another checkpoint than {checkpoint}"
            )
        if not has_output and exists(self.spark, f"{checkpoint}/commits/*"):
            raise ValueError(
                f"{checkpoint} has batches that are missing from {self.target}"
            )
        self._checkpoint = checkpoint


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch so it is decoded once for several writes. Lost blocks are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
