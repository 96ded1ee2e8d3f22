"""Recovery drill: crash the record log between a write and its checkpoint commit, then resume."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from marketstar.sources.files import matching
from marketstar.sources.topics import TopicLog
from marketstar.streaming.archives import RecordLogStream


class SimulatedCrash(RuntimeError):
    """The failure injected during a recovery drill."""


class _CrashingRecordLogStream(RecordLogStream):
    def __init__(self, spark: SparkSession, target: str, last_batch: int):
        super().__init__(spark, target)
        self.last_batch = last_batch
        self.crashed = False

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        if batch_id == self.last_batch:
            self.crashed = True
            raise SimulatedCrash(
                f"batch {batch_id} is written, but its progress is not saved"
            )


def run_recovery_drill(
    messages: DataFrame, folder: str, min_batches: int = 3, crash_batch_id: int = 1
) -> RecordLogStream:
    """Load a copy of `messages` in at least `min_batches` batches, with a crash and two restarts.

    The job crashes after batch `crash_batch_id` is written but before it is committed to the
    checkpoint. The first restart replays that batch and continues; the second finds no new data.
    Rows are distributed round-robin, so duplicates of a message land in different batches.
    """
    spark = messages.sparkSession
    log_path, target, checkpoint = (
        f"{folder}/{name}" for name in ("log", "target", "checkpoint")
    )
    messages.repartition(
        min_batches * spark.sparkContext.defaultParallelism
    ).write.parquet(log_path)
    num_files = len(matching(spark, f"{log_path}/part-*"))
    source = TopicLog(
        spark, log_path, maxFilesPerTrigger=max(1, num_files // min_batches)
    )

    crashing_job = _CrashingRecordLogStream(
        spark, target, min(crash_batch_id, num_files - 1)
    )
    try:
        crashing_job.run(source, checkpoint)
    except StreamingQueryException:
        if not crashing_job.crashed:
            raise
    return (
        RecordLogStream(spark, target).run(source, checkpoint).run(source, checkpoint)
    )
