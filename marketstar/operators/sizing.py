"""Broadcast and partitioning decisions based on query plan size estimates, without a scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Enough compressed text that parsing it takes longer than shuffling it to another core.
_MIN_BYTES_PER_TASK = 128 * 1024
# Typical size of a Parquet row group, which is the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def is_broadcastable(dimension: DataFrame) -> bool:
    """Return whether the estimated size of `dimension` is within the auto-broadcast threshold."""
    sql_conf = dimension.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(dimension) <= sql_conf.autoBroadcastJoinThreshold()


def is_smaller_than(df: DataFrame, size_bytes: int) -> bool:
    return _estimate_size_bytes(df) < size_bytes


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition an input of few files across cores. Skip the shuffle for many or large files."""
    if df.isStreaming:
        return df
    num_tasks = estimate_parse_tasks(df.sparkSession, _estimate_size_bytes(df))
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and 2 * len(df.inputFiles()) <= num_tasks
        else df
    )


def estimate_parse_tasks(spark: SparkSession, size_bytes: int) -> int:
    """Return the task count for parsing `size_bytes` of input; 1 means no repartition is needed."""
    cores = spark.sparkContext.defaultParallelism
    return (
        1
        if size_bytes > cores * _ROW_GROUP_BYTES
        else max(1, min(cores, size_bytes // _MIN_BYTES_PER_TASK))
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
