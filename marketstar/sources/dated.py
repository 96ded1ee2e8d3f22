"""Outputs partitioned by run date, where a rerun overwrites only its own partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from marketstar.sources.files import empty_table, exists, matching


def replace_run_dates(
    rows: DataFrame,
    folder: str,
    run_dates: Sequence[date],
    writer: Callable[[DataFrame], DataFrameWriter] = lambda rows: rows.write.format(
        "parquet"
    ),
) -> None:
    """Overwrite the `folder/as_of=<date>` partitions in one pass, emptying those with no rows."""
    spark = rows.sparkSession

    def list_partition_files(run_date: date) -> set[str]:
        return set(matching(spark, f"{folder}/as_of={run_date}/part-*"))

    previous_files = {
        run_date: list_partition_files(run_date) for run_date in run_dates
    }
    dynamic_writer = (
        writer(rows).partitionBy("as_of").option("partitionOverwriteMode", "dynamic")
    )
    dynamic_writer.mode("overwrite").save(folder)

    # Dynamic overwrite skips partitions with no rows, which would leave stale files behind.
    for run_date in run_dates:
        if list_partition_files(run_date) <= previous_files[run_date]:
            writer(rows.drop("as_of").limit(0)).mode("overwrite").save(
                f"{folder}/as_of={run_date}"
            )


def read_run_date_partitions(
    spark: SparkSession, folder: str, schema: str
) -> DataFrame:
    """Read all run date partitions of a Parquet table, with `as_of` as the last column."""
    partitioned_schema = f"{schema}, as_of DATE"
    if not exists(spark, f"{folder}/as_of=*"):
        return empty_table(spark, partitioned_schema)
    return spark.read.schema(partitioned_schema).parquet(folder)
