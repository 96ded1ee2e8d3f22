"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark reads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.sizing import estimate_parse_tasks

# Default micro-batch size limit for a stream processing a backlog.
BYTES_PER_BATCH = 16 << 30
# Force a full folder overwrite and a success marker, regardless of the session config.
BATCH_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# File systems where adding a file updates the parent folder's modification time.
_SCHEMES_WITH_FOLDER_MTIME = ("file", "hdfs", "webhdfs")


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, independent of the working directory."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    file_system, path = hadoop_path(spark, pattern)
    return len(file_system.globStatus(path) or [])


def exists(spark: SparkSession, pattern: str) -> bool:
    return count_glob_matches(spark, pattern) > 0


def build_glob(parent: str, names: Sequence[str]) -> str:
    """Build a glob for `names` under `parent` that Hadoop resolves without listing `parent`."""
    return f"{parent}/{{{','.join(f'./{name}' for name in names or ['_nothing'])}}}"


def get_folder_mtimes(spark: SparkSession, root: str, pattern: str) -> dict[str, int]:
    """Return the modification time of each matching folder under `root`, or 0 if unknown."""
    file_system, path = hadoop_path(spark, f"{root}/{pattern}")
    depth = pattern.count("/") + 1
    has_mtime = file_system.getUri().getScheme() in _SCHEMES_WITH_FOLDER_MTIME
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]): (
            status.getModificationTime() if has_mtime else 0
        )
        for status in file_system.globStatus(path) or []
    }


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders the caller created in this run."""
    file_system, path = hadoop_path(spark, folder)
    file_system.delete(path, True)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that Catalyst recognizes as empty and prunes from query plans."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"STRUCT<{schema}>").alias("row"))
        .select("row.*")
    )


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Recursively read the Parquet files under `folders`, which may be an empty sequence."""
    if not folders:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def collect_distinct_days(df: DataFrame, day_column: Column) -> list[date]:
    """Return the sorted distinct days in `df`. Dates have low cardinality, so collecting is safe."""
    return sorted(row[0] for row in df.select(day_column).distinct().collect())


def overwrite_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with `df` and return a DataFrame backed by the written files."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stream_parquet(
    spark: SparkSession, location: str, schema: str, **options: str | int
) -> DataFrame:
    """Read a Parquet folder, glob or single file as a stream, starting from the oldest file."""
    if "maxFilesPerTrigger" not in options:
        options = {"maxBytesPerTrigger": BYTES_PER_BATCH, **options}
    # By default the source ignores files that are a week older than the newest it has seen.
    reader = spark.readStream.schema(schema).options(
        **{"maxFileAge": "36500d", **options}
    )
    file_system, path = hadoop_path(spark, location)
    if not file_system.isFile(path):
        return reader.parquet(location)
    # The file source only accepts a single file if its path is written as a glob.
    stream_df = reader.parquet(f"{path.getParent().toString()}/{{{path.getName()}}}")
    num_tasks = estimate_parse_tasks(spark, file_system.getFileStatus(path).getLen())
    return stream_df.repartition(num_tasks) if num_tasks > 1 else stream_df
