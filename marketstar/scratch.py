"""Intermediate tables in the cluster's shared directory.

DataFrames used by several steps are written once as Parquet under `spark.checkpoint.dir`. Unlike
caching, this survives executor loss, truncates the lineage, allows column pruning for each
reader, and gives Spark accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from marketstar.session import Result, runs_on_one_machine
from marketstar.sources.files import remove_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors see. Only a one-machine session may go without naming it."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="marketstar-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/marketstar-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, max_records_per_file: int = 0) -> DataFrame:
    """Write `df` to scratch Parquet and read it back, optionally limiting the rows per file."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.option("maxRecordsPerFile", max_records_per_file).parquet(path)
    scratch_paths = _scoped_folders.get()
    if scratch_paths is not None:
        scratch_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote inside the `with` block.

    Intended for jobs and micro-batches that write their permanent output elsewhere.
    """
    scratch_paths: list[str] = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            remove_folder(spark, path)


@contextmanager
def kept_for_block(
    spark: SparkSession, build: Callable[[], Result]
) -> Iterator[Result]:
    """Yield the result of `build` and, on exit, delete the tables it materialized.

    Tables materialized in the body of the `with` block are not deleted.
    """
    scratch_paths: list[str] = []
    build_context = copy_context()
    build_context.run(_scoped_folders.set, scratch_paths)
    try:
        yield build_context.run(build)
    finally:
        for path in scratch_paths:
            remove_folder(spark, path)
