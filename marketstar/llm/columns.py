"""Column expressions and small-table helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<unnamed: boolean, id: bigint, digest: bigint>"


def sanitize_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(sanitize_text(column), F.lit(WORD_PATTERN)).cast("long")


def row_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(*(content_columns or ["text"])).alias("digest"),
    )


def pack_rows_with_key(documents: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in `row` to avoid name collisions."""
    return documents.select(row_key().alias("key"), F.struct("*").alias("row"))


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`. Null ids are in no fold."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return F.coalesce(remainder == fold, F.lit(False))


def literal_array(fields: str, rows: Iterable[Mapping]) -> Column:
    """Build a constant array of structs, which Spark parses once at planning time."""
    return F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{fields}>>")


def literal_table(
    spark: SparkSession, fields: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(F.inline(literal_array(fields, rows)))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list:
    """Collect a small DataFrame to the driver, raising `ValueError` if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"There are more than {max_rows} {description}")
    return rows
