"""A many-to-one join that handles skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators.sizing import is_broadcastable, is_smaller_than
from marketstar.scratch import materialize

ROWS_PER_SALT_BUCKET = 200_000
_BYTES_PER_ROW = 16
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    costly_rows: bool = False,
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join `df` to a `dimension` that is unique on the join key.

    Uses a plain join if the dimension is under Spark's broadcast threshold or `df` fits in one salt
    bucket. Otherwise each hot key is split across salt buckets, and its dimension row is replicated
    to each of them. A bucket holds `rows_per_piece` rows, or 1/`_MAX_HOT_KEYS` of all hot-key rows
    if that is larger. Salting affects only the partitioning, never which rows match.

    Detecting hot keys scans `df` a second time; set `costly_rows` to materialize it first.
    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(dimension) or is_smaller_than(
        df, rows_per_piece * _BYTES_PER_ROW
    ):
        return df.join(dimension, keys, how)
    if costly_rows:
        df = materialize(df)
    hot_keys = _find_hot_keys(df, keys, rows_per_piece)
    if hot_keys.isEmpty():
        return df.join(dimension, keys, how)

    bucket_counts = F.broadcast(_with_salt_bucket_counts(hot_keys, rows_per_piece))
    num_buckets = F.coalesce("_pieces", F.lit(1))
    # Salt with a hash rather than a random number, so a retried task partitions rows identically.
    row_hash = F.xxhash64(*df.columns)
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_buckets))
    salted_df = (
        df.join(bucket_counts, keys, "left").withColumn("_piece", salt).drop("_pieces")
    )
    replicated_dimension = (
        dimension.join(bucket_counts, keys, "left")
        .withColumn(
            "_piece", F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1))
        )
        .drop("_pieces")
    )
    return salted_df.join(replicated_dimension, [*keys, "_piece"], how).drop("_piece")


def _find_hot_keys(df: DataFrame, keys: list[str], rows_per_piece: int) -> DataFrame:
    """Return keys whose row count (`_rows`), estimated from a sample, exceeds `rows_per_piece`."""
    sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    key_counts = sample.groupBy(*keys).agg(
        (F.count("*") / _SAMPLE_FRACTION).alias("_rows")
    )
    return materialize(key_counts.where(F.col("_rows") > rows_per_piece))


def _with_salt_bucket_counts(hot_keys: DataFrame, rows_per_piece: int) -> DataFrame:
    """Return the keys that need multiple salt buckets, with their bucket count in `_pieces`.

    The bucket size is chosen to keep the number of such keys under `_MAX_HOT_KEYS`.
    """
    bucket_size = max(
        rows_per_piece, hot_keys.agg(F.sum("_rows")).first()[0] / _MAX_HOT_KEYS
    )
    bucket_counts = hot_keys.withColumn("_pieces", F.ceil(F.col("_rows") / bucket_size))
    return bucket_counts.where("_pieces > 1").drop("_rows")
