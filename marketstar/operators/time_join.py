"""Skew-tolerant range join of rows with equal keys and nearby timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators.lookup import lookup_join
from marketstar.scratch import materialize

ROWS_PER_SALT_BUCKET = 2_000


def time_range_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    rows_per_salt_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return all pairs with equal `keys` at most `tolerance` apart, as `left` and `right` structs.

    Time is split into bins of width `tolerance`, and each left row probes its own bin and the two
    adjacent ones. A row is joined in a bin only if the other side has a row in range there, so a
    hot key without matches generates no pairs. Skewed bins are salted on both sides, so each pair
    of salt buckets can be joined in a separate task. Both inputs are read twice and should be
    materialized.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    bin_keys = [*keys, "cell"]

    def assign_bins(df: DataFrame, side: str, offsets: list[int]) -> DataFrame:
        timestamped = df.select(
            *keys,
            F.unix_micros(time_col).alias(f"{side}_at"),
            F.struct("*").alias(side),
        )
        bin_id = F.floor(F.col(f"{side}_at") / max(tolerance_us, 1))
        return timestamped.withColumn(
            "cell", F.explode(F.array(*(bin_id + n for n in offsets)))
        )

    def summarize_bins(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*bin_keys).agg(
            (F.min(f"{side}_at") - tolerance_us).alias(f"{side}_from"),
            (F.max(f"{side}_at") + tolerance_us).alias(f"{side}_to"),
            F.ceil(F.count("*") / rows_per_salt_bucket).alias(f"{side}_pieces"),
        )

    binned = {
        "left": assign_bins(left, "left", [-1, 0, 1]),
        "right": assign_bins(right, "right", [0]),
    }
    bin_stats = materialize(
        summarize_bins(binned["left"], "left").join(
            summarize_bins(binned["right"], "right"), bin_keys
        )
    )

    def filter_and_salt(side: str, other: str) -> DataFrame:
        in_range = F.col(f"{side}_at").between(
            F.col(f"{other}_from"), F.col(f"{other}_to")
        )
        return (
            lookup_join(binned[side], bin_stats, bin_keys, "inner")
            .where(in_range)
            .select(
                *bin_keys,
                side,
                f"{side}_at",
                F.pmod(F.xxhash64(side), f"{side}_pieces").alias(f"{side}_piece"),
                F.expr(f"explode(sequence(0L, {other}_pieces - 1)) AS {other}_piece"),
            )
        )

    pairs = filter_and_salt("left", "right").join(
        filter_and_salt("right", "left"), [*bin_keys, "left_piece", "right_piece"]
    )
    return pairs.where(
        F.abs(F.col("left_at") - F.col("right_at")) <= tolerance_us
    ).select("left", "right")
