"""Deduplicating versioned rows by key, and upserting changes into a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`.

    Uses an aggregate instead of a window: with map-side partial aggregation, a key with many
    versions shuffles only one row per task.
    """
    return _pick_row_per_key(df, keys, F.max_by, order_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key according to `order_by`. See `latest_per_key`."""
    return _pick_row_per_key(df, keys, F.min_by, order_by)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Replace target rows with the changes that match on `key`, and insert the other changes.

    Keys must be unique on both sides. With `order_by`, a change is applied only if it is newer than
    the target row. Anti joins avoid shuffling the target table as long as the changes are small.
    """
    if order_by is None:
        return target.join(changes.select(key), key, "left_anti").unionByName(changes)
    unchanged = drop_superseded(target, changes, key, order_by, ">")
    return unchanged.unionByName(drop_superseded(changes, target, key, order_by, ">="))


def drop_superseded(
    df: DataFrame,
    other: DataFrame,
    key: str,
    order_by: Sequence[str],
    comparison_op: str,
) -> DataFrame:
    """Drop rows for which `other` has the same key and a `>` (or `>=`) `order_by` value."""
    versions = other.select(
        F.col(key).alias("_key"), F.struct(*order_by).alias("_version")
    )
    is_superseded = F.expr(
        f"{key} = _key AND _version {comparison_op} struct({', '.join(order_by)})"
    )
    return df.join(versions, is_superseded, "left_anti")


def upsert_if_newer(
    target: DataFrame, changes: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert in a single pass over both sides, without a shuffle if their bucketing matches.

    The `order_by` values of a change must not be null. Unused target columns are pruned.
    """
    old_version, new_version = (
        F.struct(*(f"{side}.{name}" for name in order_by)) for side in ("old", "new")
    )
    merged_cols = (
        F.when(new_version > old_version, F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in target.columns
    )
    join_condition = F.col(f"old.{key}") == F.col(f"new.{key}")
    return (
        target.alias("old")
        .join(changes.alias("new"), join_condition, "full")
        .select(*merged_cols)
    )


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_by: Sequence[str | Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_chosen.*")
