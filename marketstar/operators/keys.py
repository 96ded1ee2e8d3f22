"""Primary key and foreign key checks, since Parquet tables don't enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.operators.lookup import lookup_join
from marketstar.operators.versions import first_per_key
from marketstar.schema import RecordType


def flag_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a `key_state` and a `first` struct holding the `order_cols` of the key's first row.

    The state is `first`, `repeat` for a later row with the same `value_cols`, or `conflict`.
    """
    sort_key = F.struct(*order_cols)
    values = F.struct(*value_cols)
    candidates = df.select(
        *keys, sort_key.alias("first"), values.alias("_first_values")
    )
    state = (
        F.when(sort_key == F.col("first"), "first")
        .when(values.eqNullSafe(F.col("_first_values")), "repeat")
        .otherwise("conflict")
    )
    joined_df = lookup_join(
        df, first_per_key(candidates, keys, ["first"]), keys, "inner"
    )
    return joined_df.withColumn("key_state", state).drop("_first_values")


def flag_missing_references(
    facts: DataFrame,
    dimensions: Mapping[RecordType, DataFrame],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Add a `missing_flag_name` column per dimension, true where the foreign key has no match.

    Null foreign keys are never flagged. Any `extra_keys` are added to the join key.
    """
    for kind, dimension in dimensions.items():
        flag_col = missing_flag_name(kind)
        dimension_keys = dimension.select(
            *extra_keys, kind.key, F.lit(True).alias(flag_col)
        )
        facts = lookup_join(facts, dimension_keys, [*extra_keys, kind.key])
        facts = facts.withColumn(
            flag_col, F.col(kind.key).isNotNull() & F.col(flag_col).isNull()
        )
    return facts


def missing_flag_name(kind: RecordType) -> str:
    return f"missing_{kind.key}"


def first_missing_reason(kinds: Sequence[RecordType], prefix: str = "") -> Column:
    """Return `prefix` plus `brand`, `shop` or `date` for the first flag that is set, or null."""
    return F.coalesce(
        *(
            F.when(F.col(missing_flag_name(kind)), prefix + kind.topic.lower())
            for kind in kinds
        )
    )
