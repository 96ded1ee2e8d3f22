"""Report building blocks: range filters, top-N rankings, the Others bucket and shares of total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.operators.ordered import (
    sort_and_index,
    with_row_number,
    drop_index_columns,
)

OTHERS_LABEL = "Others"
TOTAL_COL = "total_sold"


def ranking_order(name_col: str) -> list[Column]:
    """Return the sort order for all rankings: units descending, nulls last, ties by name."""
    return [F.desc_nulls_last(TOTAL_COL), F.asc(name_col)]


def filter_total_range(
    totals: DataFrame, low: int | None, high: int | None
) -> DataFrame:
    """Filter to totals between `low` and `high`. Both bounds are inclusive and optional."""
    if low is not None:
        totals = totals.where(F.col(TOTAL_COL) >= low)
    if high is not None:
        totals = totals.where(F.col(TOTAL_COL) <= high)
    return totals


def with_global_rank(
    totals: DataFrame, name_col: str, rank_col: str = "sales_rank"
) -> DataFrame:
    """Add a 1-based rank across all rows, highest total first."""
    return drop_index_columns(
        with_row_number(sort_and_index(totals, *ranking_order(name_col)), rank_col)
    )


def top_n_per_group(
    totals: DataFrame,
    name_col: str,
    n: int,
    group_cols: Sequence[str] = (),
    rank_col: str = "sales_rank",
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based rank.

    Spark applies the limit in each task before the shuffle, so no task receives an entire group.
    """
    if not group_cols:
        totals = totals.orderBy(*ranking_order(name_col)).limit(n)
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*ranking_order(name_col))
    )
    return totals.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def flag_top_n(totals: DataFrame, name_col: str, n: int) -> DataFrame:
    """Add an `in_set` flag for the top `n` names, and a `label` that is Others for the rest.

    A null name is never flagged.
    """
    # Sort null names last instead of filtering them out, so that `totals` has the same plan on
    # both sides of the join and Spark reuses its shuffle.
    top_n = totals.orderBy(F.isnull(name_col), *ranking_order(name_col)).limit(n)
    flags = top_n.select(name_col, F.lit(True).alias("in_set"))
    return totals.join(F.broadcast(flags), name_col, "left").withColumns(
        {
            "in_set": F.col("in_set").isNotNull(),
            "label": F.when(F.col("in_set"), F.col(name_col)).otherwise(OTHERS_LABEL),
        }
    )


def share_of_total(totals: DataFrame) -> Column:
    """Return each row's share of the grand total of `totals`, or null if that total is 0."""
    return F.try_divide(TOTAL_COL, totals.agg(F.sum(TOTAL_COL)).scalar())


def share_of_group(*group_cols: str) -> Column:
    """Return each row's share of its group total. Use only for groups known to be small."""
    return F.try_divide(
        TOTAL_COL, F.sum(TOTAL_COL).over(Window.partitionBy(*group_cols))
    )
