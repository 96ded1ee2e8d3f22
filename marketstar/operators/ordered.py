"""Row numbers, running sums and lag/lead without shuffling a whole group to one task.

A window function sends each group to a single task, and a global window sends every row. Instead,
`sort_and_index` range-partitions the rows evenly, regardless of group boundaries. The other
functions then work within each partition and use small per-partition summaries to carry state
across boundaries. Only those summaries are ever broadcast or windowed globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.scratch import materialize

PARTITION_ID_COL = "_slice"
SORT_INDEX_COL = "_place"


def sort_and_index(df: DataFrame, *order_cols: str | Column) -> DataFrame:
    """Sort and materialize `df`, adding `PARTITION_ID_COL` and an increasing `SORT_INDEX_COL`.

    `order_cols` must start with the columns later used as `group_cols` and end with a tie-breaker.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return materialize(
        sorted_df.withColumns(
            {
                PARTITION_ID_COL: F.spark_partition_id(),
                SORT_INDEX_COL: F.monotonically_increasing_id(),
            }
        )
    )


def with_row_number(
    indexed_df: DataFrame, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, without reshuffling the rows.

    Sort indexes must be consecutive within a partition, so apply filters afterwards. `group_cols`
    must be non-null and have a small fixed set of values, such as the topics.
    """
    index_ranges = indexed_df.groupBy(PARTITION_ID_COL, *group_cols).agg(
        F.min(SORT_INDEX_COL).alias("first"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        _cumulative_window(PARTITION_ID_COL, group_cols)
    ) - F.col("size")
    offsets = index_ranges.select(
        PARTITION_ID_COL,
        *group_cols,
        (preceding_count + 1 - F.col("first")).alias("_shift"),
    )
    joined_df = indexed_df.join(F.broadcast(offsets), [PARTITION_ID_COL, *group_cols])
    return joined_df.withColumn(
        output_col, F.col(SORT_INDEX_COL) + F.col("_shift")
    ).drop("_shift")


def with_running_sum(
    indexed_df: DataFrame,
    value: str | Column,
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum per group. `value` and `group_cols` must be non-null."""
    partition_sums = indexed_df.groupBy(PARTITION_ID_COL, *group_cols).agg(
        F.sum(value).alias("part")
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(PARTITION_ID_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first group in a partition can have started in an earlier partition.
    offsets = partition_sums.select(
        PARTITION_ID_COL,
        *group_cols,
        F.sum("part").over(preceding_window).alias("_carried"),
    )
    local_sums = indexed_df.withColumn(
        output_col,
        F.sum(value).over(
            _cumulative_window(SORT_INDEX_COL, [PARTITION_ID_COL, *group_cols])
        ),
    )
    return (
        local_sums.join(
            F.broadcast(offsets.where("_carried IS NOT NULL")),
            [PARTITION_ID_COL, *group_cols],
            "left",
        )
        .withColumn(output_col, F.col(output_col) + F.coalesce("_carried", F.lit(0)))
        .drop("_carried")
    )


def with_previous(
    indexed_df: DataFrame,
    columns: Sequence[str],
    output_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add a struct of `columns` from the previous row in the group; null for the first row."""
    return _with_adjacent_row(
        indexed_df, columns, output_col, group_cols, backwards=True
    )


def with_next(
    indexed_df: DataFrame,
    columns: Sequence[str],
    output_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add a struct of `columns` from the next row in the group; null for the last row."""
    return _with_adjacent_row(
        indexed_df, columns, output_col, group_cols, backwards=False
    )


def drop_index_columns(indexed_df: DataFrame) -> DataFrame:
    return indexed_df.drop(PARTITION_ID_COL, SORT_INDEX_COL)


def _cumulative_window(order_col: str, group_cols: Sequence[str]):
    return (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_adjacent_row(
    indexed_df: DataFrame,
    columns: Sequence[str],
    output_col: str,
    group_cols: Sequence[str],
    backwards: bool,
) -> DataFrame:
    shift_fn, boundary_agg = (F.lag, F.max_by) if backwards else (F.lead, F.min_by)
    values = F.struct(*columns)
    group = F.struct(*group_cols)
    boundary_row = F.struct(group.alias("group"), values.alias("values"))
    boundaries = indexed_df.groupBy(PARTITION_ID_COL).agg(
        boundary_agg(boundary_row, SORT_INDEX_COL).alias("edge")
    )
    adjacent_boundaries = boundaries.select(
        PARTITION_ID_COL,
        shift_fn("edge").over(Window.orderBy(PARTITION_ID_COL)).alias("_across"),
    )
    local_values = shift_fn(values).over(
        Window.partitionBy(PARTITION_ID_COL, *group_cols).orderBy(SORT_INDEX_COL)
    )
    boundary_values = F.when(F.col("_across.group") == group, F.col("_across.values"))
    return (
        indexed_df.withColumn(output_col, local_values)
        .join(F.broadcast(adjacent_boundaries), PARTITION_ID_COL)
        .withColumn(output_col, F.coalesce(output_col, boundary_values))
        .drop("_across")
    )
