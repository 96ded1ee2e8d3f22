"""Parallel exclusive prefix scan over the rows of a series, for any associative operator.

Rows are aggregated in groups of `FAN_OUT` adjacent positions. The group totals are scanned
recursively and joined back. No task needs to hold more than one group of a series, and the
recursion depth is logarithmic in the maximum position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.scratch import materialize

FAN_OUT = 64


def prefix_scan(
    df: DataFrame,
    series_key: str,
    position: str,
    combine: Callable[[Column, Column], Column],
    identity: Column,
    max_position: int,
) -> DataFrame:
    """Add `before`: the `value`s of all preceding rows in the same series, combined in order.

    Positions must be unique within a series and between 0 and `max_position`; gaps are allowed.
    `combine` need not be commutative. `identity` is its identity element, used for the first row.
    """
    preceding_window = Window.partitionBy(series_key, "_group").orderBy(position)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    local_scan = (
        df.withColumn("_group", F.expr(f"{position} DIV {FAN_OUT}"))
        .withColumn("before", F.collect_list("value").over(preceding_window))
        .withColumn("before", F.aggregate("before", identity, combine))
    )
    if max_position < FAN_OUT:
        return local_scan.drop("_group")

    local_scan = materialize(local_scan)
    total = F.max_by(combine(F.col("before"), F.col("value")), position).alias("value")
    totals = (
        local_scan.groupBy(series_key, "_group")
        .agg(total)
        .withColumnRenamed("_group", position)
    )
    group_scan = prefix_scan(
        totals, series_key, position, combine, identity, max_position // FAN_OUT
    )
    group_prefixes = group_scan.selectExpr(
        series_key, f"{position} AS _group", "before AS _carried"
    )
    return (
        local_scan.join(group_prefixes, [series_key, "_group"])
        .withColumn("before", combine(F.col("_carried"), F.col("before")))
        .drop("_group", "_carried")
    )
