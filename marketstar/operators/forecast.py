"""Gap-filled time series and forecasts for any number of groups in one job.

Periods are integers, such as years. Each series is stored as a single array, whose length is
bounded by the number of periods regardless of the number of underlying facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.smoothing import best_fit_sql, deviation_sql
from marketstar.functions.sql_text import struct_sql, unpack_sql


def build_histories(
    totals: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    last_period: Column | None = None,
    drop_last: int = 1,
) -> DataFrame:
    """Build each group's `history` array of totals from its `first_period`, filling gaps with 0.

    `totals` has one `total_sold` per group and period. All histories end `drop_last` periods before
    the latest period across groups, which is incomplete. `observed` marks periods that had a row.
    """
    if last_period is None:
        last_period = totals.agg(F.max(period_col)).scalar()
    entry = F.struct(period_col, F.coalesce("total_sold", F.lit(0)))
    series = totals.groupBy(*group_cols).agg(
        F.min(period_col).alias("first_period"),
        F.map_from_entries(F.collect_list(entry)).alias("values"),
    )
    periods_sql = "sequence(first_period, end_period)"
    return (
        series.withColumn("end_period", last_period - drop_last)
        .where("first_period <= end_period")
        .selectExpr(
            *group_cols,
            "first_period",
            f"transform({periods_sql}, p -> coalesce(try_element_at(values, p), 0)) AS history",
            f"transform({periods_sql}, p -> map_contains_key(values, p)) AS observed",
        )
    )


def build_dense_series(
    totals: DataFrame, group_cols: Sequence[str], period_col: str, drop_last: int = 1
) -> DataFrame:
    """Explode `build_histories` into one row per period, numbered from 1. `filled` marks gaps."""
    exploded_df = build_histories(
        totals, group_cols, period_col, drop_last=drop_last
    ).selectExpr("*", "posexplode(history) AS (index, total_sold)")
    return exploded_df.selectExpr(
        *group_cols,
        f"first_period + index AS {period_col}",
        "index + 1 AS period_no",
        "total_sold",
        "NOT observed[index] AS filled",
    )


def forecast(
    series: DataFrame, horizon: int = 1, confidence: float = 0.95, rounded: bool = False
) -> DataFrame:
    """Forecast `horizon` periods, with prediction intervals, for each row of `build_histories`.

    Adds `period`, `periods`, `last_total`, `alpha`, `beta`, `estimate`, `lower_bound` and
    `upper_bound`. A history too short to fit repeats its last value, with null parameters and
    bounds. `rounded` is passed through to `best_fit_sql`.
    """
    z = round(NormalDist().inv_cdf((1 + confidence) / 2), 6)
    fitted_df = series.selectExpr(
        "*", "CAST(history AS ARRAY<DOUBLE>) AS points"
    ).selectExpr("*", unpack_sql(struct_sql({"fit": best_fit_sql("points", rounded)})))
    steps_df = fitted_df.selectExpr("*", f"explode(sequence(1, {horizon})) AS step")
    estimate = "coalesce(fit.level + step * fit.trend, element_at(points, -1))"
    margin = f"{z}D * {deviation_sql('fit', 'step')}"
    return steps_df.selectExpr(
        *series.columns,
        "first_period + size(history) + step - 1 AS period",
        "size(history) AS periods",
        "element_at(history, -1) AS last_total",
        "fit.alpha",
        "fit.beta",
        f"{estimate} AS estimate",
        f"{estimate} - {margin} AS lower_bound",
        f"{estimate} + {margin} AS upper_bound",
    )
