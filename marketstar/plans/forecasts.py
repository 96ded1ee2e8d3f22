"""Sales forecasts per brand and per shop, and a monthly backtest.

The time axis is the listing creation date, so the forecasts apply to listing cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators.forecast import build_dense_series, forecast, build_histories
from marketstar.plans.star import roll_up_sales, aggregate_sales, join_brand, join_date
from marketstar.schema import Star
from marketstar.scratch import materialize

FORECAST_COLUMNS = ("estimate", "lower_bound", "upper_bound")
_MONTH_INDEX_SQL = "year(cal_date) * 12 + month(cal_date) - 1"


def brand_totals_by_period(star: Star, period_sql: str, period_col: str) -> DataFrame:
    """Aggregate sales by brand name and period, for facts with a known brand and date.

    The result is materialized so that finding the last period doesn't rescan the facts.
    """
    dated_facts = join_date(
        star.products, star.dates, f"{period_sql} AS {period_col}", how="inner"
    )
    brand_sales = join_brand(
        aggregate_sales(dated_facts, "brand_id", period_col), star.brands
    )
    return materialize(roll_up_sales(brand_sales, "brand_name", period_col))


def yearly_series_by_brand(star: Star) -> DataFrame:
    """Return a gap-filled series of yearly units sold per brand, up to the last complete year."""
    return build_dense_series(
        brand_totals_by_period(star, "cal_year", "cal_year"), ["brand_name"], "cal_year"
    )


def forecast_by_brand(
    star: Star, horizon: int = 1, confidence: float = 0.95
) -> DataFrame:
    """Forecast units sold per brand name, starting with the latest (incomplete) year."""
    series = build_histories(
        brand_totals_by_period(star, "cal_year", "cal_year"), ["brand_name"], "cal_year"
    )
    return forecast(series, horizon, confidence).selectExpr(
        "brand_name",
        "period AS forecast_year",
        "periods",
        "last_total",
        *FORECAST_COLUMNS,
    )


def forecast_by_shop(
    star: Star, horizon: int = 1, confidence: float = 0.95
) -> DataFrame:
    """Forecast units sold per shop id, with the fitted parameters, rounded to six decimals."""
    dated_facts = join_date(star.products, star.dates, "cal_year", how="inner")
    totals = materialize(aggregate_sales(dated_facts, "shop_id", "cal_year"))
    # Facts with a null shop id still count when determining the last year.
    last_year = totals.agg(F.max("cal_year")).scalar()
    series = build_histories(
        totals.where("shop_id IS NOT NULL"), ["shop_id"], "cal_year", last_year
    )
    return forecast(series, horizon, confidence, rounded=True).selectExpr(
        "shop_id",
        "period AS forecast_year",
        "periods",
        *(
            f"round({name}, 6) AS {name}"
            for name in ("alpha", "beta", *FORECAST_COLUMNS)
        ),
    )


def backtest_by_brand(star: Star, months: int = 12, min_history: int = 12) -> DataFrame:
    """Forecast each of a brand's last `months` complete months using only the preceding months."""
    totals = brand_totals_by_period(star, _MONTH_INDEX_SQL, "month_no")
    folds = (
        build_histories(totals, ["brand_name"], "month_no")
        .selectExpr(
            "*",
            f"explode(sequence(size(history) - {months}, size(history) - 1)) AS known",
        )
        .where(f"known >= {min_history}")
        .selectExpr(
            "brand_name",
            "first_period",
            "history[known] AS actual",
            "slice(history, 1, known) AS history",
        )
    )
    # Fitting is expensive and its input is small, so repartition to use all cores.
    repartitioned = folds.repartition(
        folds.sparkSession.sparkContext.defaultParallelism
    )
    return forecast(repartitioned).selectExpr(
        "brand_name",
        "make_date(period DIV 12, period % 12 + 1, 1) AS month_start",
        "actual",
        "last_total AS previous",
        *FORECAST_COLUMNS,
    )


def summarize_backtest(backtest: DataFrame) -> DataFrame:
    """Return the MAE of the forecast and of a naive last-month baseline, and the interval coverage."""
    return backtest.selectExpr(
        "count(*) AS forecasts",
        "avg(abs(actual - estimate)) AS mean_error",
        "avg(abs(actual - previous)) AS naive_mean_error",
        "avg(int(actual BETWEEN lower_bound AND upper_bound)) AS band_coverage",
    )
