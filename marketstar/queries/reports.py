"""Saved sales reports and their drill-down queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar.jobs import warehouse
from marketstar.plans import breakdowns, estimates, forecasts, product_models
from marketstar.plans.reports import SAVED_BRAND_RANGE, SAVED_PRODUCT_RANGE, Reports
from marketstar.schema import BRAND, DATE, PRODUCT, SHOP, RecordType, Star
from marketstar.scratch import new_scratch_path
from marketstar.sources.tables import read_star


def sales_by_brand(
    spark: SparkSession,
    data_dir: str,
    low: int | None = SAVED_BRAND_RANGE[0],
    high: int | None = SAVED_BRAND_RANGE[1],
) -> DataFrame:
    """Return total and average units sold per brand name. Pass None to disable a range bound."""
    return Reports(_load_star(spark, data_dir, BRAND)).sales_by_brand(low, high)


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts and units sold by listing year. Undated listings have a null year."""
    return Reports(_load_star(spark, data_dir, DATE)).yearly_sales().drop("counted")


def sales_by_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units by listing year, with a forecast and 95% interval for the partial last year."""
    return (
        Reports(_load_star(spark, data_dir, DATE))
        .sales_by_year()
        .drop("products", "counted")
    )


def shop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop name's share of units sold, labelled as top three or Others."""
    return Reports(_load_star(spark, data_dir, SHOP)).shop_share()


def top_shop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three shop names' share of total units sold."""
    return Reports(_load_star(spark, data_dir, SHOP)).top_shop_share()


def best_sellers_range(
    spark: SparkSession,
    data_dir: str,
    low: int | None = SAVED_PRODUCT_RANGE[0],
    high: int | None = SAVED_PRODUCT_RANGE[1],
) -> DataFrame:
    """Rank product names by units sold. Pass None to disable a range bound."""
    return Reports(_load_star(spark, data_dir)).best_sellers(low, high)


def best_sellers_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by units sold, with their average price."""
    return Reports(_load_star(spark, data_dir)).top_sellers(10)


def top_brands_and_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold for the top three brand names and for all others combined."""
    return Reports(_load_star(spark, data_dir, BRAND)).top_brands_and_others()


def top_shops_and_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market share for the top three shop names and for all others combined."""
    return Reports(_load_star(spark, data_dir, SHOP)).top_shops_and_others()


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five saved reports from the same warehouse version and return their totals."""
    output_dir = new_scratch_path(spark, "reports")
    return warehouse.report_totals(
        warehouse.refresh_reports(read_star(spark, data_dir), output_dir)
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units sold by listing month, with quarter, year and grand totals."""
    return breakdowns.calendar_rollup(_load_star(spark, data_dir, DATE))


def brand_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three brands and Others per listing year, with their share of that year."""
    totals = forecasts.brand_totals_by_period(
        _load_star(spark, data_dir, BRAND, DATE), "cal_year", "cal_year"
    )
    return breakdowns.brand_share_by_year(totals)


def top_products_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling product names for each brand."""
    return breakdowns.top_products_per_brand(_load_star(spark, data_dir, BRAND))


def shop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's profile with its product range, units sold and estimated revenue."""
    return breakdowns.shop_scorecard(_load_star(spark, data_dir, SHOP))


def brand_shop_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each brand's sales are across shops."""
    return breakdowns.brand_shop_concentration(_load_star(spark, data_dir, BRAND, SHOP))


def discount_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold by brand and discount band."""
    return breakdowns.discount_band_sales(_load_star(spark, data_dir, BRAND))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign product names to ABC classes covering 80, 15 and 5 percent of sales."""
    return breakdowns.abc_classes(_load_star(spark, data_dir).products)


def price_spread_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price spread across shops for products listed under the same name."""
    return breakdowns.price_spread(_load_star(spark, data_dir).products)


def best_sellers_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return best sellers by model, grouping names that vary in spelling, suffix or extra words."""
    return product_models.best_sellers_by_model(_load_star(spark, data_dir, BRAND))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quartiles and the 95th percentile per brand."""
    return estimates.estimate_price_quantiles(_load_star(spark, data_dir, BRAND))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names with at least 0.05% of all units sold, without aggregating every name."""
    return estimates.find_heavy_hitters(_load_star(spark, data_dir).products)


def _load_star(spark: SparkSession, data_dir: str, *dimensions: RecordType) -> Star:
    return read_star(spark, data_dir, PRODUCT, *dimensions)
