"""Forecasting and machine learning queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar.models.brand_names import predict_listed_brands
from marketstar.models.demand import predict_demand
from marketstar.models.segments import segment_shops
from marketstar.plans import forecasts
from marketstar.schema import BRAND, DATE, PRODUCT
from marketstar.scratch import new_scratch_path
from marketstar.sources.files import overwrite_parquet
from marketstar.sources.responses import LISTINGS, parse_listing_items, read_feed
from marketstar.sources.tables import read_star, read_table


def yearly_series_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled yearly units sold per brand, excluding the latest (incomplete) year."""
    return forecasts.yearly_series_by_brand(
        read_star(spark, data_dir, PRODUCT, BRAND, DATE)
    )


def forecast_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest (incomplete) year for each brand, with 95% prediction intervals."""
    return forecasts.forecast_by_brand(read_star(spark, data_dir, PRODUCT, BRAND, DATE))


def forecast_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest (incomplete) year for each shop, with 95% intervals and smoothing parameters."""
    return forecasts.forecast_by_shop(read_star(spark, data_dir, PRODUCT, DATE))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each brand's last twelve complete months, and write the forecasts and an error summary."""
    output_dir = new_scratch_path(spark, "backtest")
    star = read_star(spark, data_dir, PRODUCT, BRAND, DATE)
    backtest = overwrite_parquet(
        forecasts.backtest_by_brand(star), f"{output_dir}/months"
    )
    overwrite_parquet(forecasts.summarize_backtest(backtest), f"{output_dir}/summary")
    return backtest


def demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's actual units sold and a prediction from price, discount, age, brand and shop."""
    star = read_star(spark, data_dir, PRODUCT, DATE)
    return predict_demand(
        star.products, star.dates, new_scratch_path(spark, "demand-model")
    )


def brand_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listed product's brand from its name, and return it with the stored brand."""
    items = parse_listing_items(read_feed(spark, data_dir, LISTINGS))
    facts = read_table(spark, data_dir, "fact_product")
    return predict_listed_brands(items, facts, new_scratch_path(spark, "brand-model"))


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops into four segments by rating, age, reviews and followers."""
    return segment_shops(
        read_table(spark, data_dir, "dim_shop"), new_scratch_path(spark, "segments")
    )
