"""Helpers for joining facts to dimensions and pre-aggregating them before a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.operators.lookup import lookup_join
from marketstar.schema import BRAND, DATE, PRODUCT, RECORD_TYPES, SHOP, Star

FLAT_VIEW = "star_flat_view"
SALES_COLUMNS = ("products", "counted", "total_sold")


def sales_measures() -> list[Column]:
    """Return the additive measures: row count, non-null quantity count and total quantity sold."""
    return [
        F.count("*").alias("products"),
        F.count("quantity_sold").alias("counted"),
        F.sum("quantity_sold").alias("total_sold"),
    ]


def aggregate_sales(facts: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate the sales measures by key. Pre-aggregating avoids shop or brand skew in later joins."""
    return facts.groupBy(*keys).agg(*sales_measures())


def roll_up_sales(
    sales: DataFrame, *keys: str, more: Sequence[Column] = ()
) -> DataFrame:
    """Roll up the sales measures to a coarser grain, with any extra aggregations in `more`."""
    return sales.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in SALES_COLUMNS), *more
    )


def avg_sold() -> Column:
    return F.try_divide("total_sold", "counted").alias("avg_sold")


def join_brand(df: DataFrame, brands: DataFrame) -> DataFrame:
    """Add `brand_name`. Every fact must have a brand, so unmatched rows are dropped."""
    return lookup_join(df, brands, BRAND.key, "inner")


def join_shop(
    df: DataFrame, shops: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    return lookup_join(df, shops.selectExpr(SHOP.key, *columns), SHOP.key, how)


def join_date(
    df: DataFrame, dates: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    return lookup_join(df, dates.selectExpr(DATE.key, *columns), DATE.key, how)


def build_flat_view(star: Star) -> DataFrame:
    """Denormalize the star schema into a wide table with one row per fact with a known brand."""
    shop_cols = ["shop_name", "avg_rating_point", "days_since_joined", "total_follower"]
    flat_view = join_shop(
        star.products, star.shops, *shop_cols, "review_count AS shop_review_count"
    )
    flat_view = join_date(
        join_brand(flat_view, star.brands), star.dates, *DATE.columns[1:]
    )
    return flat_view.select(
        *PRODUCT.columns,
        "brand_name",
        *shop_cols,
        "shop_review_count",
        *DATE.columns[1:],
    )


def register_views(star: Star) -> DataFrame:
    """Register the four tables and `star_flat_view` as temp views, and return the flat view."""
    for record_type in RECORD_TYPES:
        star[record_type].createOrReplaceTempView(record_type.table)
    flat_view = build_flat_view(star)
    flat_view.createOrReplaceTempView(FLAT_VIEW)
    return flat_view
