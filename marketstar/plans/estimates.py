"""Fast statistics for very large catalogues that shuffle only small aggregates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.plans.star import join_brand
from marketstar.schema import Star
from marketstar.scratch import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
_BUCKETS_PER_HEAVY_HITTER = 32


def estimate_price_quantiles(star: Star, rank_error: float = 0.001) -> DataFrame:
    """Estimate price quantiles per brand name, as observed prices within `rank_error` of the true rank."""
    priced_products = join_brand(star.products.where("price IS NOT NULL"), star.brands)
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    brand_quantiles = priced_products.groupBy("brand_name").agg(
        F.count("*").alias("priced"), quantiles.alias("found")
    )
    return brand_quantiles.selectExpr(
        "brand_name",
        "priced",
        *(f"found[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(facts: DataFrame, one_in: int = 2000) -> DataFrame:
    """Find product names with at least 1/`one_in` of all units sold, without aggregating every name.

    Units are first summed into a fixed number of buckets by name hash. A bucket's sum is an upper
    bound for each name in it, so only names in buckets that reach the threshold are aggregated, and
    there are at most `one_in` such buckets. There are no false negatives, and the totals are exact.
    """
    bucket = F.pmod(
        F.xxhash64("product_name"), F.lit(one_in * _BUCKETS_PER_HEAVY_HITTER)
    )
    sales = facts.where("quantity_sold > 0").withColumn("bucket", bucket)
    bucket_totals = materialize(
        sales.groupBy("bucket").agg(F.sum("quantity_sold").alias("bucket_sold"))
    )
    grand_total = bucket_totals.agg(F.sum("bucket_sold")).scalar()

    def meets_threshold(total_col: str):
        return F.col(total_col).cast("decimal(38,0)") * one_in >= grand_total

    candidate_buckets = F.broadcast(
        bucket_totals.where(meets_threshold("bucket_sold")).select("bucket")
    )
    return (
        sales.join(candidate_buckets, "bucket", "left_semi")
        .groupBy("product_name")
        .agg(F.sum("quantity_sold").alias("estimated_sold"))
        .where(meets_threshold("estimated_sold"))
        .withColumn("all_sold", grand_total)
    )
