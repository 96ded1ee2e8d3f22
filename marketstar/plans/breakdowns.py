"""Report drill-downs by month, discount, brand and shop, ABC class and price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators.lookup import lookup_join
from marketstar.operators.ordered import (
    sort_and_index,
    with_row_number,
    with_running_sum,
)
from marketstar.operators.ranking import (
    OTHERS_LABEL,
    ranking_order,
    share_of_group,
    top_n_per_group,
)
from marketstar.plans.star import (
    roll_up_sales,
    avg_sold,
    aggregate_sales,
    join_brand,
    join_date,
    join_shop,
)
from marketstar.schema import Star
from marketstar.scratch import materialize

# Exclusive cutoffs for classes A and B, as the percent of units sold by higher-ranked names.
ABC_THRESHOLDS = (80, 95)
DISCOUNT_BAND_WIDTH = 10

_WIDE_INTEGER_TYPE = "decimal(38,0)"


def calendar_rollup(star: Star) -> DataFrame:
    """Roll up product count, units and mean price by listing month, quarter, year and overall."""
    levels = ("cal_year", "cal_quarter", "cal_month")
    daily_totals = star.products.groupBy("date_id").agg(
        F.count("*").alias("products"),
        F.sum("quantity_sold").alias("total_sold"),
        F.sum(F.col("price").cast("double")).alias("prices"),
        F.count("price").alias("priced"),
    )
    grain = F.expr("""CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
                              WHEN 3 THEN 'year' ELSE 'all' END""")
    rolled_up = (
        join_date(daily_totals, star.dates, *levels)
        .rollup(*levels)
        .agg(
            grain.alias("grain"),
            F.sum("products").alias("products"),
            F.sum("total_sold").alias("total_sold"),
            F.try_divide(F.sum("prices"), F.sum("priced")).alias("avg_price"),
        )
    )
    return rolled_up.select("grain", *levels, "products", "total_sold", "avg_price")


def brand_share_by_year(yearly_totals: DataFrame, n: int = 3) -> DataFrame:
    """Return yearly shares of the top `n` brand names and Others, given sales by name and year."""
    join_keys = ["cal_year", "brand_name"]
    top_brands = top_n_per_group(
        yearly_totals, "brand_name", n, ["cal_year"], "brand_rank"
    )
    # Safe to broadcast: `top_brands` has at most `n` rows per year.
    flagged = yearly_totals.join(
        F.broadcast(top_brands.select(*join_keys, "brand_rank")), join_keys, "left"
    )
    labelled = flagged.withColumns(
        {
            "label": F.when(F.isnull("brand_rank"), OTHERS_LABEL).otherwise(
                F.col("brand_name")
            ),
            "brand_rank": F.coalesce("brand_rank", F.lit(n + 1)),
        }
    )
    return roll_up_sales(labelled, "cal_year", "brand_rank", "label").select(
        "cal_year",
        "brand_rank",
        "label",
        "total_sold",
        share_of_group("cal_year").alias("share"),
    )


def top_products_per_brand(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` product names by units per brand name, with their share of the brand."""
    with_brand = join_brand(star.products, star.brands)
    product_totals = materialize(
        with_brand.groupBy("brand_name", "product_name").agg(
            F.sum("quantity_sold").alias("total_sold"),
            F.avg("price").alias("avg_price"),
        )
    )
    brand_totals = product_totals.groupBy("brand_name").agg(
        F.sum("total_sold").alias("brand_sold")
    )
    top_products = top_n_per_group(product_totals, "product_name", n, ["brand_name"])
    return top_products.join(brand_totals, "brand_name").select(
        "brand_name",
        "sales_rank",
        "product_name",
        "total_sold",
        "avg_price",
        F.try_divide("total_sold", "brand_sold").alias("brand_share"),
    )


def shop_scorecard(star: Star) -> DataFrame:
    """Return each shop's profile, assortment size, units, revenue and rating. Ties share a rank."""
    has_valid_rating = (
        "review_count > 0 AND abs(nanvl(rating, NULL)) < DOUBLE('Infinity')"
    )
    revenue = F.col("price").cast("decimal(19,0)") * F.col("quantity_sold").cast(
        "decimal(19,0)"
    )
    weight = F.expr(f"if({has_valid_rating}, DOUBLE(review_count), NULL)")
    sales = star.products.groupBy("shop_id").agg(
        F.count("*").alias("products"),
        F.count_distinct("brand_id").alias("brands"),
        F.sum("quantity_sold").alias("total_sold"),
        F.sum(revenue).alias("revenue"),
        (F.sum(weight * F.col("rating")) / F.sum(weight)).alias("product_rating"),
    )
    scorecards = materialize(
        star.shops.join(sales, "shop_id", "left").selectExpr(
            "shop_id",
            "shop_name",
            "avg_rating_point",
            "total_follower",
            *(
                f"coalesce({n}, 0) AS {n}"
                for n in ("products", "brands", "total_sold", "revenue")
            ),
            "product_rating",
        )
    )
    tie_counts = sort_and_index(
        scorecards.groupBy("total_sold").count(), F.desc("total_sold")
    )
    ranks = with_running_sum(tie_counts, "count", "as_good").selectExpr(
        "total_sold", "as_good - count + 1 AS sales_rank"
    )
    return lookup_join(scorecards, ranks, "total_sold", "inner").select(
        *scorecards.columns, "sales_rank"
    )


def brand_shop_concentration(star: Star, n: int = 3) -> DataFrame:
    """Return the shop name count, top shops' shares and Herfindahl index for each brand name."""
    sales = aggregate_sales(
        star.products.where("quantity_sold > 0"), "brand_id", "shop_id"
    )
    with_names = join_shop(
        join_brand(sales, star.brands), star.shops, "shop_name", how="inner"
    )
    totals = roll_up_sales(with_names, "brand_name", "shop_name")
    units_sold = F.col("total_sold").cast("double")
    brand_totals = totals.groupBy("brand_name").agg(
        F.count("*").alias("shops"),
        F.sum("total_sold").alias("total_sold"),
        F.sum(units_sold * units_sold).alias("squares"),
    )
    top_shops = (
        top_n_per_group(totals, "shop_name", n, ["brand_name"])
        .groupBy("brand_name")
        .agg(
            F.min_by("shop_name", "sales_rank").alias("top_shop_name"),
            F.max("total_sold").alias("top_sold"),
            F.sum("total_sold").alias("leaders_sold"),
        )
    )
    return brand_totals.join(top_shops, "brand_name").selectExpr(
        "brand_name",
        "shops",
        "total_sold",
        "top_shop_name",
        "top_sold / total_sold AS top_share",
        f"leaders_sold / total_sold AS top{n}_share",
        "squares / (DOUBLE(total_sold) * total_sold) AS concentration",
    )


def discount_band_sales(star: Star) -> DataFrame:
    """Aggregate sales by brand name and listed discount band. Invalid discounts get a null band."""
    width = DISCOUNT_BAND_WIDTH
    band = f"int(least(floor(discount_percent / {width}) * {width}, {100 - width}))"
    band_from = F.expr(
        f"if(discount_percent BETWEEN 0 AND 100, {band}, NULL) AS band_from"
    )
    sales = join_brand(
        aggregate_sales(star.products, "brand_id", band_from), star.brands
    )
    return roll_up_sales(sales, "brand_name", "band_from").select(
        "brand_name",
        "band_from",
        "products",
        "total_sold",
        avg_sold(),
        share_of_group("brand_name").alias("share"),
    )


def abc_classes(facts: DataFrame) -> DataFrame:
    """Rank all product names with sales, adding their cumulative share and ABC class."""
    totals = aggregate_sales(facts, "product_name").where("total_sold > 0")
    indexed = sort_and_index(
        totals.select("product_name", "total_sold"), *ranking_order("product_name")
    )
    cumulative = with_running_sum(
        with_row_number(indexed, "sales_rank"), "total_sold", "so_far"
    )
    grand_total = indexed.agg(F.sum("total_sold")).scalar()
    scaled_prior_units = (F.col("so_far") - F.col("total_sold")).cast(
        _WIDE_INTEGER_TYPE
    ) * 100
    within_a, within_b = (
        scaled_prior_units < grand_total.cast(_WIDE_INTEGER_TYPE) * limit
        for limit in ABC_THRESHOLDS
    )
    return cumulative.select(
        "product_name",
        "total_sold",
        "sales_rank",
        (F.col("so_far") / grand_total).alias("cumulative_share"),
        F.when(within_a, "A").when(within_b, "B").otherwise("C").alias("abc_class"),
    )


def price_spread(facts: DataFrame) -> DataFrame:
    """Return the price range and exact median for product names offered by multiple shops."""
    offers = facts.where("price > 0 AND shop_id IS NOT NULL")
    product_stats = materialize(
        offers.groupBy("product_name")
        .agg(
            F.count("*").alias("offers"),
            F.count_distinct("shop_id").alias("shops"),
            F.min(F.struct("price", "shop_id")).alias("cheapest"),
            F.max("price").alias("max_price"),
        )
        .where("shops > 1")
    )
    # Avoid Spark's exact percentile, which collects all prices for a name in a single task.
    price_counts = offers.groupBy("product_name", "price").count()
    price_counts = lookup_join(
        price_counts,
        product_stats.select("product_name", "offers"),
        "product_name",
        "inner",
    )
    cumulative_counts = with_running_sum(
        sort_and_index(price_counts, "product_name", "price"),
        "count",
        "up_to",
        ["product_name"],
    )
    middle_prices = cumulative_counts.where(
        "2 * up_to >= offers AND 2 * (up_to - count) <= offers"
    )
    medians = middle_prices.groupBy("product_name").agg(
        F.avg("price").alias("median_price")
    )
    return product_stats.join(medians, "product_name").selectExpr(
        "product_name",
        "offers",
        "shops",
        "cheapest.price AS min_price",
        "median_price",
        "max_price",
        "cheapest.shop_id AS cheapest_shop_id",
        "(max_price - cheapest.price) / cheapest.price AS spread",
    )
