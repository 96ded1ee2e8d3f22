"""Completeness and consistency checks for a crawl, and the list of requests to refetch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.days import utc_day
from marketstar.operators.lookup import lookup_join
from marketstar.operators.sizing import spread_for_parsing
from marketstar.plans.extract import DAILY_PRODUCT_KEYS, get_current_sellers
from marketstar.schema import Star
from marketstar.scratch import materialize
from marketstar.session import run_concurrently
from marketstar.sources.responses import (
    DETAILS,
    FEEDS,
    FETCH_ORDER,
    LISTINGS,
    SELLERS,
    Crawl,
    Feed,
    is_usable_sql,
    parse_listing_items,
    parse_responses,
)

_PAGES_PER_RANGE = 10_000


def summarize_requests(
    responses: DataFrame, feed: Feed, **current_exprs: str
) -> DataFrame:
    """Return each request's `attempts`, `last_status` and values from its latest usable response.

    `current_exprs` are SQL expressions over the feed's columns. They form the `current` struct,
    which is null if no response was usable.
    """
    order = F.struct(*FETCH_ORDER)
    values = F.struct(*(F.expr(sql).alias(name) for name, sql in current_exprs.items()))
    return (
        parse_responses(responses, feed)
        .select(
            *feed.key,
            *FETCH_ORDER,
            "http_status",
            F.when(F.col("usable"), values).alias("values"),
        )
        .distinct()
        .groupBy(*feed.key)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("http_status", order).alias("last_status"),
            F.max_by("values", F.when(F.col("values").isNotNull(), order)).alias(
                "current"
            ),
        )
    )


def page_coverage(listings: DataFrame) -> DataFrame:
    """Classify each expected or requested page as `landed`, `failed` or `missing`.

    A category's expected page count comes from its lowest-numbered landed page that reports one.
    """
    pages = materialize(
        summarize_requests(
            listings,
            LISTINGS,
            last_page="last_page",
            item_count="coalesce(size(filter(elements, item -> item.id IS NOT NULL)), 0)",
        )
    )
    page_counts = (
        pages.where("current.last_page IS NOT NULL")
        .groupBy("as_of", "category")
        .agg(F.min_by("current.last_page", "page_no").cast("long").alias("last_page"))
        .where("last_page >= 1")
    )
    # Explode in two steps so that a huge page count never builds one giant array in a single task.
    ranges = page_counts.selectExpr(
        "*", f"explode(sequence(1, last_page, {_PAGES_PER_RANGE})) AS start"
    )
    end = f"least(start + {_PAGES_PER_RANGE - 1}, last_page)"
    expected = ranges.repartition("as_of", "category", "start").selectExpr(
        "as_of",
        "category",
        f"explode(sequence(int(start), int({end}))) AS page_no",
        "true AS expected",
    )
    return expected.join(pages, LISTINGS.key, "full").selectExpr(
        *LISTINGS.key,
        "expected IS NOT NULL AS expected",
        """CASE WHEN current IS NOT NULL THEN 'landed'
                WHEN attempts IS NOT NULL THEN 'failed' ELSE 'missing' END AS state""",
        "coalesce(attempts, 0) AS attempts",
        "current.item_count",
    )


def refetch_worklist(crawl: Crawl) -> DataFrame:
    """Return the detail and seller profile requests that are still missing for listed products."""
    listed_products = (
        parse_listing_items(crawl.listings).select(*DAILY_PRODUCT_KEYS).distinct()
    )
    details = summarize_requests(
        crawl.details, DETAILS, current_seller_id="current_seller_id"
    )
    products, profiles = run_concurrently(
        crawl.listings.sparkSession,
        lambda: materialize(listed_products.join(details, DAILY_PRODUCT_KEYS, "left")),
        lambda: materialize(
            summarize_requests(crawl.sellers, SELLERS, has_seller="has_seller")
        ),
    )
    current_sellers = get_current_sellers(
        products.select("as_of", "current.current_seller_id")
    )
    sellers = current_sellers.withColumnRenamed("shop_id", "seller_id").join(
        profiles, SELLERS.key, "left"
    )

    def to_worklist(requests: DataFrame, feed: Feed) -> DataFrame:
        return requests.selectExpr(
            "as_of",
            f"'{feed.name}' AS kind",
            f"{feed.request[0]} AS request_id",
            "coalesce(attempts, 0) AS attempts",
            "last_status",
        )

    return to_worklist(products.where("current IS NULL"), DETAILS).unionByName(
        to_worklist(sellers.where("NOT coalesce(current.has_seller, false)"), SELLERS)
    )


def response_health(crawl: Crawl) -> DataFrame:
    """Count response outcomes and requests with no usable response, per run date and feed."""
    outcomes = ("usable", "unreadable", "http_errors", "timeouts")
    outcome_sql = f"""CASE WHEN http_status IS NULL THEN 'timeouts'
                       WHEN http_status <> 200 THEN 'http_errors'
                       WHEN {is_usable_sql()} THEN 'usable' ELSE 'unreadable' END"""

    def classify_responses(feed: Feed) -> DataFrame:
        return spread_for_parsing(crawl[feed]).select(
            "as_of",
            F.lit(feed.name).alias("feed"),
            F.col(feed.request[0]).alias("request_id"),
            F.col(feed.request[-1]).cast("long").alias("request_part"),
            "response_id",
            F.expr(outcome_sql).alias("outcome"),
            (utc_day("fetched_at") > F.col("as_of")).alias("late"),
        )

    responses = reduce(DataFrame.unionByName, map(classify_responses, FEEDS)).distinct()
    requests = responses.groupBy("as_of", "feed", "request_id", "request_part").agg(
        F.count("*").alias("responses"),
        *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
        F.count_if("late").alias("late"),
    )
    return requests.groupBy("as_of", "feed").agg(
        *(F.sum(name).alias(name) for name in ("responses", *outcomes, "late")),
        F.count("*").alias("requests"),
        F.count_if(F.col("usable") == 0).alias("unanswered"),
    )


def seller_mismatches(items: DataFrame, details: DataFrame) -> DataFrame:
    """Find listings whose seller differs from the detail's. `orphaned` sellers are never fetched."""
    offers = items.select(*DAILY_PRODUCT_KEYS, "shop_id").distinct()
    sellers = details.select(*DAILY_PRODUCT_KEYS, "current_seller_id")
    joined = materialize(
        lookup_join(offers, sellers, DAILY_PRODUCT_KEYS, "inner", costly_rows=True)
    )
    fetched_sellers = get_current_sellers(joined).withColumn("fetched", F.lit(True))
    mismatches = joined.where("NOT shop_id <=> current_seller_id")
    return lookup_join(mismatches, fetched_sellers, ["as_of", "shop_id"]).selectExpr(
        *DAILY_PRODUCT_KEYS,
        "shop_id AS listed_seller_id",
        "current_seller_id",
        "shop_id IS NOT NULL AND fetched IS NULL AS orphaned",
    )


def brand_name_conflicts(details: DataFrame, brands: DataFrame) -> DataFrame:
    """List all names of brand ids with multiple names. The most frequent in details is preferred."""
    branded_details = details.where("brand_id IS NOT NULL AND brand_name IS NOT NULL")
    observations = branded_details.select(
        "brand_id", "brand_name", "as_of"
    ).unionByName(brands, allowMissingColumns=True)
    name_stats = materialize(
        observations.groupBy("brand_id", "brand_name").agg(
            F.count("as_of").alias("details"),
            F.min("as_of").alias("first_seen"),
            F.max("as_of").alias("last_seen"),
            F.bool_or(F.isnull("as_of")).alias("is_stored"),
        )
    )
    preferred = F.min_by("brand_name", F.struct(-F.col("details"), "brand_name"))
    conflicts = (
        name_stats.groupBy("brand_id")
        .agg(preferred.alias("preferred"), F.count("*").alias("names"))
        .where("names > 1")
    )
    return lookup_join(name_stats, conflicts, "brand_id", "inner").select(
        *name_stats.columns,
        (F.col("brand_name") == F.col("preferred")).alias("is_preferred"),
    )


def created_date_drift(details: DataFrame, star: Star) -> DataFrame:
    """Find products whose creation date varies between crawls or differs from the stored date."""
    date_counts = (
        details.where("day_ago_created IS NOT NULL")
        .groupBy("product_id", F.date_sub("as_of", "day_ago_created").alias("day"))
        .count()
    )
    observed = date_counts.groupBy("product_id").agg(
        F.sum("count").alias("observations"),
        F.min("day").alias("earliest"),
        F.max("day").alias("latest"),
        F.datediff(F.max("day"), F.min("day")).alias("drift_days"),
        F.min_by("day", F.struct(-F.col("count"), "day")).alias("likeliest"),
    )
    stored = lookup_join(
        star.products.select("product_id", "date_id"),
        star.dates.selectExpr("date_id", "cal_date AS stored_date"),
        "date_id",
        "inner",
    )
    joined = observed.join(stored.drop("date_id"), "product_id", "left")
    return joined.where("drift_days > 0 OR stored_date <> likeliest")
