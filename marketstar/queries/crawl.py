"""Queries on the raw crawl responses: extracts, daily jobs, crawl health and daily trends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.days import utc_day
from marketstar.jobs import daily, warehouse
from marketstar.operators.records import summarize_records
from marketstar.plans import calendar, crawl_health, crawl_trends, extract
from marketstar.schema import DATE, PRODUCT, RECORD_TYPES, RecordType
from marketstar.scratch import new_scratch_path
from marketstar.sources import responses
from marketstar.sources.messages import decode_json
from marketstar.sources.responses import (
    DETAILS,
    ITEM_ORDER,
    LISTINGS,
    SELLERS,
    read_crawl,
    read_feed,
)
from marketstar.sources.tables import read_star, read_table
from marketstar.sources.topics import FileTopics


def flatten_listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per item on the current listing pages."""
    return _read_items(spark, data_dir)


def latest_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest usable detail, deriving the creation date from its age."""
    return extract.get_latest_details(read_feed(spark, data_dir, DETAILS))


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension as of each run date."""
    return calendar.build_calendars(
        calendar.run_dates(read_feed(spark, data_dir, LISTINGS))
    )


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct Product records per run date: items with their brand and creation date."""
    enriched_items = extract.enrich_items(
        _read_items(spark, data_dir), _read_details(spark, data_dir)
    )
    return extract.build_product_records(enriched_items)


def extract_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the brands from the details of each run date's listed products."""
    return extract.build_brand_records(_read_listed_details(spark, data_dir))


def extract_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the profiles of the sellers referenced in the details of listed products."""
    return extract.build_shop_records(
        _read_listed_details(spark, data_dir), _read_profiles(spark, data_dir)
    )


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed items excluded from their run date's fact table, with the rejection reason."""
    validated = extract.validate_extract(
        extract.Extract.of(read_crawl(spark, data_dir))
    )
    return extract.filter_rejected(validated.items).select(
        "as_of", *ITEM_ORDER, "product_id", "reason"
    )


def daily_extract_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run date's records and list the messages read back from the topics."""
    topics = FileTopics(spark, new_scratch_path(spark, "topics"))
    daily.publish_crawl(read_crawl(spark, data_dir), topics)
    published = decode_json(topics.read()).withColumn("as_of", utc_day("msg_time"))
    return summarize_records(published, RECORD_TYPES, "as_of")


def extract_to_csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish the four CSV files for each run date, and summarize their contents."""
    output_dir = new_scratch_path(spark, "snapshots")
    daily.snapshot_crawl(
        read_crawl(spark, data_dir),
        output_dir,
        FileTopics(spark, f"{output_dir}/topics"),
    )
    snapshots = daily.read_daily_snapshots(spark, output_dir)

    def select_summary_columns(record_type: RecordType) -> DataFrame:
        text_col = "month_name" if record_type is DATE else record_type.label
        return snapshots[record_type].selectExpr(
            "as_of",
            f"'{record_type.file_name}' AS file_name",
            f"{record_type.key} AS id",
            f"length({text_col}) AS chars",
        )

    return (
        reduce(DataFrame.union, map(select_summary_columns, RECORD_TYPES))
        .groupBy("as_of", "file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.coalesce(F.sum("chars"), F.lit(0)).alias("text_chars"),
        )
    )


def responses_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a validated star schema per run date and return its denormalized facts."""
    stars = daily.build_daily_stars(
        read_crawl(spark, data_dir), new_scratch_path(spark, "stars")
    )
    return extract.denormalize_facts(stars.tables())


def responses_to_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: extract, publish, upsert into the existing warehouse, and report by brand."""
    output_dir = new_scratch_path(spark, "chain")
    topics = FileTopics(spark, f"{output_dir}/topics")
    crawl = read_crawl(spark, data_dir)
    existing_star = read_star(spark, data_dir)
    return warehouse.crawl_to_brand_report(crawl, existing_star, topics, output_dir)


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetched, failed and missing listing pages per category and run date."""
    return crawl_health.page_coverage(read_feed(spark, data_dir, LISTINGS))


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the details and seller profiles that must be refetched to complete each run date."""
    return crawl_health.refetch_worklist(read_crawl(spark, data_dir))


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, errors, timeouts, malformed bodies and late fetches per feed and run date."""
    return crawl_health.response_health(read_crawl(spark, data_dir))


def seller_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose listing and detail reference different sellers."""
    return crawl_health.seller_mismatches(
        _read_items(spark, data_dir), _read_details(spark, data_dir)
    )


def brand_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand ids that map to more than one name."""
    brands = read_table(spark, data_dir, "dim_brand")
    return crawl_health.brand_name_conflicts(_read_details(spark, data_dir), brands)


def created_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose creation date changes between crawls or differs from the warehouse."""
    star = read_star(spark, data_dir, PRODUCT, DATE)
    return crawl_health.created_date_drift(_read_details(spark, data_dir), star)


def daily_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that were added, removed, or changed price, seller or name since the previous crawl."""
    run_dates = calendar.run_dates(read_feed(spark, data_dir, LISTINGS))
    return crawl_trends.listing_changes(_read_items(spark, data_dir), run_dates)


def daily_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units sold per shop from the deltas of the listings' cumulative counters."""
    return crawl_trends.daily_units_sold(_read_items(spark, data_dir))


def shop_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes in each shop's followers, reviews, rating and name across crawls."""
    return crawl_trends.shop_growth(_read_profiles(spark, data_dir))


def shop_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shop ids that share a current or former name, which name-based reports would conflate."""
    shops = read_table(spark, data_dir, "dim_shop")
    return crawl_trends.group_shops_by_shared_name(
        shops, _read_profiles(spark, data_dir)
    )


def _read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_listing_items(read_feed(spark, data_dir, LISTINGS))


def _read_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.get_current_product_details(read_feed(spark, data_dir, DETAILS))


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.get_current_shop_profiles(read_feed(spark, data_dir, SELLERS))


def _read_listed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    listed_ids = responses.parse_listed_product_ids(
        read_feed(spark, data_dir, LISTINGS)
    )
    return extract.filter_listed_details(listed_ids, _read_details(spark, data_dir))
