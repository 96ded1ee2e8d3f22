"""Extract records from a crawl and build one validated star schema per run date.

Every table includes the run date column `as_of`, so all dates are processed in a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.days import creation_date_key, date_from_key
from marketstar.operators.keys import (
    flag_duplicate_keys,
    first_missing_reason,
    flag_missing_references,
)
from marketstar.operators.lookup import lookup_join
from marketstar.operators.records import broken_rule_sql
from marketstar.operators.versions import first_per_key, latest_per_key
from marketstar.plans.calendar import build_calendars, run_dates
from marketstar.schema import BRAND, PRODUCT, SHOP, RecordType, Star
from marketstar.scratch import materialize
from marketstar.session import run_concurrently
from marketstar.sources.responses import (
    DETAILS,
    FETCH_ORDER,
    ITEM_ORDER,
    Crawl,
    parse_listing_items,
    get_current_product_details,
    get_current_shop_profiles,
    parse_usable_responses,
)

DAILY_PRODUCT_KEYS = ["as_of", "product_id"]
DAILY_SHOP_KEYS = ["as_of", "shop_id"]


def enrich_items(items: DataFrame, details: DataFrame) -> DataFrame:
    """Join each item to its product detail for the same run date, adding `has_detail` and `date_id`."""
    flagged_details = details.withColumn("has_detail", F.lit(True))
    return lookup_join(
        items, flagged_details, DAILY_PRODUCT_KEYS, costly_rows=True
    ).withColumns(
        {
            "has_detail": F.col("has_detail").isNotNull(),
            "date_id": creation_date_key("as_of", "day_ago_created"),
        }
    )


def filter_listed_details(items: DataFrame, details: DataFrame) -> DataFrame:
    """Keep the details of products that are listed on the same run date."""
    return details.join(
        items.select(*DAILY_PRODUCT_KEYS).distinct(), DAILY_PRODUCT_KEYS, "left_semi"
    )


def build_product_records(enriched_items: DataFrame) -> DataFrame:
    """Return the distinct Product records. An id with two prices yields two records."""
    return (
        enriched_items.where("has_detail").select("as_of", *PRODUCT.columns).distinct()
    )


def build_brand_records(details: DataFrame) -> DataFrame:
    """Return the distinct brand id and name pairs from details or enriched items."""
    return (
        details.where("brand_id IS NOT NULL").select("as_of", *BRAND.columns).distinct()
    )


def get_current_sellers(details: DataFrame) -> DataFrame:
    """Return the shop ids referenced as the current seller in details or enriched items."""
    details_with_seller = details.where("current_seller_id IS NOT NULL")
    return details_with_seller.select(
        "as_of", F.col("current_seller_id").alias("shop_id")
    ).distinct()


def build_shop_records(details: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profiles of the current sellers. The seller on the listing itself is ignored."""
    seller_profiles = profiles.join(
        get_current_sellers(details), DAILY_SHOP_KEYS, "left_semi"
    )
    return seller_profiles.select("as_of", *SHOP.columns)


def get_latest_details(details: DataFrame) -> DataFrame:
    """Return each product's latest usable detail across run dates, deriving `created_on` from its age."""
    latest = latest_per_key(
        parse_usable_responses(details, DETAILS),
        ["product_id"],
        ["as_of", *FETCH_ORDER],
    )
    return latest.select(
        "product_id",
        "as_of",
        "day_ago_created",
        F.date_sub("as_of", "day_ago_created").alias("created_on"),
        "brand_id",
        "brand_name",
        "current_seller_id",
    )


@dataclass(frozen=True)
class Extract:
    """A parsed and materialized crawl, for jobs that derive several tables from it."""

    items: DataFrame
    profiles: DataFrame
    run_dates: DataFrame

    @classmethod
    def of(cls, crawl: Crawl) -> Extract:
        def materialize_items() -> DataFrame:
            return materialize(
                enrich_items(
                    parse_listing_items(crawl.listings),
                    get_current_product_details(crawl.details),
                )
            )

        return cls(
            *run_concurrently(
                crawl.listings.sparkSession,
                materialize_items,
                lambda: materialize(get_current_shop_profiles(crawl.sellers)),
                lambda: materialize(run_dates(crawl.listings)),
            )
        )

    def records(self) -> Star:
        """Return the distinct, unvalidated records, each with the `first_item` it was derived from."""
        null_item = F.lit(None).cast(self.items.select(*ITEM_ORDER).schema)
        return Star(
            self._with_first_item(self.items.where("has_detail"), PRODUCT),
            self._with_first_item(self.items.where("brand_id IS NOT NULL"), BRAND),
            build_shop_records(self.items, self.profiles).withColumn(
                "first_item", null_item
            ),
            build_calendars(self.run_dates).withColumn("first_item", null_item),
        )

    @staticmethod
    def _with_first_item(items: DataFrame, kind: RecordType) -> DataFrame:
        first_item = F.min(F.struct(*ITEM_ORDER)).alias("first_item")
        # Group by the id first, since it resolves most comparisons in the sort-based aggregation.
        records = items.groupBy(*kind.columns, "as_of").agg(first_item)
        return records.select("as_of", *kind.columns, "first_item")


@dataclass(frozen=True)
class ValidatedExtract:
    """All items, Brand records and Shop records with a rejection `reason` (null if accepted)."""

    items: DataFrame
    brands: DataFrame
    shops: DataFrame


def validate_extract(extract: Extract) -> ValidatedExtract:
    """Apply the warehouse validation rules to each run date.

    An item's rejection reason is the first match among `no_detail`, `invalid`, `repeat` or
    `key_conflict` (an earlier valid item has the same product id), `unknown_brand` and `unknown_shop`.
    """
    records = extract.records()
    brands, shops = run_concurrently(
        extract.items.sparkSession,
        lambda: materialize(_validate_brands(records.brands)),
        lambda: materialize(
            records.shops.drop("first_item").withColumn(
                "reason", F.expr(broken_rule_sql(SHOP))
            )
        ),
    )
    row_reason = F.when(~F.col("has_detail"), "no_detail").when(
        F.expr(broken_rule_sql(PRODUCT)).isNotNull(), "invalid"
    )
    items = extract.items.select(
        "as_of", *ITEM_ORDER, *PRODUCT.columns, row_reason.alias("reason")
    )
    key_checked = flag_duplicate_keys(
        accepted(items), DAILY_PRODUCT_KEYS, ITEM_ORDER, PRODUCT.columns[1:]
    )
    fk_checked = flag_missing_references(
        key_checked, {BRAND: accepted(brands), SHOP: accepted(shops)}, ["as_of"]
    )
    key_reason = F.coalesce(
        _duplicate_key_reason(), first_missing_reason([BRAND, SHOP], "unknown_")
    )
    validated = fk_checked.withColumn("reason", key_reason).select(*items.columns)
    return ValidatedExtract(
        validated.unionByName(filter_rejected(items)), brands, shops
    )


def accepted(judged: DataFrame) -> DataFrame:
    return judged.where("reason IS NULL").drop("reason")


def filter_rejected(judged: DataFrame) -> DataFrame:
    return judged.where("reason IS NOT NULL")


def denormalize_facts(stars: Star) -> DataFrame:
    """Add the brand name, shop name and creation date to the daily facts, as of each run date."""
    facts = lookup_join(stars.products, stars.brands, ["as_of", "brand_id"])
    facts = lookup_join(
        facts, stars.shops.select(*DAILY_SHOP_KEYS, "shop_name"), DAILY_SHOP_KEYS
    )
    cal_date = date_from_key("date_id").alias("cal_date")
    return facts.select("as_of", *PRODUCT.columns, "brand_name", "shop_name", cal_date)


def get_first_observations(items: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the first item per product and run date."""
    projected = items.select(*DAILY_PRODUCT_KEYS, *ITEM_ORDER, *columns)
    return first_per_key(projected, DAILY_PRODUCT_KEYS, ITEM_ORDER).drop(*ITEM_ORDER)


def _validate_brands(brands: DataFrame) -> DataFrame:
    rule_checked = brands.withColumn("reason", F.expr(broken_rule_sql(BRAND)))
    key_checked = flag_duplicate_keys(
        accepted(rule_checked), ["as_of", "brand_id"], ["first_item"], ["brand_name"]
    )
    validated = key_checked.withColumn("reason", _duplicate_key_reason()).select(
        *rule_checked.columns
    )
    return validated.unionByName(filter_rejected(rule_checked)).drop("first_item")


def _duplicate_key_reason() -> Column:
    key_state = F.col("key_state")
    return F.when(key_state == "repeat", "repeat").when(
        key_state == "conflict", "key_conflict"
    )
