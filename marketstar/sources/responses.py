"""Parsing of the three raw API response feeds: listing pages, product details and seller profiles.

A request is keyed by run date (`as_of`) and the feed's request columns. A response is usable if its
status is 200 and its entire body is a JSON object. A request's current response is its most
recently fetched usable one. Missing or mistyped body fields are read as null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions import json_text
from marketstar.functions.json_text import number_value_sql, string_value_sql
from marketstar.functions.sql_text import let_sql, struct_sql
from marketstar.operators.parsing import apply_parse_steps
from marketstar.operators.versions import latest_per_key
from marketstar.sources.tables import read_table

FETCH_ORDER = ("fetched_at", "response_id")
ITEM_ORDER = ("category", "page_no", "item_position")

# Fields returned by the marketplace API. Names and the seller rating are VARIANTs because STRING
# would accept any value, and DECIMAL any string containing digits.
_ITEM_SCHEMA = (
    "STRUCT<id: BIGINT, name: VARIANT, original_price: BIGINT, discount: BIGINT, price: BIGINT,"
    " discount_rate: DOUBLE, rating_average: DOUBLE, review_count: BIGINT,"
    " quantity_sold: STRUCT<value: BIGINT>, seller_id: BIGINT>"
)
_PAGE_SCHEMA_TEMPLATE = "paging: STRUCT<last_page: INT>, data: ARRAY<{}>"
_DETAIL_SCHEMA = (
    "day_ago_created: INT, brand: STRUCT<id: BIGINT, name: VARIANT>,"
    " current_seller: STRUCT<id: BIGINT>"
)
_PROFILE_SCHEMA = (
    "data: STRUCT<seller: STRUCT<name: VARIANT, avg_rating_point: VARIANT,"
    " days_since_joined: INT, review_count: BIGINT, total_follower: BIGINT>>"
)


@dataclass(frozen=True)
class Feed:
    """A response table, its body schema, and the columns extracted from the parsed `doc`."""

    name: str
    request: tuple[str, ...]
    body_fields: str
    columns: Mapping[str, str]
    reread_flawed: str | None = None

    @property
    def table(self) -> str:
        return f"{self.name}_responses"

    @property
    def key(self) -> list[str]:
        return ["as_of", *self.request]


def _build_listing_feed(item_schema: str) -> Feed:
    # A single non-object element makes `from_json` drop the whole array, so pages with a
    # mistyped value are reparsed element by element.
    options = f"map({json_text.MAX_STRING_LEN_OPTION})"
    elements_sql = (
        f"transform(page.data, e -> from_json(e, '{item_schema}', {options}))"
    )
    fallback_sql = let_sql(
        "page",
        f"from_json(body, 'STRUCT<{_PAGE_SCHEMA_TEMPLATE.format('STRING')}>', {options})",
        struct_sql(
            {
                "paging": "page.paging",
                "data": elements_sql,
                json_text.END_MARKER: "false",
            }
        ),
    )
    columns = {"last_page": "doc.paging.last_page", "elements": "doc.data"}
    return Feed(
        "listing",
        ("category", "page_no"),
        _PAGE_SCHEMA_TEMPLATE.format(item_schema),
        columns,
        fallback_sql,
    )


LISTINGS = _build_listing_feed(_ITEM_SCHEMA)
DETAILS = Feed(
    "detail",
    ("product_id",),
    _DETAIL_SCHEMA,
    {
        "day_ago_created": "doc.day_ago_created",
        "brand_id": "doc.brand.id",
        "brand_name": string_value_sql("doc.brand.name"),
        "current_seller_id": "doc.current_seller.id",
    },
)
SELLERS = Feed(
    "seller",
    ("seller_id",),
    _PROFILE_SCHEMA,
    {
        "has_seller": "doc.data.seller IS NOT NULL",
        "shop_name": string_value_sql("doc.data.seller.name"),
        "avg_rating_point": number_value_sql(
            "doc.data.seller.avg_rating_point", "DECIMAL(8,4)"
        ),
        "days_since_joined": "doc.data.seller.days_since_joined",
        "review_count": "doc.data.seller.review_count",
        "total_follower": "doc.data.seller.total_follower",
    },
)
FEEDS = (LISTINGS, DETAILS, SELLERS)


@dataclass(frozen=True)
class Crawl:
    """The raw responses of the three feeds."""

    listings: DataFrame
    details: DataFrame
    sellers: DataFrame

    def __getitem__(self, feed: Feed) -> DataFrame:
        return (self.listings, self.details, self.sellers)[FEEDS.index(feed)]

    def on(self, run_dates: Sequence[date] | None) -> Crawl:
        """Filter the responses to `run_dates`, or return all of them if it is None."""
        if run_dates is None:
            return self
        return Crawl(
            *(self[feed].where(F.col("as_of").isin(list(run_dates))) for feed in FEEDS)
        )


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return read_table(spark, folder, feed.table)


def read_crawl(spark: SparkSession, folder: str) -> Crawl:
    return Crawl(*(read_feed(spark, folder, feed) for feed in FEEDS))


def parse_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse every response, replacing its body with a `usable` flag and the feed's columns."""
    envelope = json_text.parse_json_sql(
        "if(http_status = 200, body, NULL)", feed.body_fields
    )
    matches_schema = json_text.matches_schema_sql("envelope")
    doc = json_text.parsed_object_sql("envelope")
    if feed.reread_flawed:
        doc = f"if({matches_schema}, {doc}, {feed.reread_flawed})"
    # A schema mismatch may be invalid JSON or just a mistyped field; rescan only those bodies.
    output_struct = struct_sql(
        {"usable": f"{matches_schema} OR {is_usable_sql()}", **feed.columns}
    )
    passthrough_columns = (*feed.key, *FETCH_ORDER, "http_status")
    return apply_parse_steps(
        responses,
        passthrough_columns,
        [{"envelope": envelope}, {"doc": doc}],
        output_struct,
    )


def is_usable_sql() -> str:
    return f"(http_status <=> 200 AND {json_text.is_object_sql('body')})"


def parse_usable_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    return (
        parse_responses(responses, feed).where("usable").drop("usable", "http_status")
    )


def get_current_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest usable response for each request that has one."""
    # Put the run date last: Spark sorts fastest when the leading key has high cardinality.
    current = latest_per_key(
        parse_usable_responses(responses, feed), [*feed.request, "as_of"], FETCH_ORDER
    )
    return current.select(*feed.key, *feed.columns)


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode pages into one typed row per item with an id. Positions count skipped items too."""
    page_columns = [
        column for column in pages.columns if column not in LISTINGS.columns
    ]
    items = pages.selectExpr(
        *page_columns, "posexplode(elements) AS (item_position, item)"
    )
    return items.where("item.id IS NOT NULL").selectExpr(
        *page_columns,
        "item_position",
        "item.id AS product_id",
        f"{string_value_sql('item.name')} AS product_name",
        "item.original_price",
        "item.discount",
        "item.price",
        "item.discount_rate AS discount_percent",
        "item.rating_average AS rating",
        "item.review_count",
        # A missing struct means zero sales; a struct without a value means the count is unknown.
        "if(item.quantity_sold IS NULL, 0, item.quantity_sold.value) AS quantity_sold",
        "item.seller_id AS shop_id",
    )


def parse_listing_items(listings: DataFrame) -> DataFrame:
    """Return the items on the current listing pages."""
    return explode_page_items(get_current_responses(listings, LISTINGS))


def parse_listed_product_ids(listings: DataFrame) -> DataFrame:
    """Like `parse_listing_items`, but return only `as_of` and `product_id`.

    Avoids parsing or shuffling the other item fields.
    """
    pages = get_current_responses(listings, _build_listing_feed("STRUCT<id: BIGINT>"))
    ids = pages.selectExpr("as_of", "explode(elements.id) AS product_id")
    return ids.where("product_id IS NOT NULL")


def get_current_product_details(details: DataFrame) -> DataFrame:
    """Return the current details for each product and run date."""
    return get_current_responses(details, DETAILS)


def get_current_shop_profiles(sellers: DataFrame) -> DataFrame:
    """Return one Shop record per run date and seller whose current response has a profile."""
    current = get_current_responses(sellers, SELLERS).where("has_seller")
    return current.drop("has_seller").withColumnRenamed("seller_id", "shop_id")
