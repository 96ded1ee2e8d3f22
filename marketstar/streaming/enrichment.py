"""Join listing items to their product details as crawl responses arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.lookup import lookup_join
from marketstar.operators.time_join import time_range_join
from marketstar.plans.extract import DAILY_PRODUCT_KEYS
from marketstar.scratch import materialize
from marketstar.session import run_concurrently
from marketstar.sources.responses import (
    DETAILS,
    LISTINGS,
    explode_page_items,
    parse_usable_responses,
)
from marketstar.streaming.job import StreamJob, cached
from marketstar.streaming.logs import BatchLog, DeduplicatedLog

_RESPONSE_SCHEMA = (
    "response_id BIGINT, as_of DATE, fetched_at TIMESTAMP, product_id BIGINT"
)


class EnrichmentStream(StreamJob):
    """Joins two response streams on run date and product, within `max_hours` of fetch time.

    A stream-stream join would drop rows that arrive behind its watermark. Instead, both sides are
    stored partitioned by run date. Each batch scans only the affected partitions and filters them
    to its own products before the join.
    The source is a pair of streams: listing responses and detail responses.
    """

    def __init__(self, spark: SparkSession, target: str, max_hours: int = 12):
        super().__init__(spark, target)
        self.max_hours = max_hours
        self.items = DeduplicatedLog(
            spark,
            f"{target}/items",
            f"{_RESPONSE_SCHEMA}, item_position INT, price BIGINT",
            ["response_id", "item_position"],
            F.col("as_of"),
            "response_id",
        )
        self.details = DeduplicatedLog(
            spark,
            f"{target}/details",
            f"{_RESPONSE_SCHEMA}, brand_id BIGINT, current_seller_id BIGINT",
            ["response_id"],
            F.col("as_of"),
            "response_id",
        )
        self.matches = BatchLog(
            spark,
            f"{target}/matches",
            "listing_response_id BIGINT, item_position INT, detail_response_id BIGINT, as_of DATE,"
            " product_id BIGINT, price BIGINT, brand_id BIGINT, current_seller_id BIGINT",
        )

    def read(self, source: tuple[DataFrame, DataFrame]) -> DataFrame:
        raw_listings, raw_details = source
        items = explode_page_items(
            parse_usable_responses(raw_listings, LISTINGS)
        ).select(*self.items.columns)
        details = parse_usable_responses(raw_details, DETAILS).select(
            *self.details.columns
        )
        return items.unionByName(details, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_items, new_details = run_concurrently(
                self.spark,
                lambda: self.items.add(
                    batch.where("item_position IS NOT NULL"), batch_id
                ),
                lambda: self.details.add(
                    batch.where("item_position IS NULL"), batch_id
                ),
            )
        all_details = self.details.read_days(
            self.items.days_of(batch_id), through=batch_id
        )
        existing_items = self.items.read_days(
            self.details.days_of(batch_id), through=batch_id - 1
        )
        if batch_id == 0:
            matches = self._match(new_items, new_details)
        else:
            matches = self._match(
                new_items, _lookup_matching_products(all_details, new_items)
            ).union(
                self._match(
                    _lookup_matching_products(existing_items, new_details), new_details
                )
            )
        self.matches.write(matches, batch_id)

    def _match(self, items: DataFrame, details: DataFrame) -> DataFrame:
        tolerance = timedelta(hours=self.max_hours)
        joined = time_range_join(
            items, details, DAILY_PRODUCT_KEYS, "fetched_at", tolerance
        )
        return joined.selectExpr(
            "left.response_id AS listing_response_id",
            "left.item_position",
            "right.response_id AS detail_response_id",
            "left.as_of",
            "left.product_id",
            "left.price",
            "right.brand_id",
            "right.current_seller_id",
        )


def _lookup_matching_products(stored_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    product_keys = materialize(new_rows.select(*DAILY_PRODUCT_KEYS).distinct())
    return materialize(
        lookup_join(stored_rows, product_keys, DAILY_PRODUCT_KEYS, "left_semi")
    )
