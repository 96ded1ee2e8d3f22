"""Incremental brand report updates from the topics, at a cost that scales with batch size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.versions import latest_per_key
from marketstar.plans.reports import brand_sales
from marketstar.plans.star import roll_up_sales, aggregate_sales
from marketstar.schema import BRAND, PRODUCT, Star
from marketstar.scratch import materialize
from marketstar.session import run_concurrently
from marketstar.sources.commits import CommitLog
from marketstar.sources.files import overwrite_parquet
from marketstar.sources.messages import (
    MESSAGE_ORDER,
    ORDER_SCHEMA,
    decode_valid_records,
)
from marketstar.sources.topics import TopicSource
from marketstar.streaming.job import StreamJob
from marketstar.streaming.latest import get_bucket_count, build_version_changelog
from marketstar.streaming.logs import VersionLog
from marketstar.streaming.retention import Retention
from marketstar.streaming.warehouse import BEFORE_ANY_MESSAGE, before_any_message


class BrandSalesStream(StreamJob):
    """Writes the brand report after every batch of Product and Brand messages.

    Spark's state store holds each product's latest brand and sales counter. The first batch seeds
    it from the `stored` facts, which later batches never read. Each batch retracts superseded
    versions from the totals per brand id and adds the new ones, so a resent counter replaces the
    previous value and a brand rename only changes a label. Invalid messages are skipped, as the
    loaders quarantine them.

    The state is sized once, for the larger of the stored fact count and `expected_products`.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        stored: Star,
        expected_products: int = 0,
        retention: Retention = Retention(),
    ):
        super().__init__(spark, target)
        self.stored = stored
        self.expected_products = expected_products
        schemas = {
            BRAND.table: f"{BRAND.schema}, {ORDER_SCHEMA}",
            "sales": "brand_id BIGINT, products BIGINT, counted BIGINT, total_sold BIGINT",
            "brand_report": (
                "brand_name STRING, products BIGINT, total_sold BIGINT, avg_sold DOUBLE"
            ),
        }
        self.brands, self.sales, self.reports = (
            VersionLog(spark, f"{target}/{name}", schema, retention)
            for name, schema in schemas.items()
        )

    def read(self, source: TopicSource) -> DataFrame:
        """Return the union of signed sales deltas by brand id and brand records."""
        messages = source.subscribe([PRODUCT.topic, BRAND.topic])
        seed, num_buckets = self._seed()
        versions = _encode_as_integers(decode_valid_records(messages, [PRODUCT])).union(
            seed
        )
        deltas = build_version_changelog(
            versions, PRODUCT.key, MESSAGE_ORDER, num_buckets
        ).selectExpr(
            BRAND.key,
            "sign AS products",
            "sign * counted AS counted",
            "sign * sold AS total_sold",
        )
        brands = decode_valid_records(messages, [BRAND]).select(*self.brands.columns)
        return deltas.unionByName(brands, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so do it exactly once, even on a replay.
        updates = materialize(batch)
        if self.reports.is_finished(batch_id):
            return
        sales, brands = run_concurrently(
            self.spark,
            lambda: self._write_sales(updates.where("products IS NOT NULL"), batch_id),
            lambda: self._write_brands(updates.where("products IS NULL"), batch_id),
        )
        self.reports.write(brand_sales(sales, brands), batch_id)

    def report(self) -> DataFrame:
        if self.reports.latest_id() is None:
            return brand_sales(
                aggregate_sales(self.stored.products, BRAND.key), self.stored.brands
            )
        return self.reports.read_latest()

    def _seed(self) -> tuple[DataFrame, int]:
        """Return a stream of the stored facts and the bucket count, both fixed by the first run."""
        settings = CommitLog(self.spark, f"{self.target}/settings")
        seed_path = f"{self.target}/seed"
        facts = _encode_as_integers(before_any_message(self.stored.products, PRODUCT))
        if settings.latest() is None:
            num_products = max(
                overwrite_parquet(facts, seed_path).count(), self.expected_products
            )
            settings.append({"cells": get_bucket_count(num_products)})
        stream = self.spark.readStream.schema(facts.schema).parquet(seed_path)
        return stream, settings.latest()["cells"]

    def _write_sales(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        combined = self.sales.read_before(batch_id).union(
            deltas.select(*self.sales.columns)
        )
        sales = roll_up_sales(combined, BRAND.key).where("products > 0")
        total_sold = F.when(F.col("counted") > 0, F.col("total_sold"))
        return self.sales.write(sales.withColumn("total_sold", total_sold), batch_id)

    def _write_brands(self, updates: DataFrame, batch_id: int) -> DataFrame:
        initial_brands = before_any_message(self.stored.brands, BRAND)
        existing_brands = (
            self.brands.read_before(batch_id) if batch_id else initial_brands
        )
        combined = existing_brands.union(updates.select(*self.brands.columns))
        return self.brands.write(
            latest_per_key(combined, [BRAND.key], MESSAGE_ORDER), batch_id
        )


def _encode_as_integers(facts: DataFrame) -> DataFrame:
    return facts.selectExpr(
        PRODUCT.key,
        f"coalesce(unix_micros(msg_time), {BEFORE_ANY_MESSAGE}L) AS msg_time",
        "coalesce(msg_offset, 0) AS msg_offset",
        "coalesce(msg_partition, 0L) AS msg_partition",
        BRAND.key,
        "bigint(quantity_sold IS NOT NULL) AS counted",
        "coalesce(quantity_sold, 0) AS sold",
    )
