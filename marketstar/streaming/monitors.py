"""Topic monitoring streams: windowed throughput and price drop alerts.

Neither uses a watermark. Messages are processed by event time however late they arrive, and the
result tables are updated accordingly.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.days import utc_day, utc_midnight
from marketstar.operators.lookup import lookup_join
from marketstar.operators.ordered import sort_and_index, with_previous
from marketstar.operators.versions import latest_per_key
from marketstar.schema import PRODUCT
from marketstar.scratch import materialize
from marketstar.sources.files import collect_distinct_days
from marketstar.sources.messages import (
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    decode_valid_records,
)
from marketstar.sources.topics import TopicSource
from marketstar.streaming.job import StreamJob, cached
from marketstar.streaming.logs import DailyVersionLog, VersionLog, create_message_log


class ThroughputStream(StreamJob):
    """Counts messages and bytes per topic in tumbling windows of `msg_time`."""

    def __init__(self, spark: SparkSession, target: str, window: str = "10 minutes"):
        super().__init__(spark, target)
        self.window = window
        self.seen = create_message_log(spark, f"{target}/seen", "size INT")
        self.windows = DailyVersionLog(
            spark,
            f"{target}/windows",
            "topic STRING, window_start TIMESTAMP, messages BIGINT, empty_messages BIGINT,"
            " payload_bytes BIGINT, max_bytes INT",
            utc_day("window_start"),
        )

    def read(self, source: TopicSource) -> DataFrame:
        size_expr = "coalesce(length(msg_value), 0) AS size"
        return source.subscribe().selectExpr(*POSITION_COLUMNS, "msg_time", size_expr)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_messages = self.seen.add(batch, batch_id)
        increments = new_messages.select(
            "topic",
            F.window("msg_time", self.window).start.alias("window_start"),
            F.lit(1).alias("messages"),
            (F.col("size") == 0).cast("int").alias("empty_messages"),
            F.col("size").alias("payload_bytes"),
            F.col("size").alias("max_bytes"),
        )
        affected_days = collect_distinct_days(increments, self.windows.day)
        totals = (
            self.windows.read_days(affected_days, before=batch_id)
            .unionByName(increments)
            .groupBy("topic", "window_start")
            .agg(
                *(
                    F.sum(c).alias(c)
                    for c in ("messages", "empty_messages", "payload_bytes")
                ),
                F.max("max_bytes").alias("max_bytes"),
            )
        )
        self.windows.replace_days(totals, affected_days, batch_id)

    def report(self) -> DataFrame:
        return self.windows.read_latest()


class PriceDropStream(StreamJob):
    """Maintains alerts for prices at least `percent` percent below the product's previous price.

    A late message can raise an alert for itself, and raise or retract one for its successor.

    To find adjacent messages without scanning the full history, a compacted snapshot (digest) is
    written every `digest_every` batches. It holds the messages of the last `late_days` days, plus
    each product's latest message before that cutoff. Only a batch with a message older than the
    cutoff falls back to the full log.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        percent: int = 10,
        late_days: int = 3,
        digest_every: int = 20,
    ):
        super().__init__(spark, target)
        self.percent = percent
        self.late_days = late_days
        self.digest_every = digest_every
        self.prices = create_message_log(
            spark, f"{target}/prices", "product_id BIGINT, shop_id BIGINT, price BIGINT"
        )
        self.digests = VersionLog(spark, f"{target}/digests", self.prices.schema)
        self.versions = DailyVersionLog(
            spark,
            f"{target}/alerts",
            "msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, product_id BIGINT,"
            " shop_id BIGINT, old_price BIGINT, new_price BIGINT, drop_share DOUBLE",
            utc_day("msg_time"),
        )

    def read(self, source: TopicSource) -> DataFrame:
        products = decode_valid_records(
            source.subscribe([PRODUCT.topic]), [PRODUCT]
        ).where("price > 0")
        return products.select(
            *POSITION_COLUMNS, "msg_time", "product_id", "shop_id", "price"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_prices = self.prices.add(batch, batch_id)
        batch_days = self.prices.days_of(batch_id)
        history = self._neighbours(
            new_prices, min(batch_days, default=date.max), batch_id
        )
        price_changes = materialize(_with_previous_price(new_prices, history))
        affected_days = collect_distinct_days(price_changes, self.versions.day)
        join_keys = ["msg_partition", "msg_offset"]
        stale_keys = price_changes.where("NOT is_new").select(*join_keys)
        retained_alerts = self.versions.read_days(affected_days, batch_id).join(
            stale_keys, join_keys, "left_anti"
        )
        self.versions.replace_days(
            retained_alerts.unionByName(self._drops(price_changes)),
            affected_days,
            batch_id,
        )
        if batch_days and (batch_id + 1) % self.digest_every == 0:
            self._write_digest(
                new_prices, max(batch_days) - timedelta(days=self.late_days), batch_id
            )

    def alerts(self) -> DataFrame:
        return self.versions.read_latest()

    def _drops(self, price_changes: DataFrame) -> DataFrame:
        return price_changes.where(
            "CAST(price AS DECIMAL(19,0)) * 100"
            f" <= CAST(before.price AS DECIMAL(19,0)) * {100 - self.percent}"
        ).selectExpr(
            "msg_partition",
            "msg_offset",
            "msg_time",
            "product_id",
            "shop_id",
            "before.price AS old_price",
            "price AS new_price",
            "(before.price - price) / before.price AS drop_share",
        )

    def _neighbours(
        self, new_prices: DataFrame, first_day: date, batch_id: int
    ) -> DataFrame:
        """Return messages from earlier batches that may directly precede or follow a new one."""
        history = self._earlier(first_day, batch_id)
        if batch_id == 0:
            return history
        cutoffs = materialize(
            new_prices.groupBy("product_id").agg(F.min("msg_time").alias("since"))
        )
        affected_history = lookup_join(history, cutoffs, "product_id", "inner")
        return _prune_history(affected_history, F.col("since")).drop("since")

    def _earlier(self, first_day: date, batch_id: int) -> DataFrame:
        """Read the price history from earlier batches, using a digest where possible.

        Includes all messages from `first_day` onward and each product's latest one before it.
        """
        digest_id = self.digests.latest_id(batch_id - 1)
        if digest_id is None or any(
            first_day < day for day in self.digests.days_of(digest_id)
        ):
            return self.prices.read_batches(range(batch_id))
        prices_since_digest = self.prices.read_batches(range(digest_id + 1, batch_id))
        return self.digests.read_batches([digest_id]).unionByName(prices_since_digest)

    def _write_digest(
        self, new_prices: DataFrame, first_day: date, batch_id: int
    ) -> None:
        messages = self._earlier(first_day, batch_id).unionByName(new_prices)
        digest = _prune_history(messages, utc_midnight(F.lit(first_day)))
        self.digests.write(digest.withColumn("day", F.lit(first_day)), batch_id, "day")


def _with_previous_price(new_prices: DataFrame, history: DataFrame) -> DataFrame:
    """Return new messages and their direct successors, with the previous price in `before`."""
    messages = new_prices.withColumn("is_new", F.lit(True)).unionByName(
        history.withColumn("is_new", F.lit(False))
    )
    sorted_messages = sort_and_index(
        messages.drop("topic"), "product_id", *MESSAGE_ORDER
    )
    price_changes = with_previous(
        sorted_messages, ["price", "is_new"], "before", ["product_id"]
    )
    return price_changes.where("is_new OR before.is_new")


def _prune_history(messages: DataFrame, cutoff: Column) -> DataFrame:
    """Keep each product's messages from `cutoff` onward, plus its latest one before that."""
    # A product's older messages share a null grouping key; each recent one gets a unique key.
    recent_key = F.when(F.col("msg_time") >= cutoff, F.struct(*MESSAGE_ORDER))
    keyed_messages = messages.withColumn("recent", recent_key)
    return latest_per_key(keyed_messages, ["product_id", "recent"], MESSAGE_ORDER).drop(
        "recent"
    )
