"""Reconstruct price history and point-in-time warehouse totals from the Product topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.days import utc_day
from marketstar.operators.ordered import (
    sort_and_index,
    with_next,
    with_previous,
    with_running_sum,
)
from marketstar.operators.versions import latest_per_key
from marketstar.schema import PRODUCT
from marketstar.scratch import materialize
from marketstar.sources.messages import MESSAGE_ORDER, decode_valid_records

PRICE_COLUMNS = ("original_price", "discount", "price")


def build_price_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per product and price version, valid until the next one.

    If a product has several messages with the same timestamp, only the last is used.
    """
    product_key = ["product_id"]
    updates = decode_valid_records(messages, [PRODUCT]).select(
        "product_id", *MESSAGE_ORDER, *PRICE_COLUMNS
    )
    tiebreakers = MESSAGE_ORDER[1:]
    deduped = latest_per_key(updates, ["product_id", "msg_time"], tiebreakers).drop(
        *tiebreakers
    )
    lagged = with_previous(
        sort_and_index(deduped, "product_id", "msg_time"),
        PRICE_COLUMNS,
        "before",
        product_key,
    )
    is_new_version = (~F.struct(*PRICE_COLUMNS).eqNullSafe(F.col("before"))).cast("int")
    numbered = with_running_sum(
        materialize(lagged.withColumn("starts_run", is_new_version).drop("before")),
        "starts_run",
        "version_no",
        product_key,
    )
    versions = numbered.groupBy("product_id", "version_no", *PRICE_COLUMNS).agg(
        F.min("msg_time").alias("valid_from"), F.count("*").alias("messages")
    )
    intervals = with_next(
        sort_and_index(versions, "product_id", "version_no"),
        ["valid_from"],
        "after",
        product_key,
    )
    return intervals.selectExpr(
        "product_id",
        "CAST(version_no AS INT) AS version_no",
        *PRICE_COLUMNS,
        "valid_from",
        "after.valid_from AS valid_to",
        "messages",
    )


def brand_totals_by_load_day(messages: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the product count and units sold per brand id as of the end of each day with messages."""
    state_cols = ["brand_id", "quantity_sold"]
    updates = decode_valid_records(messages, [PRODUCT]).select(
        "product_id", utc_day("msg_time").alias("day"), *MESSAGE_ORDER, *state_cols
    )
    daily_states = materialize(
        latest_per_key(updates, ["product_id", "day"], MESSAGE_ORDER).drop(
            *MESSAGE_ORDER
        )
    )

    # Each state is added to its brand's totals on its day and retracted on the product's next state.
    # Existing fact rows have a null day, which sorts first. A product has at most one state per day.
    states = daily_states.unionByName(
        facts.select("product_id", *state_cols), allowMissingColumns=True
    )
    valid_to = F.lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    changelog = (
        states.withColumn("until", valid_to)
        .selectExpr(*state_cols, "stack(2, day, 1, until, -1) AS (day, sign)")
        .where("sign = 1 OR day IS NOT NULL")
    )
    daily_deltas = changelog.groupBy("brand_id", "day").agg(
        F.sum("sign").alias("products"),
        F.sum(F.col("sign") * F.col("quantity_sold")).alias("total_sold"),
        F.sum(F.when(F.isnotnull("quantity_sold"), F.col("sign"))).alias("counted"),
    )
    running_window = Window.partitionBy("brand_id").orderBy("day")
    running_totals = daily_deltas.select(
        "brand_id",
        "day",
        F.lead("day").over(running_window).alias("until"),
        *(
            F.sum(name).over(running_window).alias(name)
            for name in ("products", "total_sold", "counted")
        ),
    )
    is_effective_sql = "d -> (day IS NULL OR d >= day) AND (until IS NULL OR d < until)"
    return (
        running_totals.where("products > 0")
        .withColumn("load_days", daily_states.agg(F.collect_set("day")).scalar())
        .selectExpr(
            f"explode(filter(load_days, {is_effective_sql})) AS load_day",
            "brand_id",
            "products",
            "if(counted > 0, total_sold, NULL) AS total_sold",
        )
    )
