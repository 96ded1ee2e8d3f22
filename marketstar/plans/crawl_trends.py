"""Changes between crawls: listings, daily sales, shop profiles and shop names.

The product windows here run over run dates, after deduplicating to one item per product per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.operators.components import connected_components
from marketstar.operators.lookup import lookup_join
from marketstar.plans.extract import get_first_observations
from marketstar.scratch import materialize


def listing_changes(items: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Return the products that `appeared`, `vanished` or `changed` since the previous run date."""
    run_window = Window.orderBy("as_of")
    runs = run_dates.select(
        "as_of",
        F.lag("as_of").over(run_window).alias("previous_run"),
        F.lead("as_of").over(run_window).alias("next_run"),
    )
    observations = get_first_observations(
        items, "price", "shop_id", "product_name"
    ).selectExpr("as_of", "product_id", "struct(price, shop_id, product_name) AS offer")
    product_window = Window.partitionBy("product_id").orderBy("as_of")
    in_previous_run = F.lag("as_of").over(product_window) == F.col("previous_run")
    # Safe to broadcast: `runs` has at most one row per day.
    transitions = observations.join(F.broadcast(runs), "as_of").select(
        "*",
        F.when(in_previous_run, F.lag("offer").over(product_window)).alias(
            "previous_offer"
        ),
        F.lead("as_of").over(product_window).alias("next_seen"),
    )
    # Each observation is `new` on its own run date, and `old` on the next if the product is absent.
    pairs = transitions.selectExpr(
        "product_id",
        """stack(2,
            if(previous_run IS NULL, NULL, as_of), previous_offer, offer,
            if(next_seen <=> next_run, NULL, next_run), offer, NULL) AS (as_of, old, new)""",
    )
    return pairs.where("as_of IS NOT NULL AND NOT old <=> new").selectExpr(
        "as_of",
        "product_id",
        """CASE WHEN old IS NULL THEN 'appeared'
                WHEN new IS NULL THEN 'vanished' ELSE 'changed' END AS change_kind""",
        "old.price AS old_price",
        "new.price AS new_price",
        "old.shop_id AS old_shop_id",
        "new.shop_id AS new_shop_id",
        """old IS NOT NULL AND new IS NOT NULL
           AND NOT old.product_name <=> new.product_name AS renamed""",
    )


def daily_units_sold(items: DataFrame) -> DataFrame:
    """Compute sales per run date and shop from cumulative counter deltas. A decrease is a reset."""
    counters = get_first_observations(items, "quantity_sold", "price", "shop_id").where(
        "quantity_sold IS NOT NULL"
    )
    previous = F.lag("quantity_sold").over(
        Window.partitionBy("product_id").orderBy("as_of")
    )
    deltas = counters.withColumn("rise", F.col("quantity_sold") - previous).where(
        "rise IS NOT NULL"
    )
    units_sold = F.greatest("rise", F.lit(0))
    revenue = units_sold.cast("decimal(19,0)") * F.coalesce("price", F.lit(0)).cast(
        "decimal(19,0)"
    )
    return deltas.groupBy("as_of", "shop_id").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("rise") < 0).alias("resets"),
        F.sum(units_sold).alias("units_sold"),
        F.sum(revenue).alias("revenue"),
    )


def shop_growth(profiles: DataFrame) -> DataFrame:
    """Compute the change in each shop's profile between its first and last crawl."""
    profile = F.struct(
        "as_of", "shop_name", "total_follower", "review_count", "avg_rating_point"
    )
    first_and_last = profiles.groupBy("shop_id").agg(
        F.min_by(profile, "as_of").alias("first"),
        F.max_by(profile, "as_of").alias("last"),
        F.count("*").alias("observations"),
        # The set stays small: at most one name per run date.
        F.size(F.collect_set("shop_name")).cast("long").alias("name_count"),
    )
    return first_and_last.where("observations > 1").selectExpr(
        "shop_id",
        "last.shop_name",
        "first.as_of AS first_seen",
        "last.as_of AS last_seen",
        "observations",
        "last.total_follower - first.total_follower AS follower_change",
        "last.review_count - first.review_count AS review_change",
        "last.avg_rating_point - first.avg_rating_point AS rating_change",
        "name_count",
    )


def group_shops_by_shared_name(shops: DataFrame, profiles: DataFrame) -> DataFrame:
    """Group shop ids that are transitively linked by shared current or historical names."""
    columns = ["shop_id", "shop_name"]
    shop_names = (
        shops.select(*columns)
        .union(profiles.select(*columns))
        .where("shop_name IS NOT NULL")
    )
    shop_names = materialize(shop_names.distinct())
    # Linking each shop to the lowest id with that name connects them without generating all pairs.
    min_ids = shop_names.groupBy("shop_name").agg(F.min("shop_id").alias("lowest_id"))
    edges = materialize(
        lookup_join(shop_names, min_ids, "shop_name", "inner").drop("shop_name")
    )
    components = connected_components(
        edges.selectExpr("shop_id AS a", "lowest_id AS b")
    )

    # Count each name only at its lowest shop id, so that it is counted once per group.
    name_count = F.count_if(F.col("shop_id") == F.col("lowest_id")).alias("own_names")
    members = materialize(
        edges.groupBy("shop_id")
        .agg(name_count)
        .join(components.withColumnRenamed("node", "shop_id"), "shop_id", "left")
        .selectExpr("shop_id", "coalesce(root, shop_id) AS group_id", "own_names")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("own_names").alias("group_names")
    )
    return lookup_join(members, groups, "group_id", "inner").select(
        "shop_id", "group_id", "group_size", "group_names"
    )
