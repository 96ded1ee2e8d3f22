"""Connected components by alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (2014). The number of iterations is logarithmic in the path length, and the number of
edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators.lookup import lookup_join
from marketstar.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, return `(node, root)` for all but each component's minimum node."""
    oriented_edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.selectExpr("high AS node", "low AS root")


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where("is_high = 1 AND n > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    rewired_edges = lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )
    return rewired_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = lookup_join(edges, min_neighbours, "high", "inner")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
