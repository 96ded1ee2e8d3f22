"""K-means segmentation of shops by rating, age, review count and follower count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.scratch import materialize
from marketstar.session import parallel_map
from marketstar.sources.files import overwrite_parquet

Point = Sequence[float]

_COUNT_COLUMNS = ("days_since_joined", "review_count", "total_follower")
# Counts span many orders of magnitude, so they are log-transformed.
_FEATURES = {
    "avg_rating_point": "DOUBLE(avg_rating_point)",
    **{f"log_{name}": f"ln(1D + {name})" for name in _COUNT_COLUMNS},
}
_IS_COMPLETE = (
    f"coalesce({' AND '.join(f'{name} >= 0' for name in _COUNT_COLUMNS)}, false)"
)
_NUM_RESTARTS = 3
_POINTS_PER_TASK = 200_000
# Floating-point sums vary slightly with task order; rounding keeps the results deterministic.
_ROUNDING_DIGITS = 10


def segment_shops(shops: DataFrame, model_dir: str, num_segments: int = 4) -> DataFrame:
    """Assign shops to segments numbered by descending size; null if a count is null or negative.

    Each segment's size and unstandardized centroid are written to `model_dir/segments`.
    """
    feature_exprs = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
    shops = shops.selectExpr("shop_id", f"{_IS_COMPLETE} AS complete", *feature_exprs)
    scaled_df = shops.withColumn(
        "point", F.expr(_standardized_features_sql(shops.where("complete")))
    )
    points = materialize(
        scaled_df.where("complete").groupBy("point").agg(F.count("*").alias("shops"))
    )
    nearest_cluster = F.expr(
        f"if(complete, {_nearest_centroid_sql(_fit_centroids(points, num_segments))}.cluster, NULL)"
    )
    assigned_df = scaled_df.withColumn("cluster", nearest_cluster)

    # The aggregate has one row per segment, so the global window and broadcast below are cheap.
    clusters = (
        assigned_df.where("complete")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("shops"),
            F.min("shop_id").alias("first_shop_id"),
            *(F.avg(name).alias(name) for name in _FEATURES),
        )
    )
    size_rank = F.expr("row_number() OVER (ORDER BY shops DESC, first_shop_id)")
    summary = overwrite_parquet(
        clusters.withColumn("segment", size_rank), f"{model_dir}/segments"
    )
    segment_lookup = F.broadcast(summary.select("cluster", "segment"))
    return assigned_df.join(segment_lookup, "cluster", "left").select(
        "shop_id", "complete", "segment"
    )


def _standardized_features_sql(complete_df: DataFrame) -> str:
    """Build SQL for a shop's array of z-scored features. Constant features become 0."""
    stats = complete_df.selectExpr(
        *(f"struct(avg({n}), stddev_pop({n}), min({n}) < max({n}))" for n in _FEATURES)
    ).first()
    z_scores = (
        (
            f"({name} - {mean:.{_ROUNDING_DIGITS}e}D) / {stddev:.{_ROUNDING_DIGITS}e}D"
            if varies
            else "0D"
        )
        for name, (mean, stddev, varies) in zip(_FEATURES, stats)
    )
    return f"array({', '.join(z_scores)})"


def _fit_centroids(points: DataFrame, k: int) -> list[Point]:
    """Fit `k` centroids with no empty clusters, or fewer if there are too few distinct points."""
    num_points = points.count()
    if num_points <= k:
        return [row.point for row in points.orderBy("point").limit(k).collect()]

    # MLlib seeds each partition separately, so the partitioning must depend only on the data.
    partitioned_df = points.repartition(
        math.ceil(num_points / _POINTS_PER_TASK), "point"
    )
    vectors = partitioned_df.sortWithinPartitions("point").select(
        array_to_vector("point").alias("features"), "shops"
    )

    def fit(seed: int) -> tuple[float, int, list[Point]]:
        model = KMeans(k=k, weightCol="shops", seed=seed, maxIter=100, tol=1e-3).fit(
            vectors
        )
        centroids = [
            [round(float(x), _ROUNDING_DIGITS) for x in centroid]
            for centroid in model.clusterCenters()
        ]
        return (
            float(f"{model.summary.trainingCost:.{_ROUNDING_DIGITS}e}"),
            seed,
            centroids,
        )

    _, _, centroids = min(parallel_map(points.sparkSession, fit, range(_NUM_RESTARTS)))
    return _reseed_empty_clusters(points, centroids, k)


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Replace each empty cluster's centroid with the point farthest from its assigned centroid."""
    while True:
        assigned_df = points.selectExpr(
            "point", f"{_nearest_centroid_sql(centroids)} AS nearest"
        )
        farthest = F.max(F.struct("nearest.distance", "point")).alias("farthest")
        non_empty = (
            assigned_df.groupBy("nearest.cluster")
            .agg(farthest)
            .orderBy("cluster")
            .collect()
        )
        if len(non_empty) == k:
            return centroids
        centroids = [centroids[row.cluster] for row in non_empty] + [
            max(row.farthest for row in non_empty).point
        ]


def _nearest_centroid_sql(centroids: Sequence[Point]) -> str:
    """Build SQL for the squared `distance` and `cluster` index of the centroid nearest `point`."""
    candidates = (
        "named_struct('distance', {}, 'cluster', {})".format(
            " + ".join(
                f"pow(point[{axis}] - {x!r}D, 2)" for axis, x in enumerate(centroid)
            ),
            cluster,
        )
        for cluster, centroid in enumerate(centroids or [[0.0]])
    )
    return f"array_min(array({', '.join(candidates)}))"
