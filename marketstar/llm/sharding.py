"""Shards of equal bytes that hold similar documents: the leaves of a k-d tree over metadata.

Each node is split along the dimension in which its rows spread widest, at their median weighted by
bytes, until every leaf has the target size. A reader who wants one language or only long documents
can then skip most shards.

A median comes from two histograms, which tasks add up before they shuffle: one over a grid of the
dimension, and one over a hash of the rows in the median's cell. So a value that most rows share is
divided like any other, no row moves while the tree is fitted, and only the splits are collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketstar.llm.columns import literal_array
from marketstar.operators.ordered import sort_and_index, with_row_number
from marketstar.scratch import materialize

_GRID_CELLS = 4096
_TIE_BREAK_BUCKETS = 16384
_SPLIT_FIELDS = "dimension: int, cell: int, tie: int, missing: double"
_ALL_LEFT_SPLIT = {"dimension": 0, "cell": _GRID_CELLS + 1, "tie": 0}


@dataclass(frozen=True)
class ShardTree:
    """Node `n` of a level has the children `2n` and `2n + 1`; `leaves` counts each one's shards."""

    dimensions: tuple[str | Column, ...]
    ranges: tuple[tuple[float, float], ...]
    leaves: tuple[int, ...]
    levels: tuple[tuple[dict, ...], ...] = ()


def stored_size() -> Column:
    """The text's UTF-8 bytes, none if it is null, and one for the end of the record."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def fit_shard_tree(
    documents: DataFrame,
    dimensions: Sequence[str | Column],
    target_bytes: int | None = None,
    min_shards: int = 1,
) -> ShardTree:
    """Fit as many leaves as `target_bytes` needs, and at least `min_shards`.

    Numbers keep their order and are scaled to their range. Other values are placed by a hash,
    which keeps equal ones together. Null and non-finite numbers come first. Of equally wide
    dimensions the first is split. There may be any number of leaves; each adds one small split.
    """
    points = materialize(_to_points(documents, dimensions))
    extremes = [
        f(f"point[{i}]")
        for i in range(len(dimensions))
        for f in (_min_or_zero, _max_or_zero)
    ]
    total, *bounds = points.agg(F.coalesce(F.sum("size"), F.lit(0)), *extremes).first()
    shards = max(min_shards, math.ceil(total / target_bytes) if target_bytes else 1)
    tree = ShardTree(
        tuple(dimensions), tuple(zip(bounds[::2], bounds[1::2])), (shards,)
    )
    while max(tree.leaves) > 1:
        splits = _compute_level_splits(_with_node(points, tree), tree)
        halves = [
            half for count in tree.leaves for half in (count - count // 2, count // 2)
        ]
        tree = replace(tree, leaves=tuple(halves), levels=(*tree.levels, splits))
    return tree


def with_shard(documents: DataFrame, tree: ShardTree) -> DataFrame:
    """The rows with their `shard`, counted from 0, which replaces a column of that name.

    Shards differ from their mean by about the largest document. Null ids, texts and metadata are
    placed like other values. Rows equal in id, size and metadata share a shard. With fewer rows
    than leaves some shards stay empty, and no rows give no rows. A very long text is never cut, so
    its shard may outweigh the others. Equal texts under different ids may lie in different shards.
    """
    rows = _to_points(documents, tree.dimensions, F.struct("*").alias("row"))
    nodes = [node for node, count in enumerate(tree.leaves) if count]
    shard_of = dict(zip(nodes, range(len(nodes))))
    shards = ({"shard": shard_of.get(node)} for node in range(len(tree.leaves)))
    shard = literal_array("shard: int", shards)[F.col("node")]["shard"]
    kept = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() != "shard"
    ]
    return _with_node(rows, tree).select(*kept, shard.alias("shard"))


def build_shard_manifest(documents: DataFrame, tree: ShardTree) -> DataFrame:
    """Each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot`, its place there from 0.

    A null text has size 1 and a null checksum. Other columns are read only as dimensions.
    """
    checksum = F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    entries = with_shard(documents, tree).select(
        "doc_id", stored_size().alias("size"), checksum, "shard"
    )
    placed = sort_and_index(materialize(entries), "shard", "doc_id", "text_crc32")
    numbered = with_row_number(placed, "number", ["shard"])
    return numbered.select(*entries.columns, (F.col("number") - 1).alias("slot"))


def sort_into_shards(documents: DataFrame, tree: ShardTree) -> DataFrame:
    """`with_shard`, sorted by shard and id and ready to write. A shard may span several tasks."""
    order = ["shard", "doc_id"]
    return (
        with_shard(documents, tree)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )


def write_shards(documents: DataFrame, tree: ShardTree, path: str) -> None:
    """Write one folder of Parquet files per shard. The path must be new."""
    sort_into_shards(documents, tree).write.partitionBy("shard").parquet(path)


def _min_or_zero(value: str) -> Column:
    return F.expr(f"coalesce(min({value}), 0D)")


def _max_or_zero(value: str) -> Column:
    return F.expr(f"coalesce(max({value}), 0D)")


def _to_points(
    documents: DataFrame, dimensions: Sequence[str | Column], *more: Column
) -> DataFrame:
    def coordinate(dimension: str | Column) -> Column:
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(documents.select(value).schema[0].dataType, NumericType):
            return F.xxhash64(value).cast("double")
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))

    return documents.select(
        F.array(*map(coordinate, dimensions)).alias("point"),
        stored_size().alias("size"),
        F.xxhash64("doc_id", stored_size()).alias("draw"),
        *more,
    )


def _tie_breaker(level: int | Column) -> Column:
    return F.pmod(F.xxhash64("draw", F.lit(level)), F.lit(_TIE_BREAK_BUCKETS))


def _with_node(points: DataFrame, tree: ShardTree) -> DataFrame:
    """Add each point's grid `cells`, and the `node` that it reaches on the tree's last level."""

    def cell(dimension: int, low: float, high: float) -> Column:
        scaled = (F.col("point")[dimension] - low) / ((high - low) or 1.0)
        inside = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
        return F.when(scaled.isNull(), -1).otherwise((inside * _GRID_CELLS).cast("int"))

    cells = F.array(*(cell(i, *extremes) for i, extremes in enumerate(tree.ranges)))
    levels = (
        {"number": number, "splits": splits}
        for number, splits in enumerate(tree.levels)
    )

    def descend(node: Column, level: Column) -> Column:
        split = level.splits[node]
        own = F.col("cells")[split.dimension]
        right = (own > split.cell) | (
            (own == split.cell) & (_tie_breaker(level.number) > split.tie)
        )
        return 2 * node + right.cast("int")

    # One fold for all levels: a column per level would be copied into filters once per use.
    tree_levels = literal_array(
        f"number: int, splits: array<struct<{_SPLIT_FIELDS}>>", levels
    )
    node = F.aggregate(tree_levels, F.lit(0), descend)
    return points.withColumn("cells", cells).withColumn("node", node)


def _compute_level_splits(rows: DataFrame, tree: ShardTree) -> tuple[dict, ...]:
    """A split for every node, which gives each child bytes in proportion to its leaves."""
    shares = (
        {"left": 1 - count // 2 / count if count > 1 else None} for count in tree.leaves
    )
    left_share = literal_array("left: double", shares)[F.col("node")]["left"]
    whole = Window.partitionBy("node", "dimension")
    histogram = (
        rows.select("node", "size", F.posexplode("cells").alias("dimension", "cell"))
        .groupBy("node", "dimension", "cell")
        .agg(F.sum("size").alias("bytes"))
        .repartition("node")
    )
    before = F.sum("bytes").over(whole.orderBy("cell")) - F.col("bytes")
    medians = (
        histogram.withColumn(
            "missing", F.sum("bytes").over(whole) * left_share - before
        )
        .withColumn("width", F.max("cell").over(whole) - F.min("cell").over(whole))
        .where("missing > 0 AND missing <= bytes")
        .groupBy("node")
        .agg(F.expr("max_by((dimension, cell, missing), (width, -dimension))"))
    )
    found = {node: median.asDict() for node, median in medians.collect()}
    splits = [found.get(node, _ALL_LEFT_SPLIT) for node in range(len(tree.leaves))]

    # Rows outside the median's cell share the null tie, so that no filter repeats their descent.
    tie = F.when(
        F.expr("cells[split.dimension] = split.cell"), _tie_breaker(len(tree.levels))
    )
    tied = rows.withColumn("split", literal_array(_SPLIT_FIELDS, splits)[F.col("node")])
    ties = tied.groupBy("node", "split.missing", tie.alias("tie"))
    in_order_of_ties = Window.partitionBy("node").orderBy(F.asc_nulls_last("tie"))
    middle = F.sum("bytes").over(in_order_of_ties) - F.col("bytes") / 2
    cuts = (
        ties.agg(F.sum("size").alias("bytes"))
        .withColumn("middle", middle)
        .where("middle <= missing")
        .groupBy("node")
        .agg(F.coalesce(F.max("tie"), F.lit(-1)))
    )
    last_left = dict(cuts.collect())
    return tuple(
        {**split, "tie": last_left.get(node, -1)} for node, split in enumerate(splits)
    )
