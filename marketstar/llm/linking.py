"""Compute exact links and connected components from candidate buckets without materializing pairs.

Identical items are deduplicated first. Buckets with the same minimum node form a family, which is
split into blocks of bounded size and verified in tiles, each comparing two blocks in memory. A pair
that occurs in several families is assigned to the lowest family id, so it is counted once. A tile
emits one star edge per linked item, with its link count and the minimum key reachable within the
tile. A connected components pass then merges these edges across tiles.

Comparing all block pairs is quadratic in the family size. For skewed families, the largest settled
group is found first, and only the remaining members are compared with the whole family. For exact
link counts, a settled group is a clique: its members are so close to one center that every pair
must link. When only components are needed, it is a group already known to be connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketstar.operators.components import connected_components
from marketstar.operators.lookup import lookup_join
from marketstar.operators.versions import first_per_key
from marketstar.scratch import materialize

BLOCK_ITEMS = 512
BLOCK_VALUES = 400_000
_IS_SKEWED_SQL = "blocks > 3"
_ALL_BLOCKS_SQL = "sequence(0, blocks - 1)"
_KEY_ARROW_TYPE = pa.struct(
    {"unnamed": pa.bool_(), "id": pa.int64(), "digest": pa.int64()}
)
_MATRIX_COLUMNS = 4096
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityMeasure:
    """The similarity function and threshold used to verify candidate pairs in a tile.

    `unpack` yields each batch together with the arrays decoded from its `payload` column.
    `similarity` returns the pairwise similarity matrix for two lists of such arrays. `chance`
    returns the probability that a pair with a given similarity shares a bucket. `core` returns the
    hash of a center for the given arrays and a mask of those close enough to it to form a clique.
    """

    unpack: Callable[
        [Iterable[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, Sequence]]
    ]
    similarity: Callable[[Sequence[np.ndarray], Sequence[np.ndarray]], np.ndarray]
    threshold: float
    chance: Callable[[np.ndarray], np.ndarray] = np.ones_like
    core: Callable[[Sequence[np.ndarray]], tuple[int, np.ndarray]] | None = None


class _TileMember(NamedTuple):
    tile: tuple[int, int, int]
    block: int
    key: dict
    copies: int
    smaller_families: np.ndarray
    payload: np.ndarray


def deduplicate_by_fingerprint(df: DataFrame, *columns: str) -> DataFrame:
    """Return one item per non-null `fingerprint` with its minimum `key`, `copies` and `node` id.

    `columns` must be functionally dependent on the fingerprint. Node ids only route items to
    tiles, so items remain distinct even if their node ids collide.
    """
    extra_aggs = [F.first(name).alias(name) for name in columns]
    return materialize(
        df.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"), *extra_aggs)
        .withColumn("node", F.xxhash64("fingerprint"))
    )


def verified_stars(
    items: DataFrame,
    buckets: DataFrame,
    payloads: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Verify item pairs whose nodes share a bucket and return the resulting star edges.

    `items` has a `size` (number of values), `buckets` has `node` and `bucket`, and `payloads` has
    `key` and `payload`. The output has `key`, `root`, `links` (including duplicates), `pairs`
    (excluding duplicates) and `expected` (the estimated pair count, including missed pairs).
    """
    seats = _assign_blocks(_seats(items, buckets), "family")
    if (
        measure.core is None
        or (skewed := materialize(seats.where(_IS_SKEWED_SQL))).isEmpty()
    ):
        return _verify_candidates(seats, F.expr(_ALL_BLOCKS_SQL), payloads, measure)

    cliques = _find_cliques(
        first_per_key(skewed, ["key"], ["family"]), payloads, measure
    )
    totals = cliques.groupBy("clique").agg(
        F.min("key").alias("root"), F.sum("copies").alias("n")
    )
    clique_stars = lookup_join(
        cliques, materialize(totals), "clique", "inner"
    ).selectExpr("key", "root", "n - copies AS links", "0L AS pairs", "0D AS expected")
    with_cliques = seats.join(cliques.drop("copies"), "key", "left")
    return clique_stars.union(_verify_across_cliques(with_cliques, payloads, measure))


def verify_unsettled_pairs(
    settled_nodes: DataFrame,
    items: DataFrame,
    buckets: DataFrame,
    payloads: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Like `verified_stars`, but skip pairs within `settled_nodes`, which are handled elsewhere."""
    seats = _assign_blocks(_seats(items, buckets), "family")
    with_cliques = seats.join(
        settled_nodes.selectExpr("node", "0L AS clique"), "node", "left"
    )
    return _verify_across_cliques(with_cliques, payloads, measure)


def connecting_stars(
    items: DataFrame,
    buckets: DataFrame,
    payloads: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Return star edges with the same components as `verified_stars`, but a subset of the links.

    Each block is first compared with itself and its two neighbors, which connects a large cluster
    of near-duplicates in linear time. Only members outside a family's largest component are then
    compared with the whole family.
    """
    seats = _assign_blocks(_seats(items, buckets), "family")
    neighbor_blocks = F.expr(
        "array_distinct(transform(array(-1, 0, 1), step -> pmod(block + step, blocks)))"
    )
    stars = _verify_candidates(seats, neighbor_blocks, payloads, measure)
    skewed = materialize(seats.where(_IS_SKEWED_SQL))
    if skewed.isEmpty():
        return stars

    roots = connected_components(stars.selectExpr("key AS a", "root AS b")).toDF(
        "key", "root"
    )
    with_roots = skewed.join(roots, "key", "left")
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "key")))
    # Replace the edges found so far with their component roots to avoid recomputing the components.
    contracted = stars.withColumn("root", F.col("key")).unionByName(roots, True)
    return contracted.union(
        _verify_candidates(
            _plan_unsettled_blocks(with_roots), F.col("partners"), payloads, measure
        )
    )


def _verify_across_cliques(
    seats: DataFrame, payloads: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Verify pairs not in the same `clique`, treating each clique as an already counted family."""
    smaller_families = F.array_compact(F.array_append("smaller", F.col("clique")))
    root = F.coalesce("clique", F.xxhash64("key"))
    with_roots = materialize(
        seats.withColumns({"smaller": smaller_families, "root": root})
    )
    non_skewed = with_roots.where(f"NOT {_IS_SKEWED_SQL}").withColumn(
        "partners", F.expr(_ALL_BLOCKS_SQL)
    )
    candidates = non_skewed.union(
        _plan_unsettled_blocks(with_roots.where(_IS_SKEWED_SQL)).select(
            *non_skewed.columns
        )
    )
    return _verify_candidates(candidates, F.col("partners"), payloads, measure)


def _plan_unsettled_blocks(placed: DataFrame) -> DataFrame:
    """Assign blocks and `partners` to cover all pairs not within a family's largest `root` group."""
    root_counts = placed.groupBy("family", "root").count()
    largest_roots = root_counts.groupBy("family").agg(
        F.expr("max_by(root, (count, root)) AS largest")
    )
    flagged = lookup_join(
        placed.drop("block", "blocks"), materialize(largest_roots), "family", "inner"
    )
    flagged = flagged.withColumn("is_rest", F.expr("root <> largest"))
    blocked = materialize(_assign_blocks(flagged, "family", "is_rest"))
    # Blocks outside the largest group get negative ids, counting down from -1.
    blocked = blocked.withColumn("block", F.expr("if(is_rest, -1 - block, block)"))
    block_ranges = blocked.groupBy("family").agg(
        F.expr("min(block) first"), F.expr("max(block) last")
    )
    unsettled = lookup_join(
        blocked, materialize(block_ranges.where("first < 0")), "family", "inner"
    )
    return unsettled.withColumn(
        "partners", F.expr("sequence(first, if(is_rest, last, -1))")
    )


def _seats(items: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return one row per item and `family`, with the item's lower family ids in `smaller`."""
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("node").alias("family"), F.count("*").alias("n")
    )
    joined = lookup_join(
        buckets, materialize(bucket_stats.where("n > 1").drop("n")), "bucket", "inner"
    )
    families = joined.groupBy("node").agg(
        F.sort_array(F.collect_set("family")).alias("families")
    )
    members = materialize(
        items.select("node", "key", "copies", "size").join(families, "node")
    )
    memberships = members.select("*", F.posexplode("families").alias("rank", "family"))
    return memberships.withColumn(
        "smaller", F.slice("families", 1, F.col("rank"))
    ).drop("families")


def _assign_blocks(seats: DataFrame, *group: str) -> DataFrame:
    """Add each group's block count (`blocks`) and assign each row a `block` by hashing its key."""
    block_fraction = F.greatest(
        F.lit(1 / BLOCK_ITEMS), F.least(F.col("size") / BLOCK_VALUES, F.lit(1.0))
    )
    block_counts = seats.groupBy(*group).agg(
        F.ceil(F.sum(block_fraction)).alias("blocks")
    )
    return (
        lookup_join(seats, materialize(block_counts.where("blocks > 1")), group)
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    )


def _verify_candidates(
    seats: DataFrame,
    partner_blocks: Column,
    payloads: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    output_fields = {
        "key": _KEY_ARROW_TYPE,
        "root": _KEY_ARROW_TYPE,
        "links": "int64",
        "pairs": "int64",
        "expected": "double",
    }
    return _per_tile(
        seats.join(payloads, "key"),
        partner_blocks,
        measure,
        _compute_star_edges,
        output_fields,
    )


def _find_cliques(
    seats: DataFrame, payloads: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return the core members of each block. Blocks with the same center share a `clique` id."""
    output_fields = {"key": _KEY_ARROW_TYPE, "copies": "int64", "clique": "int64"}
    return _per_tile(
        seats.join(payloads, "key"),
        F.array("block"),
        measure,
        _find_core_members,
        output_fields,
    )


def _per_tile(
    seats: DataFrame,
    partner_blocks: Column,
    measure: SimilarityMeasure,
    rows_of: Callable[[list[_TileMember], SimilarityMeasure], Iterator[tuple]],
    columns: dict,
) -> DataFrame:
    tile_keys = ["family", "low", "high"]
    schema = pa.schema(columns)
    tiled = (
        seats.withColumn("other", F.explode(partner_blocks))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*tile_keys, "block", "key", "copies", "smaller", "payload")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "key")
    )

    def generate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, tile_members in groupby(
            _unpack_members(batches, measure), attrgetter("tile")
        ):
            members = [
                next(duplicates)
                for _, duplicates in groupby(tile_members, attrgetter("key"))
            ]
            yield from rows_of(members, measure)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(generate_rows(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema)

    return materialize(tiled.mapInArrow(process_partition, from_arrow_schema(schema)))


def estimated_recall(stars: DataFrame) -> float:
    """Estimate the fraction of links found, using the Horvitz-Thompson estimate of the total."""
    return stars.selectExpr(
        "coalesce(try_divide(sum(pairs), sum(expected)), 1D)"
    ).first()[0]


def assign_components(df: DataFrame, items: DataFrame, stars: DataFrame) -> DataFrame:
    """Return each row's `key`, `n_links` and `root`, the minimum key in its connected component.

    Exact duplicates link to each other. Rows with a null fingerprint have no links.
    """
    roots = connected_components(stars.selectExpr("key AS a", "root AS b"))
    combined = (
        items.selectExpr("key", "fingerprint", "copies - 1 AS links", "key AS root")
        .unionByName(stars.select("key", "links"), allowMissingColumns=True)
        .unionByName(roots.selectExpr("node AS key", "root"), allowMissingColumns=True)
    )
    linked = combined.groupBy("key").agg(
        F.max("fingerprint").alias("fingerprint"),
        F.sum("links").alias("links"),
        F.min("root").alias("root"),
    )
    linked = materialize(linked.where("links > 0").drop("key"))
    return lookup_join(
        df.select("key", "fingerprint"), linked, "fingerprint"
    ).selectExpr("key", "coalesce(links, 0) AS n_links", "coalesce(root, key) AS root")


def count_intersections(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in `left` and those in `right`."""
    is_self_join = left is right
    sets = left if is_self_join else [*left, *right]
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    values = values[order]
    equals_previous = np.append(False, values[1:] == values[:-1])[: len(values)]
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    counts = np.zeros((len(left), len(right)))
    for offset in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        start, end = np.searchsorted(columns, [offset, offset + _MATRIX_COLUMNS])
        incidence = np.zeros((len(sets), columns[end - 1] - offset + 1), np.float32)
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        counts += incidence[: len(left)] @ incidence[len(sets) - len(right) :].T
    if is_self_join:
        np.fill_diagonal(counts, list(map(len, left)))
    return counts


def _unpack_members(
    batches: Iterator[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[_TileMember]:
    for batch, payloads in measure.unpack(batches):
        tiles = zip(*(batch[name].to_pylist() for name in ("family", "low", "high")))
        member_fields = (batch[name].to_pylist() for name in ("block", "key", "copies"))
        smaller_families = batch["smaller"].to_numpy(zero_copy_only=False)
        yield from map(_TileMember, tiles, *member_fields, smaller_families, payloads)


def _find_core_members(
    members: list[_TileMember], measure: SimilarityMeasure
) -> Iterator[tuple]:
    center_hash, is_core = measure.core([member.payload for member in members])
    return (
        (member.key, member.copies, center_hash)
        for member in compress(members, is_core)
    )


def _compute_star_edges(
    members: list[_TileMember], measure: SimilarityMeasure
) -> Iterator[tuple]:
    """Compare a tile's two blocks, or a single block with itself, and yield the star edges.

    `members` must be sorted by key.
    """
    _, low, high = members[0].tile
    left, right = (
        np.flatnonzero([m.block == block for m in members]) for block in (low, high)
    )
    if len(members) < 2 or not len(left) or not len(right):
        return

    def get_block_values(field: str) -> tuple[list, list]:
        left_values = [getattr(members[i], field) for i in left]
        return left_values, (
            left_values if low == high else [getattr(members[i], field) for i in right]
        )

    is_candidate = count_intersections(*get_block_values("smaller_families")) == 0
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    if not is_candidate.any():
        return
    similarity = measure.similarity(*get_block_values("payload"))
    rows, columns = np.nonzero(is_candidate & (similarity >= measure.threshold))
    src = np.append(left[rows], right[columns])
    dst = np.append(right[columns], left[rows])
    inverse_probs = np.tile(1 / measure.chance(similarity[rows, columns]), 2)

    pairs = np.bincount(src, minlength=len(members))
    links = np.bincount(src, np.array([m.copies for m in members])[dst], len(members))
    expected = np.bincount(src, inverse_probs, len(members))
    roots = _find_component_roots(len(members), src, dst)
    for i in np.flatnonzero(pairs):
        yield members[i].key, members[roots[i]].key, int(links[i]), pairs[i], expected[
            i
        ]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
