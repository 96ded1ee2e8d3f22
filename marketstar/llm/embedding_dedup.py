"""Near-duplicate detection for embeddings using spherical-cap filters.

Based on Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching with
Applications to Lattice Sieving" (2016). A filter is a direction, and a vector passes it if their
cosine similarity exceeds the cap height. The directions are the codewords of a random product
code, each a concatenation of one subcodeword per block of coordinates. The few filters a vector
passes, out of millions, can therefore be list-decoded from its dot products with the subcodewords
alone. Vectors that share a filter are candidate pairs, which are verified exactly.

The cap height is set so that most vectors pass no filter of a given code. For the same recall,
many selective codes need fewer buckets than a few permissive ones and produce far fewer false
positives. They use little memory, because they share a codebook and differ in how they assign
coordinates to blocks.

Real embeddings are often anisotropic, which would skew the buckets towards the dominant direction.
For such labels, vectors are filtered by their direction from the label's centroid. The few inner
vectors, which are too close to the centroid to have a stable direction, fall back to the uncentred
filters and are compared with every vector that shares one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from marketstar.llm.columns import row_key
from marketstar.llm.linking import (
    BLOCK_ITEMS,
    SimilarityMeasure,
    assign_components,
    deduplicate_by_fingerprint,
    verify_unsettled_pairs,
    verified_stars,
)
from marketstar.operators.lookup import lookup_join
from marketstar.scratch import materialize

_NUM_BLOCKS = 3
_CODEWORDS_PER_BLOCK = (256, 64, 16, 4, 2)
_FILTER_PASS_RATE = 0.1
_MIN_RECALL_PER_CODE = 0.03
_MIN_RECALL_PER_CENTRED_CODE = 0.008
_ANISOTROPY_THRESHOLD = 0.4
_ROWS_PER_CENTRE = 100
_TRIAL_BATCHES = 40
_VECTORS_PER_BATCH = 512
# Permuting only a few coordinates mixes them poorly, so low-dimensional vectors get more rotations.
_ROTATION_VALUES = 1 << 16


@dataclass(frozen=True)
class ProductCodes:
    """Random product codes whose filters concatenate one row of `words[block]` per block.

    Codes use the `rotations` round-robin. Each code permutes the rotated coordinates by its row of
    `orders`, multiplies them by its row of `signs`, and splits them into blocks.
    """

    words: np.ndarray
    rotations: np.ndarray
    orders: np.ndarray
    signs: np.ndarray
    height: float

    def products(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each code's subcodeword-vector dot products, indexed by (block, word, vector)."""
        num_blocks, _, block_dim = self.words.shape
        rotated = self.rotations @ vectors.T.astype(np.float32)
        for permutation, signs, coordinates in zip(
            self.orders, self.signs, cycle(rotated)
        ):
            yield self.words @ (coordinates[permutation] * signs[:, None]).reshape(
                num_blocks, block_dim, -1
            )

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, one entry per filter a unit vector passes."""
        decoded = (
            self._decode(*indexed_products)
            for indexed_products in enumerate(self.products(vectors))
        )
        return tuple(map(np.concatenate, zip(*decoded)))

    def _decode(
        self, code_index: int, products: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code, pruning partial codewords that can no longer reach the cap height."""
        block_max = products.max(axis=1)
        remaining_max = block_max.sum(axis=0) - block_max.cumsum(axis=0)
        rows = np.flatnonzero(block_max.sum(axis=0) >= self.height)
        filter_ids = np.full(len(rows), code_index)
        deficit = np.full(len(rows), self.height, np.float32)
        for block, upper_bound in zip(products, remaining_max):
            is_feasible = block[:, rows].T >= (deficit - upper_bound[rows])[:, None]
            prefix_indices, word_indices = np.divmod(
                np.flatnonzero(is_feasible), len(block)
            )
            rows = rows[prefix_indices]
            deficit = deficit[prefix_indices] - block[word_indices, rows]
            filter_ids = filter_ids[prefix_indices] * len(block) + word_indices
        return rows, filter_ids


@dataclass(frozen=True)
class _CentringModel:
    """Per-label centroids of the unit vectors, a fallback centroid (`usual`) and the centred `codes`.

    An infinite centroid marks vectors that are isotropic enough to need no centring. The codes
    apply to outer vectors, which are at least `radius` from their centroid.
    """

    centres: dict[int, np.ndarray]
    usual: np.ndarray
    radius: float
    codes: ProductCodes

    def outer(
        self, groups: Iterable[int], vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the outer vectors and their unit directions from the centroid."""
        offsets = vectors - np.array(
            [self.centres.get(group, self.usual) for group in groups]
        )
        distances = np.linalg.norm(offsets, axis=1)
        rows = np.flatnonzero((distances >= self.radius) & np.isfinite(distances))
        return rows, offsets[rows] / distances[rows, None]


def fit_product_codes(
    dimensions: int,
    threshold: float,
    recall: float,
    seed: int,
    min_recall_per_code: float = _MIN_RECALL_PER_CODE,
) -> ProductCodes:
    """Choose the largest codebook with enough per-code recall, and enough codes to reach `recall`.

    Because the rotations are random, synthetic pairs at exactly the threshold estimate a code's
    recall on any data. A code that yields more bucket assignments than vectors is rejected as too
    dense for its space. If no code qualifies, fall back to a single filter that passes everything.
    """
    rng = np.random.default_rng(seed)
    block_dim = math.ceil(dimensions / _NUM_BLOCKS)
    for num_words in _CODEWORDS_PER_BLOCK if dimensions >= 2 * _NUM_BLOCKS else ():
        words = _l2_normalize(
            rng.normal(size=(_NUM_BLOCKS, num_words, block_dim))
        ) / math.sqrt(_NUM_BLOCKS)
        trial_code = _generate_random_codes(rng, words, dimensions, 1)
        trial_batches = (
            _generate_close_pairs(rng, dimensions, threshold)[0]
            for _ in range(_TRIAL_BATCHES)
        )
        max_scores = [
            next(trial_code.products(batch)).max(axis=1).sum(axis=0)
            for batch in trial_batches
        ]
        trial_code = replace(
            trial_code, height=float(np.quantile(max_scores, 1 - _FILTER_PASS_RATE))
        )
        sample = _generate_close_pairs(rng, dimensions, threshold)[0]
        if len(trial_code.passed(sample)[0]) > len(sample):
            continue
        code_recall = _estimate_recall_lower_bound(rng, trial_code, threshold)
        if code_recall >= min_recall_per_code:
            num_codes = math.ceil(math.log(1 - recall) / math.log(1 - code_recall))
            return replace(
                _generate_random_codes(rng, words, dimensions, num_codes),
                height=trial_code.height,
            )
    return _generate_random_codes(
        rng, np.zeros((_NUM_BLOCKS, 1, block_dim)), dimensions, 1
    )


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.9999,
    seed: int = 0,
    sample_rows: int = 4000,
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two `embedding`s are linked if they have the same `label` and dimension and their cosine
    similarity, in double precision, is at least `threshold`. A pair at the threshold is found with
    probability of about `recall`, and more similar pairs with higher probability. `component_id`
    is the smallest id in the connected component, and `kept` marks the row with that id. Label
    centroids are estimated from `sample_rows` vectors and affect only performance, never recall.

    A row is never linked if its label is null or its vector is null, empty, all zeros, or contains
    a null or non-finite element. Duplicate rows link to each other and get identical results. Null
    ids sort last, and different vectors with the same id are treated as separate records. Very
    high-dimensional vectors are supported, other columns are ignored, and empty input returns an
    empty result.
    """
    # Keep float32 embeddings as they are for the shuffle; widen them only for comparison.
    is_float32 = vectors.schema["embedding"].dataType.elementType == FloatType()
    keyed = vectors.select(
        row_key("vec_id", "label", "embedding").alias("key"),
        "label",
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("payload"),
    )
    is_valid = F.expr("""label IS NOT NULL AND exists(payload, x -> x != 0)
        AND forall(payload, x -> coalesce(abs(x) < double('inf'), false))""")
    salted_hashes = (F.xxhash64(F.lit(salt), "label", "payload") for salt in (0, 1))
    rows = materialize(
        keyed.withColumn("fingerprint", F.when(is_valid, F.struct(*salted_hashes)))
    )
    rows_with_size = rows.withColumns(
        {"size": F.size("payload"), "group": F.xxhash64("label")}
    )
    items = deduplicate_by_fingerprint(rows_with_size, "size", "group", "payload")

    # Vectors with a rare dimension fit in one tile, so they needn't widen the codes for the rest.
    size_counts = items.groupBy("size").count()
    dimensions_sql = f"greatest(max_by(size, (count, -size)), max(if(count > {BLOCK_ITEMS}, size, 1)), 1)"
    (dimensions,) = size_counts.selectExpr(dimensions_sql).first()
    codes = fit_product_codes(dimensions, threshold, recall, seed)
    fits_codes = F.col("size") <= dimensions
    oversized_buckets = items.where(~fits_codes).select(
        "node", F.xxhash64("group", "size")
    )
    measure = SimilarityMeasure(_unpack_unit_vectors, _cosine_similarity, threshold)
    sample = items.where(F.col("size") == dimensions).orderBy("node").limit(sample_rows)
    centring_model = _fit_centring_model(sample, threshold, recall, seed)
    assignments = _assign_buckets(items.where(fits_codes), codes, centring_model)
    if centring_model is None:
        buckets = materialize(
            assignments.select("node", "bucket").union(oversized_buckets)
        )
        stars = verified_stars(items, buckets, items.select("key", "payload"), measure)
    else:
        stars = _verify_with_centring(
            materialize(assignments), oversized_buckets, items, measure
        )
    return assign_components(rows, items, stars).selectExpr(
        "key.id AS vec_id", "n_links", "root.id AS component_id", "key = root AS kept"
    )


def _verify_with_centring(
    assignments: DataFrame,
    oversized_buckets: DataFrame,
    items: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Verify pairs of outer vectors in centred buckets, and all other pairs in uncentred buckets."""
    payloads = items.select("key", "payload")
    uncentred = assignments.where("NOT is_centred")
    inner_buckets = materialize(
        uncentred.where("NOT is_outer").select("bucket").distinct()
    )
    inner_bucket_members = materialize(
        lookup_join(uncentred, inner_buckets, "bucket", "left_semi")
    )
    outer_nodes = inner_bucket_members.where("is_outer").select("node").distinct()
    buckets = inner_bucket_members.select("node", "bucket").union(oversized_buckets)
    inner_stars = verify_unsettled_pairs(outer_nodes, items, buckets, payloads, measure)
    centred_buckets = assignments.where("is_centred").select("node", "bucket")
    return inner_stars.union(verified_stars(items, centred_buckets, payloads, measure))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize to unit length, dividing by the largest magnitude first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _generate_random_codes(
    rng: np.random.Generator, words: np.ndarray, dimensions: int, num_codes: int
) -> ProductCodes:
    """Generate random codes with a placeholder height at which every vector passes every filter."""
    padded_dim = _NUM_BLOCKS * words.shape[2]
    num_rotations = min(num_codes, math.ceil(_ROTATION_VALUES / padded_dim**2))
    return ProductCodes(
        words.astype(np.float32),
        np.linalg.qr(rng.normal(size=(num_rotations, padded_dim, dimensions))).Q.astype(
            np.float32
        ),
        rng.permuted(np.tile(np.arange(padded_dim), (num_codes, 1)), axis=1),
        rng.choice(np.float32([-1, 1]), (num_codes, padded_dim)),
        height=-2.0,
    )


def _generate_close_pairs(
    rng: np.random.Generator, dimensions: int, cosine: float
) -> tuple:
    anchors, orthogonal = _l2_normalize(
        rng.normal(size=(2, _VECTORS_PER_BATCH, dimensions))
    )
    orthogonal = _l2_normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _estimate_recall_lower_bound(
    rng: np.random.Generator, codes: ProductCodes, cosine: float
) -> float:
    """Return the fraction of synthetic pairs that share a filter, minus two standard errors."""
    num_collisions = 0
    for _ in range(_TRIAL_BATCHES):
        pairs = _generate_close_pairs(rng, codes.rotations.shape[2], cosine)
        left_hits, right_hits = (set(zip(*codes.passed(vectors))) for vectors in pairs)
        num_collisions += len({row for row, _ in left_hits & right_hits})
    return (num_collisions - 2 * math.sqrt(num_collisions)) / (
        _TRIAL_BATCHES * _VECTORS_PER_BATCH
    )


def _unpack_unit_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            chunk = batch.slice(start, _VECTORS_PER_BATCH)
            lengths = chunk["payload"].value_lengths().to_numpy()
            values = chunk["payload"].flatten().to_numpy().astype(np.float64)
            if (lengths == lengths[0]).all():
                yield chunk, list(_l2_normalize(values.reshape(len(chunk), -1)))
            else:
                yield chunk, list(
                    map(_l2_normalize, np.split(values, np.cumsum(lengths)[:-1]))
                )


def _cosine_similarity(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    return np.array(left) @ np.array(right).T


def _fit_centring_model(
    sample: DataFrame, threshold: float, recall: float, seed: int
) -> _CentringModel | None:
    """Fit label centroids and centred codes from a sample.

    Return None if the sample is too small or no label's mean pairwise cosine similarity reaches
    `_ANISOTROPY_THRESHOLD`.
    """
    sample_table = sample.select("group", "payload").toArrow()
    if len(sample_table) < _ROWS_PER_CENTRE:
        return None
    vectors = np.vstack(
        [
            unit_vectors
            for _, unit_vectors in _unpack_unit_vectors(sample_table.to_batches())
        ]
    )
    groups = sample_table["group"].to_numpy()

    def compute_centroid(group_vectors: np.ndarray) -> np.ndarray:
        mean = group_vectors.mean(axis=0)
        return (
            mean if mean @ mean >= _ANISOTROPY_THRESHOLD else np.full_like(mean, np.inf)
        )

    group_ids, counts = np.unique(groups, return_counts=True)
    centroids = {
        int(g): compute_centroid(vectors[groups == g])
        for g in group_ids[counts >= _ROWS_PER_CENTRE]
    }
    global_centroid = compute_centroid(vectors)
    min_distance = np.linalg.norm(
        vectors - [centroids.get(g, global_centroid) for g in groups], axis=1
    ).min()
    if np.isinf(min_distance):
        return None
    # Lower-bound the centred cosine similarity of linked vectors at least `radius` from the centroid.
    max_link_distance = math.sqrt(2 - 2 * threshold)
    radius = max(0.95 * min_distance, 2 * max_link_distance, 0.01)
    centred_threshold = 1 - (max_link_distance / radius) ** 2 / 2
    codes = fit_product_codes(
        len(global_centroid),
        centred_threshold,
        recall,
        seed,
        _MIN_RECALL_PER_CENTRED_CODE,
    )
    return _CentringModel(centroids, global_centroid, radius, codes)


def _assign_buckets(
    items: DataFrame, codes: ProductCodes, centring_model: _CentringModel | None
) -> DataFrame:
    """Assign each item to one bucket per filter it passes, keyed by label, dimension and filter.

    Items marked `is_outer` are also run through the centred filters, producing `is_centred` rows.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _unpack_unit_vectors(batches):
            padded = np.zeros((len(vectors), codes.rotations.shape[2]), np.float32)
            for row, vector in zip(padded, vectors):
                row[: len(vector)] = vector
            is_outer = np.zeros(len(padded), bool)
            hits_by_centring = {False: codes.passed(padded)}
            if centring_model:
                outer_rows, directions = centring_model.outer(
                    batch["group"].to_pylist(), padded
                )
                is_outer[outer_rows] = True
                if len(outer_rows):
                    rows, filter_ids = centring_model.codes.passed(directions)
                    hits_by_centring[True] = outer_rows[rows], filter_ids
            for is_centred, (rows, filter_ids) in hits_by_centring.items():
                item_columns = {
                    name: batch[name].take(rows) for name in ("node", "group", "size")
                }
                flags = {
                    "is_outer": is_outer[rows],
                    "is_centred": np.full(len(rows), is_centred),
                }
                yield pa.record_batch({**item_columns, "filter": filter_ids, **flags})

    base_schema = "node bigint, group bigint, size int, filter bigint"
    filter_hits = items.select("node", "group", "size", "payload").mapInArrow(
        decode_partition, f"{base_schema}, is_outer boolean, is_centred boolean"
    )
    bucket = F.xxhash64("group", "size", "filter").alias("bucket")
    return filter_hits.select("node", bucket, "is_outer", "is_centred")
