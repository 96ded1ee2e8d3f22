"""Jaccard similarity self-join on word shingles, with candidates from a MinHash LSH forest.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
Each text has one path of MinHash digits per tree. A tree is stored as its sorted paths, so the
leaves under any trie node are contiguous and one scan finds each leaf's longest common prefix.

The search starts with long prefixes, which produce few candidate pairs, and verifies those pairs
exactly. The observed similarities give an estimate of how many links were missed. While estimated
recall is below the target, the prefix is shortened, down to the length that meets the target for
any corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.batches import (
    split_batches,
    hash_strings,
    build_list_array,
    split_words,
    rolling_hashes,
)
from marketstar.llm.columns import (
    KEY_TYPE,
    WORD_PATTERN,
    pack_rows_with_key,
    row_key,
    sanitize_text,
)
from marketstar.llm.linking import (
    SimilarityMeasure,
    assign_components,
    connecting_stars,
    deduplicate_by_fingerprint,
    estimated_recall,
    count_intersections,
    verified_stars,
)
from marketstar.scratch import materialize

# Each path packs eight one-byte digits into a 64-bit integer.
_TREE_DEPTH = 8
_SHINGLES_PER_BATCH = 512
# The recall estimate is reliable only if links at every similarity are likely to be found.
_MIN_RECALL = 0.99


@dataclass(frozen=True)
class LshForest:
    """Configuration for the MinHash LSH forest.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    A shingle is `shingle_words` consecutive words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    trees: int = 32
    seed: int = 0

    def chance(self, similarity, depth: int):
        """Return the probability that two texts share a `depth`-digit prefix in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depths(self) -> range:
        """Return the prefix lengths to try, longest first."""

        def find_max_depth(min_recall: float) -> int:
            valid_depths = (
                d
                for d in range(_TREE_DEPTH, 0, -1)
                if self.chance(self.threshold, d) >= min_recall
            )
            return next(valid_depths, 0)

        if not find_max_depth(self.recall):
            raise ValueError(
                f"{self.trees} trees can't reach a recall of {self.recall}"
            )
        return range(
            find_max_depth(min(self.recall, _MIN_RECALL)),
            find_max_depth(self.recall) - 1,
            -1,
        )


def cluster_similar_documents(
    documents: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_links`, `class_id` and `kept` per row.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates.
    `class_id` is the smallest id in the connected component, and `kept` marks the row with that
    id. Texts are split on ASCII whitespace and lowercased. Similarities are computed exactly over
    64-bit shingle hashes.

    A text shorter than one shingle is treated as a single shingle. Null, empty and blank texts are
    never linked. Duplicate rows link to each other and get identical results. Null ids sort last,
    and different texts with the same id are treated as separate records. Very long texts are
    compared in full, in tiles with fewer rows. Other columns are ignored, and empty input returns
    an empty result.
    """
    return _cluster_documents(documents, forest, verified_stars).selectExpr(
        "key.id AS doc_id", "n_links", "root.id AS class_id", "key = root AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Return the original rows that `cluster_similar_documents` keeps, deduplicated by id and text.

    Links are not counted, so the cost of a large near-duplicate cluster is linear in its size.
    """
    kept_keys = (
        _cluster_documents(documents, forest, connecting_stars)
        .where("key = root")
        .select("key")
    )
    # Cast to the materialized keys' exact type so dropDuplicates can reuse the join's partitioning.
    keyed_rows = pack_rows_with_key(documents).withColumn(
        "key", F.col("key").cast(KEY_TYPE)
    )
    return (
        keyed_rows.join(materialize(kept_keys), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _cluster_documents(
    documents: DataFrame, forest: LshForest, verify: Callable[..., DataFrame]
) -> DataFrame:
    depths = forest.depths()
    texts = documents.select(row_key().alias("key"), sanitize_text().alias("payload"))
    fingerprint = F.when(
        F.col("payload").rlike(WORD_PATTERN), F.unhex(F.md5("payload"))
    )
    signatures = materialize(
        _compute_signatures(texts.withColumn("fingerprint", fingerprint), forest)
    )
    items = deduplicate_by_fingerprint(signatures, "size", "paths")
    leaves = materialize(_find_candidate_leaves(items, depths[-1]))
    for depth in depths:
        trie_node = F.xxhash64("tree", F.shiftright("path", 8 * (_TREE_DEPTH - depth)))
        buckets = leaves.where(F.col("shared") >= depth).select(
            "node", trie_node.alias("bucket")
        )
        measure = SimilarityMeasure(
            partial(_unpack_shingle_sets, words=forest.shingle_words),
            _jaccard_similarity,
            forest.threshold,
            partial(forest.chance, depth=depth),
            partial(_find_core_clique, threshold=forest.threshold),
        )
        stars = verify(items, buckets, texts, measure)
        if estimated_recall(stars) >= forest.recall:
            break
    return assign_components(signatures, items, stars)


def _hash_shingles(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    shingle_hashes = rolling_hashes(word_hashes, length)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= length:
            yield shingle_hashes[start : end - length + 1]
        else:
            yield rolling_hashes(word_hashes[start:end], end - start)


def _unpack_shingle_sets(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[tuple]:
    for chunk in split_batches(batches, "payload"):
        sorted_hashes = map(np.sort, _hash_shingles(chunk["payload"], words))
        yield chunk, [
            hashes[np.append(True, hashes[1:] != hashes[:-1])]
            for hashes in sorted_hashes
        ]


def _jaccard_similarity(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    intersections = count_intersections(left, right)
    return intersections / (
        np.add.outer(list(map(len, left)), list(map(len, right))) - intersections
    )


def _find_core_clique(
    sets: Sequence[np.ndarray], threshold: float
) -> tuple[int, np.ndarray]:
    """Return a hash of the consensus (majority) shingle set and a mask of the sets close to it.

    Jaccard distance satisfies the triangle inequality, so any two sets within half the maximum
    link distance of the consensus are linked to each other.
    """
    shingles, doc_frequencies = np.unique(np.concatenate(sets), return_counts=True)
    consensus = shingles[2 * doc_frequencies > len(sets)]
    is_close = (
        _jaccard_similarity(sets, [consensus])[:, 0] > (1 + threshold) / 2 + 1e-12
    )
    return xxhash.xxh3_64_intdigest(consensus.tobytes()) >> 1, is_close


def _compute_signatures(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Replace each text with its shingle count and MinHash signature (one path per tree)."""
    rng = np.random.default_rng(forest.seed)
    multipliers = (
        rng.integers(1 << 32, size=(forest.trees * _TREE_DEPTH, 1), dtype=np.uint32) | 1
    )

    def compute_paths(shingles: np.ndarray) -> np.ndarray:
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)
        batch_starts = range(0, len(hashes), _SHINGLES_PER_BATCH)
        min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
        for start in batch_starts:
            permuted = multipliers * hashes[start : start + _SHINGLES_PER_BATCH]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(np.uint8).view("<i8")

    def minhash_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "payload"):
            shingles = list(_hash_shingles(chunk["payload"], forest.shingle_words))
            paths = np.concatenate(list(map(compute_paths, shingles)))
            columns = {
                "key": chunk["key"],
                "fingerprint": chunk["fingerprint"],
                "size": pa.array(map(len, shingles), pa.int64()),
                "paths": build_list_array(paths, np.full(len(chunk), forest.trees)),
            }
            yield pa.record_batch(columns)

    schema = f"key {KEY_TYPE}, fingerprint binary, size bigint, paths array<bigint>"
    return texts.mapInArrow(minhash_partition, schema)


def _find_candidate_leaves(items: DataFrame, min_depth: int) -> DataFrame:
    """Sort the forest and keep leaves whose prefix `shared` with a neighbour is at least `min_depth`.

    Range partitions stay balanced under skew because they can split a large trie node. A leaf at
    a batch boundary can't be compared with its neighbour, so it is assumed to share its full path.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            paths = batch["path"].to_numpy()
            diff_bits = paths[1:] ^ paths[:-1]
            prefix_lengths = sum(
                diff_bits >> (8 * byte_shift) == 0 for byte_shift in range(_TREE_DEPTH)
            )
            shared_depth = np.maximum(
                np.append(_TREE_DEPTH, prefix_lengths),
                np.append(prefix_lengths, _TREE_DEPTH),
            )
            yield batch.append_column("shared", pa.array(shared_depth)).filter(
                shared_depth >= min_depth
            )

    sort_cols = ["tree", "path", "node"]
    leaves = items.select(F.posexplode("paths").alias("tree", "path"), "node")
    sorted_leaves = leaves.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_leaves.mapInArrow(
        scan_partition, "tree int, path bigint, node bigint, shared bigint"
    )
