"""Align two tokenizers over a corpus to transfer labels or logits between them.

A text is split into groups at the byte offsets where tokenizers A and B share a token boundary. The
two tokens that end at such a boundary form a link. An inverted index maps each linked id pair to
compressed document bitmaps: one bit plane per bit of the pair's per-document count, plus the union
of the planes. The popcount of the union is the pair's document frequency, and the weighted sum of
the planes' popcounts is its link count. Document scores are computed by scanning the planes, so no
text is tokenized twice.

Each task numbers its documents in blocks and merges each block's bitmaps locally. This spreads
frequent pairs across all tasks and avoids shuffling texts or bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketstar.llm import bitmaps
from marketstar.llm.batches import split_batches
from marketstar.llm.columns import sanitize_text
from marketstar.llm.token_groups import Aligner, TokenizerPair
from marketstar.operators.lookup import lookup_join
from marketstar.operators.sizing import spread_for_parsing
from marketstar.scratch import materialize

# One token in a link is a suffix of the other, so the vocabularies bound the number of distinct
# pairs, usually below this broadcast threshold.
BROADCAST_PAIRS = 2_000_000

_TEXT_BYTES_PER_BATCH = 2 << 20
_BITMAP_BYTES_PER_BATCH = 256 << 10
_WORDS_PER_BLOCK = 1_000_000
_PAIR = ["a_id", "b_id"]
_DOCUMENT = ["block", "slot"]
# Documents and bitmaps share one output table, so a task retry replaces both together.
_INDEX_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "slot": pa.int32(),
        "doc_id": pa.int64(),
        "n_a": pa.int64(),
        "n_b": pa.int64(),
        "n_groups": pa.int64(),
        "groups": pa.string(),
        "a_id": pa.int32(),
        "b_id": pa.int32(),
        "plane": pa.int32(),
        "positions": pa.binary(),
        "words": pa.binary(),
    }
)
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class LinkIndex:
    """An inverted index of aligned `documents`, keyed by `block` and `slot`, and pair `postings`.

    A posting is a pair's bitmap for one block. It holds one bit `plane` of the per-document counts,
    or the union of all planes when `plane` is null.
    """

    documents: DataFrame
    postings: DataFrame

    def pair_counts(self) -> DataFrame:
        """Count the `documents` and `links` of each pair.

        `is_best` is true if no pair with the same `b_id` has more links.
        """
        counts = materialize(
            self.postings.groupBy(*_PAIR).agg(
                F.expr(
                    "sum(bitmap_count(words)) FILTER (WHERE plane IS NULL) AS documents"
                ),
                F.expr("sum(shiftleft(bitmap_count(words), plane)) AS links"),
            )
        )
        # Safe to broadcast: at most one row per token in B's vocabulary.
        max_links = F.broadcast(
            counts.groupBy("b_id").agg(F.max("links").alias("highest"))
        )
        counts_with_max = counts.join(max_links, "b_id")
        return counts_with_max.selectExpr(*counts.columns, "links = highest AS is_best")

    def scores(self, counts: DataFrame | None = None) -> DataFrame:
        """Return the documents with their `n_links`, `n_best` and `count_sum` scores.

        `counts` may be the `pair_counts` of another corpus; pairs missing from it count as 0.
        """
        counts = materialize(self.pair_counts() if counts is None else counts)
        planes = self.postings.where("plane IS NOT NULL")
        if counts.count() <= BROADCAST_PAIRS:
            planes_with_counts = planes.join(F.broadcast(counts), _PAIR, "left")
        else:
            planes_with_counts = lookup_join(planes, counts, _PAIR)
        contributions = planes_with_counts.selectExpr(
            "block",
            "positions",
            "words",
            "shiftleft(1L, plane) AS n_links",
            "shiftleft(if(is_best, 1L, 0L), plane) AS n_best",
            "shiftleft(coalesce(links, 0L), plane) AS count_sum",
        )
        schema = ", ".join(
            ["block bigint, slot int", *(f"{name} bigint" for name in _SCORE_COLUMNS)]
        )
        doc_scores = (
            contributions.mapInArrow(_accumulate_document_scores, schema)
            .groupBy(*_DOCUMENT)
            .agg(*(F.sum(name).alias(name) for name in _SCORE_COLUMNS))
        )
        return (
            self.documents.join(doc_scores, _DOCUMENT, "left")
            .fillna(0, _SCORE_COLUMNS)
            .drop(*_DOCUMENT)
        )


def build_link_index(
    documents: DataFrame, tokenizers: TokenizerPair, groups: Column | None = None
) -> LinkIndex:
    """Align each document's full text and materialize an inverted index of the links.

    A space is prepended to the text for tokenizer A; B adds its own. Special token strings are
    treated as plain text. Each document has `doc_id`, `n_a`, `n_b`, `n_groups` and `groups`, which
    lists the token ids of each group in order, e.g. `a1,a2|b1;a3|b2,b3`. That column is several
    times longer than the text, so pass a `groups` expression, such as a digest of the column, to
    store instead.

    A text that is null, empty or does not round-trip exactly through both tokenizers gets zero
    counts and an empty `groups`. A very long text is aligned in its own batch without truncation.
    Each row is a separate document, including duplicates and rows with a null id. Other columns are
    ignored. Empty input produces empty output.
    """
    by_word = tokenizers.keeps_words_apart

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizers, by_word)
        block = _IndexBlock(
            TaskContext.get().partitionId() << 32, len(tokenizers.b_bytes)
        )
        for batch in split_batches(batches, limit=_TEXT_BYTES_PER_BATCH):
            while len(batch):
                free_slots = bitmaps.SLOTS_PER_BITMAP - block.size
                chunk = batch[:free_slots]
                batch = batch[free_slots:]
                yield block.add(chunk["doc_id"], aligner.align(chunk["text"]))
                if block.is_full:
                    yield from block.postings()
                    block = _IndexBlock(block.number + 1, block.b_ids)
        yield from block.postings()

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    index_rows = spread_for_parsing(texts).mapInArrow(
        index_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index_df = materialize(
        index_rows if groups is None else index_rows.withColumn("groups", groups)
    )
    aligned = index_df.select(*_DOCUMENT, "doc_id", "n_a", "n_b", "n_groups", "groups")
    postings = index_df.select(*_PAIR, "block", "plane", "positions", "words")
    return LinkIndex(
        aligned.where("slot IS NOT NULL"), postings.where("a_id IS NOT NULL")
    )


@dataclass
class _IndexBlock:
    """Buffers the per-batch count bit planes for a block of documents that share bitmaps."""

    number: int
    b_ids: int
    size: int = 0
    parts: list[list[bitmaps.Bitmaps]] = field(default_factory=list)

    @property
    def is_full(self) -> bool:
        num_words = sum(len(plane.words) for part in self.parts for plane in part)
        return self.size == bitmaps.SLOTS_PER_BITMAP or num_words >= _WORDS_PER_BLOCK

    def add(self, ids: pa.Array, aligned: pa.RecordBatch) -> pa.RecordBatch:
        """Assign the documents to the next free slots and return their index rows."""
        slots = self.size + np.arange(len(ids))
        n_groups = pc.list_value_length(aligned["links"]).to_numpy()
        pairs = aligned["links"].flatten().to_numpy()
        self.parts.append(
            bitmaps.build_count_bit_planes(pairs, np.repeat(slots, n_groups))
        )
        self.size += len(ids)
        alignment_cols = {name: aligned[name] for name in ("n_a", "n_b", "groups")}
        return self._rows(
            len(ids), slot=slots, doc_id=ids, n_groups=n_groups, **alignment_cols
        )

    def postings(self) -> Iterator[pa.RecordBatch]:
        planes = [
            bitmaps.union(list(filter(None, parts)))
            for parts in zip_longest(*self.parts)
        ]
        merged = [(None, bitmaps.union(planes))] if planes else []
        for plane_idx, plane in [*enumerate(planes), *merged]:
            pairs, positions, words = plane.stored()
            a_id, b_id = np.divmod(pairs, self.b_ids)
            plane_col = pa.repeat(pa.scalar(plane_idx, pa.int32()), len(pairs))
            yield self._rows(
                len(pairs),
                a_id=a_id,
                b_id=b_id,
                plane=plane_col,
                positions=positions,
                words=words,
            )

    def _rows(self, num_rows: int, **values) -> pa.RecordBatch:
        values["block"] = np.full(num_rows, self.number)
        columns = {
            name: values.get(name, pa.nulls(num_rows)) for name in _INDEX_SCHEMA.names
        }
        return pa.record_batch(columns).cast(_INDEX_SCHEMA)


def _accumulate_document_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each posting's `_SCORE_COLUMNS` to the totals of the documents in its bitmap."""
    for batch in split_batches(batches, "words", _BITMAP_BYTES_PER_BATCH):
        row_indices, slots = bitmaps.find_set_bits(batch["positions"], batch["words"])
        blocks, block_idx = np.unique(batch["block"].to_numpy(), return_inverse=True)
        doc_keys = pa.array(
            block_idx[row_indices] * bitmaps.SLOTS_PER_BITMAP + slots
        ).dictionary_encode()
        block_idx, slots = np.divmod(
            doc_keys.dictionary.to_numpy(), bitmaps.SLOTS_PER_BITMAP
        )
        sums = {name: np.zeros(len(slots), np.int64) for name in _SCORE_COLUMNS}
        for name, total in sums.items():
            np.add.at(
                total, doc_keys.indices.to_numpy(), batch[name].to_numpy()[row_indices]
            )
        yield pa.record_batch(
            {"block": blocks[block_idx], "slot": slots.astype(np.int32), **sums}
        )
