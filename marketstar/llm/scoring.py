"""Score documents by their marginal probability under a unigram subword model.

The pieces and their initial scores come from a fixed, existing vocabulary. The scores are fitted to
the corpus with expectation-maximization (EM). Pieces never cross whitespace, so a text's lattice is
the concatenation of its word lattices and each distinct word only needs to be evaluated once.

The full lexicon stays distributed. A bounded number of the most frequent words is sent to every
task and the rest are looked up with a join, which keeps hot keys out of that join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.batches import split_batches, build_list_array, split_words
from marketstar.llm.columns import sanitize_text
from marketstar.llm.lattice import PieceTrie, build_lattices
from marketstar.scratch import materialize

MAX_COMMON_WORDS = 1 << 19
_MAX_COMMON_WORD_LENGTH = 64
_CHUNK_BYTES = 4 << 20
# Weight of the vocabulary's prior, as an equivalent number of pieces observed in training.
_PRIOR_PSEUDOCOUNT = 10_000


def score_documents(
    documents: DataFrame,
    is_training: Column,
    trie: PieceTrie,
    em_iterations: int = 1,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Fit the model on rows where `is_training` is true and score every document.

    Text is split on ASCII whitespace with A-Z lowercased, and an end-of-text token is appended.
    The output has `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`
    and two log10 probabilities: `score` from the subword lattice, and `base_score` from a
    word-level baseline with add-0.5 smoothing.

    Null text is treated as empty and has one token. The vocabulary covers every byte, so scores
    are finite. Duplicate rows and rows with a null id are included in training and scoring. With
    no training rows or zero `em_iterations`, the vocabulary's initial scores are used. Long texts
    and words are not truncated. Other columns are read only if `is_training` references them, and
    empty input produces empty output.
    """
    held_out = ~F.coalesce(is_training, F.lit(False))
    texts = documents.select(
        F.col("doc_id").cast("long"),
        held_out.alias("held_out"),
        sanitize_text().alias("text"),
    )
    token_counts = materialize(_count_tokens(texts))
    probabilities = trie.prior
    for _ in range(em_iterations):
        expected_counts = _compute_expected_counts(
            token_counts.where("trained > 0"), trie, probabilities
        )
        probabilities = (expected_counts + _PRIOR_PSEUDOCOUNT * trie.prior) / (
            expected_counts.sum() + _PRIOR_PSEUDOCOUNT
        )
    lexicon = materialize(_with_log_probs(token_counts, trie, probabilities))

    bands = lexicon.groupBy(F.expr("floor(log2(seen) * 4) AS band")).agg(
        F.min("seen").alias("least"),
        F.count("*").alias("words"),
        F.sum("trained").alias("tokens"),
        F.count_if(F.col("trained") > 0).alias("known"),
    )
    bands = sorted(bands.collect(), reverse=True)
    cumulative_words = accumulate(band.words for band in bands)
    min_frequency = min(
        (b.least for b, n in zip(bands, cumulative_words) if n <= max_common_words),
        default=math.inf,
    )
    is_common = (F.col("seen") >= min_frequency) & (
        F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    train_tokens = sum(band.tokens for band in bands)
    vocab_size = sum(band.known for band in bands)

    partial_scores = _sum_common_tokens(
        texts, lexicon.where(is_common).drop("seen").toArrow()
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_tokens = partial_scores.select("row", F.inline("rare")).join(
        lexicon.where(~is_common), "word"
    )
    score_terms = partial_scores.drop("rare").unionByName(
        rare_tokens.selectExpr(
            "row",
            "times * int(trained > 0) AS n_known",
            "times * log10(trained + 0.5D) AS base_score",
            "times * log_prob AS score",
        ),
        allowMissingColumns=True,
    )
    metadata_aggs = [
        F.max(name).alias(name) for name in ("doc_id", "held_out", "n_tokens")
    ]
    sum_aggs = [F.sum(name).alias(name) for name in ("n_known", "base_score", "score")]
    normalizer = F.col("n_tokens") * math.log10(train_tokens + 0.5 * (vocab_size + 1))
    return (
        score_terms.groupBy("row")
        .agg(*metadata_aggs, *sum_aggs)
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("base_score") - normalizer).alias("base_score"),
            "score",
        )
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, and the dictionary code and text index of each occurrence.

    The end-of-text token is the empty string.
    """
    words = split_words(pc.ascii_lower(texts))
    distinct_tokens = pa.concat_arrays(
        [words.distinct, pa.array([""], words.distinct.type)]
    )
    codes = np.append(words.codes, np.full(len(texts), len(words.distinct)))
    return distinct_tokens, codes, np.append(words.owners(), np.arange(len(texts)))


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each token's occurrences in all rows (`seen`) and in training rows (`trained`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, limit=_CHUNK_BYTES):
            distinct_tokens, codes, text_indices = _tokenize(chunk["text"])
            is_training = ~chunk["held_out"].to_numpy(zero_copy_only=False)[
                text_indices
            ]
            counts = [
                np.bincount(subset, minlength=len(distinct_tokens))
                for subset in (codes, codes[is_training])
            ]
            yield pa.record_batch(
                [distinct_tokens, *counts], ["word", "seen", "trained"]
            )

    partial_counts = texts.drop("doc_id").mapInArrow(
        count_partition, "word string, seen bigint, trained bigint"
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def _safe_log(probabilities: np.ndarray) -> np.ndarray:
    return np.log(
        probabilities, out=np.full(len(probabilities), -np.inf), where=probabilities > 0
    )


def _compute_expected_counts(
    token_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step. Each task accumulates one vector of expected counts, indexed by trie node."""
    log_probs = _safe_log(probabilities)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = pd.Index(trie.edges)
        expected_counts = np.zeros(len(log_probs))
        for batch in batches:
            train_counts = batch["trained"].to_numpy()
            is_end_of_text = pc.binary_length(batch["word"]).to_numpy() == 0
            expected_counts[0] += train_counts[is_end_of_text].sum()
            for word_indices, lattice in build_lattices(
                batch["word"], edges, log_probs
            ):
                expected_counts += lattice.expected_uses(
                    (train_counts * ~is_end_of_text)[word_indices], len(expected_counts)
                )
        yield pa.record_batch(
            {
                "node": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts != 0],
            }
        )

    node_totals = (
        token_counts.mapInArrow(accumulate_counts, "node bigint, uses double")
        .groupBy("node")
        .sum("uses")
    )
    nodes, expected_counts = (
        column.to_numpy() for column in node_totals.toArrow().columns
    )
    return np.bincount(nodes, expected_counts, len(log_probs))


def _with_log_probs(
    token_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> DataFrame:
    """Add each token's base-10 log probability as `log_prob`."""
    log_probs = _safe_log(probabilities)

    def score_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = pd.Index(trie.edges)
        for batch in batches:
            scores = np.empty(len(batch))
            for word_indices, lattice in build_lattices(
                batch["word"], edges, log_probs
            ):
                scores[word_indices] = lattice.log_probabilities()
            scores[pc.binary_length(batch["word"]).to_numpy() == 0] = log_probs[0]
            yield batch.append_column("log_prob", pa.array(scores / math.log(10)))

    return token_counts.mapInArrow(
        score_tokens, "word string, seen bigint, trained bigint, log_prob double"
    )


def _sum_common_tokens(texts: DataFrame, common_lexicon: pa.Table) -> DataFrame:
    """Sum each text's scores over its common tokens, and list its `rare` tokens with their counts."""
    common_words = common_lexicon["word"].combine_chunks()
    train_counts = common_lexicon["trained"].to_numpy()
    # Rare tokens map to index -1, so append a zero entry that leaves the sums unchanged.
    score_terms = {
        "n_known": np.append(train_counts > 0, False),
        "base_score": np.append(np.log10(train_counts + 0.5), 0),
        "score": np.append(common_lexicon["log_prob"].to_numpy(), 0),
    }

    def compute_partial_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, limit=_CHUNK_BYTES):
            distinct_tokens, codes, text_indices = _tokenize(chunk["text"])
            lexicon_indices = (
                pc.index_in(distinct_tokens, common_words)
                .fill_null(-1)
                .to_numpy()[codes]
            )
            sums = {
                name: np.bincount(text_indices, values[lexicon_indices])
                for name, values in score_terms.items()
            }
            packed_keys, rare_counts = np.unique(
                (text_indices << 32 | codes)[lexicon_indices < 0], return_counts=True
            )
            rare_tokens = pa.StructArray.from_arrays(
                [distinct_tokens.take(packed_keys & 0xFFFFFFFF), rare_counts],
                ["word", "times"],
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": np.bincount(text_indices),
                **sums,
                "n_known": sums["n_known"].astype(np.int64),
                "rare": build_list_array(
                    rare_tokens, np.bincount(packed_keys >> 32, minlength=len(chunk))
                ),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double,"
        " score double, rare array<struct<word: string, times: bigint>>"
    )
    return texts.mapInArrow(compute_partial_scores, schema)
