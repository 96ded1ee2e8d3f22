"""Segmentation lattices over the pieces of a subword vocabulary.

Follows Kudo, "Subword Regularization" (2018): a segmentation's probability is the product of its
piece probabilities, and a word's probability is the sum over its segmentations. The forward and
backward passes run in log space, vectorized over many words or over the blocks of one long word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from marketstar.llm.batches import prefix_sums, spans
from marketstar.llm.vocabularies import resolve_tokenizer_path

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
_BYTES_AT_ONCE = 1 << 17
_LONG_WORD_BYTES = 1024
_BLOCK_SIZE = 256
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Zipf-Mandelbrot shift, which keeps the top few ranks from taking most of the probability mass.
_RANK_SHIFT = 10


@dataclass(frozen=True)
class PieceTrie:
    """A trie of byte strings: `edges[i]` is `256 * parent + byte`, and leads to node `i + 1`.

    `prior` is each node's probability as a piece, or 0 if the node is only a prefix. Node 0, the
    empty string, represents end of text.
    """

    edges: np.ndarray
    prior: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> PieceTrie:
        """Build a trie from piece weights, where a leading space marks the start of a word.

        Single bytes and end of text default to the minimum weight if they are missing.
        """
        min_weight = min(weights.values())
        weights = (
            {b"": min_weight}
            | {bytes([byte]): min_weight for byte in range(256)}
            | dict(weights)
        )
        prefixes = sorted(
            {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        edges = [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        prior = np.array([weights.get(prefix, 0.0) for prefix in prefixes])
        return cls(np.array(edges), prior / prior.sum())

    @classmethod
    def load(cls, path: str | None = None) -> PieceTrie:
        """Load a SentencePiece model, by default from the directory set by `TOKENIZER_DIR`.

        Unigram scores are log probabilities. BPE scores are negated merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        model_path = resolve_tokenizer_path(path, DEFAULT_VOCABULARY)
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        is_bpe = (scores == scores.round()).all()
        weights = (
            1 / (np.minimum(-scores, len(ids)) + _RANK_SHIFT)
            if is_bpe
            else np.exp(scores)
        )
        pieces = (model.id_to_piece(i).replace(_WORD_START, " ").encode() for i in ids)
        return cls.of(dict(zip(pieces, weights)))


class Lattice:
    """A segmentation lattice over a batch of concatenated words.

    Each word has a leading space and is followed by a separator that no piece can cross.
    `nodes[p, k]` is the trie node of the `k + 1` bytes that end before position `p`.
    """

    def __init__(self, words: list[bytes], edges: pd.Index, log_probs: np.ndarray):
        self.lengths = np.array([len(word) + 1 for word in words])
        self.starts = prefix_sums(self.lengths + 1)[:-1]
        self.ends = self.starts + self.lengths
        text = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8).astype(np.int64)
        in_word = np.ones(len(text), bool)
        in_word[self.ends] = False

        columns, pos = [], np.flatnonzero(in_word)
        node = np.zeros(len(pos), np.int64)
        while len(pos):
            node = edges.get_indexer(256 * node + text[pos]) + 1
            pos, node = pos[node > 0] + 1, node[node > 0]
            columns.append(np.zeros(len(text), np.int32))
            columns[-1][pos] = node
            pos, node = pos[in_word[pos]], node[in_word[pos]]
        self.nodes = np.stack(columns, axis=1)
        self.weights = np.append(-np.inf, log_probs[1:])[self.nodes]
        self.steps = np.arange(1, len(columns) + 1)

    def forward(self) -> np.ndarray:
        """Return the log probability of the word prefix ending at each position."""
        alpha = np.zeros(len(self.nodes))
        for length, word_indices in self._fronts():
            pos = self.starts[word_indices] + length
            steps = self.steps[:length]
            alpha[pos] = _logsumexp(
                alpha[pos[:, None] - steps] + self.weights[pos, :length]
            )
        return alpha

    def backward(self) -> np.ndarray:
        """Return the log probability of the word suffix starting at each position."""
        beta = np.zeros(len(self.nodes))
        for length, word_indices in self._fronts():
            pos = self.ends[word_indices] - length
            steps = self.steps[:length]
            piece_ends = pos[:, None] + steps
            beta[pos] = _logsumexp(
                beta[piece_ends] + self.weights[piece_ends, steps - 1]
            )
        return beta

    def log_probabilities(self) -> np.ndarray:
        return self.forward()[self.ends]

    def expected_uses(self, counts: np.ndarray, node_count: int) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in `counts`."""
        alpha, beta = self.forward(), self.backward()
        pos, column = np.nonzero(self.weights > -np.inf)
        word_indices = np.repeat(np.arange(len(counts)), self.lengths + 1)[pos]
        log_joint = alpha[pos - column - 1] + self.weights[pos, column] + beta[pos]
        piece_counts = (
            np.exp(log_joint - alpha[self.ends][word_indices]) * counts[word_indices]
        )
        return np.bincount(self.nodes[pos, column], piece_counts, node_count)

    def _fronts(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length from 1 up, with the indices of the words at least that long."""
        order = np.argsort(self.lengths)
        lengths = np.arange(1, self.lengths.max() + 1)
        for length, first in zip(
            lengths, np.searchsorted(self.lengths[order], lengths)
        ):
            yield length, order[first:]


class LongLattice:
    """A chunked `Lattice` for one word too long to scan byte by byte or to materialize in full."""

    def __init__(self, word: bytes, edges: pd.Index, log_probs: np.ndarray):
        self.word = word
        self.edges = edges
        self.log_probs = log_probs
        self.end = len(word) + 1
        self.reach = 0
        nodes = np.arange(1, len(edges) + 1)
        while len(nodes):
            parents = edges.to_numpy()[nodes - 1] // 256
            self.reach = self.reach + 1
            nodes = parents[parents > 0]

    def forward(self) -> np.ndarray:
        alpha = np.zeros(self.end + 1)
        for start, end in self._spans():
            weights = self._pieces(start, end)[1]
            alpha[start + 1 : end + 1] = _extend_forward_scores(
                alpha[: start + 1], weights[: end - start]
            )
        return alpha

    def log_probabilities(self) -> np.ndarray:
        return self.forward()[-1:].copy()

    def expected_uses(self, counts: np.ndarray, node_count: int) -> np.ndarray:
        alpha = self.forward()
        beta = np.zeros(self.end + 1)
        piece_counts = np.zeros(node_count)
        for start, end in reversed(self._spans()):
            nodes, weights = self._pieces(start, end)
            lengths = np.arange(weights.shape[1])
            padded = np.pad(
                weights, ((0, len(lengths)), (0, 0)), constant_values=-np.inf
            )
            outgoing_weights = padded[
                np.arange(end - start)[::-1, None] + lengths, lengths
            ]
            beta[start:end] = _extend_forward_scores(
                beta[end:][::-1], outgoing_weights
            )[::-1]
            row, column = np.nonzero(weights[: end - start] > -np.inf)
            log_joint = (
                alpha[start + row - column]
                + weights[row, column]
                + beta[start + row + 1]
            )
            piece_counts += np.bincount(
                nodes[row, column], np.exp(log_joint - alpha[-1]), node_count
            )
        return piece_counts * counts[0]

    def _spans(self) -> list[tuple[int, int]]:
        starts = range(0, self.end, _BYTES_AT_ONCE)
        return [(start, min(start + _BYTES_AT_ONCE, self.end)) for start in starts]

    def _pieces(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes and weights after `start`, covering all pieces that begin before `end`."""
        window_start = max(start - self.reach, 0)
        window = Lattice(
            [self.word[window_start : end + self.reach]], self.edges, self.log_probs
        )
        return (
            window.nodes[start + 1 - window_start :],
            window.weights[start + 1 - window_start :],
        )


def build_lattices(
    words: pa.Array, edges: pd.Index, log_probs: np.ndarray
) -> Iterator[tuple[slice, Lattice | LongLattice]]:
    """Yield lattices of bounded size, each with the slice of `words` it covers."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    sizes = np.array([len(word) + 2 for word in word_bytes])
    long_words = np.flatnonzero(sizes > _LONG_WORD_BYTES)
    boundaries = {*chain(*spans(sizes, _BYTES_AT_ONCE)), *long_words, *(long_words + 1)}
    for start, end in pairwise(sorted(map(int, boundaries))):
        if sizes[start] > _LONG_WORD_BYTES:
            yield slice(start, end), LongLattice(word_bytes[start], edges, log_probs)
        else:
            yield slice(start, end), Lattice(word_bytes[start:end], edges, log_probs)


def _extend_forward_scores(prev_scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the next values of x[p] = log sum over k of exp(x[p - k - 1] + weights[p, k]).

    All blocks are evaluated together, each assuming its preceding values are 0 and tracking the
    fraction of its sums that each of those contributes. The resulting transfer matrices then
    propagate the true values from block to block.
    """
    size, width = weights.shape
    blocks = np.pad(weights[:, ::-1], ((0, -size % _BLOCK_SIZE), (0, 0))).reshape(
        -1, _BLOCK_SIZE, width
    )
    log_sums = np.zeros((len(blocks), width + _BLOCK_SIZE))
    fractions = np.tile(np.eye(width + _BLOCK_SIZE, width), (len(blocks), 1, 1))
    for step in range(_BLOCK_SIZE):
        terms = blocks[:, step] + log_sums[:, step : step + width]
        log_sums[:, step + width] = _logsumexp(terms)
        softmax = np.exp(terms - log_sums[:, step + width, None])
        fractions[:, step + width] = (
            softmax[:, None] @ fractions[:, step : step + width]
        )[:, 0]
    with np.errstate(divide="ignore"):
        transfers = np.log(fractions[:, width:]) + log_sums[:, width:, None]
    values = np.concatenate([np.zeros(width), prev_scores[-width:]])[-width:]
    values = np.pad(values, (0, len(blocks) * _BLOCK_SIZE))
    for pos, transfer in zip(range(width, len(values), _BLOCK_SIZE), transfers):
        values[pos : pos + _BLOCK_SIZE] = _logsumexp(
            transfer + values[pos - width : pos]
        )
    return values[width : width + size]


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    row_max = terms.max(axis=1)
    return row_max + np.log(np.exp(terms - row_max[:, None]).sum(axis=1))
