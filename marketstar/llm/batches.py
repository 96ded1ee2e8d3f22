"""Executor-side helpers for splitting and hashing Arrow batches of text in bounded chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def spans(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return consecutive index ranges, each totaling less than `limit` excluding its last item."""
    split_points = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return list(pairwise([0, *split_points.tolist(), len(sizes)])) if len(sizes) else []


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about `limit` bytes of a non-null string column."""
    for batch in batches:
        for start, end in spans(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    end_offsets = np.cumsum(pc.list_value_length(token_lists).to_numpy())
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    offsets = prefix_sums(is_non_empty)[np.concatenate([[0], end_offsets])]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `counts`, with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `window_size` values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        window_hashes += hashes[offset : offset + num_windows]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(prefix_sums(lengths).astype(np.int32), values)
