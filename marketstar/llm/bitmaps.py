"""Vectorized operations on compressed bitmaps over a block of documents.

A bitmap has one bit per slot in the block. Only its non-zero 32-bit words are stored, each with its
position, so a sparse bitmap takes as few as five bytes and a dense one just over a bit per document.
The stored words can be popcounted without decompression.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BITS = 32
WORDS_PER_BITMAP = 256
SLOTS_PER_BITMAP = WORDS_PER_BITMAP * WORD_BITS

_WORD_DTYPE = np.dtype("<u4")


class Bitmaps(NamedTuple):
    """The non-zero `words` of many bitmaps, sorted by `keys`: bitmap id * `WORDS_PER_BITMAP` + position."""

    keys: np.ndarray
    words: np.ndarray

    def stored(self) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the bitmap ids, with each bitmap's positions and words serialized as bytes."""
        bitmap_ids, positions = np.divmod(self.keys, WORDS_PER_BITMAP)
        offsets = np.append(_find_run_starts(bitmap_ids), len(bitmap_ids))
        packed = (
            _to_binary_array(values, offsets)
            for values in (positions.astype(np.uint8), self.words)
        )
        return bitmap_ids[offsets[:-1]], *packed


def build_count_bit_planes(bitmap_ids: np.ndarray, slots: np.ndarray) -> list[Bitmaps]:
    """Build bit-sliced counts: plane k holds bit k of each (bitmap id, slot) pair's occurrence count."""
    bit_indices, counts = np.unique(
        bitmap_ids * SLOTS_PER_BITMAP + slots, return_counts=True
    )
    keys = bit_indices // WORD_BITS
    masks = (1 << bit_indices % WORD_BITS).astype(_WORD_DTYPE)
    planes = range(int(counts.max(initial=0)).bit_length())
    indices_by_plane = (np.flatnonzero(counts >> k & 1) for k in planes)
    return [_or_by_key(keys[indices], masks[indices]) for indices in indices_by_plane]


def union(parts: Sequence[Bitmaps]) -> Bitmaps:
    """Merge bitmaps with the same id using bitwise OR, without decompressing them."""
    keys, words = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    return _or_by_key(keys[order], words[order])


def find_set_bits(
    positions: pa.Array, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and slot of every set bit in the serialized bitmaps."""
    row_indices = np.repeat(
        np.arange(len(positions)), pc.binary_length(positions).to_numpy()
    )
    set_bits = np.flatnonzero(
        np.unpackbits(_concat_bytes(words), bitorder="little").view(bool)
    )
    word_indices = set_bits // WORD_BITS
    return (
        row_indices[word_indices],
        _concat_bytes(positions).astype(np.int64)[word_indices] * WORD_BITS
        + set_bits % WORD_BITS,
    )


def _or_by_key(keys: np.ndarray, words: np.ndarray) -> Bitmaps:
    starts = _find_run_starts(keys)
    return Bitmaps(keys[starts], np.bitwise_or.reduceat(words, starts))


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_bytes(values: pa.Array) -> np.ndarray:
    single_list = pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary()))
    return np.frombuffer(pc.binary_join(single_list, b"")[0].as_buffer(), np.uint8)
