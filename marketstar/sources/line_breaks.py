"""Merge multiline CSV records within the task that reads them, where boundaries are unambiguous.

A task can't tell whether its file block starts inside a quoted field. However, a line with an odd
number of quotes that can't open a field always ends outside quotes, so the task can merge lines
locally from there on. Earlier lines and the lines of an unterminated record are left unchanged.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer records are left for the caller to merge, so an unclosed quote can't exhaust task memory.
MOST_WAITING_BYTES = 16 << 20

_BLOCK_KEYS = ("path", "_start")

# Pickle this module by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_lines_within_blocks(lines_df: DataFrame) -> DataFrame:
    """Merge each record's `line_text` values in block order and add the line count as `_lines`.

    A block is identified by `path` and `_start`. `opens` and `closes` flag whether a line with an
    odd number of quotes could open or close a quoted field. They are null for other lines and are
    set to null once a record is resolved. Other columns come from the record's first line.
    """
    # Cast to binary because the file may not be valid UTF-8.
    binary_df = lines_df.withColumns(
        {"line_text": F.col("line_text").cast("binary"), "_lines": F.lit(1)}
    )
    merged_df = binary_df.mapInArrow(_merge_batches, binary_df.schema.toNullable())
    return merged_df.withColumn("line_text", F.col("line_text").cast("string"))


def _merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        if len(batch)
        for chunk in _split_at_block_boundaries(batch)
    )
    for _, block in groupby(
        chunks, lambda chunk: [chunk[name][0].as_py() for name in _BLOCK_KEYS]
    ):
        yield from filter(len, _merge_block_lines(block))


def _split_at_block_boundaries(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    is_boundary = pc.or_(
        *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEYS)
    )
    boundaries = [0, *(_true_indices(is_boundary) + 1), len(batch)]
    return [batch[start:end] for start, end in pairwise(boundaries)]


def _merge_block_lines(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the lines of one block into records.

    `pending` buffers the lines of an incomplete record, and is None while the quote state is unknown.
    """
    pending = None
    for lines in chunks:
        if pending is None:
            sync_points = _true_indices(pc.invert(lines["opens"]))
            if not len(sync_points):
                yield lines
                continue
            yield lines[: sync_points[0] + 1]
            lines = lines[sync_points[0] + 1 :]
        else:
            lines = pa.concat_batches([pending, lines])
        records, pending = _split_complete_records(lines)
        yield records
        if pending.nbytes > MOST_WAITING_BYTES:
            yield pending
            pending = None
    if pending is not None:
        yield pending


def _split_complete_records(
    lines: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return complete records and any unterminated remainder. `lines` must start outside quotes."""
    odd_quote_indices = _true_indices(lines["opens"].is_valid())
    is_record_start = np.ones(len(lines), bool)
    start = None
    quote_flags = (
        lines[name].take(odd_quote_indices).to_pylist() for name in ("opens", "closes")
    )
    for index, opens, closes in zip(odd_quote_indices.tolist(), *quote_flags):
        if start is not None and closes:
            is_record_start[start + 1 : index + 1], start = False, None
        else:
            start = index if opens else None
    end = len(lines) if start is None else start
    record_starts = np.flatnonzero(is_record_start[:end])
    offsets = np.append(record_starts, end).astype(np.int32)
    texts = lines["line_text"]
    null_flags = pa.nulls(len(record_starts), pa.bool_())
    merged = {
        "line_text": pc.binary_join(
            pa.ListArray.from_arrays(offsets, texts), pa.scalar(b"\n", texts.type)
        ),
        "_lines": pa.array(np.diff(offsets)),
        "opens": null_flags,
        "closes": null_flags,
    }
    columns = [
        merged[n] if n in merged else lines[n].take(record_starts)
        for n in lines.schema.names
    ]
    return pa.record_batch(columns, schema=lines.schema), lines[end:]


def _true_indices(flags: pa.Array) -> np.ndarray:
    return np.flatnonzero(flags.fill_null(False).to_numpy(zero_copy_only=False))
