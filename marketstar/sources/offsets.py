"""Partition and offset assignment for topics whose partitions may have different end offsets.

Each message gets the lowest free offset, with ties broken by the lowest partition. This leaves no
gaps, lets shorter partitions catch up, and makes (offset, partition) order match the send order.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET_SEGMENTS_TYPE = (
    "ARRAY<STRUCT<first_turn: BIGINT, offset: BIGINT, partitions: ARRAY<INT>>>"
)


class OffsetSegment(NamedTuple):
    """Round-robin assignment to `partitions`, starting at message `first_turn` and `offset`."""

    first_turn: int
    offset: int
    partitions: list[int]


def build_offset_segments(end_offsets: Mapping[str, int]) -> list[OffsetSegment]:
    """Build one segment per distinct end offset, starting when the shorter partitions reach it."""
    segments = []
    for offset in sorted(set(end_offsets.values())):
        start_index = sum(max(offset - end, 0) for end in end_offsets.values())
        segments.append(
            OffsetSegment(
                start_index,
                offset,
                sorted(int(p) for p in end_offsets if end_offsets[p] <= offset),
            )
        )
    return segments


def advance_end_offsets(
    end_offsets: Mapping[str, int], message_count: int
) -> dict[str, int]:
    segment = max(
        s for s in build_offset_segments(end_offsets) if s.first_turn <= message_count
    )
    per_partition, remainder = divmod(
        message_count - segment.first_turn, len(segment.partitions)
    )
    new_offsets = (
        segment.offset + per_partition + (i < remainder)
        for i in range(len(segment.partitions))
    )
    return {**end_offsets, **dict(zip(map(str, segment.partitions), new_offsets))}


def find_offset_segment(
    message_index: Column, segments: Column, max_segments: int
) -> Column:
    """Return the segment containing the zero-based `message_index`, checking up to `max_segments`."""
    reversed_segments = (F.get(segments, i) for i in reversed(range(max_segments)))
    return F.coalesce(
        *(
            F.when(segment.first_turn <= message_index, segment)
            for segment in reversed_segments
        )
    )


def assign_partition_and_offset(message_index: str, segment: str) -> dict[str, Column]:
    relative_index = f"({message_index} - {segment}.first_turn)"
    num_partitions = f"size({segment}.partitions)"
    return {
        "msg_partition": F.expr(
            f"{segment}.partitions[int({relative_index} % {num_partitions})]"
        ),
        "msg_offset": F.expr(
            f"{segment}.offset + {relative_index} DIV {num_partitions}"
        ),
    }
