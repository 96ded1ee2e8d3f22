r"""Format turns as training text with a loss mask, and parse that text back into turns.

Each turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. Within roles and texts, backslashes
are doubled and a backslash is inserted after the first character of every special token. This stops
content from opening or closing a turn or injecting another template's tokens, and unescaping
restores the original.

Formatted records can be concatenated, so a long conversation can be split into parts and never has
to be collected into a single row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.chat_layouts import LAYOUTS, ChatLayout, with_turns
from marketstar.llm.columns import sanitize_text
from marketstar.operators.lookup import lookup_join
from marketstar.operators.ordered import (
    SORT_INDEX_COL,
    sort_and_index,
    drop_index_columns,
)
from marketstar.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Special tokens of this template and of other widely used chat templates.
SPECIAL_TOKENS = (
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
LOSS_ROLE = "assistant"
TURNS_PER_PART = 64
_DIGESTS_PER_BATCH = 4096


def format_chats(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add the output columns of `with_turns` and `format_turns` to JSON records."""
    return format_turns(with_turns(records, column, layouts))


def group_turns_into_parts(turns: DataFrame) -> DataFrame:
    """Group rows of `conv_id`, `turn`, `role` and `text` into ordered `turns` arrays.

    A conversation's arrays are ordered by `part`, and each holds at most `TURNS_PER_PART` turns.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept. A
    null role or text becomes an empty string, and rows with a null id form one conversation. Other
    columns are ignored.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    bucket = F.shiftright(turn_number, TURNS_PER_PART.bit_length() - 1).alias("span")
    message = F.struct(
        sanitize_text("role").alias("role"), sanitize_text().alias("text")
    ).alias("said")
    rows = turns.select(
        F.struct("conv_id", bucket).alias("stretch"),
        F.struct(turn_number.alias("number"), message).alias("turn"),
        F.lit(0).cast("long").alias("piece"),
    )
    bucket_sizes = rows.groupBy("stretch").count()
    oversized_buckets = materialize(
        bucket_sizes.where(F.col("count") > TURNS_PER_PART).drop("count")
    )
    if not oversized_buckets.isEmpty():
        ordered = sort_and_index(
            lookup_join(rows, oversized_buckets, "stretch", "left_semi"),
            "stretch",
            "turn",
        )
        split_rows = drop_index_columns(
            ordered.withColumn(
                "piece", F.expr(f"{SORT_INDEX_COL} DIV {TURNS_PER_PART}")
            )
        )
        rows = lookup_join(rows, oversized_buckets, "stretch", "left_anti").unionByName(
            split_rows
        )
    sorted_turns = F.sort_array(F.collect_list("turn")).said.alias("turns")
    parts = rows.groupBy("stretch", "piece").agg(sorted_turns)
    return parts.select(
        "stretch.conv_id", F.struct("stretch.span", "piece").alias("part"), "turns"
    )


def format_turns(df: DataFrame) -> DataFrame:
    """Add the `formatted` text and its `loss_spans` to rows with a `turns` array.

    Existing columns with those names are overwritten. Each span gives the zero-based `start` and
    the `length`, in code points, of one assistant text. Turns with empty text are kept, and long
    texts are never truncated. Both columns are null if `turns` is. Empty input gives empty output.
    """

    def render_turn(turn: Column) -> Column:
        role = F.replace(escape_special_tokens(turn.role), F.lit("\n"), F.lit("\\\n"))
        header = F.concat(F.lit(TURN_START), role, F.lit("\n"))
        is_loss_turn = turn.role == LOSS_ROLE
        return F.struct(
            header.alias("head"),
            escape_special_tokens(turn.text).alias("body"),
            is_loss_turn.alias("learned"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.offset + F.length(turn.head)
        length = F.length(turn.body)
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn.learned, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct(
            (start + length + len(TURN_END)).alias("offset"), spans.alias("spans")
        )

    initial_state = F.expr(
        "(0 AS offset, CAST(array() AS array<struct<start: int, length: int>>) spans)"
    )
    texts = F.transform(
        "formatted", lambda turn: F.concat(turn.head, turn.body, F.lit(TURN_END))
    )
    return (
        df.withColumn("formatted", F.transform("turns", render_turn))
        .withColumn(
            "loss_spans",
            F.aggregate("formatted", initial_state, accumulate_spans).spans,
        )
        .withColumn("formatted", F.array_join(texts, ""))
    )


def escape_special_tokens(text: Column) -> Column:
    token_pattern = "|".join(map(re.escape, SPECIAL_TOKENS))
    return F.regexp_replace(text, rf"\\|(?={token_pattern}).", r"$0\\")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the (role, text) pair of each turn in a formatted string."""
    for turn in formatted.split(TURN_START)[1:]:
        role = re.match(r"(?:\\.|[^\\\n])*", turn, re.DOTALL).group()
        yield unescaped(role), unescaped(turn[len(role) + 1 :].removesuffix(TURN_END))


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    r"""Compute checksums for each `conv_id`, in `part` order, for auditing against the source.

    Returns `n_turns`, `turns_sha256` over each turn's `role\ntext\n`, `loss_chars` and
    `loss_sha256` of the unescaped text in the loss spans, `formatted_chars`, and `unread_parts`,
    the number of parts with null formatted text, which are otherwise skipped. Hashing is
    sequential, so each conversation is streamed through a single task, one part at a time.
    """
    columns = ["conv_id", "formatted", "loss_spans"]
    parts = formatted_df.select("part", *columns)
    ordered = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "formatted"
    )
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,"
        " loss_sha256 string, formatted_chars bigint, unread_parts bigint"
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.select(columns).to_pydict().values())
        )
        digests = (
            _digest_conversation(conv_id, group)
            for conv_id, group in groupby(rows, itemgetter(0))
        )
        for chunk in batched(digests, _DIGESTS_PER_BATCH):
            ids, *metrics = zip(*chunk)
            arrays = [pa.array(ids, pa.int64()), *map(pa.array, metrics)]
            yield pa.record_batch(
                arrays, [field.split()[0] for field in schema.split(",")]
            )

    return ordered.mapInArrow(digest_partition, schema)


def _digest_conversation(conv_id: int | None, parts: Iterator[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = unread_parts = 0
    for _, formatted, spans in parts:
        if formatted is None:
            unread_parts += 1
            continue
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in spans:
            loss_text = unescaped(
                formatted[span["start"] : span["start"] + span["length"]]
            )
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    digest_fields = (n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest())
    return conv_id, *digest_fields, formatted_chars, unread_parts
