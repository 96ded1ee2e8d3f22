"""Normalize chat records in various JSON layouts into a common list of turns.

A layout declares the field paths of roles and texts. A record's fingerprint is the hash of its
nested field paths and determines its layout: among the layouts whose required paths are present,
the one that matches the most paths. The selection is cached per fingerprint. The conversion itself
is compiled from the layout into column expressions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import getitem

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# By default, Spark's JSON parser rejects strings longer than 20 million characters.
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class TurnSpec:
    """A single turn whose text is the non-empty values at `paths`, separated by a blank line."""

    role: str
    paths: tuple[str, ...]


@dataclass(frozen=True)
class MessageListSpec:
    """A list of turns at `path`. `text` may traverse a list of parts, which are concatenated.

    `or_text` is the fallback path for messages with no value at `text`.
    """

    path: str
    role: str
    text: str
    aliases: dict[str, str] = field(default_factory=dict)
    or_text: str | None = None

    @property
    def paths(self) -> tuple[str, ...]:
        relative_paths = filter(None, (self.role, self.text, self.or_text))
        return tuple(f"{self.path}[].{path}" for path in relative_paths)


@dataclass(frozen=True)
class ChatLayout:
    """A chat record layout. Paths use `a.b` notation, with `[]` after a list; `optional` ones may be absent."""

    name: str
    steps: tuple[TurnSpec | MessageListSpec, ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        return {path for step in self.steps for path in step.paths}

    def fit(self, record_paths: set[str]) -> int:
        """Count the record's paths that this layout reads; return 0 if a required path is missing.

        An empty list matches every path nested under it.
        """
        empty_lists = {path for path in record_paths if path.endswith("[]")}
        matches = {
            path: record_paths & {path} | set(filter(path.startswith, empty_lists))
            for path in self.paths()
        }
        has_required_paths = all(
            matches[path] for path in self.paths() - set(self.optional)
        )
        return len(set().union(*matches.values())) if has_required_paths else 0


_SYSTEM_TURN = TurnSpec("system", ("system",))
LAYOUTS = (
    ChatLayout(
        "messages",
        (_SYSTEM_TURN, MessageListSpec("messages", "role", "content")),
        ("system",),
    ),
    ChatLayout(
        "content_parts",
        (_SYSTEM_TURN, MessageListSpec("messages", "role", "content[].text")),
        ("system",),
    ),
    ChatLayout(
        "mixed_content",
        (
            _SYSTEM_TURN,
            MessageListSpec("messages", "role", "content[].text", or_text="content"),
        ),
        ("system",),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageListSpec(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
        ("system",),
    ),
    ChatLayout(
        "prompt",
        (
            _SYSTEM_TURN,
            TurnSpec("user", ("prompt",)),
            TurnSpec("assistant", ("completion",)),
        ),
        ("system",),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnSpec("user", ("instruction", "input")),
            TurnSpec("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
    ChatLayout(
        "question",
        (TurnSpec("user", ("question.text",)), TurnSpec("assistant", ("answer.text",))),
    ),
)


def with_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` (an array of `role` and `text`) to JSON records.

    Existing columns with those names are overwritten. Turn order is preserved, and unknown roles
    pass through unchanged. A null role or text becomes an empty string, but a turn whose fields are
    all optional and null is dropped. Texts may be any length, and an empty message list yields no
    turns. Ties between layouts go to the first one. Records that are null, are not JSON objects or
    match no layout are kept, with null `layout` and `turns`. Rows are processed independently, so
    duplicates and nulls elsewhere have no effect.
    """
    if len({frozenset(layout.paths()) for layout in layouts}) < len(layouts):
        raise ValueError("Two layouts have the same fields")

    @F.arrow_udf("fingerprint bigint, name string")
    def select_layouts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache: dict[int, str | None] = {}

        def select_layout(record: str | None) -> tuple[int, str | None]:
            paths = _extract_paths(record)
            fingerprint = xxhash.xxh3_64_intdigest("\n".join(paths).encode()) >> 1
            if fingerprint not in layout_cache:
                scores = [layout.fit(set(paths)) for layout in layouts]
                layout_cache[fingerprint] = (
                    layouts[scores.index(max(scores))].name if any(scores) else None
                )
            return fingerprint, layout_cache[fingerprint]

        result_type = pa.struct({"fingerprint": pa.int64(), "name": pa.string()})
        for batch in batches:
            yield pa.array(
                [select_layout(record.as_py()) for record in batch], result_type
            )

    layout_name = F.col("layout.name")
    turns = (
        F.when(layout_name == layout.name, _extract_turns(F.col(column), layout))
        for layout in layouts
    )
    return records.withColumn(
        "layout", select_layouts(F.make_valid_utf8(column))
    ).withColumns(
        {
            "fingerprint": F.col("layout.fingerprint"),
            "turns": F.coalesce(*turns),
            "layout": layout_name,
        }
    )


def field_paths(column: str) -> Column:
    """Return the sorted paths of a JSON object's scalars and empty lists, for discovering new layouts."""

    @F.arrow_udf("array<string>")
    def paths(records: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_paths(record.as_py()) for record in records],
            pa.list_(pa.string()),
        )

    return paths(F.make_valid_utf8(column))


def _extract_paths(record: str | None) -> list[str]:
    def walk(value, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for name, child in value.items():
                yield from walk(child, f"{path}.{name}")
        elif isinstance(value, list):
            for child in value or [None]:
                yield from walk(child, f"{path}[]")
        else:
            yield path[1:].encode(errors="replace").decode()

    try:
        parsed = json.loads(record or "")
        return sorted(set(walk(parsed, ""))) if isinstance(parsed, dict) else []
    except (ValueError, RecursionError):
        return []


def _build_json_schema(paths: Sequence[list[str]]) -> str:
    """Build the Spark DDL schema that covers `paths`, each given as a list of segments."""
    if not any(paths):
        return "string"
    fields = []
    for segment in dict.fromkeys(path[0] for path in paths):
        child_type = _build_json_schema(
            [path[1:] for path in paths if path[0] == segment]
        )
        name = segment.removesuffix("[]")
        fields.append(
            f"`{name}`: {child_type}"
            if name == segment
            else f"`{name}`: array<{child_type}>"
        )
    return f"struct<{', '.join(fields)}>"


def _extract_value(parsed: Column, path: str) -> Column:
    value = reduce(getitem, path.replace("[]", "").split("."), parsed)
    return F.array_join(value, "") if "[]" in path else value


def _build_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def _parse_record(record: Column, paths: set[str]) -> Column:
    return F.from_json(
        record, _build_json_schema([p.split(".") for p in sorted(paths)]), _JSON_OPTIONS
    )


def _extract_turns(record: Column, layout: ChatLayout) -> Column:
    def extract_message_list(parsed: Column, spec: MessageListSpec) -> Column:
        def convert_message(message: Column, *fallback_text: Column) -> Column:
            role = _extract_value(message, spec.role)
            mapped_roles = (
                F.when(role == alias, name) for alias, name in spec.aliases.items()
            )
            text = F.coalesce(_extract_value(message, spec.text), *fallback_text)
            return _build_turn(F.coalesce(*mapped_roles, role), text)

        messages = _extract_value(parsed, spec.path)
        if spec.or_text is None:
            return F.transform(messages, lambda message: convert_message(message))
        # A schema allows only one type per field, so the fallback type needs a second parse.
        fallback_messages = _extract_value(
            _parse_record(record, {spec.paths[-1]}), spec.path
        )
        return F.zip_with(
            messages,
            fallback_messages,
            lambda a, b: convert_message(a, _extract_value(b, spec.or_text)),
        )

    def extract_single_turn(parsed: Column, spec: TurnSpec) -> Column:
        values = [_extract_value(parsed, path) for path in spec.paths]
        text = F.concat_ws("\n\n", *(F.when(value != "", value) for value in values))
        is_required = not set(spec.paths) <= set(layout.optional)
        keep_turn = F.coalesce(*values).isNotNull() | F.lit(is_required)
        return F.array_compact(
            F.array(F.when(keep_turn, _build_turn(F.lit(spec.role), text)))
        )

    def convert_record(parsed: Column) -> Column:
        turn_arrays = (
            (extract_single_turn if isinstance(s, TurnSpec) else extract_message_list)(
                parsed, s
            )
            for s in layout.steps
        )
        return F.concat(*turn_arrays)

    fallback_paths = {
        s.paths[-1]
        for s in layout.steps
        if isinstance(s, MessageListSpec) and s.or_text
    }
    # Wrap the record in a one-element array so it is parsed once, however often it is referenced.
    return F.transform(
        F.array(_parse_record(record, layout.paths() - fallback_paths)), convert_record
    )[0]
