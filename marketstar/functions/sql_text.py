"""Helpers for building SQL expression strings over a list of fields.

Decoding a record takes on the order of a hundred expression nodes. Passing one SQL string to the
JVM is far cheaper than using the Column API, which makes one call per node.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def struct_sql(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{name!r}, {value}' for name, value in fields.items())})"


def any_sql(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions)})"


def let_sql(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def unpack_sql(struct: str) -> str:
    """Expand an expensive struct into columns without downstream filters re-evaluating it.

    Catalyst's predicate pushdown inlines projected expressions into the filter, so filtering on
    ten fields of a parsed document would parse it eleven times. Filters on a generator's output
    are not pushed down, and this generator emits exactly one row per input row.
    """
    return f"inline(array({struct}))"
