"""Strict parsing of JSON objects with `from_json`.

By default, `from_json` stops after the first value and so accepts `{"a": 1} junk`. To detect
trailing content, the input is parsed as the first element of an array and is valid only if the
second element is an end marker. The array and marker use a random name, so the input cannot spoof
them. All functions take and return SQL expression strings.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from marketstar.functions.sql_text import let_sql

END_MARKER = f"end_{secrets.token_hex(8)}"
# Raise the `from_json` string length limit, which defaults to 20 million characters.
MAX_STRING_LEN_OPTION = f"'maxStringLen', '{2**31 - 1}'"

_JSON_STRING = r'"([^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def parse_json_sql(text: str, fields: str, allow_nan: bool = False) -> str:
    """Parse `text` as a struct of `fields`, returning an envelope for the other helpers."""
    schema = f"{END_MARKER} ARRAY<STRUCT<{fields}, {END_MARKER}: BOOLEAN>>, flaw STRING"
    options = (
        "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'flaw',"
        f" 'allowNonNumericNumbers', '{str(allow_nan).lower()}', {MAX_STRING_LEN_OPTION})"
    )
    wrapped_json = (
        f"""concat('{{"{END_MARKER}":[', {text}, ',{{"{END_MARKER}":true}}]}}')"""
    )
    return f"from_json({wrapped_json}, '{schema}', {options})"


def quote_numbers_sql(text: str, keys: Iterable[str]) -> str:
    """Quote bare numbers and NaNs under `keys` to preserve their exact text.

    Otherwise Spark parses fractional numbers as doubles, even when the target type is a string.
    """
    field_pattern = rf'("(?:{"|".join(keys)})"\s*+:\s*+)({_JSON_NUMBER}|NaN)'
    return f"""regexp_replace({text}, r'{field_pattern}', '$1"$2"')"""


def parsed_object_sql(envelope: str) -> str:
    """Extract the parsed object. Fields that don't match their declared type are null."""
    return f"get({envelope}.{END_MARKER}, 0)"


def matches_schema_sql(envelope: str) -> str:
    """Check that the input was exactly one JSON object and every field had its declared type."""
    return (
        f"coalesce({envelope}.flaw IS NULL AND get({envelope}.{END_MARKER}, 1).{END_MARKER}"
        f" AND {parsed_object_sql(envelope)} IS NOT NULL, false)"
    )


def is_object_sql(text: str) -> str:
    """Check that `text` is exactly one JSON object, regardless of its fields."""
    return let_sql(
        "scan", parse_json_sql(text, "unread: STRING"), matches_schema_sql("scan")
    )


def has_bare_infinity_sql(text: str) -> str:
    """Check for an unquoted `Infinity` or `INF`, which the parser accepts when NaN is allowed."""
    return (
        f"((contains({text}, 'Infinity') OR contains({text}, 'INF'))"
        f" AND contains(regexp_replace({text}, r'{_JSON_STRING}', ''), 'I'))"
    )


def string_value_sql(variant: str) -> str:
    """Extract a JSON string from a VARIANT, or null for any other type."""
    return f"CASE WHEN schema_of_variant({variant}) = 'STRING' THEN CAST({variant} AS STRING) END"


def number_value_sql(variant: str, spark_type: str) -> str:
    """Cast a numeric VARIANT to `spark_type`, or return null if non-numeric or out of range."""
    is_number = f"schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"CASE WHEN {is_number} THEN try_cast({variant} AS {spark_type}) END"
