"""Encode records as messages and decode JSON or CSV payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions import json_text
from marketstar.functions.sql_text import any_sql, let_sql, struct_sql
from marketstar.operators.parsing import apply_parse_steps
from marketstar.operators.records import (
    IS_VALID,
    record_sql,
    step_column_name,
    cast_fields_sql,
    typed_record_sql,
    decode_records,
)
from marketstar.schema import RECORD_TYPES, Field, RecordType
from marketstar.sources.snapshots import with_parsed_records

# These columns uniquely identify a message; a row with a duplicate position is a redelivery.
POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_time", "msg_offset", "msg_partition")
ORDER_SCHEMA = "msg_time TIMESTAMP, msg_offset BIGINT, msg_partition INT"

_PAYLOAD_SQL = "try_validate_utf8(CAST(msg_value AS STRING))"
_PAYLOAD_ERROR_SQL = f"""CASE
    WHEN msg_value IS NULL OR length(msg_value) = 0 THEN 'no_payload'
    WHEN {_PAYLOAD_SQL} IS NULL THEN 'bad_encoding' END"""


def encode(
    records_df: DataFrame,
    kind: RecordType,
    msg_time: Column,
    send_order: Column,
    origin: str = "NULL",
) -> DataFrame:
    """Serialize records as UTF-8 JSON messages keyed by id, with every wire field, even if null.

    Messages with the same `msg_time` are sent to a topic in ascending `send_order`. The `origin`
    column, such as a source line id, is included in each message's receipt.
    """
    record = struct_sql({field.wire: field.name for field in kind.fields})
    payload = f"to_json({record}, map('ignoreNullFields', 'false'))"
    return records_df.select(
        F.lit(kind.topic).alias("topic"),
        msg_time.alias("msg_time"),
        F.expr(f"CAST(CAST({kind.key} AS STRING) AS BINARY) AS msg_key"),
        F.expr(f"CAST({payload} AS BINARY) AS msg_value"),
        send_order.alias("send_order"),
        F.expr(f"CAST({origin} AS BIGINT) AS origin"),
    )


def filter_topics(messages: DataFrame, kinds: Sequence[RecordType]) -> DataFrame:
    return messages.where(F.col("topic").isin([kind.topic for kind in kinds]))


def decode_json(
    messages: DataFrame, kinds: Sequence[RecordType] = RECORD_TYPES
) -> DataFrame:
    """Decode the JSON messages for `kinds` into typed records, with a rejection `reason` if invalid.

    The reason is the first match among `no_payload`, `bad_encoding`, `bad_json`, `bad_type`,
    `missing_value` and `too_long`. Numbers may be quoted and unknown keys are ignored. A bare NaN
    is read as null, because pandas-based producers write nulls that way. As with CSV, numbers are
    cast from their original text to avoid losing precision.
    """

    def build_field_sql(kind: RecordType, field: Field) -> str:
        return f"{json_text.parsed_object_sql(step_column_name('envelope', kind))}.{field.wire}"

    def build_text_struct_sql(kind: RecordType) -> str:
        raw_fields = {field.name: build_field_sql(kind, field) for field in kind.fields}
        text_fields = {
            f.name: json_text.string_value_sql(raw_fields[f.name])
            for f in kind.fields
            if f.is_text
        }
        return struct_sql(raw_fields | text_fields)

    def build_decode_sql(kind: RecordType) -> str:
        has_type_mismatch = any_sql(
            f"schema_of_variant({build_field_sql(kind, field)}) NOT IN ('STRING', 'VOID')"
            for field in kind.fields
            if field.is_text
        )
        text_column = step_column_name("text", kind)
        typed_column = step_column_name("typed", kind)
        record = typed_record_sql(
            kinds, kind, text_column, typed_column, has_type_mismatch
        )
        error_record = record_sql(
            kinds, {}, f"coalesce({_PAYLOAD_ERROR_SQL}, 'bad_json')"
        )
        return f"if({_is_object_sql(step_column_name('envelope', kind))}, {record}, {error_record})"

    return decode_records(
        filter_topics(messages, kinds),
        kinds,
        build_decode_sql,
        envelope=_parse_sql,
        text=build_text_struct_sql,
        typed=lambda kind: cast_fields_sql(kind, step_column_name("text", kind)),
    )


def decode_delimited(
    messages: DataFrame, kinds: Sequence[RecordType] = RECORD_TYPES
) -> DataFrame:
    """Decode single-line CSV payloads like `decode_json`, with `malformed` replacing `bad_json`."""
    error_sql = f"coalesce({_PAYLOAD_ERROR_SQL}, 'malformed')"
    return with_parsed_records(
        filter_topics(messages, kinds), kinds, _PAYLOAD_SQL, error_sql
    )


def decode_valid_records(
    messages: DataFrame, kinds: Sequence[RecordType] = RECORD_TYPES
) -> DataFrame:
    return decode_json(messages, kinds).where(IS_VALID).drop("reason")


def clear_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out the raw key and value of valid messages. Invalid ones keep theirs for auditing."""
    return decoded_df.withColumns(
        {
            name: F.when(~F.expr(IS_VALID), F.col(name))
            for name in ("msg_key", "msg_value")
        }
    )


def with_payload_keys(messages: DataFrame) -> DataFrame:
    """Add the distinct top-level `keys` of each payload; null unless it is a JSON object."""
    envelope = json_text.parse_json_sql(_PAYLOAD_SQL, "unread: STRING", allow_nan=True)
    payload_map = f"from_json({_PAYLOAD_SQL}, 'MAP<STRING, STRING>', map({json_text.MAX_STRING_LEN_OPTION}))"
    distinct_keys = f"if({_is_object_sql('envelope')}, array_distinct(map_keys({payload_map})), NULL)"
    keys = let_sql("envelope", envelope, distinct_keys)
    return apply_parse_steps(messages, messages.columns, [], struct_sql({"keys": keys}))


def _parse_sql(kind: RecordType) -> str:
    """Build SQL to parse a payload, reading text fields as VARIANT to detect non-string values."""
    fields = ", ".join(
        f"{f.wire}: {'VARIANT' if f.is_text else 'STRING'}" for f in kind.fields
    )
    numeric_fields = (field.wire for field in kind.fields if field.is_numeric)
    quoted_payload = json_text.quote_numbers_sql(_PAYLOAD_SQL, numeric_fields)
    return json_text.parse_json_sql(quoted_payload, fields, allow_nan=True)


def _is_object_sql(envelope: str) -> str:
    has_infinity = json_text.has_bare_infinity_sql("CAST(msg_value AS STRING)")
    return f"({json_text.matches_schema_sql(envelope)} AND NOT {has_infinity})"
