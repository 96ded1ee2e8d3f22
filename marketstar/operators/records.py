"""Type casting and validation of records from CSV lines, messages or typed rows.

All record types share one flat schema: a `topic`, one column per warehouse column (null if the
record type lacks it), a `record_id`, and a `reason` that is null for valid records.
This lets a single scan process all four types.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from marketstar.functions.sql_text import any_sql, struct_sql
from marketstar.functions.values import NOT_A_NUMBER, try_cast_sql
from marketstar.operators.parsing import apply_parse_steps
from marketstar.schema import DATABASE_RANGES, Field, RecordType, distinct_fields

IS_VALID = "reason IS NULL"
# A typed record parsed successfully, but may lack a required value or exceed a length limit.
IS_TYPED = "(reason IS NULL OR reason IN ('missing_value', 'too_long'))"


def by_topic_sql(
    kinds: Sequence[RecordType], build_sql: Callable[[RecordType], str]
) -> str:
    """Build SQL that evaluates the `build_sql` expression for each row's record type."""
    if len(kinds) == 1:
        return build_sql(kinds[0])
    branches = " ".join(f"WHEN '{kind.topic}' THEN {build_sql(kind)}" for kind in kinds)
    return f"CASE topic {branches} END"


def record_sql(
    kinds: Sequence[RecordType], values: Mapping[str, str], error_sql: str = "NULL"
) -> str:
    """Build SQL for a decoder's output struct: the parsed `values`, and any error as `fault`."""
    field_exprs = {
        field.name: values.get(field.name, f"CAST(NULL AS {field.type})")
        for field in distinct_fields(kinds)
    }
    return struct_sql({**field_exprs, "fault": f"CAST({error_sql} AS STRING)"})


def cast_fields_sql(kind: RecordType, raw_struct: str) -> str:
    """Build SQL that casts each field of `raw_struct` to its type; a failed cast yields null."""
    return struct_sql(
        {f.name: try_cast_sql(f"{raw_struct}.{f.name}", f.type) for f in kind.fields}
    )


def typed_record_sql(
    kinds: Sequence[RecordType],
    kind: RecordType,
    raw_struct: str,
    typed_struct: str,
    type_mismatch: str = "false",
) -> str:
    """Build `record_sql` from `raw_struct` and its `cast_fields_sql`. Failed casts are `bad_type`."""
    cast_failures = (
        f"({typed_struct}.{f.name} IS NULL AND NOT {is_blank_sql(f, f'{raw_struct}.{f.name}')})"
        for f in kind.fields
        if not f.is_text
    )
    error_sql = f"if({any_sql([type_mismatch, *cast_failures])}, 'bad_type', NULL)"
    return record_sql(
        kinds, {name: f"{typed_struct}.{name}" for name in kind.columns}, error_sql
    )


def decode_records(
    df: DataFrame,
    kinds: Sequence[RecordType],
    decoder: Callable[[RecordType], str],
    **steps: Callable[[RecordType], str],
) -> DataFrame:
    """Decode rows with a `topic` into the flat schema. `decoder` returns each type's `record_sql`.

    `steps` are evaluated first, in order, for the row's record type; see `step_column_name`.
    """
    step_exprs = [
        {
            step_column_name(name, k): f"if(topic = '{k.topic}', {step(k)}, NULL)"
            for k in kinds
        }
        for name, step in steps.items()
    ]
    return apply_parse_steps(
        df, df.columns, step_exprs, by_topic_sql(kinds, decoder)
    ).selectExpr(
        "* EXCEPT (fault)",
        f"{by_topic_sql(kinds, lambda kind: kind.key)} AS record_id",
        f"coalesce(fault, {by_topic_sql(kinds, broken_rule_sql)}) AS reason",
    )


def step_column_name(step_name: str, kind: RecordType) -> str:
    """Return the column name in which `decode_records` stores a step's result for `kind`."""
    return f"_{step_name}_{kind.topic}"


def flat_schema(kinds: Sequence[RecordType]) -> str:
    """Return the DDL schema of the columns that `decode_records` adds."""
    fields = ", ".join(f"{field.name} {field.type}" for field in distinct_fields(kinds))
    return f"{fields}, record_id BIGINT, reason STRING"


def is_blank_sql(field: Field, raw_value: str) -> str:
    """Build a SQL predicate that checks whether a field's raw text represents null."""
    if field.is_numeric:
        return f"({raw_value} IS NULL OR {raw_value} = '{NOT_A_NUMBER}')"
    return f"({raw_value} IS NULL)"


def broken_rule_sql(kind: RecordType) -> str:
    """Build SQL that validates a typed record, yielding `missing_value`, `too_long` or null."""
    missing = any_sql(f"{f.name} IS NULL" for f in kind.fields if f.required)
    too_long = any_sql(
        f"length({f.name}) > {f.max_length}" for f in kind.fields if f.is_text
    )
    return (
        f"CASE WHEN {missing} THEN 'missing_value' WHEN {too_long} THEN 'too_long' END"
    )


def is_out_of_range_sql(field: Field, value: str) -> str:
    """Build a SQL predicate for an integer that overflows its type in the reporting database."""
    low, high = DATABASE_RANGES[field.database_type]
    return f"({value} NOT BETWEEN {low} AND {high})"


def select_records_of_type(
    records: DataFrame, kind: RecordType, *extra_cols: str
) -> DataFrame:
    """Filter to one record type and select its columns, plus `extra_cols`."""
    return records.where(f"topic = '{kind.topic}'").select(*kind.columns, *extra_cols)


def summarize_records(
    records: DataFrame, kinds: Sequence[RecordType], *leading_cols: str
) -> DataFrame:
    """Project records of any type to a common summary schema: topic, id, label and main amount."""
    label = by_topic_sql(kinds, lambda kind: f"CAST({kind.label} AS STRING)")
    amount = by_topic_sql(
        kinds, lambda kind: f"CAST({kind.headline_amount or 'NULL'} AS BIGINT)"
    )
    record_id = by_topic_sql(kinds, lambda kind: kind.key)
    return records.selectExpr(
        *leading_cols,
        "topic",
        f"{record_id} AS record_id",
        f"{label} AS label",
        f"{amount} AS amount",
    )
