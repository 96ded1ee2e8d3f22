"""Writing CSV snapshots, reading them back, and validating their lines.

Fields are comma-separated. Double quotes enclose a whole field and are escaped by doubling; a
backslash has no special meaning. Empty fields are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.sql_text import let_sql
from marketstar.operators.records import (
    broken_rule_sql,
    record_sql,
    step_column_name,
    cast_fields_sql,
    typed_record_sql,
    decode_records,
)
from marketstar.schema import RECORD_TYPES, RecordType
from marketstar.scratch import materialize
from marketstar.sources.csv_files import (
    FIELD_PATTERN,
    IN_WIRE_ORDER,
    with_line_numbers,
    read_records,
    strip_carriage_return,
)
from marketstar.sources.files import matching
from marketstar.sources.tables import SCHEMAS

# Spark's defaults would trim whitespace and escape with backslashes.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Without `charToEscapeQuoteEscaping`, Spark's parser drops NUL characters in quoted fields.
_READ_ESCAPES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Values that Spark's parser casts exactly like `try_cast_sql`: no overflow, rounding or
# alternative notation.
_PLAIN_FIELDS = {
    "STRING": FIELD_PATTERN,
    "BIGINT": "(?:-?[0-9]{1,18}+)?+",
    "INT": "(?:-?[0-9]{1,9}+)?+",
    "DOUBLE": r"(?:-?[0-9]{1,30}+(?:\.[0-9]++)?+)?+",
    "DECIMAL(8,4)": r"(?:-?[0-9]{1,4}+(?:\.[0-9]{1,4}+)?+)?+",
}
# Multiline CSV files aren't splittable, so cap each file at a size that suits one task.
_ROWS_PER_FILE = 2_000_000
_RUN_DATE_FOLDER_PATTERN = r"/as_of=(\d{4}-\d\d-\d\d)/[^/]*$"
_MAX_REPORTED_FILES = 20


def csv_writer(records: DataFrame, kind: RecordType) -> DataFrameWriter:
    """Return a UTF-8 CSV writer that uses the wire field names as the header."""
    writer = kind.to_wire(records).write.format("csv").options(**CSV_OPTIONS)
    return writer.option("maxRecordsPerFile", _ROWS_PER_FILE)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    kind: RecordType,
    *partition_columns: str,
) -> DataFrame:
    """Read files written by `csv_writer`, failing on any line that doesn't match the schema."""
    schema = ", ".join([kind.wire_schema, *partition_columns])
    reader = spark.read.schema(schema).options(**CSV_OPTIONS | _READ_ESCAPES)
    return kind.from_wire(reader.csv(paths, multiLine=True, mode="FAILFAST"))


def with_export_row_number(df: DataFrame, output_column: str) -> DataFrame:
    """Add a 1-based row number to `read_csv` output, ordered by file name and position in file."""
    return with_line_numbers(df, output_column).drop("path", "line_no")


def read_snapshot(
    spark: SparkSession, location: str, snapshot_id: int = 1
) -> DataFrame:
    """Read a snapshot's records in the format of the `snapshot_lines` table.

    `location` is either such a table or a folder containing `Product.csv`, `Brand.csv`, `Shop.csv`
    and `Date.csv`. Each of those is a file or a folder of files, all starting with a header.
    Missing or duplicate header fields raise an error. Files in a folder such as `as_of=2023-05-22`
    get the snapshot id 20230522; all others get `snapshot_id`.
    """
    files = {
        kind: matching(spark, f"{location}/{kind.file_name}") for kind in RECORD_TYPES
    }
    if not any(files.values()):
        return spark.read.schema(SCHEMAS["snapshot_lines"]).parquet(location)
    result = read_records(
        spark, {kind: paths for kind, paths in files.items() if paths}
    )
    rejected_files = result.refused.take(_MAX_REPORTED_FILES)
    if rejected_files:
        raise ValueError(f"These files have a wrong header: {rejected_files}")
    run_date = F.replace(
        F.regexp_extract("path", _RUN_DATE_FOLDER_PATTERN, 1), F.lit("-")
    )
    return result.records.select(
        "line_id",
        F.coalesce(run_date.try_cast("long"), F.lit(snapshot_id)).alias("snapshot_id"),
        F.concat("topic", F.lit(".csv")).alias("file_name"),
        "line_no",
        "line_text",
        IN_WIRE_ORDER,
    )


def filter_data_lines(
    lines: DataFrame, kinds: Sequence[RecordType] = RECORD_TYPES
) -> DataFrame:
    """Keep the non-empty data lines for `kinds`, adding `topic` and stripping carriage returns."""
    is_data_line = F.col("file_name").isin([kind.file_name for kind in kinds]) & (
        F.col("line_no") > 1
    )
    stripped_text = strip_carriage_return(F.col("line_text"))
    return (
        lines.where(is_data_line)
        .withColumns(
            {
                "line_text": stripped_text,
                "topic": F.substring_index("file_name", ".", 1),
            }
        )
        .where("line_text <> ''")
    )


def parse_fields_sql(
    kind: RecordType, line: str, on_success: str, on_malformed: str
) -> str:
    """Build SQL that splits `line` into the struct `text` and evaluates `on_success`.

    Malformed lines, such as those with the wrong field count, yield `on_malformed` instead.
    """
    result_sql = f"if({_is_malformed_sql('text')}, {on_malformed}, {on_success})"
    return let_sql("text", _fields_sql(kind, line), result_sql)


def with_parsed_records(
    df: DataFrame,
    kinds: Sequence[RecordType],
    line: str,
    malformed_reason: str = "'malformed'",
) -> DataFrame:
    """Apply `decode_records` to the CSV in `line`, rejecting malformed lines with `malformed_reason`."""

    def build_decode_sql(kind: RecordType) -> str:
        text_column = step_column_name("text", kind)
        typed_column = step_column_name("typed", kind)
        record = typed_record_sql(kinds, kind, text_column, typed_column)
        return f"if({_is_malformed_sql(text_column)}, {record_sql(kinds, {}, malformed_reason)}, {record})"

    return decode_records(
        df,
        kinds,
        build_decode_sql,
        text=lambda kind: _fields_sql(kind, line),
        typed=lambda kind: cast_fields_sql(kind, step_column_name("text", kind)),
    )


def parse_stored_lines(df: DataFrame, kind: RecordType, line: str) -> DataFrame:
    """Replace the CSV in `line` with the typed columns of `kind` and a rejection `reason`.

    `line_text` is retained only for rejected rows. Valid lines with numbers in plain notation take
    a fast path that casts while parsing; only the rest are validated field by field.
    """
    text_columns = ("line_text", line)
    passthrough_columns = [name for name in df.columns if name not in text_columns]
    is_fast_path = (
        f"plain IS NOT NULL AND plain.flaw IS NULL AND {broken_rule_sql(kind)} IS NULL"
    )
    parsed_df = materialize(
        df.withColumn("plain", F.expr(_plain_record_sql(kind, line)))
        .withColumns({name: F.col(f"plain.{name}") for name in kind.columns})
        .withColumn("is_done", F.expr(is_fast_path))
        .withColumns(
            {name: F.when(~F.col("is_done"), F.col(name)) for name in text_columns}
        )
        .drop("plain")
    )
    fallback_df = with_parsed_records(
        parsed_df.where("NOT is_done").select(*passthrough_columns, *text_columns),
        [kind],
        line,
    )
    fallback_df = fallback_df.withColumn(
        "line_text", F.expr("nvl2(reason, line_text, NULL)")
    )
    columns = [*passthrough_columns, *kind.columns, "line_text"]
    fast_path_df = parsed_df.where("is_done").selectExpr(
        *columns, "string(NULL) AS reason"
    )
    return fast_path_df.union(materialize(fallback_df.select(*columns, "reason")))


def parse_data_lines(
    lines: DataFrame, kinds: Sequence[RecordType] = RECORD_TYPES
) -> DataFrame:
    """Parse data lines into typed records, with a rejection `reason` for invalid ones."""
    line_column = IN_WIRE_ORDER if IN_WIRE_ORDER in lines.columns else "line_text"
    return with_parsed_records(
        filter_data_lines(lines, kinds), kinds, line_column
    ).drop(IN_WIRE_ORDER)


def _fields_sql(kind: RecordType, line: str) -> str:
    schema = ", ".join(f"{name} STRING" for name in kind.columns)
    return _split_sql(
        line, f"(?:{FIELD_PATTERN},){{{len(kind.fields) - 1}}}{FIELD_PATTERN}", schema
    )


def _plain_record_sql(kind: RecordType, line: str) -> str:
    pattern = ",".join(_PLAIN_FIELDS.get(field.type, "") for field in kind.fields)
    return _split_sql(line, pattern, kind.schema)


def _split_sql(line: str, pattern: str, schema: str) -> str:
    """Build SQL that parses `line` into its fields and the corrupt-record column `flaw`.

    The result is null unless the whole line matches `pattern`.
    """
    options = {**_READ_ESCAPES, "columnNameOfCorruptRecord": "flaw"}
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    # Spark's parser accepts missing or stray quotes, and fails the task on too many fields.
    is_well_formed = rf"{line} RLIKE r'^{pattern}\z'"
    return f"from_csv(if({is_well_formed}, {line}, NULL), '{schema}, flaw STRING', map({options_sql}))"


def _is_malformed_sql(fields: str) -> str:
    return f"({fields} IS NULL OR {fields}.flaw IS NOT NULL)"
