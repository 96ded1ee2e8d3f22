"""Helpers for building small tables and comparing results with each other or with reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketstar.queries.plain_sql import SQL_FOLDER, load_statement
from marketstar.schema import RecordType, Star
from marketstar.sources.responses import FEEDS, Crawl
from marketstar.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "DECIMAL(8,4)": pa.decimal128(8, 4),
}


def arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or mappings. Missing columns are null."""
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def make_star(spark: SparkSession, tables: Mapping[RecordType, Iterable]) -> Star:
    return Star.build(
        lambda record_type: table(
            spark, record_type.schema, tables.get(record_type, [])
        )
    )


def make_crawl(spark: SparkSession, tables: Mapping[str, Iterable]) -> Crawl:
    return Crawl(
        *(
            table(spark, SCHEMAS[feed.table], tables.get(feed.table, []))
            for feed in FEEDS
        )
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    if columns:
        result = result.select(list(columns))
    arrow_result = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in arrow_result.columns)), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_is_close, row, expected_row)), f"{row} != {expected_row}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, load_statement(SQL_FOLDER / f"{query_name}.sql"))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    result = actual.toArrow()
    assert _typed_columns(result) == _typed_columns(expected)
    assert_same_rows(result, expected)


def assert_matches_reference_query(
    actual: DataFrame, data_dir: str, query_name: str
) -> None:
    assert_same_table(actual, run_reference_query(data_dir, query_name))


def get_query_plan(df: DataFrame) -> str:
    explain_modes = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode
    return df._jdf.queryExecution().explainString(explain_modes.fromString("formatted"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _typed_columns(result: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs, omitting the display time zone since timestamps are instants."""
    return [(field.name, str(field.type).partition("[")[0]) for field in result.schema]


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so rounding errors can't reorder rows."""
    exact_key = [
        (v is not None, v) for v in (None if isinstance(v, float) else v for v in row)
    ]
    return [
        exact_key,
        [f"{value:+.6e}" if isinstance(value, float) else "" for value in row],
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
