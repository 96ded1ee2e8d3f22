"""Read and write the star schema in a SQL database over JDBC."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import batched, pairwise
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from marketstar.schema import DIMENSIONS, PRODUCT, Field, RecordType, Star
from marketstar.scratch import materialize
from marketstar.session import SPARK_ERRORS, is_local_mode

SETTINGS_PREFIX = "spark.marketstar.jdbc."

_MAX_APPEND_ATTEMPTS = 3
_MIN_ROWS_PER_CONNECTION = 1000
_FETCH_FIRST_ROW_SQL = "FETCH FIRST 1 ROWS ONLY"
# By default Derby writes a log file to the working directory and caches only 1,000 pages.
_TEMPORARY_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.storage.pageCacheSize": "20000",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by its URL and connection properties.

    `connections` caps the concurrent connections per read or write, and `rows_per_commit` is the
    approximate number of rows inserted per transaction.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_commit: int = 1_000_000

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def create_table_sql(self, kind: RecordType) -> str:
        definitions = [
            f"{column.name} {self._column_type(column)}{' NOT NULL' if column.required else ''}"
            for column in kind.fields
        ]
        definitions.append(f"PRIMARY KEY ({kind.key})")
        if kind is PRODUCT:
            definitions += [
                f"FOREIGN KEY ({d.key}) REFERENCES {d.table} ({d.key})"
                for d in DIMENSIONS
            ]
        return f"CREATE TABLE {kind.table} ({', '.join(definitions)})"

    def create_tables(self, spark: SparkSession, with_staging: bool = False) -> None:
        """Create any missing star schema tables. Set `with_staging` to support `upsert`.

        Tables are created sequentially because DDL locks the database catalog.
        """
        existing_tables = set()
        with self.connect(spark) as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            with closing(result_set):
                while result_set.next():
                    existing_tables.add(result_set.getString("TABLE_NAME").lower())
        kinds = (*DIMENSIONS, PRODUCT)
        for kind in (*kinds, *map(_staging_record_type, kinds if with_staging else ())):
            if kind.table not in existing_tables:
                self._execute(spark, self.create_table_sql(kind))

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator:
        """Open a connection for SQL that Spark's JDBC source can't run, such as key constraints."""
        jvm = spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if "driver" in self.properties:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def read(self, spark: SparkSession, kind: RecordType) -> DataFrame:
        """Read a table's currently committed rows in parallel and cast them to warehouse types.

        Partitioning by key quantiles balances rows across connections even when ids are skewed.
        """
        bounds = [None, *self._key_quantiles(spark, kind), None]
        predicates = [
            _key_range_sql(kind.key, lower, upper) for lower, upper in pairwise(bounds)
        ]
        options = {"fetchsize": "10000", **self.properties}
        df = spark.read.jdbc(
            self.url, kind.table, predicates=predicates, properties=options
        )
        return df.selectExpr(
            *(f"CAST({c.name} AS {c.type}) AS {c.name}" for c in kind.fields)
        )

    def is_empty(self, spark: SparkSession, kind: RecordType) -> bool:
        return (
            self._number(spark, f"SELECT 1 FROM {kind.table} {_FETCH_FIRST_ROW_SQL}")
            is None
        )

    def read_star(self, spark: SparkSession) -> Star:
        return Star.build(lambda kind: self.read(spark, kind))

    def append(self, df: DataFrame, kind: RecordType) -> None:
        """Insert rows in bounded chunks, with one transaction per task.

        `df` should be materialized: it is counted first, and the connection limit also caps the
        number of tasks that compute it.
        """
        for chunk_df in self._chunks(df, kind):
            for part_df in (
                self._derby_parts(chunk_df, kind) if self.is_derby else [chunk_df]
            ):
                writer = part_df.write.format("jdbc").options(
                    url=self.url, **self.properties
                )
                writer.options(
                    dbtable=kind.table, numPartitions=self.connections, batchsize=10_000
                )
                writer.mode("append").save()

    def append_missing(self, df: DataFrame, kind: RecordType) -> None:
        """Insert rows whose primary key is not yet in the table, retrying on failure.

        If an executor is lost just after committing, Spark reruns the task and the write fails
        with a primary key violation. Each retry excludes the rows already committed.
        """
        for attempt in range(1, _MAX_APPEND_ATTEMPTS + 1):
            missing_df = df
            if not self.is_empty(df.sparkSession, kind):
                existing_keys_df = self.read(df.sparkSession, kind).select(kind.key)
                # Materialize first so that no task reads the table while another writes to it.
                missing_df = materialize(
                    df.join(existing_keys_df, kind.key, "left_anti")
                )
            try:
                self.append(missing_df, kind)
                return
            except SPARK_ERRORS:
                if attempt == _MAX_APPEND_ATTEMPTS:
                    raise
                _log.warning(
                    "Appending to %s failed; trying again", kind.table, exc_info=True
                )

    def upsert(self, df: DataFrame, kind: RecordType) -> None:
        """Insert or update rows by primary key. Keys must be unique in `df`.

        Spark's JDBC writer can only insert, so rows are loaded into a staging table and applied
        atomically with `MERGE`. Inputs over `connections * rows_per_commit` rows are split into key
        ranges, each with its own `MERGE`. The staging table is cleared and reused, never dropped.
        """
        spark = df.sparkSession
        staging = _staging_record_type(kind)
        for chunk_df in self._chunks(df, kind):
            if self.is_empty(spark, kind):
                self.append_missing(chunk_df, kind)
            else:
                self._execute(spark, f"DELETE FROM {staging.table}")
                self.append_missing(chunk_df, staging)
                self._execute(spark, _merge_sql(kind, staging.table))

    def _chunks(self, df: DataFrame, kind: RecordType) -> Iterator[DataFrame]:
        row_count = df.count()
        if row_count > self.connections * self.rows_per_commit:
            files = sorted(
                materialize(df.orderBy(kind.key), self.rows_per_commit).inputFiles()
            )
            for chunk_files in batched(files, self.connections):
                yield df.sparkSession.read.parquet(*map(unquote, chunk_files))
        elif row_count:
            yield df

    def _key_quantiles(self, spark: SparkSession, kind: RecordType) -> list[int]:
        """Return partition bounds. Queries resume at the last bound to scan the key index once."""
        row_count = self._number(spark, f"SELECT COUNT(*) FROM {kind.table}")
        stride = max(math.ceil(row_count / self.connections), _MIN_ROWS_PER_CONNECTION)
        bounds = [None]
        for _ in range(stride, row_count, stride):
            from_sql = (
                f"FROM {kind.table} WHERE {_key_range_sql(kind.key, bounds[-1], None)}"
            )
            offset_sql = (
                f"ORDER BY {kind.key} OFFSET {stride} ROWS {_FETCH_FIRST_ROW_SQL}"
            )
            bounds.append(
                self._number(spark, f"SELECT {kind.key} {from_sql} {offset_sql}")
            )
        return sorted(set(bounds) - {None})

    def _number(self, spark: SparkSession, sql: str) -> int | None:
        with self.connect(spark) as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(sql)
            return result_set.getLong(1) if result_set.next() else None

    def _execute(self, spark: SparkSession, sql: str) -> None:
        with self.connect(spark) as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    def _column_type(self, column: Field) -> str:
        if not column.is_text:
            return column.database_type
        # Derby measures length in UTF-16 code units, and a character can take two.
        return f"VARCHAR({column.max_length * (2 if self.is_derby else 1)})"

    @staticmethod
    def _derby_parts(df: DataFrame, kind: RecordType) -> list[DataFrame]:
        """Split `df` so inserts omit null text columns, as Derby rejects Spark's text nulls."""

        def split_on_null(dfs: list[DataFrame], name: str) -> list[DataFrame]:
            non_null_dfs = [part_df.where(f"{name} IS NOT NULL") for part_df in dfs]
            return non_null_dfs + [
                part_df.where(f"{name} IS NULL").drop(name) for part_df in dfs
            ]

        nullable_text_columns = [
            c.name for c in kind.fields if c.is_text and not c.required
        ]
        return reduce(split_on_null, nullable_text_columns, [df])


def configured_database(spark: SparkSession) -> Database:
    """The database of `spark.marketstar.jdbc.url`, `.user`, `.connections` and so on."""
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" not in settings:
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    limits = {
        n: int(settings.pop(n))
        for n in ("connections", "rows_per_commit")
        if n in settings
    }
    return Database(settings.pop("url"), settings, **limits)


def open_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the `configured_database`, or a `temporary_database` in local mode if no URL is set."""
    if is_local_mode(spark) and not spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        return temporary_database(spark)
    return nullcontext(configured_database(spark))


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database that is visible only within Spark's JVM."""
    url = f"jdbc:derby:memory:marketstar-{uuid.uuid4().hex}"
    for name, value in _TEMPORARY_DERBY_PROPERTIES.items():
        spark._jvm.java.lang.System.setProperty(name, value)
    with Database(f"{url};create=true").connect(spark):
        pass
    try:
        yield Database(url)
    finally:
        # Derby signals a successful drop by raising a connection error.
        with suppress(Py4JJavaError), Database(f"{url};drop=true").connect(spark):
            pass


def _staging_record_type(kind: RecordType) -> RecordType:
    return replace(kind, table=f"{kind.table}_staging")


def _key_range_sql(key: str, lower: int | None, upper: int | None) -> str:
    predicates = [
        f"{key} {op} {bound}"
        for op, bound in ((">=", lower), ("<", upper))
        if bound is not None
    ]
    return " AND ".join(predicates) or "1 = 1"


def _merge_sql(kind: RecordType, staging_table: str) -> str:
    assignments = ", ".join(f"{name} = sent.{name}" for name in kind.columns[1:])
    values = ", ".join(f"sent.{name}" for name in kind.columns)
    return (
        f"MERGE INTO {kind.table} stored USING {staging_table} sent"
        f" ON stored.{kind.key} = sent.{kind.key}"
        f" WHEN MATCHED THEN UPDATE SET {assignments}"
        f" WHEN NOT MATCHED THEN INSERT ({', '.join(kind.columns)}) VALUES ({values})"
    )
