"""Schemas and I/O for the Parquet tables in a data folder, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketstar.schema import RECORD_TYPES, RecordType, Star
from marketstar.session import parallel_map
from marketstar.sources.files import (
    empty_table,
    qualify_path,
    overwrite_parquet,
    stream_parquet,
)


def _response_schema(request_fields: str) -> str:
    return (
        f"response_id BIGINT, as_of DATE, fetched_at TIMESTAMP, {request_fields},"
        " http_status INT, body STRING"
    )


SCHEMAS = {
    "listing_responses": _response_schema("category BIGINT, page_no INT"),
    "detail_responses": _response_schema("product_id BIGINT"),
    "seller_responses": _response_schema("seller_id BIGINT"),
    "snapshot_lines": (
        "line_id BIGINT, snapshot_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING"
    ),
    "topic_messages": (
        "topic STRING, msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP,"
        " msg_key BINARY, msg_value BINARY"
    ),
    "send_receipts": (
        "send_id BIGINT, topic STRING, sent_at TIMESTAMP, msg_partition INT, msg_offset BIGINT,"
        " error_text STRING"
    ),
    **{kind.table: kind.schema for kind in RECORD_TYPES},
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, **options: str | int
) -> DataFrame:
    return stream_parquet(spark, table_path(folder, name), SCHEMAS[name], **options)


def read_star(spark: SparkSession, folder: str, *kinds: RecordType) -> Star:
    """Read the star schema in `folder`. If `kinds` are given, the other tables are left empty."""
    return Star.build(
        lambda kind: (
            read_table(spark, folder, kind.table)
            if kind in (kinds or RECORD_TYPES)
            else empty_table(spark, kind.schema)
        )
    )


def empty_star(spark: SparkSession) -> Star:
    return Star.build(lambda kind: empty_table(spark, kind.schema))


def write_star(star: Star, folder: str) -> Star:
    """Write the four tables in the layout `read_star` expects and return the written tables."""

    def write_table(kind: RecordType) -> DataFrame:
        return overwrite_parquet(
            star[kind].select(*kind.columns), table_path(folder, kind.table)
        )

    return Star(*parallel_map(star.products.sparkSession, write_table, RECORD_TYPES))


def create_catalog_tables(spark: SparkSession, folder: str, namespace: str) -> None:
    """Register the four tables in `folder` in the Spark catalog so other sessions can query them.

    The tables are external: their files stay in place, even when a table is dropped.
    """
    for kind in RECORD_TYPES:
        name = f"{namespace}.{kind.table}"
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)
        else:
            location = qualify_path(spark, table_path(folder, kind.table))
            spark.catalog.createTable(
                name, location, "parquet", StructType.fromDDL(kind.schema)
            )
