"""SQL database access: partitioned reads, upserts, reports and warehouse reconciliation."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marketstar import cli
from marketstar.schema import BRAND
from marketstar.sources.database import Database, temporary_database
from tests.market import make_product_fact
from tests.support import rows, settings, table


@pytest.fixture
def database(spark):
    with temporary_database(spark) as temp_db:
        temp_db.create_tables(spark, with_staging=True)
        yield temp_db


def test_skewed_ids_are_read_into_balanced_partitions(spark, database):
    ids = [-(10**9), *range(3998), 10**9]
    database.append(table(spark, BRAND.schema, [(n, "a") for n in ids]), BRAND)
    brands_df = replace(database, connections=4).read(spark, BRAND)
    assert rows(brands_df.groupBy(F.spark_partition_id()).count()) == [
        (n, 1000) for n in range(4)
    ]
    assert rows(brands_df, "brand_id") == [(n,) for n in ids]


def test_large_upsert_is_batched_by_key_range(spark, database, monkeypatch):
    original_execute, batches = Database._execute, []

    def execute_spy(self, spark, sql):
        if sql.startswith("MERGE"):
            batches.append(
                rows(self.read(spark, replace(BRAND, table="dim_brand_staging")))
            )
        original_execute(self, spark, sql)

    monkeypatch.setattr(Database, "_execute", execute_spy)
    database.append(table(spark, BRAND.schema, [(n, "old") for n in (3, 99)]), BRAND)
    new_rows = [(n, "new") for n in range(20)]
    batched_db = replace(database, connections=2, rows_per_commit=4)
    batched_db.upsert(table(spark, BRAND.schema, new_rows[::-1]), BRAND)
    assert max(map(len, batches)) <= 8 and sum(batches, []) == new_rows
    assert rows(database.read(spark, BRAND)) == [*new_rows, (99, "old")]


def test_cli_runs_database_reports_and_reconciliation(
    spark, database, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    with settings(spark, {"spark.marketstar.jdbc.url": database.url}):
        for command in ("load-database", "reconcile-database"):
            cli.main(f"{command} --star {odd_dir} --out {tmp_path}".split())
        cli.main(f"database-reports --out {tmp_path}".split())
    assert rows(spark.read.parquet(f"{tmp_path}/brand"), "brand_name") == [
        ("Acme",),
        ("Others",),
    ]
    assert spark.read.parquet(f"{tmp_path}/differences").count() == 4
