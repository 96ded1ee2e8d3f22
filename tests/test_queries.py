"""Test every query, comparing it with its reference SQL where available."""

import re

import pytest

from marketstar.queries.catalog import discover_queries
from marketstar.queries.plain_sql import SQL_FOLDER
from tests.support import assert_matches_reference_query, get_query_plan

QUERIES = discover_queries()
REFERENCE_QUERY_NAMES = sorted(file.stem for file in SQL_FOLDER.glob("*.sql"))


@pytest.mark.parametrize("name", REFERENCE_QUERY_NAMES)
def test_matches_reference_on_sample_data_without_python_udfs_or_keyless_joins(
    spark, data_dir, written_plans, name
):
    result = QUERIES[name](spark, data_dir)
    assert_matches_reference_query(result, data_dir, name)
    for plan in [*written_plans, get_query_plan(result)]:
        assert not re.search(
            r"\) \w*(Python|Pandas|Arrow|CartesianProduct|NestedLoop)", plan
        )


@pytest.mark.parametrize("name", REFERENCE_QUERY_NAMES)
def test_matches_reference_on_edge_cases_with_large_data_plans(
    spark, odd_dir, as_if_large, name
):
    assert_matches_reference_query(QUERIES[name](spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(REFERENCE_QUERY_NAMES)))
def test_queries_without_reference_sql_run_on_edge_cases(
    spark, odd_dir, as_if_large, name
):
    QUERIES[name](spark, odd_dir).collect()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
