"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from marketstar.queries.catalog import discover_queries
from marketstar.schema import PRODUCT
from marketstar.sources.messages import decode_valid_records
from marketstar.sources.responses import parse_listing_items, read_crawl
from marketstar.sources.tables import read_table
from tests.market import DAY
from tests.support import get_query_plan

QUERIES = discover_queries()


def test_sales_by_brand_prunes_unused_fact_columns(spark, small_data_dir):
    plan = get_query_plan(QUERIES["sales_by_brand"](spark, small_data_dir))
    assert "ReadSchema: struct<brand_id:bigint,quantity_sold:bigint>" in plan


def test_top_products_are_limited_before_the_shuffle(spark, small_data_dir):
    plan = get_query_plan(QUERIES["top_products_per_brand"](spark, small_data_dir))
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_run_date_filter_is_pushed_down_to_scan(spark, small_data_dir):
    plan = get_query_plan(
        parse_listing_items(read_crawl(spark, small_data_dir).on([DAY]).listings)
    )
    assert f"EqualTo(as_of,{DAY})" in plan


def test_filter_on_decoded_fields_does_not_reparse_json(spark, small_data_dir):
    messages = read_table(spark, small_data_dir, "topic_messages")
    plan = get_query_plan(
        decode_valid_records(messages, [PRODUCT]).where("price > 0 AND shop_id = 1")
    )
    assert "EqualTo(topic,Product)" in plan
    assert not any(
        "from_json" in line
        for line in plan.splitlines()
        if line.startswith("Condition")
    )


@pytest.mark.parametrize("name", ["approx_best_sellers", "best_sellers_by_model"])
def test_best_seller_queries_avoid_python_udfs_and_keyless_joins(
    spark, small_data_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, small_data_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
