"""Tests for loaded tables after corrections that withdraw records."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from marketstar.jobs.withdrawals import apply_withdrawals
from marketstar.schema import BRAND
from tests.market import (
    DAY,
    make_detail_response,
    make_product_fact,
    item,
    make_listing_response,
)
from tests.support import rows, make_star
from tests.test_publishing import FakeKafkaBroker, brands

DAYS = [DAY + timedelta(days=n) for n in range(8)]
OVERLONG_VALUE = "x" * 21


def test_withdrawals_revert_or_remove_records_published_to_kafka(spark, tmp_path):
    publisher = FakeKafkaBroker(
        spark, f"{tmp_path}/journal", defaultdict(list)
    ).publisher
    for day, records in [
        (0, [(1, "old")]),
        (1, [(1, "wrong"), (2, "wrong")]),
        (1, [(3, "new")]),
    ]:
        publisher.publish(brands(spark, records, DAYS[day]))
    result = apply_withdrawals(
        publisher, make_star(spark, {}), f"{tmp_path}/target"
    ).read(BRAND)
    assert rows(result, *BRAND.columns, "outcome") == [
        (1, "old", "reverted"),
        (2, None, "removed"),
    ]
