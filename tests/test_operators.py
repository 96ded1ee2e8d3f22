"""Test generic operators against brute force, with at least a third of the rows on one hot key."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from marketstar import scratch
from marketstar.operators.components import connected_components
from marketstar.operators.lookup import lookup_join
from marketstar.operators.ordered import (
    PARTITION_ID_COL,
    sort_and_index,
    with_next,
    with_previous,
    with_row_number,
    with_running_sum,
)
from marketstar.operators.time_join import time_range_join
from marketstar.operators.versions import first_per_key, latest_per_key, upsert
from marketstar.session import parallel_map
from tests.market import timestamp_at
from tests.support import rows, table


@pytest.fixture
def skewed(spark):
    """30,000 rows: a third with key 0, a third with a null key, the rest spread over 1,000 keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(30_000, numPartitions=4).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, as_if_large, skewed, how):
    dimension = spark.range(0, 1000, 2).selectExpr("id AS key", "id * 7 AS value")
    joined = lookup_join(skewed, dimension, "key", how, rows_per_piece=300)
    expected = skewed.join(dimension, "key", how)
    assert joined.columns == expected.columns
    assert rows(joined) == rows(expected)


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(
    spark, as_if_large, skewed
):
    joined = lookup_join(
        skewed, spark.range(1000).toDF("key"), "key", rows_per_piece=300
    )
    partition_sizes = Counter(rows(joined.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < 30_000 / 4


def test_ordered_operators_work_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    data = sorted(
        (rng.choice([5, 5, rng.randrange(40)]), n, rng.randrange(-9, 9))
        for n in range(900)
    )
    shuffled = table(
        spark, "key INT, seq INT, value BIGINT", rng.sample(data, len(data))
    )
    indexed = sort_and_index(shuffled, "key", "seq")
    assert max(Counter(rows(indexed, PARTITION_ID_COL)).values()) < len(data) / 4

    result = with_running_sum(
        with_row_number(indexed, "row_no"), "value", "so_far", ["key"]
    )
    result = with_running_sum(result, "value", "overall")
    result = with_next(
        with_previous(result, ["seq"], "before", ["key"]), ["seq"], "after", ["key"]
    )

    expected = []
    global_sums = iter(accumulate(value for _, _, value in data))
    for _, group in groupby(data, lambda row: row[0]):
        _, seqs, values = zip(*group)
        for lag, lead, running_sum in zip(
            (None, *seqs), (*seqs[1:], None), accumulate(values)
        ):
            expected.append(
                (len(expected) + 1, running_sum, next(global_sums), lag, lead)
            )
    assert (
        rows(result, "row_no", "so_far", "overall", "before.seq", "after.seq")
        == expected
    )


def test_with_previous_skips_empty_partitions(spark, as_if_large):
    indexed = sort_and_index(spark.range(800).withColumn("key", F.lit(1)), "key", "id")
    result = with_previous(indexed.where("id IN (0, 799)"), ["id"], "before", ["key"])
    assert rows(result.selectExpr("id", "before.id AS previous")) == [
        (0, None),
        (799, 0),
    ]


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1, 3001), 3000)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, n) for n in range(5000, 6500)),
        (7, 7),
        (-1, -2),
        (-2, -1),
    ]
    roots = dict(rows(connected_components(table(spark, "a BIGINT, b BIGINT", edges))))
    expected = {n: 1 for n in range(2, 3001)} | {
        n: 5000 for n in (*range(5001, 6500), 9000)
    }
    assert roots == expected | {-1: -2}


def test_first_and_latest_per_key_return_whole_rows_including_nulls(spark):
    versions = table(
        spark,
        "key INT, seq INT, value STRING",
        [(1, 1, "a"), (1, 2, None), (None, 1, "b")],
    )
    assert rows(latest_per_key(versions, ["key"], ["seq"])) == [
        (None, 1, "b"),
        (1, 2, None),
    ]
    assert rows(first_per_key(versions, ["key"], ["seq"])) == [
        (None, 1, "b"),
        (1, 1, "a"),
    ]


def test_upsert_applies_only_newer_changes(spark):
    schema = "key INT, seq INT, value STRING"
    stored = table(
        spark, schema, [(1, None, "old"), (2, 5, "old"), (3, 5, "old"), (4, 5, "old")]
    )
    changes = table(
        spark, schema, [(1, 1, "new"), (2, 4, "new"), (3, 5, "new"), (5, 1, "new")]
    )
    merged = upsert(stored, changes, "key", ["seq"])
    assert rows(merged, "key", "value") == [
        (1, "new"),
        (2, "old"),
        (3, "old"),
        (4, "old"),
        (5, "new"),
    ]


def test_scratch_uses_configured_folder_and_scope_deletes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped = get_input_paths(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped = parallel_map(
            spark,
            lambda n: get_input_paths(scratch.materialize(spark.range(n))),
            [1, 2],
        )
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in unscoped
    )
    assert all(path.exists() for path in unscoped)
    assert not any(path.exists() for paths in scoped for path in paths)


def test_missing_shared_folder_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "runs_on_one_machine", lambda _: False)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.marketstar.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.get_shared_folder(spark)


@pytest.mark.parametrize("hours_apart", [5, 13])
def test_time_range_join_matches_brute_force_with_hot_key(
    spark, as_if_large, hours_apart
):
    def make_events(minutes: list[int]):
        records = [
            (n, n % 10 // 9, timestamp_at(m / 60)) for n, m in enumerate(minutes)
        ]
        return table(spark, "n INT, product INT, fetched_at TIMESTAMP", records)

    left = [n % 50 for n in range(60)] + [-720]
    right = [60 * hours_apart + 7 * n for n in range(80)] + [720, 0]
    pairs = time_range_join(
        make_events(left),
        make_events(right),
        ["product"],
        "fetched_at",
        timedelta(hours=12),
        16,
    )
    assert rows(pairs.select("left.n", F.col("right.n").alias("m"))) == [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if i % 10 // 9 == j % 10 // 9 and abs(a - b) <= 720
    ]
