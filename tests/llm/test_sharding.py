import random
import zlib
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from marketstar.llm import queries
from marketstar.llm.sharding import (
    fit_shard_tree,
    build_shard_manifest,
    with_shard,
    write_shards,
)
from tests.llm.corpus import documents, edge_case_rows
from tests.support import rows


def shard_bytes(manifest_df) -> list[int]:
    return [size for _, size in rows(manifest_df.groupBy("shard").sum("size"))]


def assert_contiguous_slots(manifest_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(manifest_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_sample_is_split_into_sixteen_balanced_shards(spark, data_dir):
    manifest_df = queries.document_shards(spark, data_dir)
    texts = rows(queries.read(spark, data_dir), "doc_id", "text")
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in texts
    ]
    assert rows(manifest_df, "doc_id", "size", "text_crc32") == expected
    sizes = shard_bytes(manifest_df)
    max_doc_size = max(size for _, size, _ in expected)
    assert len(sizes) == 16 and all(
        abs(size - sum(sizes) / 16) <= max_doc_size for size in sizes
    )
    assert_contiguous_slots(manifest_df)


def test_hot_key_is_split_to_target_shard_size(spark, as_if_large):
    skewed_df = documents(spark, [(n, "x" * 99, "en", "hot") for n in range(1000)])
    tree = fit_shard_tree(skewed_df, ["lang", "source"], target_bytes=20_000)
    sizes = shard_bytes(build_shard_manifest(skewed_df, tree))
    assert len(sizes) == 5 and all(abs(size - 20_000) <= 200 for size in sizes)


def test_splits_widest_dimension_and_writes_shards(spark, tmp_path):
    grid_df = documents(spark, [(n, "text") for n in range(400)])
    x = F.col("doc_id") % 20
    y = F.floor(F.col("doc_id") / 20)
    write_shards(
        grid_df, fit_shard_tree(grid_df, [x, y], min_shards=4), f"{tmp_path}/out"
    )
    written_df = spark.read.parquet(f"{tmp_path}/out")
    quadrants_df = written_df.select("shard", x >= 10, y >= 10).distinct()
    assert rows(quadrants_df) == [
        (0, False, False),
        (1, False, True),
        (2, True, False),
        (3, True, True),
    ]
    assert sorted(written_df.columns) == sorted(grid_df.columns)


def test_all_edge_case_rows_are_assigned_to_shards(spark):
    input_df = documents(spark, edge_case_rows())
    non_finite_col = F.expr(
        "CASE doc_id WHEN 900 THEN double('nan') WHEN 901 THEN double('inf') END"
    )
    tree = fit_shard_tree(
        input_df, [*queries.shard_dimensions(), non_finite_col], min_shards=3
    )
    manifest_df = build_shard_manifest(input_df, tree)
    assert [size for (size,) in rows(manifest_df, "size")] == sorted(
        len(text or "") + 1 for _, text, *_ in edge_case_rows()
    )
    assert rows(manifest_df.where("text_crc32 IS NULL"), "doc_id") == [(None,), (900,)]
    assert manifest_df.where("shard NOT BETWEEN 0 AND 2").isEmpty()
    assert_contiguous_slots(manifest_df)
    assert rows(with_shard(input_df, tree).drop("shard")) == rows(
        input_df.drop("shard")
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        build_shard_manifest(
            empty_df, fit_shard_tree(empty_df, ["source"], 100, 2)
        ).collect()
        == []
    )


def test_deep_tree_can_be_planned_and_keeps_shards_balanced(spark):
    input_df = documents(spark, [(n, "x" * 9, "en", f"s{n % 7}") for n in range(2560)])
    tree = fit_shard_tree(input_df, ["source", "doc_id"], min_shards=256)
    counts = [
        count for _, count in rows(with_shard(input_df, tree).groupBy("shard").count())
    ]
    assert len(counts) == 256 and max(counts) - min(counts) <= 2


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = random.Random(0)
    xs, ys = ([0, 4096, *rng.sample(range(1, 4096), 198)] for _ in range(2))
    points = list(zip(xs, ys, rng.choices(range(1, 50), k=200)))

    def split_into_leaves(node_points, num_leaves):
        if num_leaves == 1:
            return [node_points]
        axis = max(
            (0, 1),
            key=lambda a: max(p[a] for p in node_points)
            - min(p[a] for p in node_points),
        )
        node_points, num_left = (
            sorted(node_points, key=lambda point: point[axis]),
            num_leaves - num_leaves // 2,
        )
        sizes = [size for *_, size in node_points]
        midpoints = (
            cumulative_size - size / 2
            for cumulative_size, size in zip(accumulate(sizes), sizes)
        )
        split_index = sum(
            midpoint <= sum(sizes) * num_left / num_leaves for midpoint in midpoints
        )
        return split_into_leaves(
            node_points[:split_index], num_left
        ) + split_into_leaves(node_points[split_index:], num_leaves // 2)

    input_df = documents(
        spark, [(10_000 * x + y, "x" * (size - 1)) for x, y, size in points]
    )
    dimensions = [F.floor(F.col("doc_id") / 10_000), F.col("doc_id") % 10_000]
    sharded_df = with_shard(
        input_df, fit_shard_tree(input_df, dimensions, min_shards=queries.NUM_SHARDS)
    )
    expected = enumerate(split_into_leaves(points, queries.NUM_SHARDS))
    assert rows(sharded_df, "shard", "doc_id") == sorted(
        (shard, 10_000 * x + y)
        for shard, leaf_points in expected
        for x, y, _ in leaf_points
    )
