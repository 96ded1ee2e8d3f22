import math
from dataclasses import replace
from itertools import cycle, product

import numpy as np
import pyarrow as pa
import pytest

from marketstar.llm import linking, queries
from marketstar.llm.embedding_dedup import fit_product_codes, cluster_similar_vectors
from tests.llm.corpus import (
    to_arrow_table,
    assert_matches_sql,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def vectors(spark, input_rows):
    records = [dict(zip(SCHEMA.names, row)) for row in input_rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    )


def units(rng, count, dimensions):
    points = rng.normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_similar_pairs(count, dimensions, cosine):
    rng = np.random.default_rng(2)
    base = units(rng, count, dimensions)
    orthogonal = units(rng, count, dimensions)
    orthogonal -= base * (orthogonal * base).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def count_colliding_pairs(codes, left, right):
    left_hits, right_hits = (set(zip(*codes.passed(side))) for side in (left, right))
    return len({row for row, _ in left_hits & right_hits})


def test_decoding_returns_exactly_the_filters_above_threshold():
    codes = fit_product_codes(12, 0.98, 0.9, seed=0)
    small_codes = replace(codes, words=codes.words[:, :12], height=0.55)
    codewords = np.array(
        [np.concatenate(words) for words in product(*small_codes.words)]
    )
    transforms = zip(
        small_codes.orders, small_codes.signs, cycle(small_codes.rotations)
    )
    directions = np.vstack(
        [codewords * signs @ rotation[order] for order, signs, rotation in transforms]
    )
    assert np.allclose(np.linalg.norm(directions, axis=1), 1, atol=1e-5)
    points = units(np.random.default_rng(1), 50, 12)
    dot_products = points @ directions.T
    # Filters are decoded in single precision, so values at the threshold may round either way.
    required, allowed = (
        set(zip(*np.nonzero(dot_products >= 0.55 + eps))) for eps in (1e-6, -1e-6)
    )
    assert required and required <= set(zip(*small_codes.passed(points))) <= allowed


def test_pairs_at_threshold_collide_and_unrelated_pairs_rarely_do():
    left, right = make_similar_pairs(1000, 64, 0.98)
    codes = fit_product_codes(64, 0.98, 0.999, seed=0)
    assert count_colliding_pairs(codes, left, right) >= 990
    assert count_colliding_pairs(codes, left, np.roll(left, 1, axis=0)) <= 5
    assert len(codes.passed(left)[0]) < 60 * len(left)


@pytest.mark.parametrize(
    "dimensions, cosine", [(6, 0.98), (7, 0.9), (20, 0.98), (300, 0.95)]
)
def test_recall_holds_across_dimensions_and_thresholds(dimensions, cosine):
    codes = fit_product_codes(dimensions, cosine, 0.99, seed=0)
    assert (
        count_colliding_pairs(codes, *make_similar_pairs(1000, dimensions, cosine))
        >= 985
    )


def test_sample_clusters_match_reference_sql(spark, data_dir):
    result_df = queries.embedding_components(spark, data_dir)
    assert_matches_sql(result_df, data_dir, "embedding_components")


def test_dense_clusters_chains_and_edge_cases_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    rng = np.random.default_rng(3)
    centroid, chain_start = np.eye(32)[:2]
    points = [centroid + 0.025 * rng.normal(size=32) for _ in range(90)]
    points += [
        math.cos(a) * chain_start + math.sin(a) * np.eye(32)[2]
        for a in np.arange(0, 3, 0.15)
    ]
    input_rows = [(n, point.tolist(), n % 7 // 6) for n, point in enumerate(points)]
    base = centroid.tolist()
    input_rows += [
        (200, base, 0),
        (200, base, 0),
        (201, base, 0),
        (None, base, 0),
        (202, base, None),
    ]
    input_rows += [
        (203, [1e200 * x for x in base], 0),
        (204, base[:5], 0),
        (205, [2.0, 0, 0, 0, 0], 0),
    ]
    input_rows += [(206, [1.0] * 50_000, 0), (207, [1.0] * 49_999 + [2.0], 0)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    input_rows += [(300 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]

    def normalize(vector):
        values = np.array(vector or [0], float)
        is_valid = np.isfinite(values).all() and values.any()
        return values / math.hypot(*values) if is_valid else None

    unit_vectors = [
        normalize(vector) if label is not None else None
        for _, vector, label in input_rows
    ]

    def has_edge(i, j):
        a, b = unit_vectors[i], unit_vectors[j]
        comparable = a is not None and b is not None and len(a) == len(b)
        return comparable and input_rows[i][2] == input_rows[j][2] and a @ b >= 0.98

    result_df = cluster_similar_vectors(vectors(spark, input_rows)).drop("kept")
    assert_same_rows(
        result_df,
        to_arrow_table(
            brute_force_components([row[0] for row in input_rows], has_edge)
        ),
    )


def test_anisotropic_vectors_keep_full_recall_with_few_candidate_pairs(
    spark, monkeypatch
):
    original_seats = linking._seats
    candidate_counts = []

    def record_candidate_count(*args):
        bucket_sizes = original_seats(*args).groupBy("family").count()
        candidate_counts.append(
            bucket_sizes.selectExpr("sum(count * (count - 1) / 2)").first()[0]
        )
        return original_seats(*args)

    def rotate_randomly(points, cosine):
        orthogonal = units(rng, *points.shape)
        orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        return cosine * points + math.sqrt(1 - cosine**2) * orthogonal

    rng, (mean_axis, orthogonal_axis) = np.random.default_rng(4), np.eye(64)[:2]
    anisotropic = rotate_randomly(np.tile(mean_axis, (2000, 1)), math.sqrt(0.7))
    chain = [
        math.cos(a) * mean_axis + math.sin(a) * orthogonal_axis
        for a in (0.05, 0.2, 0.35, 0.5, 0.65)
    ]
    points = np.vstack([anisotropic, rotate_randomly(anisotropic[:200], 0.981), chain])
    input_df = vectors(
        spark, [(n, point.tolist(), 0) for n, point in enumerate(points)]
    )
    monkeypatch.setattr(linking, "_seats", record_candidate_count)
    actual = rows(cluster_similar_vectors(input_df), "vec_id", "n_links")
    assert actual == list(enumerate((points @ points.T >= 0.98).sum(axis=1) - 1))
    assert candidate_counts[-1] < len(points)


def test_handles_2d_vectors_and_empty_input(spark):
    input_df = vectors(
        spark, [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [0.0, 1.0], 0)]
    )
    assert rows(cluster_similar_vectors(input_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    assert cluster_similar_vectors(vectors(spark, [])).collect() == []
