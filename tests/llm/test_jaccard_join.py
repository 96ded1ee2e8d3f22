import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketstar.llm import jaccard_join, linking, queries
from marketstar.llm.jaccard_join import (
    LshForest,
    drop_near_duplicates,
    cluster_similar_documents,
)
from tests.llm.corpus import (
    to_arrow_table,
    assert_matches_sql,
    documents,
    brute_force_components,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, rows

sets = st.lists(st.sets(st.integers(0, 9)), min_size=1, max_size=5)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@given(sets, sets)
def test_count_intersections_matches_set_intersection(left, right):
    arrays = [
        [np.array(sorted(values), np.int64) for values in side]
        for side in (left, right)
    ]
    assert linking.count_intersections(*arrays).tolist() == [
        [len(a & b) for b in right] for a in left
    ]
    assert linking.count_intersections(arrays[0], arrays[0]).tolist() == [
        [len(a & b) for b in left] for a in left
    ]


def test_sample_clusters_match_reference_sql(spark, data_dir):
    result_df = queries.near_duplicate_classes(spark, data_dir)
    assert_matches_sql(result_df, data_dir, "near_duplicate_classes")


def test_dense_clusters_chains_and_edge_cases_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    original = generate_text(0, 150)
    chain_words = generate_text(1, 400).split()
    texts = [apply_random_edits(original, n, 1 + n % 3) for n in range(70)] + [
        original
    ] * 5
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        "Two words",
        "two  WORDS\n",
        "two words more",
        "",
        apply_random_edits(edge_case_rows()[3][1], 1, 50),
    ]
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    input_rows = [*zip(ids, texts), *edge_case_rows(), (None, original)]
    shingle_sets = [shingles(row[1]) for row in input_rows]

    def has_edge(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    corpus = documents(spark, input_rows)
    forest = LshForest(recall=0.99999, trees=48)
    result_df = cluster_similar_documents(corpus, forest)
    expected = brute_force_components([row[0] for row in input_rows], has_edge)
    assert_same_rows(result_df.drop("kept"), to_arrow_table(expected))
    assert result_df.where(
        "kept <> (doc_id <=> class_id) AND doc_id IS NOT NULL"
    ).isEmpty()
    retained_ids = {
        doc_id for (doc_id,) in rows(drop_near_duplicates(corpus, forest), "doc_id")
    }
    assert retained_ids == {class_id for *_, class_id in expected}


def test_large_near_duplicate_cluster_has_bounded_tile_fanout(spark, monkeypatch):
    original_per_tile = linking._per_tile
    tiles_per_text = []

    def record_fanout(assignments_df, partner_blocks, *args):
        tiles_per_text.append(
            assignments_df.agg(F.avg(F.size(partner_blocks))).first()[0] or 0
        )
        return original_per_tile(assignments_df, partner_blocks, *args)

    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    monkeypatch.setattr(linking, "_per_tile", record_fanout)
    near_duplicates = [
        (n, apply_random_edits(generate_text(0, 200), n % 390, 1)) for n in range(400)
    ]
    corpus = documents(
        spark,
        [*near_duplicates, (400, f"{generate_text(0, 200)} {generate_text(1, 55)}")],
    )
    assert rows(drop_near_duplicates(corpus), "doc_id") == [(0,), (400,)]
    actual = rows(cluster_similar_documents(corpus), "doc_id", "n_links", "class_id")
    assert actual == [*((n, 399, 0) for n in range(400)), (400, 0, 400)]
    assert max(tiles_per_text) <= 3


@pytest.mark.parametrize(("kept_words", "searches"), [(103, 1), (84, 2)])
def test_shortens_prefixes_only_until_target_recall_is_met(
    spark, monkeypatch, kept_words, searches
):
    recalls = []

    def record_recall(stars):
        recalls.append(linking.estimated_recall(stars))
        return recalls[-1]

    monkeypatch.setattr(jaccard_join, "estimated_recall", record_recall)
    input_rows = [
        (2 * n + truncated, generate_text(n, kept_words if truncated else 104))
        for n in range(50)
        for truncated in (0, 1)
    ]
    result_df = cluster_similar_documents(documents(spark, input_rows))
    assert rows(result_df) == [(n, 1, n - n % 2, n % 2 == 0) for n in range(100)]
    assert len(recalls) == searches and recalls[-1] >= LshForest().recall


def test_rejects_forest_too_small_for_target_recall():
    with pytest.raises(ValueError, match="can't reach"):
        LshForest(threshold=0.3, trees=2).depths()


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []
