import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketstar.llm import queries
from marketstar.llm.mixing import (
    MixConfig,
    compute_mix_spans,
    mix_documents,
    cyclic_weights,
    allocate_sainte_lague,
    with_targets,
)
from tests.llm.corpus import to_arrow_table, documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, rows, table

RECIPE = MixConfig(
    cyclic_weights(5, 2, 1), budget=1.5, epochs=2, block_words=8, shards=4
)
SOURCES = ["B", "a", "a", "é", None, None]
CORPUS = [(n, generate_text(n, 5 + n % 40), "en", SOURCES[n % 6]) for n in range(240)]


def reference_apportionment(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[max(range(len(votes)), key=lambda i: votes[i] / (2 * seats[i] + 1))] += 1
    return seats


def reference_capped_allocation(weights, capacities, total):
    capped = set()
    while True:
        uncapped_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        scale = Fraction(total - sum(capacities[i] for i in capped)) / uncapped_weight
        over_capacity = {i for i, w in enumerate(weights) if scale * w > capacities[i]}
        if over_capacity <= capped:
            return [
                float(min(scale * w, capacity))
                for w, capacity in zip(weights, capacities)
            ]
        capped |= over_capacity


@pytest.mark.parametrize("parties", [1, 6, 40])
def test_sainte_lague_allocation_matches_reference(spark, parties):
    votes = [
        45,
        *random.Random(parties).choices([0, 1, 3, 5, 9, 15, 50], k=parties - 1),
    ]
    input_df = table(spark, "party BIGINT, votes BIGINT", enumerate(votes))
    seats_by_party = [
        seats for _, seats in rows(allocate_sainte_lague(input_df, list(range(120))))
    ]
    assert list(map(list, zip(*seats_by_party))) == [
        reference_apportionment(votes, n) for n in range(120)
    ]


def test_redistributes_budget_exceeding_source_capacity(spark):
    def compute_targets(weights, capacities):
        input_df = table(
            spark, "weight DOUBLE, capacity BIGINT", zip(weights, capacities)
        )
        return [row.target for row in with_targets(input_df, 100).collect()]

    assert compute_targets([5, 2, 1, 0], [10, 50, 1000, 9]) == [10, 50, 40, 0]
    assert compute_targets([1, 1], [3, 4]) == [3, 4]


def test_sample_mix_matches_brute_force(spark, small_data_dir):
    hashed_df = queries.read(spark, small_data_dir).withColumn(
        "draw", F.xxhash64(F.lit(0), "doc_id", "text")
    )
    by_source = {}
    for source, _, doc_id, text in rows(hashed_df, "source", "draw", "doc_id", "text"):
        by_source.setdefault(source, {})[doc_id] = len(text.encode().split())
    sizes = [sum(doc_sizes.values()) for doc_sizes in by_source.values()]
    weights = [(5, 2, 1)[n % 3] for n in range(len(sizes))]
    targets = reference_capped_allocation(
        weights, [2 * size for size in sizes], 1.5 * sum(sizes)
    )
    block_counts = reference_apportionment(targets, math.ceil(1.5 * sum(sizes) / 64))
    expected = []
    for doc_sizes, size, target, num_blocks in zip(
        by_source.values(), sizes, targets, block_counts
    ):
        word_doc_ids = [
            doc_id for doc_id, length in doc_sizes.items() for _ in range(length)
        ] * 2
        sampled_counts = Counter(word_doc_ids[: 64 * num_blocks])
        expected += [
            (doc_id, doc_sizes[doc_id], size, target, sampled_counts[doc_id])
            for doc_id in doc_sizes
        ]
    assert_same_rows(
        queries.source_mix(spark, small_data_dir).drop("source"),
        to_arrow_table(expected),
    )


def test_handles_high_cardinality_sources_with_hot_key(spark, as_if_large):
    corpus = spark.range(150_000).selectExpr(
        "id AS doc_id",
        "repeat('a ', 1 + id % 40) AS text",
        "if(id % 3 = 0, '', id || '') source",
    )
    by_source = (
        compute_mix_spans(corpus, RECIPE)
        .groupBy("source", "target")
        .sum("taken", "size")
    )
    totals = by_source.toDF("source", "target", "taken", "words").toPandas()
    assert len(totals) == 100_001 and (totals.taken <= 2 * totals.words).all()
    assert totals.target.sum() == pytest.approx(1.5 * totals.words.sum())
    assert (
        (totals.taken - totals.target).abs() <= RECIPE.block_words + totals.target / 20
    ).all()


def test_sample_mix_meets_source_targets(spark, data_dir):
    mix = queries.source_mix(spark, data_dir).toPandas()
    sources = mix.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (sources.taken - sources.target).abs() <= queries.MIX_CONFIG.block_words
    ).all()
    assert (mix.taken <= 2 * mix["size"]).all()
    uncapped = sources.target < 2 * sources["size"]
    weights = [(5, 2, 1)[n % 3] for n in range(len(sources))]
    assert (sources.target / weights)[uncapped].round(6).nunique() == 1


def test_shards_get_whole_blocks_regardless_of_partitioning(spark, as_if_large):
    corpus = documents(spark, CORPUS)
    mix = compute_mix_spans(corpus, RECIPE)
    assert_same_rows(
        mix.drop("spans"),
        compute_mix_spans(corpus.repartition(5), RECIPE).drop("spans"),
    )
    quotas = rows(
        mix.selectExpr("source", "inline(spans)")
        .groupBy("shard", "source")
        .sum("words")
    )
    assert all(words % 8 == 0 for shard, _, words in quotas if shard < 3)
    for source in set(SOURCES):
        words_per_shard = [words for _, name, words in quotas if name == source]
        assert (
            len(words_per_shard) == 4
            and max(words_per_shard) - min(words_per_shard) <= 16
        )


def test_document_copy_counts_approximate_sampled_spans(spark):
    corpus = documents(spark, CORPUS)
    mixed_df = mix_documents(corpus, RECIPE)
    assert mixed_df.columns == corpus.columns
    copy_counts = Counter(doc_id for (doc_id,) in rows(mixed_df, "doc_id"))
    for doc_id, size, sampled_words in rows(
        compute_mix_spans(corpus, RECIPE), "doc_id", "size", "taken"
    ):
        assert abs(copy_counts[doc_id] * size - sampled_words) <= size / 2


def test_mix_includes_all_edge_case_rows(spark):
    mix = compute_mix_spans(documents(spark, edge_case_rows()), RECIPE)
    sizes = sorted(len((text or "").split()) for _, text, *_ in edge_case_rows())
    assert [size for (size,) in rows(mix, "size")] == sizes
    assert rows(mix.select("source", "source_size", "target").distinct()) == [
        (None, 60_000, 89_940.0),
        ("a", 80, 160.0),
        ("b", 40, 80.0),
    ]
    assert mix.where("size = 0 AND taken > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert compute_mix_spans(documents(spark, []), RECIPE).collect() == []
