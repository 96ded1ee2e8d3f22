from collections import Counter

import pytest

import corpus_pipeline
from marketstar.llm import queries
from marketstar.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import rows

STAGES = dict(corpus_pipeline.STAGES)


def test_sharded_output_reflects_all_stages(spark, small_data_dir):
    sharded_df = corpus_pipeline.run(spark, small_data_dir)
    assert sharded_df.columns == [*queries.read(spark, small_data_dir).columns, "shard"]
    assert {shard for (shard,) in rows(sharded_df, "shard")} <= set(range(16))
    copy_counts = Counter(rows(sharded_df, "doc_id"))
    assert set(copy_counts.values()) == {1, 2}
    duplicates_df = queries.near_duplicate_classes(spark, small_data_dir).where(
        "NOT kept"
    )
    contaminated_df = queries.benchmark_leaks(spark, small_data_dir).where(
        "contaminated"
    )
    for removed_df in (duplicates_df, contaminated_df):
        assert rows(removed_df) and not copy_counts.keys() & set(
            rows(removed_df, "doc_id")
        )


def test_language_stage_keeps_sample_documents(spark, data_dir):
    sample_df = queries.read(spark, data_dir)
    assert (
        STAGES["language"](spark, sample_df, data_dir).count()
        >= 0.995 * sample_df.count()
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language", [None, 1, 2, 3, 903, 904, 904, 905, 905]),
        ("near_duplicates", [None, None, 1, 3, 900, 901, 902, 903, 904, 905, 905]),
        ("decontamination", [None, None, 1, 2, 900, 901, 902, 903, 904, 904, 905, 905]),
        ("shards", [None, None, 1, 2, 3, 900, 901, 902, 903, 904, 904, 905, 905]),
    ],
)
def test_stage_handles_edge_case_rows(spark, small_data_dir, name, expected):
    benchmark_text = queries.read(spark, small_data_dir, "benchmark").first().text
    docs = [
        (1, generate_text(1, 99), "en", "a"),
        (2, generate_text(1, 98), "en", "b"),
        (3, benchmark_text, "en", "a"),
    ]
    docs = documents(spark, docs + edge_case_rows())
    result_df = materialize(STAGES[name](spark, docs, small_data_dir))
    assert sorted(result_df.columns) == sorted(docs.columns)
    assert [doc_id for (doc_id,) in rows(result_df, "doc_id")] == expected
    assert set(rows(result_df.drop("shard"))) <= set(rows(docs.drop("shard")))


def test_mix_stage_repeats_edge_case_rows_unchanged(spark, small_data_dir):
    input_df = documents(spark, edge_case_rows())
    copy_counts = Counter(rows(STAGES["mix"](spark, input_df, small_data_dir)))
    assert copy_counts and all(
        n <= 2 * rows(input_df).count(row) for row, n in copy_counts.items()
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, small_data_dir, name):
    assert STAGES[name](spark, documents(spark, []), small_data_dir).collect() == []
