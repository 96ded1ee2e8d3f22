"""Tests for benchmark decontamination. All questions and documents are synthetic."""

import random
import re

from marketstar.llm import decontamination, queries
from marketstar.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    decontaminate,
    find_leaks,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, table

TEMPLATE = (
    "{0} walks {1} {2} to the market, where {3} sells {4} ripe pears to {5} for a fair price."
    " How far did {6} walk before noon?"
)
QUESTION = TEMPLATE.format("Maria", 12, "km", "Tom", 3, "Maria", "Maria")
SHORT_QUESTION = "name the largest moon of saturn"


def make_benchmark(spark, *texts):
    return with_conflicting_columns(
        table(spark, "item_id BIGINT, text STRING", enumerate(texts))
    )


def test_sample_leaks_match_substring_search(spark, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for (text,) in rows(queries.read(spark, data_dir, "benchmark"), "text")
    ]
    texts = {
        i: normalize(text)
        for i, text in rows(queries.read(spark, data_dir), "doc_id", "text")
    }
    contaminated_ids = {
        i for i, text in texts.items() if any(item in text for item in items)
    }
    actual = rows(queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
    assert contaminated_ids and actual == [
        (i, i in contaminated_ids) for i in sorted(texts)
    ]


def test_detects_slot_substitutions_only_when_consistent(spark, as_if_large):
    passages = [
        QUESTION,
        QUESTION.upper().replace(",", " —"),
        TEMPLATE.format(
            "Li Wei", "1,250", "miles", "Omar", "seven", "Li Wei", "Li Wei"
        ),
        SHORT_QUESTION.title(),
        TEMPLATE.format("Ann", 5, "miles", "Bob", 9, "Cy", "Dee"),
        TEMPLATE.format("Ann", 5, "miles", "Ann", 9, "Ann", "Ann"),
        " ".join(QUESTION.split()[:9]),
        " ".join(map(str, range(40))) + " too short",
    ]
    input_rows = [
        (i, f"{generate_text(i, 30)} {text} {generate_text(i + 50, 30)}")
        for i, text in enumerate(passages)
    ]
    benchmark_df = make_benchmark(
        spark,
        QUESTION,
        SHORT_QUESTION,
        "too short",
        "1 2 3 4 5 6 7 8 9 x"[::-1],
        None,
        "",
    )
    leaks_df = find_leaks(documents(spark, input_rows), benchmark_df).selectExpr(
        "key.id", "item_id", "verbatim"
    )
    assert rows(leaks_df) == [
        (0, 0, True),
        (1, 0, True),
        (2, 0, False),
        (3, 1, True),
        (7, 2, True),
    ]


def test_detects_short_unsegmented_and_slot_heavy_items(spark):
    race_template = "{} ran {} {} in {} {} and {} ran {} {} in {} {}. Who ran faster?"
    items = [
        "Who wrote Paradise Lost?",
        "小明有5个苹果，吃了2个，还剩下几个苹果？",
        race_template.format(
            "Tom", 5, "km", 20, "minutes", "Ann", 8, "km", 30, "minutes"
        ),
    ]
    passages = [
        items[0],
        f"请回答{items[1]}谢谢",
        items[1].replace("5", "18").replace("2", "7"),
        race_template.format(
            "Li", 3, "miles", 1, "hours", "Omar", 7, "miles", 2, "hours"
        ),
        "Who wrote Other Poems?",
        "小明有很多朋友。",
    ]
    input_rows = [
        (i, f"{generate_text(i, 9)} {text} {generate_text(i + 50, 9)}")
        for i, text in enumerate(passages)
    ]
    leaks_df = find_leaks(documents(spark, input_rows), make_benchmark(spark, *items))
    assert rows(leaks_df.selectExpr("key.id", "item_id", "verbatim")) == [
        (0, 0, True),
        (1, 1, True),
        (2, 1, False),
        (3, 2, False),
    ]


def test_random_slot_substitutions_match_brute_force(spark):
    template = "{} gave {} pears to {} and then {} took {} back from {}"
    rng = random.Random(0)
    names = ["Ann", "Ann Lee", "Bo Lee", "Cy"]
    numbers = ["7", "1,250", "nine"]

    def sample_slot_values():
        return [rng.choice(numbers if slot in (1, 4) else names) for slot in range(6)]

    def is_consistent(item, passage):
        bindings = set()
        for slot, (item_value, passage_value) in enumerate(zip(item, passage)):
            words = re.findall(r"\w+", passage_value)
            views = {"head": words[0], "tail": words[-1], "whole": passage_value}
            reliable_views = {0: ["tail"], 5: ["head"]}.get(slot, views)
            bindings |= {(view, item_value, views[view]) for view in reliable_views}
            bindings |= (
                {("name", passage_value, item_value)} if item_value in names else set()
            )
        return len(bindings) == len({binding[:2] for binding in bindings})

    items = [sample_slot_values() for _ in range(12)]
    passages = [sample_slot_values() for _ in range(150)]
    input_rows = [
        (i, f"so {template.format(*values)} again") for i, values in enumerate(passages)
    ]
    replacements = dict(
        zip(names + numbers, ["Di", "Ed Fox", "Gus", "Hal", "2", "3", "4"])
    )
    benchmark_df = make_benchmark(
        spark, *(template.format(*map(replacements.get, values)) for values in items)
    )
    expected_counts = [
        sum(is_consistent(item, passage) for item in items) for passage in passages
    ]
    assert 0 in expected_counts and max(expected_counts) > 1
    result_df = detect_contamination(documents(spark, input_rows), benchmark_df)
    assert rows(result_df, "doc_id", "n_items") == list(enumerate(expected_counts))


def test_checks_first_slot_when_preceded_by_heading(spark):
    slot_values = [("Ann", 5, "km", "Bob", 9, name, name) for name in ("Ann", "Cy")]
    input_rows = [
        (i, f"Next Question: {TEMPLATE.format(*values)}")
        for i, values in enumerate(slot_values)
    ]
    result_df = detect_contamination(
        documents(spark, input_rows), make_benchmark(spark, QUESTION)
    )
    assert rows(result_df, "doc_id", "contaminated") == [(0, True), (1, False)]


def test_items_sharing_a_template_are_matched_once_and_all_counted(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "POSTINGS_PER_PART", 4)
    variants = [QUESTION.replace("12", str(distance)) for distance in range(10, 50)]
    substituted_question = TEMPLATE.format("Li", 900, "miles", "Omar", 8, "Li", "Li")
    input_df = documents(
        spark, [(1, substituted_question), (2, generate_text(2, 50)), (3, QUESTION)]
    )
    benchmark_df = make_benchmark(spark, *variants, SHORT_QUESTION)
    assert rows(detect_contamination(input_df, benchmark_df)) == [
        (1, True, len(variants), len(QUESTION.split())),
        (2, False, 0, 0),
        (3, True, len(variants), len(QUESTION.split())),
    ]
    hits = decontamination._BenchmarkIndex.of(benchmark_df, MatchConfig())._hits(
        input_df.where("doc_id = 1")
    )
    assert hits.count() == len(QUESTION.split()) - MatchConfig().window + 1


def test_edge_case_rows_are_checked_independently(spark):
    contaminated_rows = [
        (905, QUESTION),
        (None, QUESTION),
        (1, generate_text(1, 200_000) + " " + QUESTION),
    ] * 2
    input_df = documents(spark, edge_case_rows() + contaminated_rows)
    benchmark_df = make_benchmark(spark, QUESTION)
    benchmark_df = benchmark_df.union(benchmark_df)
    result_df = detect_contamination(input_df, benchmark_df)
    assert result_df.count() == len(edge_case_rows() + contaminated_rows)
    expected = [
        (doc_id, 1, len(QUESTION.split())) for doc_id in (None, None, 1, 1, 905, 905)
    ]
    assert (
        rows(result_df.where("contaminated"), "doc_id", "n_items", "matched_words")
        == expected
    )
    assert rows(decontaminate(input_df, benchmark_df)) == rows(
        documents(spark, edge_case_rows())
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert rows(
        detect_contamination(documents(spark, [(1, QUESTION)]), make_benchmark(spark))
    ) == [(1, False, 0, 0)]
    assert (
        detect_contamination(
            documents(spark, []), make_benchmark(spark, QUESTION)
        ).collect()
        == []
    )
