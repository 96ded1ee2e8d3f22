"""Synthetic documents and shared helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.queries import load_reference_sql
from tests.support import assert_same_rows, run_sql, table

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row size score shard slot node cells split point draw line lines site words found
    payload fingerprint paths held_out rank window start number name taken kept _piece""".split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls and adding conflicting columns."""
    padded = [(*row, None, None, None)[:4] for row in rows]
    return with_conflicting_columns(table(spark, SCHEMA, padded))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def generate_text(
    seed: int, words: int, syllables: str = "ba ke di lo mu ra se ti no vu pa ge"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, and duplicate rows and IDs."""
    duplicate_row = (904, generate_text(904, 30), "en", "a")
    return [
        (900, None, "en", "a"),
        (901, "", None, None),
        (902, " \n\t", "en", "b"),
        (903, generate_text(903, 60_000), "en", None),
        duplicate_row,
        duplicate_row,
        (905, generate_text(905, 20), None, "b"),
        (905, generate_text(906, 20), "en", "b"),
        (None, generate_text(907, 20), "en", "a"),
        (None, None, None, None),
    ]


def assert_matches_sql(actual: DataFrame, data_dir: str, query_name: str) -> None:
    expected = run_sql(data_dir, load_reference_sql(query_name))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def brute_force_components(ids: Sequence, has_edge) -> list[tuple]:
    """Return each row's ID, its degree, and the minimum ID in its connected component."""
    num_nodes = len(ids)
    neighbors = [
        [j for j in range(num_nodes) if j != i and has_edge(i, j)]
        for i in range(num_nodes)
    ]
    component_ids = {}
    for start in sorted(range(num_nodes), key=lambda i: (ids[i] is None, ids[i])):
        stack = [start]
        while stack:
            i = stack.pop()
            if i not in component_ids:
                component_ids[i] = ids[start]
                stack += neighbors[i]
    return [(ids[i], len(neighbors[i]), component_ids[i]) for i in range(num_nodes)]


def to_arrow_table(rows: Sequence[tuple]) -> pa.Table:
    return pa.table({str(i): column for i, column in enumerate(zip(*rows))})
