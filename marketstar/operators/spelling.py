"""Fuzzy matching of words that are one typo apart, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators.components import connected_components
from marketstar.operators.lookup import lookup_join
from marketstar.scratch import materialize

_SINGLE_DELETIONS_SQL = """array_distinct(transform(sequence(0, length(word)),
    n -> concat(left(word, n), substr(word, n + 2))))"""
_IS_TYPO_SQL = """levenshtein(a.word, b.word) = 1 OR exists(sequence(1, length(a.word)),
    n -> overlay(a.word PLACING reverse(substr(a.word, n, 2)) FROM n) = b.word)"""


def find_spelling_corrections(words: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Map each misspelled `word` to its `correct` form, given distinct weighted words per group.

    Words that differ by one insertion, substitution or transposition match once a letter is
    deleted from one or both, so these deletions serve as blocking keys. Each word is compared
    only with the word of highest `weight` for each key, and the highest-weight word in a
    connected component is treated as correct.
    """
    node = F.struct((-F.col("weight")).alias("lightness"), "word", *group_cols).alias(
        "a"
    )
    keyed = materialize(
        words.select(*group_cols, node, F.expr(f"explode({_SINGLE_DELETIONS_SQL}) key"))
    )
    top_per_key = keyed.groupBy(*group_cols, "key").agg(
        F.min("a").alias("b"), F.count("*").alias("n")
    )
    shared_keys = materialize(top_per_key.where("n > 1").drop("n"))
    typo_pairs = lookup_join(keyed, shared_keys, [*group_cols, "key"], "inner").where(
        _IS_TYPO_SQL
    )
    return connected_components(typo_pairs.select("a", "b")).select(
        *(f"node.{name}" for name in group_cols),
        "node.word",
        F.col("root.word").alias("correct"),
    )
