"""Boilerplate removal: drop lines that appear on many different sites.

A line repeated within one site may be real content, while a line repeated across many sites is
typically a cookie notice or a menu. Lines are therefore filtered by their distinct site count,
estimated with one HyperLogLog sketch per line hash. Sketches are built within each task and merged
by aggregation, so a line that appears on every page costs only one sketch per task. Exact counts
are computed only for lines whose estimate is within the error margin of the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.columns import pack_rows_with_key, row_key
from marketstar.operators.lookup import lookup_join
from marketstar.scratch import materialize

_MARGIN_STANDARD_ERRORS = 5


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 5,
    site_col: str = "source",
    precision: int = 10,
) -> DataFrame:
    """Remove boilerplate lines and return each row's `doc_id`, `text`, `n_lines` and `n_removed`.

    A line is removed from every document if it appears on at least `min_sites` distinct sites.
    Texts are split on line feeds, and lines are trimmed and compared by a 64-bit hash. Each sketch
    has 2 ** `precision` registers.

    Blank lines are always kept. A null text stays null and has no lines; an empty text has one.
    Documents with a null site are cleaned but do not add to site counts, and duplicate rows do not
    inflate them. Every input row produces one output row, including duplicates and rows with a null
    id. Long texts and lines are not truncated, other columns are not read, and empty input produces
    empty output.
    """
    line_hashes = materialize(
        documents.select(
            row_key().alias("key"),
            F.col(site_col).cast("string").alias("site"),
            F.transform(F.split("text", "\n"), _hash_line).alias("lines"),
        )
    )
    occurrences = line_hashes.select(
        "key", "site", F.posexplode("lines").alias("place", "line")
    )
    occurrences = occurrences.where("line IS NOT NULL")
    boilerplate = materialize(find_boilerplate_lines(occurrences, min_sites, precision))
    removals = (
        lookup_join(occurrences.drop("site"), boilerplate, "line", "left_semi")
        .groupBy("key")
        .agg(F.collect_set("place").alias("removed"))
    )
    annotated = pack_rows_with_key(documents.select("doc_id", "text")).join(
        removals, "key", "left"
    )
    annotated = annotated.selectExpr(
        "row.doc_id",
        r"split(row.text, '\n') AS lines",
        "coalesce(removed, array()) AS removed",
    )
    retained_positions_expr = "array_except(sequence(0, size(lines) - 1), removed)"
    return annotated.selectExpr(
        "doc_id",
        rf"array_join(transform({retained_positions_expr}, place -> lines[place]), '\n') AS text",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "bigint(size(removed)) AS n_removed",
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, precision: int = 10
) -> DataFrame:
    """Return the `line` hashes that occur with at least `min_sites` distinct `site` values."""
    line_sites = occurrences.select("line", "site").where("site IS NOT NULL")
    sketches = line_sites.groupBy("line").agg(
        F.hll_sketch_agg("site", precision).alias("sketch")
    )
    margin = _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    lower_bound = math.floor(min_sites * (1 - margin))
    upper_bound = math.ceil(min_sites * (1 + margin))
    estimates = materialize(
        sketches.select("line", F.hll_sketch_estimate("sketch").alias("sites")).where(
            F.col("sites") >= lower_bound
        )
    )
    borderline = estimates.where(F.col("sites") < upper_bound).select("line")
    exact_counts = (
        lookup_join(line_sites, borderline, "line", "left_semi")
        .distinct()
        .groupBy("line")
        .count()
    )
    confirmed = exact_counts.where(F.col("count") >= min_sites).select("line")
    return (
        estimates.where(F.col("sites") >= upper_bound).select("line").union(confirmed)
    )


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\x0b\x0c\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))
