from pyspark.sql import functions as F

from marketstar.llm import queries
from marketstar.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpus import (
    to_arrow_table,
    assert_matches_sql,
    documents,
    edge_case_rows,
)
from tests.support import assert_same_rows, rows


def test_sample_boilerplate_removal_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.boilerplate_removed(spark, data_dir), data_dir, "boilerplate_removed"
    )


def test_detects_boilerplate_by_distinct_site_count(spark, as_if_large):
    input_rows = [
        (n, f"Accept cookies\nown {n}\n\nOur shop", "en", f"site{n}") for n in range(2)
    ]
    input_rows += [(2, " Accept cookies\r\nAccept cookies", "en", "site2")]
    input_rows += [(n, "Our shop", "en", "site0") for n in range(3, 9)]
    input_rows += [(9, "Our shop\nAccept cookies", "en", None)]
    expected = [(n, f"own {n}\n\nOur shop", 4, 1) for n in range(2)] + [(2, "", 2, 2)]
    expected += [(n, "Our shop", 1, 0) for n in range(3, 9)] + [(9, "Our shop", 2, 1)]
    expected += [
        (i, t, 0 if t is None else t.count("\n") + 1, 0)
        for i, t, *_ in edge_case_rows()
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, input_rows + edge_case_rows()), min_sites=3
    )
    assert_same_rows(cleaned_df, to_arrow_table(expected))


def test_site_counts_are_exact_near_threshold(spark):
    lines_df = spark.range(900, 1100).withColumnRenamed("id", "line")
    site = F.expr("explode(transform(sequence(1, line), n -> concat(line, '.', n)))")
    result_df = find_boilerplate_lines(
        lines_df.withColumn("site", site), min_sites=1000, precision=8
    )
    assert rows(result_df) == [(line,) for line in range(1000, 1100)]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []
