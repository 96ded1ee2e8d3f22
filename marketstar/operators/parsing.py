"""Evaluate expensive parsing expressions once per row, using Spark code generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marketstar.functions.sql_text import unpack_sql
from marketstar.operators.sizing import spread_for_parsing


def apply_parse_steps(
    df: DataFrame,
    keep_cols: Sequence[str],
    steps: Sequence[Mapping[str, str]],
    result_sql: str,
) -> DataFrame:
    """Apply `steps` and return `keep_cols` plus the fields of the struct `result_sql`.

    Each step defines named SQL expressions that later steps and `result_sql` can reference. It is a
    separate projection, which Spark compiles and evaluates once however often its values are used.
    """
    df = spread_for_parsing(df)
    for step in steps:
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in step.items()))
    return df.selectExpr(*keep_cols, f"{result_sql} AS _result").selectExpr(
        *keep_cols, unpack_sql("_result")
    )
