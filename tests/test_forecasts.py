"""Forecast invariants, time series gap filling and backtest accuracy."""

import math
import random
from statistics import fmean

import pytest
from marketstar.operators.forecast import build_dense_series, forecast, build_histories
from marketstar.plans import forecasts
from marketstar.queries import predictions, reports
from tests.market import make_product_fact
from tests.support import rows, table

TOTALS_SCHEMA = "series INT, period INT, total_sold BIGINT"


def compute_forecasts(spark, histories, **options) -> list[tuple]:
    """Return each history's point forecast and prediction interval. Histories end at period -1."""
    totals = [
        (n, t - len(ys), y)
        for n, ys in enumerate(histories)
        for t, y in enumerate([*ys, 12345])
    ]
    forecast_df = forecast(
        build_histories(table(spark, TOTALS_SCHEMA, totals), ["series"], "period"),
        **options
    )
    return [
        row[2:]
        for row in rows(forecast_df, "series", "period", *forecasts.FORECAST_COLUMNS)
    ]


def random_histories(seed, count=300):
    rng = random.Random(seed)
    lengths = (rng.randint(1, 9) for _ in range(count))
    return [
        [rng.choice([0, rng.randrange(10 ** rng.randint(1, 6))]) for _ in range(n)]
        for n in lengths
    ]


def test_constant_history_forecasts_the_same_value(spark):
    assert compute_forecasts(spark, [[7], [7] * 4, [0] * 6]) == [
        (7, None, None),
        (7, 7, 7),
        (0, 0, 0),
    ]


def test_doubling_a_history_doubles_its_forecast(spark):
    histories = random_histories(2)
    doubled = compute_forecasts(spark, [[2 * y for y in ys] for ys in histories])
    assert doubled == [
        tuple(x and 2 * x for x in row) for row in compute_forecasts(spark, histories)
    ]


def test_forecast_exceeds_mean_for_increasing_history(spark):
    histories = [
        ys for ys in map(sorted, map(set, random_histories(3, 3000))) if len(ys) > 1
    ]
    histories += [[1, 2, 3, 10**power] for power in (9, 11, 15, 18)]
    assert all(
        estimate > fmean(ys)
        for ys, (estimate, _, _) in zip(histories, compute_forecasts(spark, histories))
    )


def test_series_are_zero_filled_through_global_last_complete_period(spark):
    totals_df = table(spark, TOTALS_SCHEMA, [(1, 1, 5), (1, 3, None), (2, 5, 9)])
    assert rows(build_dense_series(totals_df, ["series"], "period")) == [
        (1, 1, 1, 5, False),
        (1, 2, 2, 0, True),
        (1, 3, 3, 0, False),
        (1, 4, 4, 0, True),
    ]


def test_backtest_accuracy_is_comparable_to_naive_baseline(spark, data_dir):
    summary = forecasts.summarize_backtest(
        predictions.forecast_backtest(spark, data_dir)
    ).first()
    assert summary.forecasts > 1500
    assert summary.mean_error <= 1.2 * summary.naive_mean_error
    assert summary.band_coverage >= 0.7
