"""Tests for models and estimates: holdout accuracy, guarantees, and edge cases."""

import math
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketstar.models.brand_names import BrandModel, predict_listed_brands
from marketstar.models.demand import DemandModel, predict_demand, build_features
from marketstar.models.segments import segment_shops
from marketstar.plans import delivery, estimates
from marketstar.plans.product_models import best_sellers_by_model
from marketstar.schema import BRAND, PRODUCT, SHOP
from marketstar.sources.responses import LISTINGS, parse_listing_items, read_feed
from marketstar.sources.tables import read_star
from tests.market import DAY, NAN, timestamp_at, make_product_fact, make_shop_row
from tests.support import assert_same_rows, rows, run_sql, make_star, table


def test_demand_model_outperforms_mean_baseline(spark, tmp_path, data_dir):
    star = read_star(spark, data_dir)
    model_dir = str(tmp_path)
    predictions = predict_demand(star.products, star.dates, model_dir)
    metrics = spark.read.parquet(f"{model_dir}/error").first()
    assert metrics.held_out > 1000 and metrics.error <= 0.95 * metrics.error_of_mean

    reloaded = DemandModel.load(spark, model_dir).predict(
        build_features(star.products, star.dates)
    )
    assert rows(reloaded, "product_id", "predicted") == rows(
        predictions, "product_id", "predicted"
    )


def test_demand_predictions_ignore_holdout_labels_and_row_order(
    spark, tmp_path, small_data_dir
):
    star = read_star(spark, small_data_dir)
    quantity = F.expr("if(product_id % 5 = 0, 1, quantity_sold)")
    altered = star.products.withColumn("quantity_sold", quantity).repartition(5)
    first, second = (
        rows(
            predict_demand(facts, star.dates, f"{tmp_path}/{n}"),
            "product_id",
            "predicted",
        )
        for n, facts in enumerate([star.products, altered])
    )
    assert first == second


@pytest.mark.parametrize(
    "training, expected",
    [([], 0.0), ([make_product_fact(1, quantity_sold=9)], math.log(10))],
)
def test_demand_model_handles_zero_or_one_training_row(
    spark, tmp_path, training, expected
):
    edge_cases = [
        make_product_fact(5, price=-1, discount_percent=NAN, shop_id=3, date_id=9),
        make_product_fact(6, quantity_sold=-1),
    ]
    star = make_star(spark, {PRODUCT: training + edge_cases})
    predicted = rows(
        predict_demand(star.products, star.dates, str(tmp_path)), "predicted"
    )
    assert [value for (value,) in predicted] == pytest.approx(
        [expected] * len(predicted), abs=1e-5
    )


def test_brand_model_meets_accuracy_threshold(spark, tmp_path, data_dir):
    items = parse_listing_items(read_feed(spark, data_dir, LISTINGS))
    predict_listed_brands(items, read_star(spark, data_dir).products, str(tmp_path))
    metrics = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert metrics.stored > 500 and metrics.accuracy >= 0.75


def test_brand_model_ignores_case_and_excludes_listed_products_from_training(
    spark, tmp_path
):
    training = [
        make_product_fact(1, "Phone Acme X", 1),
        make_product_fact(2, "Phone Acme Y", 1),
        make_product_fact(3, "Phone Bólt Z", 2),
    ]
    facts = table(spark, PRODUCT.schema, [*training, make_product_fact(9, "Secret", 3)])
    listed = [(9, "Secret"), (10, "  BOLT z "), (10, "bolt z"), (11, ""), (12, None)]
    items = table(spark, "product_id BIGINT, product_name STRING", listed * 2)
    assert rows(
        predict_listed_brands(items, facts, str(tmp_path)).drop("product_name")
    ) == [
        (9, 3, 1),
        (10, None, 2),
        (10, None, 2),
        (11, None, 1),
    ]
    reloaded = BrandModel.load(spark, str(tmp_path)).predict(
        facts.where("product_id = 3")
    )
    assert rows(reloaded, "predicted_brand_id") == [(2,)]


def test_segments_are_compact_deterministic_and_numbered_by_size(
    spark, tmp_path, data_dir
):
    shops = read_star(spark, data_dir).shops
    segments = segment_shops(shops, f"{tmp_path}/first")
    assert_same_rows(
        segments, segment_shops(shops.repartition(3), f"{tmp_path}/second")
    )

    columns = ("segment", *SHOP.columns[2:])
    values = np.array(
        rows(segments.where("complete").join(shops, "shop_id"), *columns), dtype=float
    )
    labels, features = (
        values[:, 0].astype(int) - 1,
        np.c_[values[:, 1], np.log1p(values[:, 2:])],
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == n].mean(axis=0) for n in range(4)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(labels)), labels].sum() <= (features**2).sum() / 2
    sizes = [
        size
        for _, size in rows(
            spark.read.parquet(f"{tmp_path}/first/segments"), "segment", "shops"
        )
    ]
    assert sizes == sorted(sizes, reverse=True) == np.bincount(labels).tolist()


def test_segment_count_is_limited_by_distinct_feature_vectors(spark, tmp_path):
    shops = [
        make_shop_row(1, "a", age=1),
        make_shop_row(2, "b"),
        make_shop_row(3, "c"),
        make_shop_row(4, "d", age=None),
        make_shop_row(5, "e", reviews=-1),
    ]
    assert rows(segment_shops(table(spark, SHOP.schema, shops), str(tmp_path))) == [
        (1, True, 2),
        (2, True, 1),
        (3, True, 1),
        (4, False, None),
        (5, False, None),
    ]


def test_listings_are_grouped_by_product_model(spark):
    name = "Điện thoại Acme A5 (4GB/64GB)"
    same_model = [
        name,
        name,
        f" {name.upper()} - sealed \\ kit",
        unicodedata.normalize("NFD", name) + " 📱",
        '[Sale] Dien thoai A5 (4GB / 64GB), 6.4" screen',
        name[:-1],
        name[:-4],
    ]
    other_models = [
        name.replace("4GB/", "8GB/"),
        name.replace("A5", "A5+"),
        "Điện thoại Acme A5",
        "📱",
    ]
    facts = [
        make_product_fact(n, text, quantity_sold=10, price=5)
        for n, text in enumerate(same_model + other_models)
    ]
    facts += [
        make_product_fact(20, name, 2, quantity_sold=1),
        make_product_fact(21, name, 3),
        make_product_fact(22, "Điện thoại A5+, boxed"),
    ]
    star = make_star(spark, {PRODUCT: facts, BRAND: [(1, "Acme"), (2, "ACME ")]})
    columns = ("sales_rank", "model_name", "brand_name", "listings", "total_sold")
    assert rows(best_sellers_by_model(star), *columns) == [
        (1, name, "Acme", 8, 71),
        (2, "Điện thoại Acme A5", "Acme", 1, 10),
        (3, other_models[0], "Acme", 1, 10),
        (4, other_models[1], "Acme", 2, 10),
        (5, "📱", "Acme", 1, 10),
        (6, name, None, 1, None),
    ]


def test_name_variants_resolve_to_one_product_model(spark):
    variants = [
        "Phone Acme Galaxy A54 5G (8GB/128GB)",
        "Phone Acme Galaxy A54 5",
        "Phone Acme Galxay A54 5G (8GB/128GB)",
        "Phone Acme GalaxyA54 5G (8GB/128GB)",
        "Phone Acme Galaxy A54 5G 8GB/128GB",
        "Genuine Phone Acme Galaxy A54 5G (8GB/128GB)",
    ]
    other_models = [
        variants[0].replace("A54", number) for number in ("A55", "A45", "M54")
    ]
    facts = [
        make_product_fact(n, name) for n, name in enumerate(variants + other_models)
    ]
    star = make_star(spark, {PRODUCT: facts, BRAND: [(1, "Acme")]})
    assert rows(best_sellers_by_model(star), "listings") == [(1,), (1,), (1,), (6,)]


def test_fuzzy_matching_tolerates_typos_only_in_long_words(spark, as_if_large):
    spellings = [
        "Acmephone Galaxy",
        "Acmephone Galaxi",
        "Galxy",
        "Gallaxy",
        "Acmehpone Galaxy",
    ]
    variants = [f"{spelling} A54 Pro (8GB)" for spelling in spellings]
    substitutions = [
        ("A54", "A55"),
        ("A54", "M54"),
        ("Pro", "Pre"),
        ("Galaxy", "Galena"),
    ]
    facts = [
        make_product_fact(n, name)
        for n, name in enumerate(
            variants + [variants[0].replace(*s) for s in substitutions]
        )
    ]
    star = make_star(spark, {PRODUCT: facts, BRAND: [(1, "Acmephone")]})
    assert rows(best_sellers_by_model(star), "listings") == [(1,)] * 4 + [(5,)]


def test_grouping_by_model_preserves_listing_and_sales_totals(spark, data_dir):
    star = read_star(spark, data_dir)
    models = best_sellers_by_model(star)
    totals = rows(star.products.selectExpr("count(*)", "sum(quantity_sold)"))
    assert rows(models.selectExpr("sum(listings)", "sum(total_sold)")) == totals
    assert models.count() < star.products.select("product_name").distinct().count()


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    sql = """SELECT brand_name, list(price ORDER BY price)
             FROM fact_product JOIN dim_brand USING (brand_id)
             WHERE price IS NOT NULL GROUP BY brand_name"""
    prices = dict(rows(run_sql(data_dir, sql)))
    result = rows(estimates.estimate_price_quantiles(read_star(spark, data_dir)))
    assert [(name, price_count) for name, price_count, *_ in result] == [
        (k, len(v)) for k, v in prices.items()
    ]
    for name, n, *quantile_prices in result:
        for q, price in zip(estimates.QUANTILES.values(), quantile_prices):
            assert price in prices[name]
            assert bisect_left(prices[name], price) <= (q + 0.001) * n + 1
            assert bisect_right(prices[name], price) >= (q - 0.001) * n - 1


@pytest.mark.parametrize("one_in", [20, 2000])
def test_heavy_hitters_match_brute_force(spark, data_dir, one_in):
    facts = read_star(spark, data_dir).products
    facts = facts.unionByName(
        table(
            spark,
            PRODUCT.schema,
            [
                make_product_fact(1, "Hot", quantity_sold=700_000),
                make_product_fact(2, "Hot", quantity_sold=-5),
            ],
        )
    )
    totals = Counter()
    for name, sold in rows(
        facts.where("quantity_sold > 0"), "product_name", "quantity_sold"
    ):
        totals[name] += sold
    grand_total = totals.total()
    expected = [
        (name, sold, grand_total)
        for name, sold in totals.items()
        if sold * one_in >= grand_total
    ]
    assert rows(estimates.find_heavy_hitters(facts, one_in)) == expected


def test_distinct_id_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    """Use three days of 40,000 brands each, with 10,000 new brands on each day after the first."""
    brand_id = "id % 40000 + 10000 * (id DIV 40000)"
    payload = f"CAST(to_json(named_struct('brandID', {brand_id}, 'brand_name', 'a')) AS BINARY)"
    sent_at = timestamp_at(23.5).timestamp() + F.expr("id DIV 40000") * 86_400
    messages = spark.range(120_000, numPartitions=5).select(
        F.lit("Brand").alias("topic"),
        F.timestamp_seconds(sent_at).alias("msg_time"),
        F.expr(payload).alias("msg_value"),
    )
    sketches = delivery.build_daily_id_sketches(messages)
    daily_counts = rows(delivery.estimate_distinct_ids_by_day(sketches))
    assert [day for _, day, _, _ in daily_counts] == [
        DAY + timedelta(days=n) for n in range(3)
    ]
    assert [row[2:] for row in daily_counts] == [
        pytest.approx((40_000, n), rel=0.05) for n in (40_000, 50_000, 60_000)
    ]

    resent = messages.union(messages.limit(50_000)).repartition(3)
    assert (
        rows(
            delivery.estimate_distinct_ids_by_day(
                delivery.build_daily_id_sketches(resent)
            )
        )
        == daily_counts
    )
    last_two_days = delivery.estimate_distinct_ids_between(
        sketches, DAY + timedelta(days=1), DAY + timedelta(days=2)
    )
    assert last_two_days.first().ids == pytest.approx(50_000, rel=0.05)
