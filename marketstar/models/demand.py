"""Prediction of a listing's units sold from its price, discount, age, brand and shop.

The target is ln(1 + units). A ridge regression fits the numeric features; each brand, and then each
shop, gets an offset equal to its mean residual, shrunk towards zero. The offsets are tables, so the
model scales to any number of shops. A large residual marks an over- or underperforming listing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.lookup import lookup_join
from marketstar.plans.star import join_date
from marketstar.sources.files import overwrite_parquet

# Product ids divisible by this are held out of training for evaluation.
HOLDOUT_MODULUS = 5

_NUMERIC_FEATURES = {
    "log_price": "if(price >= 0, ln(1D + price), NULL)",
    "log_original_price": "if(original_price >= 0, ln(1D + original_price), NULL)",
    "discount_share": "if(discount_percent BETWEEN 0 AND 100, discount_percent / 100, NULL)",
    "log_age": "ln(1D + age)",
    "age_in_years": "age / 365",
}
# Missing values are imputed as 0, and a missing-value indicator absorbs their effect.
_FEATURES = {
    **{name: f"coalesce({sql}, 0D)" for name, sql in _NUMERIC_FEATURES.items()},
    **{
        f"no_{name}": f"DOUBLE(({sql}) IS NULL)"
        for name, sql in _NUMERIC_FEATURES.items()
    },
}
_OFFSET_KEYS = ("brand_id", "shop_id")
# Pseudo-count of zero-residual listings added to each brand or shop when computing its offset.
_SHRINKAGE = 20
_RIDGE_PENALTY = 1e-3
# Floating-point sums vary slightly with task order; rounding keeps the saved model deterministic.
_DECIMALS = 6


@dataclass(frozen=True)
class DemandModel:
    """Regression weights (intercept and features), plus an `offset` table per key column."""

    weights: Mapping[str, float]
    offsets: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame, model_dir: str) -> DemandModel:
        """Train on `build_features` output to predict `actual`, and save to `model_dir`."""
        spark = train_df.sparkSession
        weights = _fit_weights(train_df)
        weights_df = spark.range(1).select(
            *(F.lit(value).alias(name) for name, value in weights.items())
        )
        overwrite_parquet(weights_df, f"{model_dir}/weights")
        offsets = {}
        for key in _OFFSET_KEYS:
            scored_df = cls(weights, offsets)._score(
                train_df.where(f"{key} IS NOT NULL")
            )
            offset = F.sum(F.col("actual") - F.col("score")) / (
                F.count("*") + _SHRINKAGE
            )
            offsets_df = scored_df.groupBy(key).agg(
                F.round(offset, _DECIMALS).alias("offset")
            )
            offsets = {
                **offsets,
                key: overwrite_parquet(offsets_df, f"{model_dir}/offsets/{key}"),
            }
        return cls(weights, offsets)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> DemandModel:
        weights = spark.read.parquet(f"{model_dir}/weights").first().asDict()
        offsets = {
            key: spark.read.parquet(f"{model_dir}/offsets/{key}")
            for key in _OFFSET_KEYS
        }
        return cls(weights, offsets)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted` to `build_features` output. Unseen brands and shops get no offset."""
        predicted = F.greatest("score", F.lit(0.0))
        return self._score(df).withColumn("predicted", predicted).drop("score")

    def _score(self, df: DataFrame) -> DataFrame:
        terms = (f"{self.weights[name]!r}D * {name}" for name in _FEATURES)
        scored_df = df.withColumn(
            "score", F.expr(f"{self.weights['intercept']!r}D + {' + '.join(terms)}")
        )
        for key, offsets_df in self.offsets.items():
            score = F.col("score") + F.coalesce("offset", F.lit(0.0))
            scored_df = (
                lookup_join(scored_df, offsets_df, key)
                .withColumn("score", score)
                .drop("offset")
            )
        return scored_df


def build_features(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each fact's keys, features and label `actual`, which is null for invalid quantities."""
    ages = dates.withColumn(
        "age", F.datediff(dates.agg(F.max("cal_date")).scalar(), "cal_date")
    )
    return join_date(facts, ages, "age").selectExpr(
        "product_id",
        *_OFFSET_KEYS,
        "if(quantity_sold >= 0, ln(1D + quantity_sold), NULL) AS actual",
        *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
    )


def predict_demand(facts: DataFrame, dates: DataFrame, model_dir: str) -> DataFrame:
    """Fit, save and apply the model. The holdout error is written to `model_dir/error`."""
    is_held_out = F.col("product_id") % HOLDOUT_MODULUS == 0
    features_df = build_features(facts, dates).withColumn("held_out", is_held_out)
    model = DemandModel.fit(
        features_df.where("NOT held_out AND actual IS NOT NULL"), model_dir
    )
    predicted_df = model.predict(features_df).select(
        "product_id", "held_out", "actual", "predicted"
    )
    predictions = overwrite_parquet(predicted_df, f"{model_dir}/predictions")
    overwrite_parquet(compute_holdout_rmse(predictions), f"{model_dir}/error")
    return predictions


def compute_holdout_rmse(predictions: DataFrame) -> DataFrame:
    """Compute the holdout RMSE of the model and of a baseline that predicts the training mean."""
    training_mean = predictions.where("NOT held_out").agg(F.avg("actual")).scalar()
    holdout_df = predictions.where("held_out AND actual IS NOT NULL").withColumn(
        "mean", training_mean
    )
    return holdout_df.selectExpr(
        "count(*) AS held_out",
        "sqrt(avg(pow(actual - predicted, 2))) AS error",
        "sqrt(avg(pow(actual - mean, 2))) AS error_of_mean",
    )


def _fit_weights(train_df: DataFrame) -> dict[str, float]:
    names = ["intercept", *_FEATURES]
    if train_df.isEmpty():
        return dict.fromkeys(names, 0.0)
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        labelCol="actual", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(vectors)
    values = (model.intercept, *model.coefficients.toArray())
    return {name: round(float(value), _DECIMALS) for name, value in zip(names, values)}
