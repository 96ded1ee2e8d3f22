"""Brand prediction from product names, for products whose details could not be fetched.

The model is a decision list (Yarowsky, 1994): each unigram and bigram maps to the brand it most
often occurs with, and the highest-confidence n-gram in a name determines the prediction. The model
is a table that is fitted and applied with joins, so it scales with the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.names import fold_case_and_accents, words
from marketstar.operators.lookup import lookup_join
from marketstar.scratch import materialize
from marketstar.sources.files import overwrite_parquet

# Sentinel n-gram added to every training name. Its rule is the fallback when no other matches.
_ANY_NAME = ""


@dataclass(frozen=True)
class BrandModel:
    """A decision list whose `rules` map each n-gram (`clue`) to a `brand_id` and `certainty`."""

    rules: DataFrame

    @classmethod
    def fit(cls, facts: DataFrame, model_dir: str) -> BrandModel:
        """Train on `product_name` and `brand_id`, and save the model to `model_dir`."""
        name_counts = facts.groupBy("product_name", "brand_id").count()
        ngrams = _extract_ngrams(name_counts, _ANY_NAME)
        ngram_counts = ngrams.groupBy("clue", "brand_id").agg(
            F.sum("count").alias("votes")
        )
        rules = ngram_counts.groupBy("clue").agg(
            F.min_by("brand_id", F.struct(-F.col("votes"), "brand_id")).alias(
                "brand_id"
            ),
            # Laplace smoothing gives rare n-grams lower confidence than frequent ones.
            ((F.max("votes") + 1) / (F.sum("votes") + 2)).alias("certainty"),
        )
        return cls(overwrite_parquet(rules, f"{model_dir}/rules"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> BrandModel:
        return cls(spark.read.parquet(f"{model_dir}/rules"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_brand_id` to a DataFrame with a `product_name` column."""
        fallback = (
            self.rules.where(F.col("clue") == _ANY_NAME).agg(F.max("brand_id")).scalar()
        )
        ngrams = _extract_ngrams(df.select("product_name").distinct())
        best_brand = F.min_by("brand_id", F.struct(-F.col("certainty"), "brand_id"))
        brand_by_name = (
            lookup_join(ngrams, self.rules, "clue", "inner")
            .groupBy("product_name")
            .agg(best_brand.alias("predicted_brand_id"))
        )
        return lookup_join(df, materialize(brand_by_name), "product_name").select(
            *df.columns,
            F.coalesce("predicted_brand_id", fallback).alias("predicted_brand_id"),
        )


def predict_listed_brands(
    items: DataFrame, facts: DataFrame, model_dir: str
) -> DataFrame:
    """Predict a brand for each listed product id and name, training on unlisted stored products.

    Listed products found in `facts` form the test set. Accuracy is written to `model_dir/accuracy`.
    """
    named_items = items.where("product_name IS NOT NULL")
    listed_df = materialize(named_items.select("product_id", "product_name").distinct())
    unlisted_df = facts.join(
        listed_df.select("product_id").distinct(), "product_id", "left_anti"
    )
    stored_brands = facts.selectExpr("product_id", "brand_id AS stored_brand_id")
    predicted_df = BrandModel.fit(unlisted_df, model_dir).predict(listed_df)
    comparison_df = lookup_join(predicted_df, stored_brands, "product_id").select(
        "product_id", "product_name", "stored_brand_id", "predicted_brand_id"
    )
    predictions = overwrite_parquet(comparison_df, f"{model_dir}/predictions")
    accuracy = predictions.where("stored_brand_id IS NOT NULL").selectExpr(
        "count(*) AS stored",
        "avg(int(stored_brand_id <=> predicted_brand_id)) AS accuracy",
    )
    overwrite_parquet(accuracy, f"{model_dir}/accuracy")
    return predictions


def _extract_ngrams(df: DataFrame, *extra_ngrams: str) -> DataFrame:
    """Explode `product_name` into its distinct unigrams and bigrams, plus any `extra_ngrams`."""
    bigrams = F.expr(
        "zip_with(words, slice(words, 2, size(words)), (a, b) -> a || ' ' || b)"
    )
    ngrams = F.array_distinct(
        F.concat("words", F.array_compact(bigrams), F.lit(list(extra_ngrams)))
    )
    tokenized_df = df.withColumn("words", words(fold_case_and_accents("product_name")))
    return tokenized_df.withColumn("clue", F.explode(ngrams)).drop("words")
