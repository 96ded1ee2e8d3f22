"""Entity resolution for listings that offer the same product model.

Names follow `<category> <brand> <model> (<memory>) - <seller suffix>` and are sometimes truncated.
A model is identified by its brand, the stem before the bracket, and the variant inside it (such as
the memory size). Matching ignores case, accents, punctuation, spacing, a missing brand word,
marketing terms and seller suffixes. It also ignores the order of the letters between two numbers,
so transpositions are tolerated. A typo in a long word is corrected if a more common spelling occurs
with the same brand and model number. Model numbers and short words must match exactly: `A54`, `A55`
and `M54` are different phones.

A truncated name is assigned to a complete model with the same brand and model number if it is a
prefix of exactly one such model, and stays separate if the match is ambiguous. All matching is done
on key equality, so there are no pairwise name comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.names import fold_case_and_accents, words
from marketstar.operators.lookup import lookup_join
from marketstar.operators.ranking import with_global_rank
from marketstar.operators.spelling import find_spelling_corrections
from marketstar.schema import Star
from marketstar.scratch import materialize

_LEADING_TAGS_PATTERN = r"^(?:\s*+(?:\[[^\]]*+\]|\([^)]*+\)))++"
# Promotional terms that sellers add to names, in English and unaccented Vietnamese.
_MARKETING_TERMS_PATTERN = (
    r"\b(?:authentic|brand new|genuine|hot sale|official|original"
    r"|(?:hang )?chinh hang|gia re|nguyen seal)\b"
)
_UNBRACKETED_MEMORY_PATTERN = (
    r"^([^(]*?)\b([0-9]++ ?[mgt]b(?: ?/ ?[0-9]++ ?[mgt]b)?+)\b(?![^(]*+\()"
)
_STEM_END_PATTERN = r"\(|\s[-–|\\]\s"
_TRAILING_REMARK_PATTERN = r"(?s)^([^0-9]*+[0-9][^,]*+),\s.*"
_FIRST_BRACKET_PATTERN = r"^[^(]*+\(([^)]*+)(\)?)"
_LONG_WORD_PATTERN = r"^\p{L}{5,}$"

_NAME_KEYS = ["brand_id", "product_name"]
_BLOCKING_KEYS = ["brand", "number"]
_MODEL_KEYS = ["brand", "model"]


def resolve_product_models(star: Star) -> DataFrame:
    """Return the sales and the resolved `brand` and `model` keys per brand id and product name."""
    names = star.products.groupBy(*_NAME_KEYS).agg(
        F.count("*").alias("listings"),
        F.sum("quantity_sold").alias("total_sold"),
        F.sum(F.col("price").cast("double")).alias("prices"),
        F.count("price").alias("priced"),
    )
    brands = star.brands.withColumn(
        "brand_words", words(fold_case_and_accents("brand_name"))
    )
    parsed = materialize(
        _parse_product_names(lookup_join(names, brands, "brand_id", costly_rows=True))
    )
    keyed = materialize(_with_model_keys(_correct_spelling(parsed)))
    matched = lookup_join(
        keyed, materialize(_match_truncated_names(keyed)), [*_BLOCKING_KEYS, "written"]
    )
    model = F.coalesce(F.when(~F.col("is_complete"), F.col("completion")), "model")
    return matched.withColumn("model", model).drop("completion")


def best_sellers_by_model(star: Star) -> DataFrame:
    """Rank all models by units sold, labelling each with its most frequently listed complete name."""
    name_priority = F.struct(
        ~F.col("is_complete"), -F.col("listings"), "product_name", "brand_id"
    )
    models = (
        resolve_product_models(star)
        .groupBy(*_MODEL_KEYS)
        .agg(
            F.min_by(
                F.struct("product_name", "brand_id", "brand_name"), name_priority
            ).alias("shown"),
            F.count("*").alias("spellings"),
            F.sum("listings").alias("listings"),
            F.sum("total_sold").alias("total_sold"),
            F.try_divide(F.sum("prices"), F.sum("priced")).alias("avg_price"),
        )
    )
    return with_global_rank(models.drop(*_MODEL_KEYS), "shown").selectExpr(
        "shown.product_name AS model_name",
        "shown.brand_id",
        "shown.brand_name",
        "spellings",
        "listings",
        "total_sold",
        "avg_price",
        "sales_rank",
    )


def _parse_product_names(names: DataFrame) -> DataFrame:
    """Add the `brand`, the `words` before the bracket, the `variant` and the model `number`."""
    name = F.regexp_replace(
        fold_case_and_accents("product_name"), _LEADING_TAGS_PATTERN, ""
    )
    name = F.regexp_replace(
        F.regexp_replace(name, _MARKETING_TERMS_PATTERN, ""),
        _UNBRACKETED_MEMORY_PATTERN,
        "$1($2)",
    )
    raw_stem = F.regexp_replace(
        F.split("name", _STEM_END_PATTERN, 2)[0], _TRAILING_REMARK_PATTERN, "$1"
    )
    variant = F.regexp_replace(
        F.regexp_extract("name", _FIRST_BRACKET_PATTERN, 1), r"\s+", ""
    )
    # Brand ids with the same normalized name share a key; an unnamed brand falls back to its id.
    brand = F.coalesce(
        F.nullif(_normalized_brand(), F.lit("")), F.concat(F.lit("#"), "brand_id")
    )
    return (
        names.withColumn("name", name)
        .withColumns(
            {
                "brand": brand,
                "words": words(raw_stem),
                "variant": F.when(F.contains("name", F.lit("(")), variant),
                "is_complete": F.regexp_extract("name", _FIRST_BRACKET_PATTERN, 2)
                == ")",
            }
        )
        .withColumn("number", F.regexp_extract(_name_stem(), r"[0-9][0-9.]*\+?", 0))
        .drop("name")
    )


def _correct_spelling(parsed: DataFrame) -> DataFrame:
    """Correct typos in the long `words` of names with a model number. Brand words are assumed correct."""
    with_number = parsed.where("number <> ''")
    tokens = with_number.select(
        *_NAME_KEYS, *_BLOCKING_KEYS, "listings", F.explode(F.array_distinct("words"))
    )
    tokens = tokens.withColumnRenamed("col", "word").where(
        F.col("word").rlike(_LONG_WORD_PATTERN)
    )
    brand_tokens = with_number.select(
        *_BLOCKING_KEYS, F.explode("brand_words").alias("word"), F.lit(float("inf"))
    )
    all_tokens = tokens.select(*_BLOCKING_KEYS, "word", "listings").union(
        brand_tokens.where(brand_tokens.word.rlike(_LONG_WORD_PATTERN))
    )
    weights = all_tokens.groupBy(*_BLOCKING_KEYS, "word").agg(
        F.sum("listings").alias("weight")
    )
    typos = lookup_join(
        tokens,
        materialize(find_spelling_corrections(weights, _BLOCKING_KEYS)),
        [*_BLOCKING_KEYS, "word"],
        "inner",
    )
    corrections = typos.groupBy(*_NAME_KEYS).agg(
        F.expr("map_from_entries(collect_list((word, correct))) fix")
    )
    corrected_words = F.expr(
        "transform(words, word -> coalesce(try_element_at(fix, word), word))"
    )
    return (
        parsed.join(corrections, _NAME_KEYS, "left")
        .withColumn("words", corrected_words)
        .drop("fix")
    )


def _with_model_keys(parsed: DataFrame) -> DataFrame:
    """Add the `model` key and `written`, the model in its original letter order without spaces."""
    runs = F.regexp_extract_all("stem", F.lit(r"\p{L}+|\P{L}+"), 0)
    canonical_stem = F.array_join(F.transform(runs, _sort_letters), "")
    return (
        parsed.withColumn("stem", _name_stem())
        .withColumn("written", F.concat_ws("(", "stem", "variant"))
        .withColumn("model", F.concat_ws("(", canonical_stem, "variant"))
        .drop("brand_words", "words", "stem", "variant")
    )


def _normalized_brand() -> Column:
    return F.coalesce(F.array_join("brand_words", ""), F.lit(""))


def _name_stem() -> Column:
    without_brand = F.replace(F.array_join("words", ""), _normalized_brand())
    return F.coalesce(F.nullif(without_brand, F.lit("")), "product_name")


def _sort_letters(run: Column) -> Column:
    """Sort a run of letters alphabetically, leaving numbers unchanged."""
    sorted_letters = F.array_join(F.sort_array(F.split(run, "")), "")
    return F.when(run.rlike(r"\p{L}"), sorted_letters).otherwise(run)


def _match_truncated_names(names: DataFrame) -> DataFrame:
    """Match truncated names that are a prefix of exactly one complete model in their block.

    Complete names are expanded to one prefix per truncated length in the block, so they can be
    matched with an equi-join. The length of the longest name bounds the number of prefixes.
    """
    prefix_lengths = (
        names.where("NOT is_complete")
        .groupBy(*_BLOCKING_KEYS)
        .agg(F.collect_set(F.length("written")).alias("lengths"))
    )
    complete_names = materialize(
        names.where("is_complete")
        .select(*_BLOCKING_KEYS, "written", "model")
        .distinct()
    )
    prefixes = lookup_join(
        complete_names, prefix_lengths, _BLOCKING_KEYS, "inner"
    ).selectExpr(
        *_BLOCKING_KEYS,
        "model",
        "explode(transform(lengths, n -> left(written, n))) AS written",
    )
    candidates = prefixes.groupBy(*_BLOCKING_KEYS, "written").agg(
        F.min("model").alias("completion"), F.max("model").alias("last")
    )
    return candidates.where("completion = last").drop("last")
