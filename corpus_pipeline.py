"""Training corpus pipeline: language filtering, deduplication, decontamination, mixing, sharding.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input schema. Each stage documents its handling of null, empty and
duplicate rows. No stage truncates text, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar.llm import decontamination, jaccard_join, language, mixing, sharding
from marketstar.llm.queries import MIX_CONFIG, NUM_SHARDS, read, shard_dimensions
from marketstar.scratch import materialize

SHARD_BYTES = 1 << 30


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no clearly identified language.

    The model is trained on rows labeled with a `lang`. Unlabeled rows are scored the same way.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group.

    Identical rows collapse to one. Null ids sort last. A text with no words never matches another.
    """
    return jaccard_join.drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero, one or two times according to its source's weight.

    A null source is treated as a separate source, and a null text counts as zero words.
    """
    return mixing.mix_documents(docs, MIX_CONFIG)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard`, replacing any existing column of that name, and sort by it."""
    return sharding.sort_into_shards(
        docs, sharding.fit_shard_tree(docs, shard_dimensions(), SHARD_BYTES, NUM_SHARDS)
    )


STAGES = [
    ("language", identified),
    ("near_duplicates", deduplicated),
    ("decontamination", decontaminated),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
