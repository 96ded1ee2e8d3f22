"""Queries that run the corpus operators on a data directory's tables with default settings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    language,
    licenses,
    line_dedup,
    mixing,
    scoring,
    sharding,
    token_alignment,
    warc,
    whitening,
)
from marketstar.llm.columns import in_fold
from marketstar.llm.lattice import PieceTrie
from marketstar.llm.license_notices import SHORT_NAMES
from marketstar.llm.token_groups import TokenizerPair
from marketstar.scratch import materialize, new_scratch_path

MIX_CONFIG = mixing.MixConfig(mixing.cyclic_weights(5, 2, 1), budget=1.5, epochs=2)
NUM_SHARDS = 16


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_reference_sql(name: str) -> str:
    """Load the brute-force DuckDB query that tests use to compute the expected result."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def shard_dimensions() -> list:
    """Return the sharding dimensions: language, source and size (log-scaled for its long tail)."""
    return ["lang", "source", F.log(sharding.stored_size())]


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    return line_dedup.remove_boilerplate(read(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    documents = read(spark, data_dir)
    held_out = in_fold(0)
    model = language.fit_language_model(documents.where(~held_out))
    predicted = language.predict_language(model).alias("predicted")
    predictions = documents.select("doc_id", held_out.alias("held_out"), predicted)
    return predictions.select("doc_id", "held_out", "predicted.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1.

    The mix is 1.5 times the corpus size and uses each source at most twice.
    """
    spans = mixing.compute_mix_spans(read(spark, data_dir), MIX_CONFIG)
    return spans.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    return decontamination.detect_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a subword model trained on 80% of them."""
    return scoring.score_documents(read(spark, data_dir), ~in_fold(1), PieceTrie.load())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, plus the positions of any `SHORT_NAMES` matches."""

    def build_labels_sql(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    scanned = licenses.scan_licenses(read(spark, data_dir))
    short_name_matches = F.filter(
        "matches", lambda match: match.notice < len(SHORT_NAMES)
    )
    return scanned.withColumn("base", short_name_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        f"{build_labels_sql('base')} AS base_labels",
        f"{build_labels_sql('matches')} AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label, at 0.98 cosine similarity."""
    return embedding_dedup.cluster_similar_vectors(read(spark, data_dir, "embeddings"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and cluster at 0.8 Jaccard similarity on 5-word shingles."""
    return jaccard_join.cluster_similar_documents(read(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards of nearly equal byte size."""
    documents = read(spark, data_dir)
    tree = sharding.fit_shard_tree(documents, shard_dimensions(), min_shards=NUM_SHARDS)
    return sharding.build_shard_manifest(documents, tree).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document alignment statistics for byte-level BPE and SentencePiece tokens."""
    digest = F.expr("if(n_groups = 0, '', sha2(groups, 256))")
    index = token_alignment.build_link_index(
        read(spark, data_dir), TokenizerPair.load(), digest
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return index.scores().selectExpr("doc_id", *count_cols, "groups AS groups_sha256")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and summarize each page's record."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.archive_pages(read(spark, data_dir, "pages"), archive_dir)
    return warc.summarize_archived_pages(warc.read_archives(spark, archive_dir)).drop(
        "url", "fault"
    )


def build_whitening_report(
    embeddings: DataFrame, num_components: int = 32
) -> DataFrame:
    """Return one row per usable integer vector and component, with goodness-of-fit metrics."""
    embeddings = materialize(embeddings.select("vec_id", "embedding"))
    model = whitening.fit_whitening(embeddings, num_components, is_stored=True)
    usable_embeddings = embeddings.where(whitening.is_usable(model))
    vectors = materialize(
        usable_embeddings.select(
            "vec_id",
            whitening.exact_squared_deviation(usable_embeddings).alias("deviation"),
            whitening.whitened(model).alias("whitened"),
        )
    )
    return vectors.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(vectors, is_stored=True)).alias(
            "identity_error"
        ),
    )
