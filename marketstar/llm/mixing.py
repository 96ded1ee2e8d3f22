"""Mix sources according to target weights, in blocks with a fixed word count.

Each source's documents are concatenated in a seeded order, repeated for the allowed number of
epochs, and split into blocks. Blocks are allocated to sources with the Sainte-Lague highest
averages method, treating sources as parties and blocks as seats. Each shard therefore gets a whole
number of blocks per source, close to the target proportions, and fills its quota with that
source's next blocks.

Sources are kept in a DataFrame, so there can be millions of them. The cumulative word count is
computed over evenly sized ranges of the seeded order, which spreads a large source across many
tasks. Document text is shuffled only when there are too many sources to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.columns import word_count
from marketstar.operators.lookup import lookup_join
from marketstar.operators.ordered import (
    sort_and_index,
    with_row_number,
    with_running_sum,
)
from marketstar.scratch import materialize

WeightFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    `weights` maps a source's name and zero-based index (in code point order, nulls last) to its
    weight. The target size is `budget` times the corpus word count, and each source is used at
    most `epochs` times.
    """

    weights: WeightFunction
    budget: float = 1.0
    epochs: int = 1
    block_words: int = 64
    shards: int = 16
    seed: int = 0


def cyclic_weights(*weights: float) -> WeightFunction:
    return lambda _, index: F.lit(list(map(float, weights)))[
        (index % len(weights)).cast("int")
    ]


def with_targets(sources: DataFrame, total: float) -> DataFrame:
    """Add a `target` that splits `total` by `weight`, redistributing any excess over `capacity`.

    Uses water-filling: each iteration raises the allocation per unit of weight so that the
    uncapped sources cover the remainder.
    """
    weight = F.col("weight")
    capacity = F.col("capacity")
    level = 0.0
    prev_capped_count = None
    while True:
        is_capped = capacity <= level * weight
        capped_total = F.sum(F.when(is_capped, capacity))
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        stats = (
            sources.where(weight > 0)
            .agg(F.count_if(is_capped), capped_total, uncapped_weight)
            .first()
        )
        if stats[0] == prev_capped_count or not stats[2]:
            target = F.least(
                level * F.greatest(weight, F.lit(0.0)), capacity.cast("double")
            )
            return sources.withColumn("target", target)
        prev_capped_count = stats[0]
        level = max(level, (total - (stats[1] or 0)) / stats[2])


def allocate_sainte_lague(parties: DataFrame, house_sizes: list[int]) -> DataFrame:
    """Allocate `seats` to each `party` by `votes`, returning one seat count per house size.

    Seats go to the highest quotients votes / (2 * seats + 1), with ties broken by the lower party
    id. Rounding changes the total by at most half a seat per party, so only the quotients within
    that margin need to be ranked.
    """
    num_parties, total_votes = parties.agg(F.count("*"), F.sum("votes")).first()

    def round_quota(size_offset: float) -> Column:
        adjusted_size = F.greatest(F.col("size") + size_offset, F.lit(0))
        return F.floor(F.col("votes") / (total_votes or 1) * adjusted_size + 0.5)

    seat_bounds = parties.select(
        "party", "votes", F.posexplode(F.lit(house_sizes)).alias("house", "size")
    )
    seat_bounds = seat_bounds.withColumns(
        {
            "seats": round_quota(-num_parties / 2 - 1),
            "most": round_quota(num_parties / 2 + 1),
        }
    )
    guaranteed_seats = dict(seat_bounds.groupBy("house").sum("seats").collect())
    remaining_seats = F.lit(
        [
            size - guaranteed_seats.get(house, 0)
            for house, size in enumerate(house_sizes)
        ]
    )
    quotients = (
        seat_bounds.where("most > seats")
        .withColumn("held", F.expr("explode(sequence(seats, most - 1))"))
        .selectExpr("party", "house", "votes / (2 * held + 1) AS quotient")
    )
    ranked = sort_and_index(quotients, "house", F.desc("quotient"), "party")
    awarded = with_row_number(ranked, "rank", ["house"]).where(
        F.col("rank") <= remaining_seats[F.col("house")]
    )
    return (
        seat_bounds.select("party", "house", "seats")
        .union(awarded.select("party", "house", F.lit(1)))
        .groupBy("party", "house")
        .agg(F.sum("seats").alias("seats"))
        .groupBy("party")
        .agg(F.expr("sort_array(collect_list((house, seats))).seats AS seats"))
    )


def compute_mix_spans(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, `target`, `taken` and `spans`.

    Sizes are word counts. Each span assigns `words` words of the document, starting at
    `first_word`, to a `shard`, and `taken` is the total across spans. The result is deterministic
    regardless of input partitioning.

    Null or empty text has size 0 and no spans. A null source is treated as a regular source.
    Duplicate rows and rows with a null id are included. Long texts are not truncated and may span
    shards. Other columns are ignored, and empty input produces empty output.
    """
    shard_spans_sql = f"""transform(sequence(0, {config.shards - 1}), shard -> named_struct(
        'shard', shard,
        'first_word', greatest(bounds[shard] - start, 0),
        'words', least(bounds[shard + 1] - start, size) - greatest(bounds[shard] - start, 0)))"""
    spans_sql = f"flatten(transform(starts, start -> filter({shard_spans_sql}, span -> span.words > 0)))"
    return (
        _with_epoch_offsets(documents, config)
        .withColumn("spans", F.expr(spans_sql))
        .withColumn(
            "taken", F.expr("aggregate(spans, 0L, (words, span) -> words + span.words)")
        )
        .select("doc_id", "source", "size", "source_size", "target", "taken", "spans")
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as unmodified rows, emitting a row each time its middle word is sampled.

    Edge cases are handled as in `compute_mix_spans`. Duplicate rows are sampled equally often.
    """
    epoch_rows = _with_epoch_offsets(documents, config).select(
        "*", F.posexplode("starts").alias("epoch", "start")
    )
    # Sampled documents form a prefix of the seeded order, so one cutoff per epoch identifies them.
    cutoffs = (
        epoch_rows.where("start + size DIV 2 < array_max(bounds)")
        .groupBy("origin", "epoch")
        .agg(F.max("draw").alias("last_draw"))
        .groupBy("origin")
        .agg(F.collect_list("last_draw").alias("last_draws"))
    )
    keyed_rows = documents.select(
        _null_safe_source_key(),
        _sampling_hash(config).alias("draw"),
        F.struct("*").alias("row"),
    )
    return (
        lookup_join(keyed_rows, materialize(cutoffs), "origin", "inner")
        .selectExpr("row", "explode(filter(last_draws, last -> draw <= last))")
        .select("row.*")
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to use it as a null-safe join key."""
    return F.struct("source").alias("origin")


def _sampling_hash(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", "text")


def _with_epoch_offsets(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Add the source's shard quotas and `starts`, the row's word offset in its source per epoch."""
    size = word_count().alias("size")
    sampling_hash = _sampling_hash(config).alias("draw")
    doc_sizes = materialize(
        documents.select("doc_id", _null_safe_source_key(), size, sampling_hash)
    )
    cumulative = with_running_sum(
        sort_and_index(doc_sizes, "origin", "draw"), "size", "end", ["origin"]
    )
    starts_sql = f"transform(sequence(0, {config.epochs - 1}), e -> e * source_size + `end` - size)"
    with_quotas = lookup_join(
        cumulative,
        _plan_shard_quotas(doc_sizes, config),
        "origin",
        "inner",
        costly_rows=True,
    )
    return with_quotas.withColumns(
        {"source": F.col("origin.source"), "starts": F.expr(starts_sql)}
    )


def _plan_shard_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's shard `bounds` as word offsets into its concatenated documents.

    Sainte-Lague is house-monotone: no source loses blocks as the total grows. A shard's quota is
    therefore the difference between consecutive cumulative allocations.
    """
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    numbered = with_row_number(
        sort_and_index(source_sizes, F.asc_nulls_last("origin.source")), "party"
    )
    weight = config.weights(F.col("origin.source"), F.col("party") - 1).cast("double")
    sources = materialize(
        numbered.select("origin", "party", "source_size", weight.alias("weight"))
        .withColumn("capacity", config.epochs * F.col("source_size"))
        .hint("rebalance")
    )
    (total_words,) = sources.agg(F.sum("source_size")).first()
    sources = with_targets(sources, config.budget * (total_words or 0))
    (target_words,) = sources.agg(F.sum(F.col("target").cast("decimal(28, 6)"))).first()
    num_blocks = math.ceil(round(target_words or 0) / config.block_words)
    cumulative_blocks = [
        num_blocks * shard // config.shards for shard in range(config.shards + 1)
    ]
    allocations = allocate_sainte_lague(
        sources.selectExpr("party", "target AS votes"), cumulative_blocks
    )
    bounds_sql = (
        f"transform(seats, n -> least(n * {config.block_words}, capacity)) AS bounds"
    )
    plan = sources.join(allocations, "party").selectExpr(
        "origin", "source_size", "target", bounds_sql
    )
    return materialize(plan)
