"""Table maintenance jobs: reprocess dead letters and archive delisted products."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.days import utc_day
from marketstar.operators.lookup import lookup_join
from marketstar.operators.records import (
    IS_VALID,
    summarize_records,
    select_records_of_type,
)
from marketstar.operators.versions import latest_per_key, upsert
from marketstar.schema import PRODUCT, RECORD_TYPES, RecordType, Star
from marketstar.scratch import materialize, scratch_scope
from marketstar.session import parallel_map, run_concurrently
from marketstar.sources.files import collect_distinct_days, overwrite_parquet
from marketstar.sources.messages import (
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    decode_delimited,
    decode_valid_records,
)
from marketstar.sources.tables import table_path
from marketstar.streaming.logs import create_quarantine_log
from marketstar.streaming.warehouse import LoadedWarehouse, latest_changes


@dataclass(frozen=True)
class RecoveryResult:
    """The repaired tables, the `outcome` of each dead letter, and the unrecovered messages."""

    star: Star
    outcomes: DataFrame
    still_bad: DataFrame


def recover_dead_letters(warehouse: LoadedWarehouse, output_dir: str) -> RecoveryResult:
    """Upsert dead letters that are valid CSV lines into a copy of the warehouse in `output_dir`.

    A recovered record is `applied` if its id has no later message, and `superseded` otherwise.
    No other repairs are attempted. The loader's directory is never modified, so the loader can
    keep running, and the recovery is idempotent.
    """
    spark = warehouse.spark
    dead_letters = create_quarantine_log(spark, warehouse.target).read_through(
        warehouse.manifest.batch_id
    )
    # Strip any trailing carriage return, which is not part of the payload.
    payload_sql = (
        "substr(msg_value, 1, length(msg_value) - int(endswith(msg_value, X'0D')))"
    )
    with scratch_scope(spark):
        decoded_df = decode_delimited(
            dead_letters.drop("reason").withColumn("msg_value", F.expr(payload_sql))
        )
        recovered_df = materialize(
            decoded_df.where(IS_VALID).drop("msg_key", "msg_value")
        )

        def upsert_recovered(kind: RecordType) -> DataFrame:
            merged_df = upsert(
                warehouse.rows(kind),
                latest_changes(recovered_df, kind),
                kind.key,
                MESSAGE_ORDER,
            )
            return overwrite_parquet(merged_df, table_path(output_dir, kind.table))

        def summarize_table(kind: RecordType) -> DataFrame:
            with_topic = tables[kind].withColumn("topic", F.lit(kind.topic))
            return summarize_records(
                with_topic, [kind], f"struct({', '.join(MESSAGE_ORDER)}) AS final_order"
            )

        tables = Star(*parallel_map(spark, upsert_recovered, RECORD_TYPES))
        current_df = reduce(DataFrame.union, map(summarize_table, RECORD_TYPES))
        joined_df = lookup_join(
            recovered_df.select(*POSITION_COLUMNS, "msg_time", "record_id"),
            current_df,
            ["topic", "record_id"],
        )
        is_latest = F.struct(*MESSAGE_ORDER) == F.col("final_order")
        outcome = F.when(is_latest, "applied").otherwise("superseded")
        unrecovered_df = dead_letters.join(
            recovered_df.select(*POSITION_COLUMNS), list(POSITION_COLUMNS), "left_anti"
        )
        outcomes = joined_df.select(
            *POSITION_COLUMNS, outcome.alias("outcome"), "record_id", "label", "amount"
        )
        unrecovered_outcomes = unrecovered_df.select(
            *POSITION_COLUMNS, F.lit("still_bad").alias("outcome")
        )
        outcomes = outcomes.unionByName(unrecovered_outcomes, allowMissingColumns=True)
        return RecoveryResult(
            Star.build(lambda kind: tables[kind].select(*kind.columns)),
            *run_concurrently(
                spark,
                lambda: overwrite_parquet(outcomes, f"{output_dir}/outcomes"),
                lambda: overwrite_parquet(unrecovered_df, f"{output_dir}/still_bad"),
            ),
        )


@dataclass(frozen=True)
class RetirementResult:
    """Current and archived facts, each with `status`, `last_sent` and `missed_days` columns."""

    current: DataFrame
    archive: DataFrame


def retire_products(
    messages: DataFrame, stored_facts: DataFrame, output_dir: str, after_days: int = 3
) -> RetirementResult:
    """Split the fact table into `current` products and an `archive` of those no longer published.

    Every listed product is republished on each load day (a UTC day with a valid Product message).
    A product missing from the last `after_days` load days is `delisted`. A stored product that was
    never published may be outside the crawl's scope, so it is marked `unseen` and stays current.
    Both tables are fully overwritten, so a republished product becomes current again.
    """
    spark = messages.sparkSession
    with scratch_scope(spark):
        published_df = materialize(
            select_records_of_type(
                decode_valid_records(messages, [PRODUCT]), PRODUCT, *MESSAGE_ORDER
            )
        )
        load_days = F.lit(
            collect_distinct_days(published_df, utc_day("msg_time"))
        ).cast("array<date>")
        latest_df = latest_per_key(
            published_df, [PRODUCT.key], MESSAGE_ORDER
        ).withColumn("last_sent", utc_day("msg_time"))
        base_df = stored_facts.withColumn("last_sent", F.lit(None).cast("date"))
        missed_days = F.size(load_days) - F.array_position(
            load_days, F.col("last_sent")
        )
        status = F.when(missed_days >= after_days, "delisted").when(
            missed_days >= 0, "listed"
        )
        status = status.otherwise("unseen")
        facts = upsert(
            base_df, materialize(latest_df.drop(*MESSAGE_ORDER)), PRODUCT.key
        )
        facts = facts.withColumns(
            {"missed_days": missed_days.cast("int"), "status": status}
        )
        return RetirementResult(
            *run_concurrently(
                spark,
                lambda: overwrite_parquet(
                    facts.where("status <> 'delisted'"),
                    table_path(output_dir, PRODUCT.table),
                ),
                lambda: overwrite_parquet(
                    facts.where("status = 'delisted'"), f"{output_dir}/archive"
                ),
            )
        )
