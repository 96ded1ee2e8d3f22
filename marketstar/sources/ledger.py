"""Track the published state of each id, so that a correction sends only what changed.

The ids of each (topic, day) unit are hashed into `NUM_BUCKETS` buckets, and the journal stores a
digest per bucket. Computing the digests takes one pass with no sort, and an unchanged day needs no
further work. Ids are compared only in buckets whose digest differs, against the ledger rows from
the attempt that last delivered the bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.sources.files import exists, read_folders
from marketstar.sources.journal import (
    SendAttempt,
    attempt_number_column,
    lookup_by_unit,
)

NUM_BUCKETS = 256
# Spark sorts fastest when the leading key has high cardinality.
ID_COLUMNS = ["id_key", "topic", "day", "bucket"]

_SCHEMA = (
    "topic STRING, day STRING, bucket INT, id_key BINARY, attempt INT, records BIGINT,"
    " content BIGINT, last_sent BIGINT, change_kind STRING"
)
_CHANGES = "_changes"


@dataclass
class PublishedState:
    """The delivery state of each bucket in one unit.

    `digests` maps each bucket to its last delivered digest, and `holds` to the attempt whose ledger
    contains its ids. A bucket is `in_doubt` after a failed attempt, which may have partially
    delivered it.
    """

    digests: dict[str, int | None] = field(default_factory=dict)
    holds: dict[str, SendAttempt] = field(default_factory=dict)
    in_doubt: set[str] = field(default_factory=set)

    def add(self, attempt: SendAttempt) -> None:
        if attempt.is_delivered:
            self.digests |= attempt.digests
            self.holds |= dict.fromkeys(attempt.digests, attempt)
            self.in_doubt -= attempt.digests.keys()
        else:
            self.in_doubt |= attempt.digests.keys()

    def differing(self, digests: Mapping[str, int]) -> dict[str, int | None]:
        """Return the new digest of each changed or in-doubt bucket, or None if it is now empty."""
        buckets = digests.keys() | self.digests.keys()
        changed = {
            bucket
            for bucket in buckets
            if digests.get(bucket) != self.digests.get(bucket)
        }
        return {bucket: digests.get(bucket) for bucket in changed | self.in_doubt}


class Ledger:
    """Stores one table per run under `folder`, with a row for each id in the compared buckets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, attempts: Sequence[SendAttempt]) -> DataFrame:
        """Read the ledger tables for the attempts' runs, which may also contain other units."""
        names = sorted({attempt.ledger for attempt in attempts if attempt.ledger})
        return read_folders(
            self.spark, [f"{self.folder}/{name}" for name in names], _SCHEMA
        )

    def keep_changes(self, attempts: Sequence[SendAttempt]) -> DataFrame:
        """Write the entries with a `change_kind` alongside the ledger table and return them.

        All `attempts` must belong to the same run.
        """
        changes_df = (
            self.read(attempts)
            .where("change_kind IS NOT NULL")
            .drop("content", "last_sent")
        )
        folder = f"{self.folder}/{attempts[0].ledger}{_CHANGES}"
        changes_df.write.parquet(folder)
        return self.spark.read.schema(changes_df.schema).parquet(folder)

    def read_changes(self, attempts: Sequence[SendAttempt]) -> DataFrame:
        """Read entries with a `change_kind`, using a run's full table if it has no changes table."""
        tables = sorted({f"{self.folder}/{a.ledger}" for a in attempts if a.ledger})
        folders = [
            t + _CHANGES if exists(self.spark, t + _CHANGES) else t for t in tables
        ]
        entries_df = read_folders(self.spark, folders, _SCHEMA).drop(
            "content", "last_sent"
        )
        return entries_df.where("change_kind IS NOT NULL")

    def compare(
        self,
        messages: DataFrame,
        attempts: Sequence[SendAttempt],
        states: Sequence[PublishedState],
        order_sensitive: bool,
    ) -> None:
        """Diff the ids in the attempts' buckets against the published state and write the result.

        `change_kind` is `added`, `withdrawn`, or `changed` if the id's records differ. With
        `order_sensitive`, it is `reordered` if the records match but a different one comes last.
        An unchanged id is `resent` if its bucket is in doubt, and null otherwise.
        """
        joined_df = _aggregate_by_id(messages).join(
            self._earlier(attempts, states), ID_COLUMNS, "full"
        )
        in_doubt = (
            _lookup_by_bucket(
                attempts, [dict.fromkeys(state.in_doubt, 1) for state in states]
            )
            > 0
        )
        change_kind = (
            F.when(F.isnull("old"), "added")
            .when(F.isnull("content"), "withdrawn")
            .when(F.expr("content <> old.content"), "changed")
            .when(
                F.expr("last_sent <> old.last_sent") & F.lit(order_sensitive),
                "reordered",
            )
            .when(in_doubt, "resent")
        )
        entries_df = joined_df.select(
            *ID_COLUMNS,
            attempt_number_column(attempts).alias("attempt"),
            F.coalesce("records", F.lit(0)).alias("records"),
            "content",
            F.nvl2(change_kind, "last_sent", "old.last_sent").alias("last_sent"),
            change_kind.alias("change_kind"),
        )
        entries_df.sortWithinPartitions("bucket").write.parquet(
            f"{self.folder}/{attempts[0].ledger}"
        )

    def _earlier(
        self, attempts: Sequence[SendAttempt], states: Sequence[PublishedState]
    ) -> DataFrame:
        last_delivered = [
            {
                bucket: state.holds[bucket]
                for bucket in attempt.digests.keys() & state.holds.keys()
            }
            for attempt, state in zip(attempts, states)
        ]
        attempt_numbers = [
            {b: a.attempt for b, a in by_bucket.items()} for by_bucket in last_delivered
        ]
        # The `isin` filter is pushed down, so Parquet can skip the pages of other buckets.
        bucket_filter = F.col("bucket").isin(
            sorted({int(b) for by_bucket in last_delivered for b in by_bucket})
        )
        return (
            self.read(
                [
                    attempt
                    for by_bucket in last_delivered
                    for attempt in by_bucket.values()
                ]
            )
            .where(
                bucket_filter
                & (F.col("attempt") == _lookup_by_bucket(attempts, attempt_numbers))
            )
            .where("records > 0")
            .select(*ID_COLUMNS, F.struct("content", "last_sent").alias("old"))
        )


def with_bucket(messages: DataFrame) -> DataFrame:
    """Add `id_key` and `bucket` columns. All messages with a null key share one id."""
    keyed_df = messages.withColumn("id_key", F.coalesce("msg_key", F.lit(b"")))
    return keyed_df.withColumn(
        "bucket", F.pmod(F.xxhash64("id_key"), F.lit(NUM_BUCKETS)).cast("int")
    )


def compute_bucket_digests(
    messages: DataFrame,
) -> dict[tuple[str, str], tuple[int, dict[str, int]]]:
    """Return each unit's message count and the digests of its non-empty buckets."""
    buckets_df = messages.groupBy("topic", "day", "bucket").agg(
        F.count("*").alias("records"),
        _multiset_digest(F.xxhash64("msg_time", "msg_value", "send_order")).alias(
            "digest"
        ),
    )
    digest_map = F.expr("map_from_entries(collect_list((string(bucket), digest)))")
    units_df = buckets_df.groupBy("topic", "day").agg(F.sum("records"), digest_map)
    return {
        (topic, day): (count, digests)
        for topic, day, count, digests in units_df.collect()
    }


def matches_buckets(attempts: Sequence[SendAttempt]) -> Column:
    return (
        _lookup_by_bucket(attempts, [dict.fromkeys(a.digests, 1) for a in attempts]) > 0
    )


def _lookup_by_bucket(
    attempts: Sequence[SendAttempt], values: Sequence[Mapping[str, int]]
) -> Column:
    arrays = (
        [by_bucket.get(str(bucket), 0) for bucket in range(NUM_BUCKETS)]
        for by_bucket in values
    )
    return F.get(lookup_by_unit(attempts, arrays, "ARRAY<INT>"), "bucket")


def _aggregate_by_id(messages: DataFrame) -> DataFrame:
    """Aggregate messages by id, hashing payloads first to keep them out of the aggregate's sort."""
    hashed_df = messages.withColumns(
        {
            "payload": F.xxhash64("msg_value"),
            "hashed": F.xxhash64("msg_time", "msg_value"),
        }
    )
    return hashed_df.groupBy(*ID_COLUMNS).agg(
        F.count("*").alias("records"),
        _multiset_digest(F.col("hashed")).alias("content"),
        F.max_by("payload", F.struct("msg_time", "send_order", "payload")).alias(
            "last_sent"
        ),
    )


def _multiset_digest(row_hash: Column) -> Column:
    """Aggregate row hashes into an order-independent digest.

    The 32-bit halves are summed separately to avoid overflow. XOR would cancel out duplicates.
    """
    return F.xxhash64(
        F.sum(F.shiftright(row_hash, 32)), F.sum(row_hash.bitwiseAND(2**32 - 1))
    )
