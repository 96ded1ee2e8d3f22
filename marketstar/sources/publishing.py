"""Restartable, idempotent publishing to any target, with support for corrections.

A publish unit is one topic's messages for one UTC day. The ledger identifies the ids in a unit that
differ from what was delivered, e.g. after a late-arriving page. Only those ids are sent, each with
all its records in order, so loaders reach the same state as after a fresh run. Each attempt is
journalled before it starts, along with its topic's end offsets. If an interruption leaves it with
no outcome, the target is read from those offsets to determine what was delivered. Concurrent
publishers are not supported.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.days import utc_day, utc_midnight
from marketstar.operators.lookup import lookup_join
from marketstar.operators.ordered import sort_and_index, with_row_number
from marketstar.scratch import materialize, scratch_scope
from marketstar.session import SPARK_ERRORS, run_concurrently
from marketstar.sources import ledger
from marketstar.sources.files import empty_table, exists
from marketstar.sources.journal import (
    Journal,
    SendAttempt,
    attempt_number_column,
    lookup_by_unit,
    matches_units,
)
from marketstar.sources.ledger import Ledger, PublishedState

_ATTEMPT_KEYS = ["topic", "day", "attempt"]
_MESSAGE_KEYS = [*_ATTEMPT_KEYS, "send_no"]
_RECEIPT_SCHEMA = (
    "send_no BIGINT, origin BIGINT, sent_at TIMESTAMP, msg_partition INT, msg_offset BIGINT,"
    " error_text STRING, topic STRING, day DATE, attempt INT"
)
_TARGET_ERRORS = (*SPARK_ERRORS, OSError)

_log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """Some messages failed to send. The others were delivered; publish again to send the rest."""


class PublishTarget(Protocol):
    def ends(self, topics: Sequence[str]) -> Mapping[str, Mapping[str, int]]:
        """Return the next offset of each partition of `topics`. New topics may be omitted."""

    def send(self, messages: DataFrame, attempts: Sequence[SendAttempt]) -> None:
        """Send the messages of the given attempts in `send_no` order."""

    def landed(self, attempts: Sequence[SendAttempt]) -> DataFrame:
        """Return the attempts' delivered messages, with `day`, `attempt`, `send_no` and `origin`."""


@dataclass(frozen=True)
class Outbox:
    """Messages and derived data that is independent of the target and of previous attempts.

    `content` holds the result of `ledger.compute_bucket_digests`. `placed`, if set, holds the
    messages in send order.
    """

    dated: DataFrame
    content: Mapping[tuple[str, str], tuple[int, Mapping[str, int]]]
    is_stored: bool
    placed: DataFrame | None = None

    @classmethod
    def of(cls, messages: DataFrame, store_first: bool) -> Outbox:
        bucketed = ledger.with_bucket(
            messages.withColumn("day", utc_day("msg_time").cast("string"))
        )
        if store_first:
            bucketed = materialize(bucketed)
        return cls(bucketed, ledger.compute_bucket_digests(bucketed), store_first)

    def in_send_order(self) -> Outbox:
        """Return an outbox with a sorted copy, so units can be resent without sorting again."""
        return replace(self, placed=_sort_for_sending(self.dated))


class Publisher:
    """Sends encoded messages to a target.

    Stores the `journal`, the `ledger` and the `receipts` table under `folder`.
    """

    def __init__(self, spark: SparkSession, target: PublishTarget, folder: str):
        self.spark = spark
        self.target = target
        self.folder = folder
        self.journal = Journal(spark, f"{folder}/journal")
        self.ledger = Ledger(spark, f"{folder}/ledger")

    def publish(
        self,
        messages: DataFrame | Outbox,
        days: Iterable[date] = (),
        order_counts: bool = True,
        store_first: bool = False,
    ) -> list[SendAttempt]:
        """Send pending messages, journal the outcomes and return the attempts; raise if any failed.

        `messages` must be complete for the days they cover. Any additional `days` are treated as
        empty. If `order_counts` is false, ids whose records were only reordered are not resent.

        Unchanged messages are read once and changed ones several times, so set `store_first` to
        materialize them if they are expensive to compute and changes are likely. An `Outbox` is
        used as is.
        """
        with scratch_scope(self.spark):
            outbox = (
                messages
                if isinstance(messages, Outbox)
                else Outbox.of(messages, store_first)
            )
            previous_attempts = self._settled(
                {*map(str, days), *(day for _, day in outbox.content)}
            )
            published = defaultdict(PublishedState)
            for attempt in previous_attempts:
                published[attempt.unit].add(attempt)
            attempts = _plan_next_attempts(outbox.content, previous_attempts, published)
            changed = [attempt for attempt in attempts if attempt.digests]
            pending_messages, pending_counts = self._due(
                outbox, changed, published, order_counts
            )
            attempts = self._started(attempts, pending_counts)
            self.journal.write([*previous_attempts, *attempts])
            if finished := self._send(
                pending_messages, [attempt for attempt in attempts if attempt.due]
            ):
                self._write_receipts(finished, pending_messages)
                attempts = [
                    *(attempt for attempt in attempts if not attempt.due),
                    *finished,
                ]
                self.journal.write([*previous_attempts, *attempts])
        if failures := [attempt for attempt in attempts if attempt.outcome == "failed"]:
            raise PublishError(f"Could not publish: {failures}")
        return attempts

    def has_delivered(self, days: Sequence[date]) -> bool:
        """Return whether all `days` were published and each unit's latest attempt was delivered."""
        latest_attempts = {
            attempt.unit: attempt for attempt in self.journal.read(map(str, days))
        }
        has_all_days = {day for _, day in latest_attempts} == set(map(str, days))
        return has_all_days and all(
            attempt.is_delivered for attempt in latest_attempts.values()
        )

    def outcomes(self) -> DataFrame:
        """Return every attempt with its outcome and, if it failed, its error."""
        return self.journal.outcomes()

    def changes(self, attempts: Sequence[SendAttempt]) -> DataFrame:
        """Return the changed ids detected by `attempts`, ignoring undelivered attempts."""
        delivered = [attempt for attempt in attempts if attempt.is_delivered]
        attempt_keys = [
            f"{attempt.topic} {attempt.day} {attempt.attempt}" for attempt in delivered
        ]
        entries = self.ledger.read_changes(delivered)
        return entries.where(
            F.concat_ws(" ", *_ATTEMPT_KEYS).isin(attempt_keys)
        ).selectExpr(
            "date(day) AS as_of",
            "topic",
            "try_cast(string(id_key) AS BIGINT) AS record_id",
            "attempt",
            "change_kind",
        )

    def receipts(self) -> DataFrame:
        """Return each sent message's `origin` and position or error, as in `send_receipts`.

        An interrupted attempt also gets a single receipt covering all its undelivered messages.
        """
        folder = f"{self.folder}/receipts"
        stored = empty_table(self.spark, _RECEIPT_SCHEMA)
        if exists(self.spark, f"{folder}/topic=*"):
            stored = self.spark.read.schema(_RECEIPT_SCHEMA).parquet(folder)
        interrupted = self.outcomes().where("error_text = 'stopped'")
        interrupted = interrupted.select(
            *_ATTEMPT_KEYS, utc_midnight("day").alias("sent_at"), "error_text"
        )
        all_receipts = stored.unionByName(interrupted, allowMissingColumns=True)
        return all_receipts.select(
            F.xxhash64(*all_receipts.columns).alias("send_id"), "*"
        )

    def _due(
        self,
        outbox: Outbox,
        attempts: Sequence[SendAttempt],
        published: Mapping[tuple[str, str], PublishedState],
        order_counts: bool,
    ) -> tuple[DataFrame | None, dict[tuple[str, str], int]]:
        """Write the ledger and return the numbered pending messages and their count per unit."""
        if not attempts:
            return None, {}
        states = [published[attempt.unit] for attempt in attempts]
        candidates = outbox.dated.where(
            matches_units(attempts) & ledger.matches_buckets(attempts)
        )
        if not any(state.holds for state in states):
            _, sorted_messages = run_concurrently(
                self.spark,
                lambda: self.ledger.compare(candidates, attempts, states, order_counts),
                lambda: (
                    _sort_for_sending(candidates)
                    if outbox.placed is None
                    else outbox.placed
                ),
            )
            return _with_send_numbers(sorted_messages, attempts), {
                attempt.unit: attempt.records for attempt in attempts
            }
        if not outbox.is_stored:
            candidates = materialize(candidates)
        self.ledger.compare(candidates, attempts, states, order_counts)
        # Storing the ids apart from the ledger lets a small set be broadcast, avoiding a shuffle.
        changed_ids = self.ledger.keep_changes(attempts).where("records > 0")
        counts = changed_ids.groupBy("topic", "day").sum("records").collect()
        if not counts:
            return None, {}
        pending = materialize(
            lookup_join(
                candidates,
                changed_ids.select(*ledger.ID_COLUMNS),
                ledger.ID_COLUMNS,
                "left_semi",
            )
        )
        return _with_send_numbers(_sort_for_sending(pending), attempts), {
            (topic, day): n for topic, day, n in counts
        }

    def _started(
        self,
        attempts: Sequence[SendAttempt],
        pending_counts: Mapping[tuple[str, str], int],
    ) -> list[SendAttempt]:
        try:
            end_offsets = (
                self.target.ends(sorted({topic for topic, _ in pending_counts}))
                if pending_counts
                else {}
            )
        except _TARGET_ERRORS:
            _log.warning("Could not ask where the topics end", exc_info=True)
            end_offsets = {}
        return [
            (
                replace(
                    attempt,
                    due=pending_counts[attempt.unit],
                    starts=end_offsets.get(attempt.topic, {}),
                )
                if pending_counts.get(attempt.unit)
                else replace(attempt, outcome="skipped")
            )
            for attempt in attempts
        ]

    def _send(
        self, messages: DataFrame, attempts: Sequence[SendAttempt]
    ) -> list[SendAttempt]:
        """Send all units in one batch, retrying per topic and then per unit to isolate failures."""
        if not attempts:
            return []
        try:
            self.target.send(messages.where(matches_units(attempts)), attempts)
        except _TARGET_ERRORS as error:
            if len(attempts) == 1:
                _log.warning("Could not publish %s", attempts[0], exc_info=True)
                return [attempts[0].failed(" ".join(str(error).splitlines()[:2]))]
            delivered_units = self._arrived(attempts)
            finished = [
                attempt.sent()
                for attempt in attempts
                if attempt.unit in delivered_units
            ]
            for batch in _parts(attempts):
                finished += self._send(
                    messages,
                    [
                        attempt
                        for attempt in batch
                        if attempt.unit not in delivered_units
                    ],
                )
            return sorted(finished, key=lambda attempt: attempt.unit)
        return [attempt.sent() for attempt in attempts]

    def _arrived(self, attempts: Sequence[SendAttempt]) -> set[tuple[str, str]]:
        """Return the fully delivered units, reading the target once or, on failure, once per unit.

        A unit that can't be verified counts as undelivered, since loaders tolerate duplicates.
        """
        try:
            by_unit = self.target.landed(attempts).groupBy("topic", "day")
            counts = by_unit.agg(F.count_distinct("send_no")).collect()
        except _TARGET_ERRORS:
            if len(attempts) == 1:
                _log.warning("Could not look for %s", attempts[0], exc_info=True)
                return set()
            return {attempt.unit for attempt in attempts if self._arrived([attempt])}
        delivered_counts = {(topic, day): count for topic, day, count in counts}
        return {
            attempt.unit
            for attempt in attempts
            if delivered_counts.get(attempt.unit, 0) == attempt.due
        }

    def _settled(self, days: Iterable[str]) -> list[SendAttempt]:
        """Return the attempts for `days`, recovering outcomes and receipts for interrupted ones."""

        def recover_attempt(attempt: SendAttempt) -> SendAttempt:
            finished = (
                attempt.sent()
                if self._arrived([attempt])
                else attempt.failed("stopped")
            )
            self._write_receipts([finished])
            return finished

        return [
            recover_attempt(a) if a.outcome == "started" else a
            for a in self.journal.read(days)
        ]

    def _write_receipts(
        self, finished: Sequence[SendAttempt], messages: DataFrame | None = None
    ) -> None:
        """Write receipts with positions read back from the target, or an error if the read fails."""
        receipt_columns = [*_MESSAGE_KEYS, "origin", F.col("msg_time").alias("sent_at")]
        failed = [attempt for attempt in finished if attempt.outcome == "failed"]

        def build_error_receipts(
            attempts: Sequence[SendAttempt], errors: Iterable[str]
        ) -> DataFrame:
            error = lookup_by_unit(attempts, errors, "STRING").alias("error_text")
            return messages.where(matches_units(attempts)).select(
                *receipt_columns, error
            )

        def write(receipts: DataFrame) -> None:
            writer = receipts.write.partitionBy(*_ATTEMPT_KEYS).mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                f"{self.folder}/receipts"
            )

        try:
            receipts = self.target.landed(finished).select(
                *receipt_columns, "msg_partition", "msg_offset"
            )
            if messages is not None and failed:
                error_receipts = build_error_receipts(
                    failed, (attempt.error_text for attempt in failed)
                )
                undelivered = error_receipts.join(
                    self.target.landed(failed), _MESSAGE_KEYS, "left_anti"
                )
                receipts = receipts.unionByName(undelivered, allowMissingColumns=True)
            write(receipts)
        except _TARGET_ERRORS:
            _log.warning("Could not read back %s", finished, exc_info=True)
            if messages is not None:
                write(
                    build_error_receipts(
                        finished,
                        (
                            attempt.error_text or "position unknown"
                            for attempt in finished
                        ),
                    )
                )


def _plan_next_attempts(
    unit_digests: Mapping[tuple[str, str], tuple[int, Mapping[str, int]]],
    previous_attempts: Sequence[SendAttempt],
    published: Mapping[tuple[str, str], PublishedState],
) -> list[SendAttempt]:
    """Plan one attempt per unit that has or had messages. A day's attempts share one number."""
    run_id = uuid.uuid4().hex
    last_attempt_by_day = {a.day: a.attempt for a in previous_attempts}

    def plan_attempt(topic: str, day: str) -> SendAttempt:
        record_count, digests = unit_digests.get((topic, day), (0, {}))
        changed_digests = published[topic, day].differing(digests)
        attempt = SendAttempt(
            topic,
            day,
            last_attempt_by_day.get(day, 0) + 1,
            record_count,
            digests=changed_digests,
        )
        return replace(attempt, ledger=run_id) if changed_digests else attempt

    return [plan_attempt(*unit) for unit in sorted({*unit_digests, *published})]


def _parts(attempts: Sequence[SendAttempt]) -> list[list[SendAttempt]]:
    """Split attempts into batches by topic, or by day if there is only one topic."""
    topics = sorted({attempt.topic for attempt in attempts})
    if len(topics) == 1:
        return [[attempt] for attempt in attempts]
    return [
        [attempt for attempt in attempts if attempt.topic == topic] for topic in topics
    ]


def _sort_for_sending(messages: DataFrame) -> DataFrame:
    """Materialize the messages in send order. A hot key is spread across tasks."""
    sort_keys = ("topic", "msg_time", "send_order", F.xxhash64("msg_value"))
    return sort_and_index(messages.drop("id_key", "bucket"), *sort_keys)


def _with_send_numbers(
    sorted_messages: DataFrame, attempts: Sequence[SendAttempt]
) -> DataFrame:
    """Add `attempt` and `send_no`, each message's sequence number within its attempt."""
    numbered = with_row_number(
        sorted_messages.drop("send_order"), "send_no", ["topic", "day"]
    )
    return numbered.withColumn("attempt", attempt_number_column(attempts))
