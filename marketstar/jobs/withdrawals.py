"""Apply corrections that topics cannot propagate to loaded tables: withdrawn records.

A correction may withdraw an id from a run date, or leave it with only invalid records. The loader
then retains the previously sent message. This job finds those ids and determines what a full reload
would contain instead: an earlier run date's record, the stored row, or nothing.

The publisher's ledger records which ids were corrected since the last run and the days each was
sent. Their messages are read newest day first, stopping once a valid, non-void message is found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.operators.lookup import lookup_join
from marketstar.operators.records import IS_VALID, select_records_of_type
from marketstar.operators.versions import latest_per_key
from marketstar.schema import RECORD_TYPES, RecordType, Star
from marketstar.scratch import materialize, scratch_scope
from marketstar.sources.journal import SendAttempt
from marketstar.sources.messages import MESSAGE_ORDER, decode_json
from marketstar.sources.publishing import Publisher
from marketstar.sources.topics import LOG_COLUMNS
from marketstar.streaming.amendments import Amendments
from marketstar.streaming.warehouse import before_any_message

_KEY_COLUMNS = ["topic", "record_id"]


def apply_withdrawals(publisher: Publisher, stored: Star, target: str) -> Amendments:
    """Amend the loader's `target` to match a load of the corrected run dates on top of `stored`.

    Run after publishing or correcting; concurrent runs are not supported. The loader may keep
    running and need not have consumed the correction yet. A run with no new attempts is a no-op.
    """
    previous = Amendments.open(publisher.spark, target)
    sends = publisher.journal.read()
    delivered_attempts = {
        _format_send_unit(send): send.attempt for send in sends if send.is_delivered
    }
    settled_sends = [
        send
        for send in sends
        if send.attempt <= delivered_attempts.get(_format_send_unit(send), 0)
    ]
    new_sends = [
        send
        for send in settled_sends
        if send.attempt > previous.attempts.get(_format_send_unit(send), 0)
    ]
    if not new_sends:
        return previous

    with scratch_scope(publisher.spark):
        affected_ids = materialize(
            _get_ids_to_reconcile(_get_changed_ids(publisher, new_sends), previous)
        )
        changes = _get_changed_ids(publisher, settled_sends).join(
            affected_ids, _KEY_COLUMNS, "left_semi"
        )
        versions = list(_read_latest_versions(publisher, settled_sends, changes))
        topics = {
            topic for (topic,) in affected_ids.select("topic").distinct().collect()
        }

        def merge_amendments(kind: RecordType) -> DataFrame:
            ids = affected_ids.where(F.col("topic") == kind.topic).selectExpr(
                f"record_id {kind.key}"
            )
            unaffected = previous.read(kind).join(ids, kind.key, "left_anti")
            return unaffected.unionByName(
                _build_amendments(_union_all(versions), stored[kind], kind)
            )

        affected_kinds = [kind for kind in RECORD_TYPES if kind.topic in topics]
        return previous.succeeded_by(
            affected_kinds, merge_amendments, delivered_attempts
        )


def _get_changed_ids(publisher: Publisher, sends: Sequence[SendAttempt]) -> DataFrame:
    """Return the ids that the given attempts sent or withdrew.

    An id's messages for that day are void if their attempt is below `stands_from`. A failed attempt
    also voids its own messages, since the next delivered attempt resends whatever still applies.
    """

    def matches_any(attempts: Iterable[SendAttempt]) -> Column:
        attempt_keys = [
            f"{_format_send_unit(send)} {send.attempt}" for send in attempts
        ]
        return F.concat_ws(" ", "topic", "day", "attempt").isin(attempt_keys)

    is_failed = matches_any(send for send in sends if not send.is_delivered)
    min_live_attempt = (F.col("attempt") + is_failed.cast("int")).alias("stands_from")
    entries = publisher.ledger.read(sends).where(
        matches_any(sends) & F.isnotnull("change_kind")
    )
    return entries.select(
        "topic", _parse_record_id("id_key"), "day", min_live_attempt
    ).dropna()


def _get_ids_to_reconcile(changes: DataFrame, previous: Amendments) -> DataFrame:
    """Return the corrected ids, plus previously amended ids that have since been resent."""
    amended_ids = _union_all(
        previous.read(kind).selectExpr(
            f"'{kind.topic}' AS topic", f"{kind.key} AS record_id"
        )
        for kind in RECORD_TYPES
    )
    resent = changes.join(amended_ids, _KEY_COLUMNS, "left_semi")
    return (
        _union_all([changes.where("stands_from > 1"), resent])
        .select(*_KEY_COLUMNS)
        .distinct()
    )


def _read_latest_versions(
    publisher: Publisher, sends: Sequence[SendAttempt], changes: DataFrame
) -> Iterator[DataFrame]:
    """Yield each id's valid records with an `is_void` flag, at least back to its latest non-void one.

    The first pass reads an id's two most recent days; each later pass quadruples the lookback.
    """
    id_days = changes.groupBy(*_KEY_COLUMNS, "day").agg(
        F.max("stands_from").alias("stands_from")
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*_KEY_COLUMNS).orderBy(F.desc("day"))
    )
    pending = materialize(id_days.withColumn("age", recency_rank))
    lookback = 2
    while True:
        to_read = pending.where(F.col("age") <= lookback)
        units = {
            tuple(unit) for unit in to_read.select("topic", "day").distinct().collect()
        }
        if not units:
            return
        written = _read_written_messages(
            publisher, [send for send in sends if send.due and send.unit in units]
        )
        messages = lookup_join(written, to_read, [*_KEY_COLUMNS, "day"], "inner")
        flagged = materialize(
            messages.selectExpr(*LOG_COLUMNS, "attempt < stands_from AS is_void")
        )
        valid = materialize(
            decode_json(flagged).where(IS_VALID).drop("msg_key", "msg_value")
        )
        yield valid
        resolved_ids = valid.where("NOT is_void").select(*_KEY_COLUMNS).distinct()
        pending = materialize(
            pending.where(F.col("age") > lookback).join(
                resolved_ids, _KEY_COLUMNS, "left_anti"
            )
        )
        lookback *= 4


def _read_written_messages(
    publisher: Publisher, sends: Sequence[SendAttempt]
) -> DataFrame:
    """Read the messages of `sends`, querying the target for one attempt per topic and day at a time."""
    sends_by_attempt = (
        [s for s in sends if s.attempt == n] for n in sorted({s.attempt for s in sends})
    )
    return _union_all(map(publisher.target.landed, sends_by_attempt)).select(
        "*", _parse_record_id("msg_key")
    )


def _build_amendments(
    versions: DataFrame, stored: DataFrame, kind: RecordType
) -> DataFrame:
    """Build an amendment for each id whose latest valid message is void."""
    records = select_records_of_type(versions, kind, *MESSAGE_ORDER, "is_void")
    key = [kind.key]
    latest = latest_per_key(
        records.select(*key, *MESSAGE_ORDER, "is_void"), key, MESSAGE_ORDER
    )
    position = F.struct(*MESSAGE_ORDER).alias("replaces")
    voided = materialize(latest.where("is_void").select(*key, position))
    candidates = _union_all(
        [records.where("NOT is_void").drop("is_void"), before_any_message(stored, kind)]
    )
    replacements = latest_per_key(
        candidates.join(voided, key, "left_semi"), key, MESSAGE_ORDER
    )
    with_outcome = replacements.withColumn(
        "outcome", F.expr("nvl2(msg_time, 'reverted', 'restored')")
    )
    return voided.join(with_outcome, key, "left").fillna("removed", "outcome")


def _parse_record_id(key_column: str) -> Column:
    return F.col(key_column).cast("string").try_cast("long").alias("record_id")


def _format_send_unit(send: SendAttempt) -> str:
    return " ".join(send.unit)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
