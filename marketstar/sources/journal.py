"""Journal of publish attempts per unit, where a unit is one topic's messages for one UTC day."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.sources.commits import CommitLog
from marketstar.sources.files import matching

_OUTCOME_FIELDS = {
    "topic": "STRING",
    "day": "DATE",
    "attempt": "INT",
    "records": "BIGINT",
    "due": "BIGINT",
    "outcome": "STRING",
    "error_text": "STRING",
}


@dataclass(frozen=True)
class SendAttempt:
    """An attempt to publish one (topic, day) unit.

    `records` is the unit's total record count and `due` is the number to send. `outcome` moves from
    `started` to `sent`, `failed` or `skipped`. `digests` holds the digest of each id bucket that
    was compared, and `ledger` names the table containing those ids. `starts` holds the topic's end
    offset per partition before the attempt.
    """

    topic: str
    day: str
    attempt: int
    records: int
    due: int = 0
    digests: Mapping[str, int | None] = field(default_factory=dict, repr=False)
    ledger: str | None = field(default=None, repr=False)
    starts: Mapping[str, int] = field(default_factory=dict, repr=False)
    outcome: str = "started"
    error_text: str | None = None

    @property
    def unit(self) -> tuple[str, str]:
        return self.topic, self.day

    @property
    def is_delivered(self) -> bool:
        return self.outcome in ("sent", "skipped")

    def sent(self) -> SendAttempt:
        return replace(self, outcome="sent")

    def failed(self, error_text: str) -> SendAttempt:
        return replace(self, outcome="failed", error_text=error_text)


class Journal:
    """Stores attempts in one commit log per day, so each day can be read independently."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._logs: dict[str, CommitLog] = {}

    def read(self, days: Iterable[str] | None = None) -> list[SendAttempt]:
        """Return the attempts for `days` (default: all), in start order within each day."""
        if days is None:
            days = (
                path.rpartition("/")[2]
                for path in matching(self.spark, f"{self.folder}/*")
            )
        return [
            SendAttempt(**entry)
            for day in sorted(days)
            for entry in self._log(day).latest() or []
        ]

    def write(self, attempts: Sequence[SendAttempt]) -> None:
        """Commit `attempts`, which must include every attempt for each day they cover."""
        for day in sorted({attempt.day for attempt in attempts}):
            self._log(day).append(
                [asdict(attempt) for attempt in attempts if attempt.day == day]
            )

    def outcomes(self) -> DataFrame:
        """Return one row per attempt, with its outcome and any error message."""
        entries = [
            {name: getattr(attempt, name) for name in _OUTCOME_FIELDS}
            for attempt in self.read()
        ]
        fields = ", ".join(map(": ".join, _OUTCOME_FIELDS.items()))
        entries_array = F.from_json(
            F.lit(json.dumps(entries)), f"ARRAY<STRUCT<{fields}>>"
        )
        return self.spark.range(0, 1, 1, 1).select(F.inline(entries_array))

    def _log(self, day: str) -> CommitLog:
        if day not in self._logs:
            self._logs[day] = CommitLog(self.spark, f"{self.folder}/{day}")
        return self._logs[day]


def lookup_by_unit(
    attempts: Sequence[SendAttempt], values: Iterable, value_type: str
) -> Column:
    """Look up each row's value by `topic` and `day`, returning null if no attempt matches."""
    lookup_json = json.dumps(
        {" ".join(a.unit): value for a, value in zip(attempts, values)}
    )
    lookup_map = F.from_json(F.lit(lookup_json), f"MAP<STRING, {value_type}>")
    return F.try_element_at(lookup_map, F.concat_ws(" ", "topic", "day"))


def matches_units(attempts: Sequence[SendAttempt]) -> Column:
    """Build a filter for the attempts' units. The `isin` lists allow Parquet predicate pushdown."""
    topics = sorted({a.topic for a in attempts})
    days = sorted({a.day for a in attempts})
    unit_filter = F.lit(False)
    for topic in topics:
        topic_days = [attempt.day for attempt in attempts if attempt.topic == topic]
        unit_filter |= (F.col("topic") == topic) & F.col("day").isin(topic_days)
    # Spark propagates single-column filters across a join, but not two-column filters.
    return F.col("topic").isin(topics) & F.col("day").isin(days) & unit_filter


def attempt_number_column(attempts: Sequence[SendAttempt]) -> Column:
    return lookup_by_unit(attempts, (a.attempt for a in attempts), "INT")
