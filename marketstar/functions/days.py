"""Date and date key expressions, independent of the session time zone and the system clock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date with date_id 1. Changing it invalidates all stored date keys.
CALENDAR_START = date(2018, 1, 1)

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp_col: str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: str | Column) -> Column:
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * _SECONDS_PER_DAY)


def date_key(date_col: str) -> Column:
    return F.datediff(date_col, F.lit(CALENDAR_START)).cast("long") + 1


def date_from_key(date_id: str) -> Column:
    return F.date_add(F.lit(CALENDAR_START), (F.col(date_id) - 1).cast("int"))


def creation_date_key(as_of: str, age_in_days: str) -> Column:
    """Return the date key `age_in_days` before `as_of`, or null if outside that run's calendar."""
    key = date_key(as_of) - F.col(age_in_days)
    return F.when((F.col(age_in_days) >= 0) & (key >= 1), key)
