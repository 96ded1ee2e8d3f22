"""The date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.days import CALENDAR_START, date_key


def run_dates(listings: DataFrame) -> DataFrame:
    """Return the distinct dates on which listings were requested, regardless of the response."""
    return listings.select("as_of").distinct()


def build_calendars(dates: DataFrame) -> DataFrame:
    """Generate one Date record per day from `CALENDAR_START` through each run date `as_of`."""
    start = F.lit(CALENDAR_START)
    days = dates.where(F.col("as_of") >= start).select(
        "as_of", F.explode(F.sequence(start, "as_of")).alias("cal_date")
    )
    return days.withColumn("date_id", date_key("cal_date")).selectExpr(
        "as_of",
        "date_id",
        "cal_date",
        "day(cal_date) AS cal_day",
        "month(cal_date) AS cal_month",
        "year(cal_date) AS cal_year",
        "date_format(cal_date, 'MMMM') AS month_name",
        "quarter(cal_date) AS cal_quarter",
        "datediff(as_of, cal_date) AS days_ago",
    )
