"""Time windows that decide which views a report counts.

A report day runs from midnight to one second before the next midnight:
views in a day's last second (23:59:59 and its fractions) belong to no day.
That rule defines the published numbers, so every day of a range keeps it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_SECOND_OF_DAY = 86399


def _day_text(day) -> str:
    return day.isoformat() if isinstance(day, dt.date) else str(day)


def ntz(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ISO text."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def day_literal(day) -> Column:
    return F.lit(_day_text(day)).cast("date")


def counted_second(created: Column) -> Column:
    """True when a view's time of day is before the day's last second."""
    seconds = F.hour(created) * 3600 + F.minute(created) * 60 + F.second(created)
    return seconds < LAST_SECOND_OF_DAY


def with_report_day(views: DataFrame) -> DataFrame:
    """All views that belong to a report day, with ``report_day`` set."""
    return views.where(F.col("created").isNotNull() & counted_second(F.col("created"))).withColumn(
        "report_day", F.to_date("created")
    )


def day_window(views: DataFrame, day) -> DataFrame:
    """Views of one report day: ``D 00:00:00 <= created < D 23:59:59``.

    The range is on the bare column, so it reaches the Parquet or JDBC scan
    as a pushed filter.
    """
    start = f"{_day_text(day)} 00:00:00"
    end = f"{_day_text(day)} 23:59:59"
    return views.where((F.col("created") >= ntz(start)) & (F.col("created") < ntz(end))).withColumn(
        "report_day", day_literal(day)
    )


def days_window(views: DataFrame, first_day, last_day) -> DataFrame:
    """Views of the report days ``first_day`` to ``last_day`` inclusive."""
    start = f"{_day_text(first_day)} 00:00:00"
    end = f"{_day_text(last_day)} 23:59:59"
    return with_report_day(views.where((F.col("created") >= ntz(start)) & (F.col("created") < ntz(end))))


def trailing_window(views: DataFrame, as_of) -> DataFrame:
    """Views with ``created >= as_of - 1 day``, with no upper bound.

    All of them get the report day of ``as_of``; the last-second rule does
    not apply.  Such a report is not a calendar day and goes to its own
    table.
    """
    start = ntz(as_of) - F.expr("INTERVAL 1 DAY")
    as_of_day = (as_of.date() if isinstance(as_of, dt.datetime) else str(as_of)[:10])
    return views.where(F.col("created") >= start).withColumn("report_day", day_literal(as_of_day))
