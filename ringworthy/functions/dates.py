"""Calendar arithmetic, on columns and on plain dates."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# A row booked more than this many days after the day it counts for is late.
POSTING_GRACE_DAYS = 3


def moment(value: datetime) -> Column:
    """A literal on the bank's own clock; ``lit`` would pass it through two time zones."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end``; negative if ``end`` comes first."""
    return F.datediff(end, start).cast("long")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """How often the calendar month changes from ``start`` to ``end``, whatever the days."""
    return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast(
        "long"
    )


def month_partition_value(day: str) -> Column:
    """The month of a date as yyyy-MM, or 'undated', to name a partition by."""
    return F.coalesce(
        F.substring_index(F.col(day).cast("string"), "-", 2), F.lit("undated")
    )


def posting_date() -> Column:
    """The day on which a ledger row was booked."""
    return F.col("posted_at").cast("date")


def posted_late() -> Column:
    """Whether a ledger row was booked after the grace period; null for an undated row."""
    return F.datediff(posting_date(), "txn_date") > POSTING_GRACE_DAYS


def month_start(day: date, months_later: int = 0) -> date:
    """The first day of the month that lies ``months_later`` after that of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_later, 12)
    return date(year, month + 1, 1)


def month_end(day: date, months_later: int = 0) -> date:
    """The last day of the month that lies ``months_later`` after that of ``day``."""
    return month_start(day, months_later + 1) - timedelta(days=1)


def month_starts(as_of: date, count: int) -> list[date]:
    """The first days of the ``count`` months up to that of ``as_of``, oldest first."""
    return [month_start(as_of, offset) for offset in range(1 - count, 1)]


def month_ends(as_of: date, count: int) -> list[date]:
    """The last ``count`` month-ends on or before ``as_of``, oldest first."""
    return [month_end(as_of + timedelta(days=1), offset) for offset in range(-count, 0)]
