"""Time conversions.  The session zone is UTC (see ``gatherscope.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)


def weekday_name(ts: Column) -> Column:
    """English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(ts, "EEEE")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")
