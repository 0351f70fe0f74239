"""Date and time expressions, independent of session time zone for date and timestamp_ntz inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp_ntz literal; ``lit`` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Return day of month, ISO 8601 week (2021-01-01 is in week 53) and month, by column name."""
    return {
        "day": F.dayofmonth(date_col),
        "week": F.weekofyear(date_col),
        "month": F.month(date_col),
    }


def iso_weekday(date_col: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the date's ISO week."""
    return F.date_sub(date_col, F.weekday(date_col))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, ignoring daylight saving time."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast(
        "decimal(18, 6)"
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def days_between(start: Column, end: Column) -> Column:
    """Return the floored days between dates or timestamps: 2 hours gives 0, -2 hours gives -1."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY).cast("bigint")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Return calendar days from ``start`` to ``end``. Cheaper than ``days_between`` for dates."""
    return F.datediff(end, start).cast("bigint")
