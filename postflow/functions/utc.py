"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on ``day``. Comparisons against it support predicate pushdown."""
    return datetime.combine(day, time.min, timezone.utc)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return a timestamp's bucket index, counting ``interval``-sized buckets from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / int(interval.total_seconds()))


def time_bucket_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its bucket, such as the hour or UTC day."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, interval) * int(interval.total_seconds())
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp as an integer."""
    return F.year(utc_day(timestamp))


def within_days(timestamp_col: str, start: date, end: date) -> Column:
    """Check whether a timestamp's UTC date is from ``start`` (inclusive) to ``end`` (exclusive)."""
    return (F.col(timestamp_col) >= utc_midnight(start)) & (
        F.col(timestamp_col) < utc_midnight(end)
    )


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
