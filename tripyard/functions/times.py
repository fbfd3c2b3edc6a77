"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``unix_seconds`` and ``timestampdiff`` convert ``timestamp_ntz`` values using the session time
zone, which shifts times around daylight-saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def month_start_date(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(F.to_date(timestamp_col), "month")


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of the month."""
    return month_start_date(timestamp_col).cast("timestamp_ntz")


def day_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of the day."""
    return F.to_date(timestamp_col).cast("timestamp_ntz")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return day_start(timestamp_col) + F.make_dt_interval(hours=F.hour(timestamp_col))


def duration_seconds(start_col: str, end_col: str) -> Column:
    """Return elapsed seconds after truncating both timestamps to whole seconds, so 0.9 s to 1.1 s is one second."""
    return _whole_seconds(end_col) - _whole_seconds(start_col)


def duration_hours(start_col: str, end_col: str) -> Column:
    """Return ``duration_seconds`` in fractional hours."""
    return duration_seconds(start_col, end_col) / SECONDS_PER_HOUR


def between_dates(
    timestamp_col: str, start_date: date, end_date: date | None = None
) -> Column:
    """Check whether a timestamp's date is in the inclusive range. ``end_date`` defaults to ``start_date``."""
    return F.to_date(timestamp_col).between(
        F.lit(start_date), F.lit(end_date or start_date)
    )


def between_timestamps(timestamp_col: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in the inclusive range. Unlike ``between_dates``, this stops exactly at ``end``."""
    return F.col(timestamp_col).between(
        timestamp_ntz_lit(start), timestamp_ntz_lit(end)
    )


def _whole_seconds(timestamp_col: str) -> Column:
    """Return whole seconds since year 1. The cast truncates towards zero, so the epoch must precede all timestamps."""
    return (
        F.col(timestamp_col).cast("timestamp_ntz") - timestamp_ntz_lit(datetime.min)
    ).cast("bigint")
