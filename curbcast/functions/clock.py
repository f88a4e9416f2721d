"""Wall-clock arithmetic on `timestamp_ntz` columns.

Spark's `date_trunc`, `unix_timestamp` and `to_timestamp` use the session time zone, which shifts
timestamps that fall in a daylight saving time (DST) gap. These functions are time zone independent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    timestamp_add,
    to_date,
    trunc,
    weekday,
)

SECONDS_PER_HOUR = 3600
HOURS_PER_WEEK = 168

# Epoch-second bounds for years 1 to 9999.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert seconds since 1970-01-01 00:00 to a timestamp."""
    return timestamp_add("SECOND", seconds, timestamp_ntz_literal(_EPOCH))


def epoch_seconds(time: str) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01 00:00."""
    return (col(time) - timestamp_ntz_literal(_EPOCH)).cast("long")


def floor_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the hour: 08:53 becomes 08:00."""
    return timestamp_add("HOUR", hour(time), to_date(time).cast("timestamp_ntz"))


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from `start` to `end`."""
    return (end - start).cast("interval hour").cast("long")


def month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(time, "month")


def iso_weekday(time: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(time) + 1


def explode_weekdays() -> Column:
    """Explode each row into one row per weekday, 1 to 7."""
    return expr("explode(sequence(1, 7))")


def explode_hours() -> Column:
    """Explode each row into one row per hour of the day, 0 to 23."""
    return expr("explode(sequence(0, 23))")
