"""Event-time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with `Z` or a UTC offset. Return null for anything else."""
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to `timestamp`, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_to(timestamp: Column | str, period: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned period."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        (unix_seconds(floor_to(timestamp, DAY)) / DAY.total_seconds()).cast("int")
    )


def format_minute(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the minute and format it for dashboards: `yyyy-MM-ddTHH:mm:00.000Z`."""
    seconds = pmod(unix_seconds(timestamp), lit(86_400))
    time_of_day = format_string(
        "T%02d:%02d:00.000Z", floor(seconds / 3_600), floor(seconds / 60) % 60
    )
    return concat(utc_date(timestamp).cast("string"), time_of_day)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in whole milliseconds, rounded toward negative infinity."""
    diff_micros = unix_micros(end) - unix_micros(start)
    return unix_millis(timestamp_micros(diff_micros))
