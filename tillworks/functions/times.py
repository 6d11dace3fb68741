"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(f"the range {start_date} to {end_date} ends before it starts")
    return [
        start_date + offset * DAY for offset in range((end_date - start_date).days + 1)
    ]


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a UTC timestamp literal."""
    return lit(as_utc(dt))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date), expr("INTERVAL 1 DAY")))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / int(duration.total_seconds()))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window that contains the timestamp."""
    return timestamp_seconds(
        period_index(timestamp, duration) * int(duration.total_seconds())
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def timestamp_at_offset(day: Column | str, offset: timedelta) -> Column:
    """Return the timestamp at `offset` after midnight UTC on `day`."""
    return timestamp_micros(
        unix_date(day).cast("long") * to_micros(DAY) + to_micros(offset)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in whole microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def count_minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed from `start` to `end`: 00:00:59 to 00:01:01 is 1."""
    return period_index(end, MINUTE) - period_index(start, MINUTE)
