"""UTC date and time arithmetic. Uses epoch seconds, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_FIRST_MONDAY = 4 * DAY
_LARGEST_EPOCH_SECOND = (2**63 - 1) // 10**6


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def as_timestamp_column(timestamp: datetime | Column) -> Column:
    return timestamp if isinstance(timestamp, Column) else F.lit(as_utc(timestamp))


def is_epoch_second(seconds_expr: str) -> str:
    """Return a SQL predicate checking that epoch seconds are within the timestamp range."""
    return f"(abs(double({seconds_expr})) <= {_LARGEST_EPOCH_SECOND})"


def truncate_to_second(timestamp_expr: str) -> str:
    """Return SQL to truncate a timestamp to whole seconds."""
    return f"timestamp_seconds(unix_seconds({timestamp_expr}))"


def period_start(timestamp: ColumnOrName, period_seconds: int | Column) -> Column:
    """Floor a timestamp to the start of its period. Weeks begin on Monday."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds - _FIRST_MONDAY, F.lit(period_seconds))
    )


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer, e.g. 202401."""
    date = utc_date(timestamp)
    return F.year(date) * 100 + F.month(date)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from start to end."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from start to end, including the fractional part."""
    return (F.unix_micros(end).cast("double") - F.unix_micros(start)) / 1e6


def boundaries_between(
    start: ColumnOrName, end: ColumnOrName, period_seconds: int
) -> Column:
    """Count the period boundaries from start to end, e.g. 00:00:59 to 00:01:00 crosses one minute boundary."""
    return period_number(end, period_seconds) - period_number(start, period_seconds)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. 2024-01-30T23:50:05Z."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY))
    time_part = F.format_string(
        "T%02d:%02d:%02dZ",
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    return F.concat(utc_date(timestamp).cast("string"), time_part)
