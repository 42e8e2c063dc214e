"""UTC date and hour expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

UNDATED = "undated"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_date(timestamp: Column) -> Column:
    """Format the UTC date as ``YYYY-MM-DD``, or return ``undated`` for a null timestamp."""
    return coalesce(utc_date(timestamp).cast("string"), lit(UNDATED))


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def within_days(timestamp: Column, start_date: str, end_date: str) -> Column:
    """Build an inclusive UTC date range filter that supports predicate pushdown."""
    start = lit(f"{start_date}T00:00:00Z").cast("timestamp")
    end = lit(f"{end_date}T23:59:59.999999Z").cast("timestamp")
    return timestamp.between(start, end)
