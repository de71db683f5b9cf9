"""Lenient parsing of raw strings and epoch values. Malformed input becomes null instead of raising an error."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    lower,
    nullif,
    regexp_extract,
    timestamp_micros,
    unix_seconds,
    when,
)

from tallyloom.functions.numeric import as_column

# Covers the years 1677 to 2262. Larger values indicate timestamps exported in the wrong unit.
MAX_EPOCH_MILLIS = 9_223_372_036_854
MICROS_PER_UNIT = {"s": 1_000_000, "ms": 1_000, "us": 1}
MICROS_PER_DAY = 86_400_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def flag(column: Column | str) -> Column:
    """Map boolean or case-insensitive string ``true``/``false`` to 1/0, and anything else to null."""
    text = lower(as_column(column).cast("string"))
    return when(text == "true", 1).when(text == "false", 0)


def parse_long(column: Column | str, max_digits: int = 19) -> Column:
    """Parse strings such as ``108``, `` -7 `` or ``108.0`` as longs. Non-integers such as ``122.5`` become null."""
    pattern = rf"\A *([+-]?[0-9]{{1,{max_digits}}})(\.0*)? *\z"
    return nullif(regexp_extract(column, pattern, 1), lit("")).try_cast("long")


def is_valid_epoch(column: Column | str, unit: str = "ms") -> Column:
    """Return whether an epoch value in ``unit`` is within the valid range. Supports predicate pushdown."""
    limit = MAX_EPOCH_MILLIS * 1_000 // MICROS_PER_UNIT[unit]
    return as_column(column).between(-limit, limit)


def epoch_to_timestamp(column: Column | str, unit: str = "ms") -> Column:
    """Convert an epoch value in ``unit`` to a timestamp, or null if it is out of range."""
    micros = as_column(column).cast("long") * MICROS_PER_UNIT[unit]
    return when(is_valid_epoch(column, unit), timestamp_micros(micros))


def utc_date(column: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(column) / 86_400).cast("int"))


def ensure_timezone(dt: datetime) -> datetime:
    """Return a timezone-aware datetime, treating naive input as UTC."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the session and system time zones."""
    return timestamp_micros(
        lit((ensure_timezone(dt) - EPOCH) // timedelta(microseconds=1))
    )


def epoch_millis(dt: datetime) -> int:
    """Convert ``dt`` to epoch milliseconds, rounding up."""
    return -((EPOCH - ensure_timezone(dt)) // timedelta(milliseconds=1))
