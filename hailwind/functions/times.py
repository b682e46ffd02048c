"""Column expressions for ``timestamp_ntz`` values interpreted as UTC.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the
session time zone, which shifts timestamps near a DST transition. These functions avoid that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    expr,
    floor,
    lit,
    replace,
    rpad,
    timestamp_add,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_EXACT_SECONDS = "decimal(18, 6)"
_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {seconds} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast(_EXACT_SECONDS).cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return fractional seconds since the Unix epoch."""
    return seconds_between(expr(EPOCH_SQL), timestamp)


def exact_epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch as a decimal, so sums keep microsecond precision."""
    return (timestamp - expr(EPOCH_SQL)).cast(_EXACT_SECONDS)


def epoch_millis(timestamp: Column) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return floor(exact_epoch_seconds(timestamp) * 1000).cast("bigint")


def floor_time(timestamp: Column, width_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned time bucket."""
    # The cast truncates towards zero, so measure from year 1 to keep the value non-negative.
    since_year_one = (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "bigint"
    )
    bucket = floor((since_year_one - _SECONDS_FROM_YEAR_ONE_TO_EPOCH) / width_seconds)
    return timestamp_add("SECOND", bucket * width_seconds, expr(EPOCH_SQL))


def as_utc(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(EPOCH_SQL))


def utc_now() -> Column:
    """Return the query start time in UTC, which is the same for every row."""
    return as_utc(current_timestamp())


def format_iso_timestamp(timestamp: Column, zone: str = "") -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS.ffffff`` followed by ``zone``, omitting a zero fraction."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    padded = when(
        text.contains("."), rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    )
    return concat(padded.otherwise(text), lit(zone))
