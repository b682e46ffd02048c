"""Strict string conversions that return null for invalid input instead of raising.

These take and return SQL expression strings rather than Columns so they can be used in catalog
views. Spark's casts are too lenient: they accept "NaN" and "1d" as numbers and "2024" as a timestamp.
"""

from __future__ import annotations

from hailwind.functions.times import EPOCH_SQL

_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_SIMPLE_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
# Also matches timestamps without seconds, without separators, or with a decimal comma.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    + _UTC_OFFSET_PATTERN
    + r"?\z"
)
# The years 1 to 9999 in epoch milliseconds.
_MILLIS_RANGE = "-62135596800000 AND 253402300799999"


def to_double(expr: str) -> str:
    """Cast a string to double if the entire string is a decimal number."""
    return (
        f"CASE WHEN {expr} RLIKE r'{_DECIMAL_PATTERN}' THEN CAST({expr} AS double) END"
    )


def to_bigint(expr: str) -> str:
    """Cast a string to bigint if it is a decimal number whose value is a 64-bit integer."""
    decimal_expr = f"try_cast({expr} AS decimal(38, 19))"
    return rf"""CASE
        WHEN {expr} RLIKE r'^-?\d+\z' THEN try_cast({expr} AS bigint)
        WHEN {expr} RLIKE r'{_DECIMAL_PATTERN}' AND {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS bigint)
    END"""


def parse_utc_timestamp(expr: str) -> str:
    """Parse an ISO-8601 timestamp to UTC. Values without an offset are assumed to be UTC."""
    # Normalize the format: fill in missing seconds and default a missing offset to "Z".
    reformatted = rf"regexp_replace({expr}, r'{_ISO_TIMESTAMP_PATTERN}', r'$1-$2-$3T$4:$5:$6.$7\0~$8~')"
    normalized = (
        f"replace(replace(replace({reformatted}, ':.', ':00.'), '~~', 'Z'), '~', '')"
    )
    with_offset = rf"""CASE
        WHEN {expr} RLIKE r'{_SIMPLE_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN {expr}
        WHEN {expr} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {normalized}
    END"""
    micros = f"unix_micros(try_cast({with_offset} AS timestamp_ltz))"
    return rf"""CASE
        WHEN {expr} RLIKE r'{_SIMPLE_TIMESTAMP_PATTERN}\z' THEN try_cast({expr} AS timestamp_ntz)
        ELSE timestampadd(MICROSECOND, {micros}, {EPOCH_SQL})
    END"""


def millis_to_utc_timestamp(millis: str) -> str:
    """Convert epoch milliseconds (bigint) to a UTC timestamp."""
    return f"""CASE WHEN {millis} BETWEEN {_MILLIS_RANGE}
        THEN timestampadd(MILLISECOND, {millis}, {EPOCH_SQL})
    END"""
