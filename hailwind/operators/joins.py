"""Lookup joins that check the lookup table's size before broadcasting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    octet_length,
    to_json,
    zeroifnull,
)

from hailwind.functions.columns import named

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the broadcast row and byte limits. Triggers one scan."""
    row_bytes = sum(_estimate_bytes(named(name), dtype) for name, dtype in rows.dtypes)
    row_count, total_bytes = rows.agg(count("*"), F.sum(row_bytes)).first()
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join a fact table to a lookup table, broadcasting a small lookup to avoid a shuffle.

    Larger lookups use a shuffle join, where adaptive query execution splits skewed keys.
    """
    return fact_df.join(
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df, on, how
    )


def _estimate_bytes(value: Column, kind: str) -> Column:
    if kind.startswith(("array", "map", "struct", "variant")):
        value, kind = to_json(value), "string"
    return zeroifnull(octet_length(value)) if kind in ("string", "binary") else lit(8)
