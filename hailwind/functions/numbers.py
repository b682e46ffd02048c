"""Numeric helpers that treat NaN as missing and never raise on division by zero."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, nanvl, rint, when


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark otherwise treats NaN as greater than any other number."""
    return nanvl(value, lit(None))


def null_if_in(value: Column, placeholders: Collection[object]) -> Column:
    """Replace any value in ``placeholders`` with null."""
    return when(~value.isin(list(placeholders)), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return null_if_in(value, (math.nan, math.inf, -math.inf))


def is_above(col_name: str, threshold: float) -> Column:
    """Check that a column exceeds ``threshold`` and is not NaN, allowing predicate pushdown."""
    return (col(col_name) > threshold) & ~isnan(col_name)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null, non-NaN values, returning 0 if there are none."""
    return coalesce(F.sum(nan_to_null(value)), lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round like NumPy: scale in double precision, round half to even, then scale back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale
