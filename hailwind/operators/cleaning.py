"""Detect, drop and impute missing values. A value is missing if it is null or NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, isnan, struct

from hailwind.functions.columns import any_of, named
from hailwind.functions.numbers import nan_to_null

_FLOAT_TYPES = ("float", "double")


def missing_flags(df: DataFrame) -> dict[str, Column]:
    """Return a missing-value predicate for each column, in schema order."""
    return {
        name: named(name).isNull()
        | (isnan(named(name)) if dtype in _FLOAT_TYPES else False)
        for name, dtype in df.dtypes
    }


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in _FLOAT_TYPES]
    return df.withColumns({name: nan_to_null(named(name)) for name in float_cols})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any missing value. The null checks are pushed down to the scan."""
    return df.filter(~any_of(missing_flags(df).values()))


def impute_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and fill their missing values with the column mean."""
    values = {name: nan_to_null(named(name).cast("double")) for name in columns}
    means = df.select(
        struct(*(avg(v).alias(name) for name, v in values.items()))
    ).scalar()
    return df.withColumns(
        {name: coalesce(v, means[name]) for name, v in values.items()}
    )
