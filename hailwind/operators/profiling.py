"""Exploratory data profiling: counts, missing values, distributions and frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    posexplode,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, TimestampNTZType

from hailwind.functions.columns import any_of, named, record
from hailwind.functions.numbers import nan_to_null
from hailwind.functions.times import epoch_seconds
from hailwind.operators.cleaning import missing_flags
from hailwind.operators.quantiles import exact_quantiles
from hailwind.operators.ranking import top_n
from hailwind.operators.sketches import estimate_percentiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's type and its non-missing and missing counts, most missing first."""
    flags = missing_flags(rows)
    column_stats = [
        record(
            column_name=name,
            column_position=position,
            data_type=dtype,
            row_count=count("*"),
            filled_count=count("*") - count_if(flags[name]),
            missing_count=count_if(flags[name]),
        )
        for position, (name, dtype) in enumerate(rows.dtypes, start=1)
    ]
    sort_cols = [desc("missing_count"), "column_position"]
    return top_n(
        _aggregate_to_rows(rows, column_stats),
        sort_cols,
        len(column_stats),
        "missing_rank",
    )


def check_completeness(
    rows: DataFrame, min_rows: int = 1000, strict: bool = False
) -> DataFrame:
    """Return a one-row report of whether the input has enough rows and where values are missing.

    If ``strict`` is set, raise ValueError when there are fewer than ``min_rows`` rows.
    """
    if strict and (row_count := rows.limit(min_rows).count()) < min_rows:
        raise ValueError(f"The load has only {row_count} rows; it needs {min_rows}")
    flags = missing_flags(rows)
    incomplete_cols = [
        when(bool_or(is_missing), name) for name, is_missing in flags.items()
    ]
    return rows.agg(
        count("*").alias("row_count"),
        lit(len(flags)).alias("column_count"),
        (count("*") >= min_rows).alias("enough_rows"),
        count_if(any_of(flags.values())).alias("incomplete_rows"),
        coalesce(*incomplete_cols).alias("first_incomplete_column"),
    )


def count_non_missing(rows: DataFrame, key_col: str, prefix: str = "n_") -> DataFrame:
    """Count non-missing values in each other column by ``key_col``, excluding missing keys."""
    flags = missing_flags(rows)
    keyed_df = rows.filter(~flags.pop(key_col))
    counts = [
        count_if(~is_missing).alias(prefix + name) for name, is_missing in flags.items()
    ]
    return keyed_df.groupBy(named(key_col)).agg(*counts)


def value_counts(rows: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Count the rows for each non-missing value of ``column``."""
    non_missing_df = rows.filter(~missing_flags(rows)[column])
    return non_missing_df.groupBy(named(column)).agg(count("*").alias(count_col))


def describe(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles.

    Supports numeric and timestamp_ntz columns, and defaults to all of them. Timestamps are
    converted to epoch seconds.
    """
    measures_df = _select_measures(rows, columns)
    values_df = _unpivot_measures(measures_df)
    stats_df = exact_quantiles(
        values_df, ["column_no"], "value", QUARTILES, with_moments=True
    )
    column_ids_df = rows.sparkSession.range(len(measures_df.columns), numPartitions=1)
    column_ids_df = column_ids_df.selectExpr("int(id) AS column_no")
    # Safe to broadcast: there is only one row per column.
    summary_df = column_ids_df.join(broadcast(stats_df), "column_no", "left")
    return _with_column_names(summary_df, measures_df).select(
        "column_name",
        zeroifnull("moments.count").alias("value_count"),
        col("moments.mean").alias("mean_value"),
        col("moments.deviation").alias("std_value"),
        col("moments.minimum").alias("min_value"),
        *QUARTILES,
        col("moments.maximum").alias("max_value"),
    )


def approximate_percentiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of numeric columns in a single scan, with rank error well under 0.1%."""
    return estimate_percentiles(_select_measures(rows, columns), percentiles)


def compute_modes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the mode of each numeric column and its frequency, including all ties."""
    measures_df = _select_measures(rows, columns)
    counts_df = (
        _unpivot_measures(measures_df)
        .groupBy("column_no", "value")
        .agg(count("*").alias("frequency"))
    )
    max_counts_df = counts_df.groupBy("column_no").agg(
        F.max("frequency").alias("frequency")
    )
    # Safe to broadcast: there is only one row per column.
    modes_df = counts_df.join(
        broadcast(max_counts_df), ["column_no", "frequency"], "semi"
    )
    return _with_column_names(modes_df, measures_df).select(
        "column_name", col("value").alias("mode_value"), "frequency"
    )


def _aggregate_to_rows(rows: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in a single scan and return each as a row."""
    return rows.agg(array(*aggregates).alias("results")).select(inline("results"))


def _select_measures(rows: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Select numeric and timestamp_ntz columns as doubles, replacing NaN with null."""
    double_cols = {}
    for field in rows.schema:
        if isinstance(field.dataType, TimestampNTZType):
            double_cols[field.name] = epoch_seconds(named(field.name))
        elif isinstance(field.dataType, NumericType):
            double_cols[field.name] = nan_to_null(named(field.name).cast("double"))
    if invalid_cols := [name for name in columns or () if name not in double_cols]:
        raise ValueError(f"Not number or time columns of the table: {invalid_cols}")
    return rows.select(
        *(double_cols[name].alias(name) for name in columns or double_cols)
    )


def _unpivot_measures(measures_df: DataFrame) -> DataFrame:
    """Unpivot to one (``column_no``, ``value``) row per non-missing value."""
    values = array(*map(named, measures_df.columns))
    return measures_df.select(posexplode(values).alias("column_no", "value")).dropna()


def _with_column_names(rows: DataFrame, measures_df: DataFrame) -> DataFrame:
    return rows.withColumn("column_name", get(lit(measures_df.columns), "column_no"))
