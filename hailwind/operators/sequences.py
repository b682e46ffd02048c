"""Skew-resistant window operators: lag, running aggregates and runs (gaps and islands).

Each operator runs per slice (see :mod:`hailwind.operators.slices`) and reconciles the results
across slice boundaries. The output matches a plain window without sending all rows of a key to
one task. Ordering is ascending with nulls first. The order columns, together with the key if
there is one, must uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lit,
    struct,
    when,
)

from hailwind.operators.slices import (
    OVERLAP_COLUMN,
    DEFAULT_SLICE_ROWS,
    SLICE_COLUMN,
    RangeSlices,
)

AggregateFunction = Callable[[Column], Column]


def with_lag_columns(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    slice_rows: int = DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """Add ``previous_<column>`` from the key's previous row, or null for a key's first row."""
    return _lag_within_slices(rows, key, order, columns, slice_rows).drop(SLICE_COLUMN)


def with_running_totals(
    rows: DataFrame,
    order: Sequence[str],
    columns: Sequence[str],
    slice_rows: int = DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """Replace each of ``columns`` with its cumulative sum, including the current row."""

    def add_totals(prefix_total: Column, slice_total: Column) -> Column:
        return coalesce(prefix_total + slice_total, prefix_total, slice_total)

    return _with_running_aggregates(rows, order, columns, F.sum, add_totals, slice_rows)


def with_running_maximum(
    rows: DataFrame, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` with its cumulative maximum, including the current row."""
    return _with_running_aggregates(rows, order, columns, F.max, greatest)


def summarize_runs(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    member: Column,
    linked: Column,
    measures: Mapping[str, tuple[AggregateFunction, Column]],
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows that satisfy ``member``.

    ``linked`` determines whether a row may continue the previous row's run, and can reference that
    row's order columns as ``previous_<column>``. Each measure pairs an aggregate function with its
    input. The function is reapplied to its own partial results, which is valid for ``F.sum``,
    ``F.min`` and ``F.max``. The output contains the key, a ``first`` struct with the order columns
    of the run's first row, and the measures.
    """
    flagged_df = rows.withColumn("_member", member)
    members_df = _lag_within_slices(flagged_df, key, order, [*order, "_member"]).filter(
        "_member"
    )
    continues_run = coalesce(col("previous__member") & linked, lit(False))
    slice_window = Window.partitionBy(SLICE_COLUMN, *key)
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_start = last(when(~continues_run, struct(*order)), ignorenulls=True).over(
        running_window
    )
    partial_runs = (
        members_df.withColumn("first", run_start)
        .groupBy(SLICE_COLUMN, *key, "first")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()))
    )

    # A partial run with a null ``first`` continues the last run of an earlier slice. Only these two
    # kinds, at most two per slice, share a window partition; all other runs are already complete.
    is_complete = col("first") < F.max("first").over(slice_window)
    boundary_window = Window.partitionBy(*key, "_complete").orderBy(
        SLICE_COLUMN, "first"
    )
    return (
        partial_runs.withColumn("_complete", when(is_complete, col("first")))
        .withColumn("first", last("first", ignorenulls=True).over(boundary_window))
        .groupBy(*key, "_complete", "first")
        .agg(*(agg_fn(col(name)).alias(name) for name, (agg_fn, _) in measures.items()))
        .drop("_complete")
    )


def _lag_within_slices(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    slice_rows: int = DEFAULT_SLICE_ROWS,
) -> DataFrame:
    window = Window.partitionBy(SLICE_COLUMN, *key).orderBy(*order)
    lag_cols = {f"previous_{name}": lag(name).over(window) for name in columns}
    overlapping_df = RangeSlices(rows, [*key, *order], slice_rows).overlapping_rows()
    return (
        overlapping_df.withColumns(lag_cols)
        .filter(~col(OVERLAP_COLUMN))
        .drop(OVERLAP_COLUMN)
    )


def _with_running_aggregates(
    rows: DataFrame,
    order: Sequence[str],
    columns: Sequence[str],
    agg_fn: AggregateFunction,
    combine_fn: Callable[[Column, Column], Column],
    slice_rows: int = DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """Combine each slice's running aggregates with the aggregates of all preceding slices."""
    sliced_df = RangeSlices(rows, order, slice_rows).rows()
    preceding_window = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per slice, so the global window and the broadcast handle at most MAX_SLICES rows.
    prefix_aggregates = (
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(*(agg_fn(col(name)).alias(name) for name in columns))
        .select(
            SLICE_COLUMN,
            *(
                agg_fn(col(n)).over(preceding_window).alias(f"_carried_{n}")
                for n in columns
            ),
        )
    )
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.withColumns(
            {name: agg_fn(col(name)).over(running_window) for name in columns}
        )
        .join(broadcast(prefix_aggregates), SLICE_COLUMN, "left")
        .withColumns(
            {name: combine_fn(col(f"_carried_{name}"), col(name)) for name in columns}
        )
        .select(*rows.columns)
    )
