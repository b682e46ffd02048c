"""Order statistics and exact quantiles without a global sort.

The first scan counts the rows in each range slice to locate the few slices that contain the
target positions. The second scan shuffles only those slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    ceil,
    col,
    count,
    explode,
    first,
    floor,
    isnan,
    percentile,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from hailwind.functions.columns import record
from hailwind.operators.slices import SLICE_COLUMN, RangeSlices
from hailwind.session import checkpoint_dataframe

# Spark's built-in ``percentile`` holds a group's distinct values in one task's memory. That is
# safe, and saves a scan, as long as the distinct values of all groups fit in this many slices.
MAX_SLICES_IN_MEMORY = 32

PositionsFn = Callable[[Column], Sequence[Column]]


def rows_at_positions(
    rows: DataFrame, order: Sequence[str], positions: PositionsFn
) -> DataFrame:
    """Return the ``order`` columns and ``row_position`` at the given zero-based sort positions.

    ``positions`` is called with the row count. Duplicate positions yield a single row, and
    out-of-range positions are ignored.
    """
    slices = RangeSlices(rows.select(*order), order)
    slice_sizes = slices.rows().groupBy(SLICE_COLUMN).agg(count("*").alias("_size"))
    return _select_at_positions(slices, slice_sizes, [], order, positions).drop(
        "group_size"
    )


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    with_moments: bool = False,
) -> DataFrame:
    """Compute exact quantiles, returning one row per group and one column per named quantile.

    Quantile q is the value at position q * (n - 1) of the n sorted values, with linear
    interpolation. Nulls and NaNs are ignored, and groups with no other values are omitted.
    ``with_moments`` reuses the counting pass to add a ``moments`` struct with the count, mean,
    sample standard deviation, minimum and maximum.
    """
    valid_df = rows.select(*group_cols, value).filter(
        col(value).isNotNull() & ~isnan(value)
    )
    slices = RangeSlices(valid_df, valid_df.columns)
    if slices.count <= MAX_SLICES_IN_MEMORY:
        value_counts = valid_df.groupBy(*group_cols, value).agg(
            count("*").alias("_ties")
        )
        percentiles = percentile(value, list(quantiles.values()), col("_ties"))
        quantiles_df = value_counts.groupBy(*group_cols).agg(
            *(percentiles[i].alias(n) for i, n in enumerate(quantiles))
        )
        # Values with the same frequency can be aggregated without weights.
        partial_stats = value_counts.groupBy(*group_cols, "_ties").agg(
            *_partial_moment_aggregates(value, size=F.sum("_ties"))
        )
    else:
        partial_stats = (
            slices.rows()
            .groupBy(*group_cols, SLICE_COLUMN)
            .agg(*_partial_moment_aggregates(value, size=count("*")))
        )
        partial_stats = (
            checkpoint_dataframe(partial_stats) if with_moments else partial_stats
        )
        quantiles_df = _interpolate_quantiles(
            slices, partial_stats, group_cols, value, quantiles
        )
    if not with_moments:
        return quantiles_df
    combined_df = quantiles_df.unionByName(
        _merge_moments(partial_stats, group_cols), allowMissingColumns=True
    )
    merge_exprs = (
        first(name, ignorenulls=True).alias(name) for name in (*quantiles, "moments")
    )
    return combined_df.groupBy(*group_cols).agg(*merge_exprs)


def _interpolate_quantiles(
    slices: RangeSlices,
    slice_sizes: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    def get_bounding_positions(size: Column) -> list[Column]:
        return [
            round_fn(q * (size - 1))
            for q in quantiles.values()
            for round_fn in (floor, ceil)
        ]

    def interpolate(q: float) -> Column:
        position = q * (col("group_size") - 1)
        lower, upper = (
            F.max(when(col("row_position") == round_fn(position), col(value)))
            for round_fn in (floor, ceil)
        )
        fraction = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(lower + fraction * (upper - lower))

    bounds_df = _select_at_positions(
        slices, slice_sizes, group_cols, [value], get_bounding_positions
    )
    return bounds_df.groupBy(*group_cols).agg(
        *(interpolate(q).alias(n) for n, q in quantiles.items())
    )


def _partial_moment_aggregates(value: str, size: Column) -> list[Column]:
    """Return the partial aggregate expressions required by :func:`_merge_moments`."""
    agg_fns = {"_mean": avg, "_variance": var_pop, "_minimum": F.min, "_maximum": F.max}
    return [
        size.alias("_size"),
        *(agg_fn(value).alias(name) for name, agg_fn in agg_fns.items()),
    ]


def _merge_moments(partial_stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's small set of partial aggregates into a ``moments`` struct."""
    size = col("_size")
    mean = col("_mean")
    group_window = Window.partitionBy(*group_cols)
    squared_deviations = size * (col("_variance") + (mean - col("_group_mean")) ** 2)
    moments = record(
        count=F.sum(size),
        mean=first("_group_mean"),
        deviation=sqrt(try_divide(F.sum(squared_deviations), F.sum(size) - 1)),
        minimum=F.min("_minimum"),
        maximum=F.max("_maximum"),
    )
    group_mean = F.sum(size * mean).over(group_window) / F.sum(size).over(group_window)
    stats_df = partial_stats.withColumn("_group_mean", group_mean)
    return stats_df.groupBy(*group_cols).agg(moments.alias("moments"))


def _select_at_positions(
    slices: RangeSlices,
    slice_sizes: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    positions: PositionsFn,
) -> DataFrame:
    """Select the group and order columns at each group's target positions, with ``group_size``.

    ``slice_sizes`` holds the row count per group and slice in ``_size``.
    """
    # Wrap the slice and group columns in a struct to make the join key null-safe.
    join_key = struct(SLICE_COLUMN, *group_cols).alias("_part")
    # This window processes only one row per slice of a group.
    group_window = Window.partitionBy(*group_cols)
    target_positions = array_distinct(
        array(*(p.cast("long") for p in positions(col("group_size"))))
    )
    targets = checkpoint_dataframe(
        slice_sizes.withColumn("group_size", F.sum("_size").over(group_window))
        .withColumn(
            "_start",
            F.sum("_size").over(group_window.orderBy(SLICE_COLUMN)) - col("_size"),
        )
        .withColumn("row_position", explode(target_positions))
        .withColumn("_offset", col("row_position") - col("_start"))
        .filter(col("_offset").between(0, col("_size") - 1))
        .select(join_key, "_offset", "row_position", "group_size")
    )
    # Safe to broadcast: there are at most MAX_SLICES distinct slice ids.
    target_slices = broadcast(targets.select(f"_part.{SLICE_COLUMN}").distinct())
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order)
    return (
        slices.rows()
        .join(target_slices, SLICE_COLUMN, "semi")
        .groupBy(*group_cols, SLICE_COLUMN, *order)
        .agg(count("*").alias("_ties"))
        .select("*", join_key, F.sum("_ties").over(slice_window).alias("_end"))
        .join(targets, "_part")
        .filter(col("_offset").between(col("_end") - col("_ties"), col("_end") - 1))
        .select(*group_cols, *order, "row_position", "group_size")
    )
