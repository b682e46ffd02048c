"""Single-pass approximate aggregations that shuffle small sketches instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from hailwind.functions.columns import named, record

# A large scan produces one sketch per task, too many to merge in a single task.
_MERGE_GROUPS = 64
# At this size, a KLL sketch has a rank error of at most 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192


def estimate_percentiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of double columns, returning one row per column and percentile."""
    columns = df.columns
    partial_sketches = _group_for_merge(df).agg(
        *(
            kll_sketch_agg_double(named(c), _QUANTILE_SKETCH_SIZE).alias(c)
            for c in columns
        )
    )
    merged_sketches = partial_sketches.agg(
        *(
            kll_merge_agg_double(named(c), _QUANTILE_SKETCH_SIZE).alias(c)
            for c in columns
        )
    )
    sketch = col("sketch")
    count = kll_sketch_get_n_double(sketch)
    values = {
        pct: kll_sketch_get_quantile_double(sketch, lit(pct / 100))
        for pct in percentiles
    }
    estimates = [
        record(pct=pct, value_count=count, estimate=when(count > 0, value))
        for pct, value in values.items()
    ]
    sketches = merged_sketches.unpivot(
        [], list(map(named, columns)), "column_name", "sketch"
    )
    return sketches.select("column_name", inline(array(*estimates)))


def frequent_items(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return each frequent ``item`` in a column with its ``est_count`` and the exact ``total``.

    The count error is below a quarter of ``min_support * total``. Every item whose relative
    frequency reaches ``min_support`` is therefore reported, and none below half that threshold.
    """
    max_items_tracked = math.ceil(24 / min_support)
    sketches = _group_for_merge(df).agg(
        call_function(
            "approx_top_k",
            named(column),
            lit(max_items_tracked),
            lit(max_items_tracked),
        ).alias("top"),
        F.count(named(column)).alias("seen"),
    )
    # The global window processes only one row per merge group.
    return (
        sketches.withColumn("total", F.sum("seen").over(Window.partitionBy()))
        .select(inline("top"), "total")
        .groupBy("item")
        .agg(F.sum("count").alias("est_count"), F.max("total").alias("total"))
        .filter(col("est_count") >= 0.75 * min_support * col("total"))
    )


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
