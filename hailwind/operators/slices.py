"""Range-partition a table into similarly sized slices to avoid skew in window functions.

``Window.partitionBy(key)`` sends all rows of a key to one task, and an unpartitioned window sends
the whole table to one task. Fixed time buckets are still skewed by a burst or a stuck clock. Slice
boundaries are instead sampled from the table itself, so a hot key with a third of the rows is
spread over a third of the slices.

Boundaries only determine where a row is processed; they never drop rows or affect results. Slice
assignment is a deterministic function of a row's values, so task retries give the same output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

SLICE_COLUMN = "_slice"
OVERLAP_COLUMN = "_borrowed"

# Session config key for the mean number of distinct rows per slice, subject to the MAX_SLICES cap.
SLICE_ROWS_SETTING = "spark.hailwind.sliceRows"
DEFAULT_SLICE_ROWS = 16_384
MAX_SLICES = 32_768


class RangeSlices:
    """A range partitioning of a table by ``order``, ascending with nulls first.

    The constructor scans the order columns once and samples the values with the lowest hashes as
    boundaries. The input is therefore read more than once and must be deterministic.
    ``slice_rows`` is the mean slice size, unless overridden by the session config.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        slice_rows: int = DEFAULT_SLICE_ROWS,
    ) -> None:
        spark = rows.sparkSession
        slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(slice_rows)))
        hash_threshold = -(2**63) + (2**64 - 1) // slice_rows
        boundaries_df = (
            rows.select(*order)
            .filter(xxhash64(*order) <= hash_threshold)
            .distinct()
            .orderBy(xxhash64(*order))
            .limit(MAX_SLICES - 1)
            .agg(sort_array(collect_list(struct(*order))).alias("borders"))
        )
        boundaries_arrow = boundaries_df.toArrow()
        self.count = len(boundaries_arrow["borders"][0]) + 1
        self._borders = spark.createDataFrame(
            boundaries_arrow, boundaries_df.schema
        ).scalar()
        self._rows = rows.withColumn("_position", struct(*order))

    def rows(self) -> DataFrame:
        """Return the table with ``SLICE_COLUMN``, which is non-decreasing in sort order."""
        return self._searched().drop("_position")

    def overlapping_rows(self) -> DataFrame:
        """Like :meth:`rows`, but add each slice's preceding row, flagged in ``OVERLAP_COLUMN``.

        That row is the boundary itself, provided the order columns uniquely identify a row.
        """
        is_boundary = col("_position") == get(self._borders, col(SLICE_COLUMN))
        overlap_flags = when(is_boundary, lit([False, True])).otherwise(lit([False]))
        return (
            self._searched()
            .withColumn("_copies", overlap_flags)
            .withColumn(OVERLAP_COLUMN, explode_outer("_copies"))
            .withColumn(
                SLICE_COLUMN, col(SLICE_COLUMN) + col(OVERLAP_COLUMN).cast("int")
            )
            .drop("_position", "_copies")
        )

    def _searched(self) -> DataFrame:
        """Assign slice ids by binary search over the boundaries, using one projection per step."""
        df = self._rows.withColumn(SLICE_COLUMN, lit(0))
        for bit in reversed(range(self.count.bit_length())):
            is_after_boundary = col("_position") > get(
                self._borders, col(SLICE_COLUMN) + (2**bit - 1)
            )
            df = df.withColumn(
                SLICE_COLUMN,
                col(SLICE_COLUMN) + when(is_after_boundary, 2**bit).otherwise(0),
            )
        return df
