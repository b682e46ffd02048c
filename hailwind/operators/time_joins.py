"""As-of and interval joins that avoid a per-key Cartesian product.

Both sides are unioned into one timeline and matched using a running aggregate. Cost grows with
the sum of the input sizes rather than their product, regardless of key skew or time overlap.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from hailwind.functions.times import exact_epoch_seconds, seconds_between
from hailwind.operators.sequences import with_running_maximum, with_running_totals
from hailwind.session import materialize_to_parquet

_TIMELINE_COLUMNS = ("_key", "_time", "_turn", "_id")


@dataclass(frozen=True)
class TimeJoinInput:
    """A DataFrame with the names of its join key, timestamp and unique id columns."""

    rows: DataFrame
    key: str
    time: str
    id: str

    def complete(self) -> DataFrame:
        """Return the rows that can match: those with a non-null join key and timestamp."""
        return self.rows.filter(col(self.key).isNotNull() & col(self.time).isNotNull())

    def place(self, turn: int | Column, time: Column | None = None) -> list[Column]:
        """Return the timeline columns. ``turn`` breaks timestamp ties, lowest first."""
        values = (
            col(self.key),
            col(self.time) if time is None else time,
            turn,
            col(self.id),
        )
        return [
            lit(value).alias(name) for name, value in zip(_TIMELINE_COLUMNS, values)
        ]


def asof_join(
    probes: TimeJoinInput, events: TimeJoinInput, within_seconds: float
) -> DataFrame:
    """Match each probe to the latest event with the same key at or before its timestamp.

    Timestamp ties are broken by the highest event id. The result contains the probe id, the event
    row as an ``event`` struct, and its ``age_seconds``. The last two are null if no event falls
    within the ``within_seconds`` tolerance.
    """
    # Events sort by key, time and id like the timeline, so the running maximum is the latest event.
    latest_event = struct(*events.place(turn=0), struct("*").alias("event")).alias(
        "_latest"
    )
    timeline = (
        events.complete()
        .select(*events.place(turn=0), latest_event)
        .unionByName(
            probes.rows.select(*probes.place(turn=1)), allowMissingColumns=True
        )
    )
    candidates_df = with_running_maximum(
        timeline, _TIMELINE_COLUMNS, ["_latest"]
    ).filter(col("_turn") == 1)
    age_seconds = seconds_between(col("_latest._time"), col("_time"))
    is_match = (col("_latest._key") == col("_key")) & (age_seconds <= within_seconds)
    return candidates_df.select(
        col("_id").alias(probes.id),
        when(is_match, col("_latest.event")).alias("event"),
        when(is_match, age_seconds).alias("age_seconds"),
    )


def sum_over_intervals(
    periods: TimeJoinInput,
    end_col: str,
    events: TimeJoinInput,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each period, sum ``amounts`` over the events with the same key in ``[start, end)``.

    Each sum is the difference of two running totals, so amounts must be non-null integers or
    decimals. A period with a null key or timestamp, or that ends before it starts, gets zeros.
    """
    start = col(periods.time)
    end = when(col(end_col) > start, col(end_col)).otherwise(start)
    bounds_df = periods.rows.select(
        "*", posexplode(array(start, end)).alias("_bound", "_at")
    )
    timeline = (
        events.complete()
        .select(
            *events.place(turn=2),
            *(amount.alias(name) for name, amount in amounts.items()),
        )
        .unionByName(
            bounds_df.select(
                *periods.place(turn=col("_bound"), time=col("_at")),
                *(lit(0).alias(name) for name in amounts),
            )
        )
    )
    boundary_totals = with_running_totals(
        timeline, _TIMELINE_COLUMNS, list(amounts)
    ).filter(col("_turn") < 2)
    is_end = col("_turn") == 1
    return boundary_totals.groupBy(col("_id").alias(periods.id)).agg(
        *(F.sum(when(is_end, col(n)).otherwise(-col(n))).alias(n) for n in amounts)
    )


def flag_within_intervals(
    probes: TimeJoinInput, intervals: TimeJoinInput, interval_end_col: str
) -> DataFrame:
    """Add ``is_within``, true if the probe is in a ``[start, end)`` interval with the same key."""
    # The struct sorts by key first, so the running maximum is the current key's latest end so far.
    keyed_end = struct(
        col(intervals.key).alias("key"), col(interval_end_col).alias("end")
    ).alias("_reach")
    probes_df = probes.rows.select(*probes.place(turn=1), struct("*").alias("_probe"))
    timeline = intervals.complete().select(*intervals.place(turn=0), keyed_end)
    timeline = timeline.unionByName(probes_df, allowMissingColumns=True)
    candidates_df = with_running_maximum(
        timeline, _TIMELINE_COLUMNS, ["_reach"]
    ).filter(col("_turn") == 1)
    is_within = (col("_reach.key") == col("_key")) & (col("_reach.end") > col("_time"))
    return candidates_df.select(
        "_probe.*", coalesce(is_within, lit(False)).alias("is_within")
    )


def compute_interval_coverage(
    periods: TimeJoinInput,
    end_col: str,
    intervals: TimeJoinInput,
    interval_end_col: str,
) -> DataFrame:
    """Return each period's overlapping interval count (``spans``) and ``covered_seconds``.

    Intervals are matched by key. Time covered by several intervals counts once, and zero-length
    overlaps are ignored. This is a sweep line with two running totals. The first counts the open
    intervals. The second accumulates covered time from the timestamps at which that count leaves
    and returns to zero.
    """
    valid_intervals = intervals.complete().filter(
        col(interval_end_col) > col(intervals.time)
    )
    interval_endpoints = (
        valid_intervals.select(
            "*",
            posexplode(array(intervals.time, interval_end_col)).alias("_ends", "_time"),
        )
        .groupBy(col(intervals.key).alias("_key"), "_time", lit(0).alias("_turn"))
        .agg(F.sum(1 - col("_ends")).alias("_begun"), F.sum("_ends").alias("_ended"))
        .withColumn("_change", col("_begun") - col("_ended"))
    )
    # On timestamp ties, a period's start sorts after the interval endpoints and its end before them.
    bounds_df = periods.rows.select("*", explode(lit([1, -1])).alias("_side"))
    boundary_time = when(col("_side") > 0, col(periods.time)).otherwise(col(end_col))
    period_endpoints = bounds_df.select(
        *periods.place(turn=col("_side"), time=boundary_time)
    )
    timeline = materialize_to_parquet(
        interval_endpoints.unionByName(period_endpoints, allowMissingColumns=True)
    )

    open_count = zeroifnull(col("_begun") - col("_ended"))
    epoch_seconds = exact_epoch_seconds(col("_time"))
    transition_sign = (open_count - zeroifnull("_change") > 0).cast("int") - (
        open_count > 0
    ).cast("int")
    counts_df = with_running_totals(timeline, _TIMELINE_COLUMNS, ["_begun", "_ended"])
    counts_df = materialize_to_parquet(
        counts_df.withColumn("_covered", epoch_seconds * transition_sign.cast("byte"))
    )
    running_coverage = col("_covered") + when(open_count > 0, epoch_seconds).otherwise(
        0
    )
    running_count = when(col("_turn") > 0, col("_ended")).otherwise(col("_begun"))

    def compute_delta(running_total: Column) -> Column:
        return zeroifnull(
            F.sum(when(col("_turn") > 0, -running_total).otherwise(running_total))
        )

    return (
        with_running_totals(counts_df, _TIMELINE_COLUMNS, ["_covered"])
        .filter(col("_turn") != 0)
        .groupBy(col("_id").alias(periods.id))
        .agg(
            when(compute_delta(running_coverage) > 0, compute_delta(running_count))
            .otherwise(0)
            .alias("spans"),
            compute_delta(running_coverage).cast("double").alias("covered_seconds"),
        )
    )
