"""Per-driver ping sequence analysis: position jumps, distance, speeding and sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, lit, struct, to_date, when

from hailwind.functions.geo import great_circle_miles
from hailwind.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    interval_seconds,
    seconds_between,
)
from hailwind.operators.sequences import summarize_runs, with_lag_columns
from hailwind.plans.fleet.rules import (
    SPEED_RULE,
    SPEEDING_MPH,
    deduplicate_pings,
    is_speeding,
    filter_clean_timestamped_pings,
)

# Inactivity thresholds: a device counts as untracked after 5 minutes and off duty after 30.
TRACKING_GAP_SECONDS = 5 * MINUTE
SESSION_GAP_SECONDS = 30 * MINUTE

_PING_ORDER = ("ping_timestamp", "ping_id")


def compute_legs(pings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each clean ping with ``leg_miles`` and ``leg_seconds`` since the driver's previous ping."""
    position_columns = ("latitude", "longitude")
    clean_pings = deduplicate_pings(
        filter_clean_timestamped_pings(pings),
        "driver_id",
        "ping_timestamp",
        *position_columns,
        *extra_columns,
    )
    endpoints = map(col, ("previous_latitude", "previous_longitude", *position_columns))
    return with_lag_columns(
        clean_pings, ["driver_id"], _PING_ORDER, [*_PING_ORDER, *position_columns]
    ).withColumns(
        {
            "leg_miles": great_circle_miles(*endpoints),
            "leg_seconds": _seconds_since_previous(),
        }
    )


def detect_position_jumps(
    pings: DataFrame, max_mph: float = SPEED_RULE.high
) -> DataFrame:
    """Return clean pings whose implied speed from the previous clean ping exceeds ``max_mph``."""
    return (
        compute_legs(pings)
        .filter(_leg_exceeds_speed(max_mph))
        .selectExpr(
            "ping_id",
            "driver_id",
            "previous_ping_id",
            "ping_timestamp",
            "leg_seconds AS gap_seconds",
            "leg_miles AS jump_miles",
        )
    )


def compute_daily_distance(
    pings: DataFrame, max_gap_seconds: int = TRACKING_GAP_SECONDS
) -> DataFrame:
    """Sum tracked miles and seconds per driver and day, excluding position jumps and long gaps."""
    is_tracked = (col("leg_seconds") > 0) & (col("leg_seconds") <= max_gap_seconds)
    return (
        compute_legs(pings)
        .filter(is_tracked & ~_leg_exceeds_speed(SPEED_RULE.high))
        .groupBy("driver_id", to_date("ping_timestamp").alias("drive_date"))
        .agg(
            count("*").alias("legs"),
            F.sum("leg_miles").alias("miles"),
            F.sum("leg_seconds").alias("tracked_seconds"),
        )
    )


def find_speeding_episodes(
    pings: DataFrame,
    limit_mph: float = SPEEDING_MPH,
    max_gap_seconds: int = TRACKING_GAP_SECONDS,
) -> DataFrame:
    """Return one row per run of a driver's consecutive pings above the speed limit.

    A non-speeding ping or a gap longer than ``max_gap_seconds`` ends the run.
    """
    event_time = col("ping_timestamp")
    measures = {
        "started_at": (F.min, event_time),
        "ended_at": (F.max, event_time),
        "pings": (F.sum, lit(1)),
        "top_speed": (F.max, col("speed_mph")),
    }
    episodes = summarize_runs(
        deduplicate_pings(
            filter_clean_timestamped_pings(pings),
            "driver_id",
            "ping_timestamp",
            "speed_mph",
        ),
        key=["driver_id"],
        order=_PING_ORDER,
        member=is_speeding(limit_mph),
        linked=_seconds_since_previous() <= max_gap_seconds,
        measures=measures,
    )
    return episodes.select(
        col("first.ping_id").alias("first_ping_id"), "driver_id", *measures
    )


def build_partial_sessions(
    pings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate clean pings per driver, hour and time bucket.

    A bucket spans at most ``gap_seconds``, so it cannot contain two sessions.
    """
    time_bucket = struct(
        hour("ping_timestamp"), floor_time(col("ping_timestamp"), gap_seconds)
    )
    return (
        filter_clean_timestamped_pings(pings)
        .groupBy("driver_id", time_bucket.alias("period"))
        .agg(
            F.min("ping_timestamp").alias("session_start"),
            F.max("ping_timestamp").alias("session_end"),
            count("*").alias("pings"),
            avg("speed_mph").alias("avg_speed"),
        )
        .drop("period")
    )


def merge_sessions(
    sessions: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    scope: Column | None = None,
) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap_seconds`` apart.

    Sessions with different ``scope`` values are never merged. The window processes only one or two
    rows per driver and time bucket, regardless of ping volume.
    """
    sessions = sessions.withColumn("scope", lit(0) if scope is None else scope)
    window = Window.partitionBy("driver_id", "scope").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(
        col("session_start") > max_previous_end + interval_seconds(gap_seconds), 1
    ).otherwise(0)
    return (
        sessions.withColumn("opens", new_session_flag)
        .withColumn("session_no", F.sum("opens").over(window))
        .groupBy("driver_id", "scope", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("pings").alias("pings"),
            (F.sum(col("avg_speed") * col("pings")) / F.sum("pings")).alias(
                "avg_speed"
            ),
        )
        .drop("scope", "session_no")
    )


def find_speeding_windows(
    speeding_pings: DataFrame, window_minutes: int, min_pings: int
) -> DataFrame:
    """Return windows, sliding by one minute, where a driver has at least ``min_pings`` speeding pings."""
    minute_stats = speeding_pings.groupBy(
        "driver_id", floor_time(col("ping_timestamp"), MINUTE).alias("minute")
    ).agg(count("*").alias("fast_pings"), F.max("speed_mph").alias("top_speed"))
    return (
        minute_stats.groupBy(
            "driver_id", F.window("minute", f"{window_minutes} minutes", "1 minute")
        )
        .agg(
            F.sum("fast_pings").alias("fast_pings"),
            F.max("top_speed").alias("top_speed"),
        )
        .filter(col("fast_pings") >= min_pings)
        .selectExpr(
            "driver_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "fast_pings",
            "top_speed",
        )
    )


def _seconds_since_previous() -> Column:
    return seconds_between(col("previous_ping_timestamp"), col("ping_timestamp"))


def _leg_exceeds_speed(mph: float) -> Column:
    return col("leg_miles") > mph * col("leg_seconds") / HOUR
