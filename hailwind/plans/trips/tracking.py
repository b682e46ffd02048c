"""Time-based joins between trips and their drivers' GPS pings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rint, try_divide

from hailwind.operators.time_joins import TimeJoinInput, asof_join, sum_over_intervals
from hailwind.plans.fleet.movement import TRACKING_GAP_SECONDS
from hailwind.plans.fleet.rules import (
    deduplicate_pings,
    is_speeding,
    filter_clean_timestamped_pings,
)
from hailwind.plans.trips.measures import DROPOFF_TIME_COLUMN, PICKUP_TIME_COLUMN

# Speeds are scaled to fixed-point integers so that their sums are exact.
_SPEED_SCALE_FACTOR = 1e12


def summarize_trip_pings(trips: DataFrame, pings: DataFrame) -> DataFrame:
    """Compute per-trip ping counts and mean speed from the driver's clean pings during the trip."""
    metrics = {
        "pings": lit(1),
        "speeding_pings": is_speeding().cast("int"),
        "speed_sum": rint(col("speed_mph") * _SPEED_SCALE_FACTOR)
        .cast("long")
        .cast("decimal(18, 0)"),
    }
    totals = sum_over_intervals(
        _trip_join_input(trips),
        DROPOFF_TIME_COLUMN,
        _ping_join_input(pings, "speed_mph"),
        metrics,
    )
    mean_speed = (
        try_divide(col("speed_sum").cast("double"), col("pings")) / _SPEED_SCALE_FACTOR
    )
    return totals.select(
        "trip_id", "pings", "speeding_pings", mean_speed.alias("avg_speed")
    )


def find_pickup_positions(
    trips: DataFrame, pings: DataFrame, max_age_seconds: float = TRACKING_GAP_SECONDS
) -> DataFrame:
    """Join each trip to its driver's latest clean ping as of pickup, within ``max_age_seconds``."""
    positions = _ping_join_input(pings, "latitude", "longitude")
    return asof_join(_trip_join_input(trips), positions, max_age_seconds).select(
        "trip_id", "event.ping_id", "event.latitude", "event.longitude", "age_seconds"
    )


def _trip_join_input(trips: DataFrame) -> TimeJoinInput:
    return TimeJoinInput(trips, key="driver_id", time=PICKUP_TIME_COLUMN, id="trip_id")


def _ping_join_input(pings: DataFrame, *columns: str) -> TimeJoinInput:
    deduplicated = deduplicate_pings(
        filter_clean_timestamped_pings(pings), "driver_id", "ping_timestamp", *columns
    )
    return TimeJoinInput(
        deduplicated, key="driver_id", time="ping_timestamp", id="ping_id"
    )
