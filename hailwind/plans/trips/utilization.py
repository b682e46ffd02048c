"""Fleet utilization per driving session, and supply and demand per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct, try_divide

from hailwind.functions.times import MINUTE, floor_time, seconds_between
from hailwind.operators.deduplication import get_latest_per_key
from hailwind.operators.time_joins import (
    TimeJoinInput,
    compute_interval_coverage,
    flag_within_intervals,
)
from hailwind.plans.fleet.geography import with_zone
from hailwind.plans.fleet.movement import merge_sessions, build_partial_sessions
from hailwind.plans.fleet.rules import filter_clean_timestamped_pings
from hailwind.plans.trips.measures import (
    DROPOFF_TIME_COLUMN,
    PICKUP_TIME_COLUMN,
    filter_valid_trips,
    with_borough,
)
from hailwind.session import materialize_to_parquet

_PING_TIME_COLUMN = "ping_timestamp"


def compute_session_utilization(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the trips overlapping each driving session and compute the fraction of it they cover.

    Trips that overlap each other, such as duplicates, count separately, but shared time counts once.
    """
    session_key = struct("driver_id", "session_start", "session_end")
    sessions = materialize_to_parquet(
        merge_sessions(build_partial_sessions(pings)).withColumn("session", session_key)
    )
    coverage = compute_interval_coverage(
        TimeJoinInput(sessions, key="driver_id", time="session_start", id="session"),
        "session_end",
        TimeJoinInput(trips, key="driver_id", time=PICKUP_TIME_COLUMN, id="trip_id"),
        DROPOFF_TIME_COLUMN,
    )
    session_seconds = seconds_between(
        col("session.session_start"), col("session.session_end")
    )
    return coverage.select(
        "session.*",
        session_seconds.alias("session_seconds"),
        col("spans").alias("trips"),
        col("covered_seconds").alias("busy_seconds"),
        try_divide("covered_seconds", session_seconds).alias("utilization"),
    )


def compute_supply_and_demand(
    pings: DataFrame,
    trips: DataFrame,
    zones: DataFrame,
    slot_seconds: int = 15 * MINUTE,
) -> DataFrame:
    """Count valid pickups, free drivers and busy drivers per zone and time slot.

    Each driver counts once per slot, using the zone and on-trip status of their latest ping in it.
    """
    valid_trips = filter_valid_trips(trips).filter(col(PICKUP_TIME_COLUMN).isNotNull())
    ping_slot, pickup_slot = (
        floor_time(col(name), slot_seconds)
        for name in (_PING_TIME_COLUMN, PICKUP_TIME_COLUMN)
    )
    pings_with_slot = filter_clean_timestamped_pings(pings).withColumn(
        "slot_start", ping_slot
    )
    latest_pings = get_latest_per_key(
        pings_with_slot, ["driver_id", "slot_start"], [_PING_TIME_COLUMN, "ping_id"]
    )
    group_keys = ["location_id", "slot_start"]
    positions = materialize_to_parquet(
        with_zone(latest_pings, zones).select(
            *group_keys, "driver_id", _PING_TIME_COLUMN, "ping_id"
        )
    )
    driver_statuses = flag_within_intervals(
        TimeJoinInput(positions, key="driver_id", time=_PING_TIME_COLUMN, id="ping_id"),
        TimeJoinInput(
            valid_trips, key="driver_id", time=PICKUP_TIME_COLUMN, id="trip_id"
        ),
        DROPOFF_TIME_COLUMN,
    )
    pickups = with_borough(valid_trips, zones).withColumn("slot_start", pickup_slot)
    on_trip = col("is_within")
    return (
        driver_statuses.unionByName(
            pickups.select(*group_keys), allowMissingColumns=True
        )
        .groupBy(*group_keys)
        .agg(
            count_if(on_trip.isNull()).alias("pickups"),
            count_if(~on_trip).alias("free_drivers"),
            count_if(on_trip).alias("busy_drivers"),
        )
        .withColumn("pickups_per_free_driver", try_divide("pickups", "free_drivers"))
    )
