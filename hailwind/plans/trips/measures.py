"""Per-trip metrics and filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, hour, try_divide, when

from hailwind.functions.columns import all_of
from hailwind.functions.numbers import (
    finite_or_null,
    is_above,
    nan_to_null,
    round_half_even,
)
from hailwind.functions.times import MINUTE, seconds_between
from hailwind.operators.joins import lookup_join

PICKUP_TIME_COLUMN = "tpep_pickup_datetime"
DROPOFF_TIME_COLUMN = "tpep_dropoff_datetime"

# Band label -> exclusive upper bound in miles. Existing reports depend on these exact labels.
DISTANCE_BANDS = {"very short": 1, "medium": 5, "long": 20}
LONGEST_BAND = "very_long"


def duration_minutes() -> Column:
    """Return the trip duration in fractional minutes. Clock resets can make it zero or negative."""
    return seconds_between(col(PICKUP_TIME_COLUMN), col(DROPOFF_TIME_COLUMN)) / MINUTE


def average_mph() -> Column:
    """Return the average speed in mph, or null if the duration is zero."""
    return finite_or_null(try_divide("trip_distance", duration_minutes() / 60))


def tip_percentage() -> Column:
    """Return the tip as a percentage of the fare, to two decimals, or null if the fare is zero."""
    return finite_or_null(
        round_half_even(try_divide("tip_amount", "fare_amount") * 100, 2)
    )


def tip_percentage_or_zero() -> Column:
    """Like :func:`tip_percentage`, but 0 for free rides and refunds."""
    return when(col("fare_amount") <= 0, 0.0).otherwise(tip_percentage())


def distance_band() -> Column:
    """Return the trip's distance band label, or null if the distance is missing."""
    miles = nan_to_null("trip_distance")
    bands = [
        when(miles < upper_bound, label)
        for label, upper_bound in DISTANCE_BANDS.items()
    ]
    return coalesce(*bands, when(miles.isNotNull(), LONGEST_BAND))


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_min``, ``tip_percentage`` and ``speed_mph``."""
    return trips.withColumns(
        {
            "trip_duration_min": duration_minutes(),
            "tip_percentage": tip_percentage(),
            "speed_mph": average_mph(),
        }
    )


def with_pickup_hour(trips: DataFrame) -> DataFrame:
    """Drop trips with a null pickup time and add the hour of day as ``pickup_hour``."""
    return trips.filter(col(PICKUP_TIME_COLUMN).isNotNull()).withColumn(
        "pickup_hour", hour(PICKUP_TIME_COLUMN)
    )


def filter_paid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive fare, excluding free rides and refunds."""
    return trips.filter(is_above("fare_amount", 0))


def is_valid() -> Column:
    """Return whether the fare, distance and passenger count are all positive."""
    return all_of(
        is_above(name, 0)
        for name in ("fare_amount", "trip_distance", "passenger_count")
    )


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive fare, distance and passenger count."""
    return trips.filter(is_valid())


def with_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup zone's ``location_id`` and ``borough``; both are null for unmatched zones."""
    boroughs = zones.select("location_id", "borough")
    return lookup_join(trips, boroughs, col("pu_location_id") == col("location_id"))
