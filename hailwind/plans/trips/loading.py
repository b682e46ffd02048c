"""Loads a trip file into a date-partitioned table, a quarantine table and report tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_date, when

from hailwind.operators.caching import cached, with_pushdown_barrier
from hailwind.operators.cleaning import nans_to_nulls
from hailwind.operators.profiling import column_profile
from hailwind.operators.quality import Between, NotNull, RuleSuite
from hailwind.plans.trips import measures, reports
from hailwind.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRIP_TABLE = "trips"
QUARANTINE_TABLE = "quarantined_trips"
PROFILE_TABLE = "trip_file_profile"
HOURLY_TABLE = "trips_by_hour"
MIN_ROWS = 1000

# Data quality rules for a trips table, used with ``validate``.
TRIP_SUITE = RuleSuite(
    "trip_quality",
    (
        NotNull("fare_amount"),
        Between("fare_amount", low=0),
        Between("trip_distance", 0, 100),
    ),
)


def load_trips(
    trips: DataFrame, zones: DataFrame, warehouse: Warehouse, strict: bool = False
) -> bool:
    """Overwrite the job's four tables and return whether the file has at least ``MIN_ROWS`` rows.

    Valid trips are enriched and partitioned by ``pickup_date``; the rest are quarantined with
    their ``outcome``. The profile and the hourly report cover the whole file. With ``strict``,
    a file with too few rows raises ValueError before anything is written.
    """
    if (row_count := trips.count()) < MIN_ROWS:
        if strict:
            raise ValueError(f"The load has only {row_count} rows; it needs {MIN_ROWS}")
        log.warning("The load has only %d rows", row_count)
    for stats in warehouse.replace(PROFILE_TABLE, column_profile(trips)).collect():
        log.info(
            "%s is missing in %d of %d rows",
            stats.column_name,
            stats.missing_count,
            row_count,
        )

    with_date = with_load_outcome(trips).withColumn(
        "pickup_date", to_date(measures.PICKUP_TIME_COLUMN)
    )
    with cached(with_date) as classified:
        is_loaded = col("outcome") == "loaded"
        valid_trips = measures.with_borough(classified.filter(is_loaded), zones)
        valid_trips = valid_trips.drop("outcome", "location_id")
        enriched = measures.enrich_trips(
            valid_trips.withColumn("distance_band", measures.distance_band())
        )
        warehouse.replace(
            TRIP_TABLE, enriched.hint("rebalance", "pickup_date"), "pickup_date"
        )
        warehouse.replace(
            QUARANTINE_TABLE, classified.filter(~is_loaded).hint("rebalance")
        )
    warehouse.replace(HOURLY_TABLE, reports.compute_hourly_stats(trips))
    return row_count >= MIN_ROWS


def with_load_outcome(trips: DataFrame) -> DataFrame:
    """Add ``outcome``: 'double' for a duplicate of a lower-id trip, else 'invalid' or 'loaded'."""
    values = struct(*trips.drop("trip_id").columns).alias("values")
    records = nans_to_nulls(trips).select("trip_id", values)
    first_id = F.min("trip_id").alias("first_id")
    groups = records.groupBy("values").agg(first_id, count("*").alias("n"))
    # A separate shuffle on each side of the join lets Spark split a skewed group of duplicates.
    duplicate_groups = with_pushdown_barrier(groups.filter(col("n") > 1))
    outcome = (
        when(col("trip_id") > col("first_id"), "double")
        .when(measures.is_valid(), "loaded")
        .otherwise("invalid")
    )
    joined = records.join(duplicate_groups, "values", "left").select(
        "trip_id", "values.*", "first_id"
    )
    return joined.select(*trips.columns, outcome.alias("outcome"))
