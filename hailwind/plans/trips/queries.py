"""Entry points for trip jobs and reports that read tables from a data directory."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, floor, lit

from hailwind.operators import cleaning, profiling
from hailwind.operators.quantiles import rows_at_positions
from hailwind.plans.trips import (
    loading,
    measures,
    models,
    reports,
    tracking,
    utilization,
)
from hailwind.plans.trips.measures import DROPOFF_TIME_COLUMN, PICKUP_TIME_COLUMN
from hailwind.session import create_scratch_folder
from hailwind.sources.parquet import (
    read_with_row_numbers,
    read_table,
    scan_parquet,
    table_path,
    write_sorted,
)
from hailwind.sources.warehouse import Warehouse

_METER_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")


def trip_column_scan(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = (0, 1000)
) -> DataFrame:
    """Scan fare, tip and distance once per row limit (0 means no limit) and union the results."""
    path = table_path(data_dir, "taxi_trips")
    columns = ["trip_id", "fare_amount", "tip_amount", "trip_distance"]
    scans = [
        scan_parquet(spark, path, columns, limit, order=["trip_id"]).select(
            lit(limit).alias("max_rows"), "*"
        )
        for limit in limits
    ]
    return cleaning.nans_to_nulls(reduce(DataFrame.union, scans))


def trip_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip column's data type and its non-missing and missing value counts."""
    return profiling.column_profile(_read_trips(spark, data_dir))


def trip_completeness_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that there are at least 1,000 trips and report missing values."""
    return profiling.check_completeness(_read_trips(spark, data_dir), strict=strict)


def trip_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev, min, max and exact quartiles of trip timestamps and metrics."""
    columns = [
        PICKUP_TIME_COLUMN,
        DROPOFF_TIME_COLUMN,
        "passenger_count",
        *_METER_COLUMNS,
    ]
    return profiling.describe(_read_trips(spark, data_dir), columns)


def trip_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the meter readings in a single scan."""
    trips = _read_trips(spark, data_dir)
    return profiling.approximate_percentiles(trips, _METER_COLUMNS, [25, 50, 75, 99])


def trip_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modes of each trip metric, including ties."""
    return profiling.compute_modes(
        _read_trips(spark, data_dir), ["passenger_count", *_METER_COLUMNS]
    )


def trip_hourly_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-missing values in each trip column by pickup hour."""
    trips = measures.with_pickup_hour(_read_trips(spark, data_dir))
    return profiling.count_non_missing(trips, "pickup_hour")


def trip_paid_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive fare, even if other values are missing."""
    return cleaning.nans_to_nulls(
        measures.filter_paid_trips(_read_trips(spark, data_dir))
    )


def trip_valid_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive fare, distance and passenger count."""
    return cleaning.nans_to_nulls(
        measures.filter_valid_trips(_read_trips(spark, data_dir))
    )


def trip_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips with a missing value in any column."""
    return cleaning.drop_incomplete(_read_trips(spark, data_dir))


def trip_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's passenger count, distance, fare and tip, mean-imputing missing values."""
    columns = ["passenger_count", "trip_distance", "fare_amount", "tip_amount"]
    return cleaning.impute_means(_read_trips(spark, data_dir), columns).select(
        "trip_id", *columns
    )


def trip_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's duration, tip percentage and average speed."""
    enriched = measures.enrich_trips(_read_trips(spark, data_dir))
    return enriched.select(
        "trip_id", "trip_duration_min", "tip_percentage", "speed_mph"
    )


def trip_tip_and_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's distance band and tip percentage (0 for free rides and refunds)."""
    return _read_trips(spark, data_dir).select(
        "trip_id",
        measures.distance_band().alias("distance_band"),
        measures.tip_percentage_or_zero().alias("guarded_tip_pct"),
    )


def trip_borough_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its pickup borough."""
    trips = cleaning.nans_to_nulls(_read_trips(spark, data_dir))
    return measures.with_borough(trips, _read_zones(spark, data_dir))


def trip_zone_preview(
    spark: SparkSession,
    data_dir: str,
    location_ids: Collection[int] = (1, 2),
    count: int = 5,
) -> DataFrame:
    """Return the first ``count`` trips by ID from the given pickup zones, with their borough."""
    return (
        trip_borough_join(spark, data_dir)
        .filter(col("pu_location_id").isin(list(location_ids)))
        .select(
            "trip_id", PICKUP_TIME_COLUMN, "pu_location_id", "borough", "fare_amount"
        )
        .orderBy("trip_id")
        .limit(count)
    )


def driver_trip_lookup(
    spark: SparkSession, data_dir: str, driver_id: int = 1
) -> DataFrame:
    """Return all trips for a driver, or an empty DataFrame if the driver is unknown."""
    return cleaning.nans_to_nulls(
        _read_trips(spark, data_dir).filter(col("driver_id") == driver_id)
    )


def trip_row_at_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, second, middle and last trips ordered by pickup time."""
    trips = cleaning.nans_to_nulls(_read_trips(spark, data_dir))
    selected_trips = rows_at_positions(
        trips.withColumn("is_undated", col(PICKUP_TIME_COLUMN).isNull()),
        order=["is_undated", PICKUP_TIME_COLUMN, "trip_id", "fare_amount"],
        positions=lambda row_count: [
            lit(0),
            lit(1),
            floor(row_count / 2),
            row_count - 1,
        ],
    )
    return selected_trips.select(
        "row_position", "trip_id", PICKUP_TIME_COLUMN, "fare_amount"
    )


def trip_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips by descending total amount and return their row positions in the output."""
    path = f"{create_scratch_folder(spark)}/trips_by_total"
    trips = cleaning.nans_to_nulls(_read_trips(spark, data_dir))
    write_sorted(trips, path, [desc_nulls_last("total_amount"), "trip_id"])
    exported = read_with_row_numbers(spark, path, "sort_position")
    return exported.select("trip_id", "sort_position", "total_amount")


def trip_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean fare, revenue and mean tip percentage by pickup hour."""
    return reports.compute_hourly_stats(_read_trips(spark, data_dir))


def trip_hour_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup hours by trip count."""
    return reports.rank_busiest_hours(_read_trips(spark, data_dir))


def driver_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commission and net earnings per driver, plus a fleet total."""
    return reports.compute_driver_earnings(_read_trips(spark, data_dir))


def trip_double_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips and the amount by which they inflate reported revenue."""
    return reports.find_duplicate_trips(_read_trips(spark, data_dir))


def borough_band_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue and tips by pickup borough and distance band, with subtotals."""
    return reports.summarize_revenue_by_borough_and_band(
        _read_trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def borough_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's five busiest routes, with their median duration and mean fare."""
    return reports.find_top_routes(
        _read_trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def trip_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose fare is an outlier for their distance band."""
    return reports.find_fare_outliers(_read_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the graph of observed trips."""
    return reports.compute_zone_flow_ranks(_read_trips(spark, data_dir))


def trip_layered_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging and intermediate views and the daily borough mart, and return the mart."""
    trips = _read_trips(spark, data_dir)
    zones = _read_zones(spark, data_dir)
    return reports.build_daily_borough_mart(trips, zones, Warehouse.scratch(spark))


def trip_file_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip load job and return all rows from the trip and quarantine tables."""
    warehouse = Warehouse.scratch(spark)
    enough_rows = loading.load_trips(
        _read_trips(spark, data_dir), _read_zones(spark, data_dir), warehouse
    )
    loaded = warehouse.read(loading.TRIP_TABLE).withColumn("outcome", lit("loaded"))
    all_trips = loaded.unionByName(
        warehouse.read(loading.QUARANTINE_TABLE), allowMissingColumns=True
    )
    derived_columns = (
        "borough",
        "distance_band",
        "trip_duration_min",
        "tip_percentage",
        "speed_mph",
    )
    enough_rows_flag = lit(enough_rows).alias("enough_rows")
    return all_trips.select(
        "trip_id", "outcome", "pickup_date", *derived_columns, enough_rows_flag
    )


def driver_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each driving session spent on trips."""
    pings = read_table(spark, data_dir, "gps_pings")
    return utilization.compute_session_utilization(pings, _read_trips(spark, data_dir))


def zone_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickups with free and busy drivers per zone and 15-minute slot to show shortages."""
    pings = read_table(spark, data_dir, "gps_pings")
    return utilization.compute_supply_and_demand(
        pings, _read_trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def trip_ping_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the driver's total and speeding pings during each trip."""
    pings = read_table(spark, data_dir, "gps_pings")
    return tracking.summarize_trip_pings(_read_trips(spark, data_dir), pings)


def trip_pickup_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver's last reported position before each pickup."""
    pings = read_table(spark, data_dir, "gps_pings")
    return tracking.find_pickup_positions(_read_trips(spark, data_dir), pings)


def trip_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base fare, per-mile rate and per-minute rate to the observed fares."""
    return models.fit_tariff(_read_trips(spark, data_dir))


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 2, 3)
) -> DataFrame:
    """Train on trips before ``cutoff`` and return actual and predicted minutes for the rest."""
    return models.forecast_durations(_read_trips(spark, data_dir), cutoff)


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")
