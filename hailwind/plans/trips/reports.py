"""Reports on demand, revenue and earnings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    grouping,
    lit,
    to_date,
    when,
    zeroifnull,
)

from hailwind.functions.numbers import nan_to_null, round_half_even, sum_or_zero
from hailwind.operators.cleaning import nans_to_nulls
from hailwind.operators.joins import lookup_join
from hailwind.operators.pagerank import pagerank
from hailwind.operators.profiling import value_counts
from hailwind.operators.quantiles import exact_quantiles
from hailwind.operators.ranking import top_n, top_n_per_group
from hailwind.plans.trips.measures import (
    DROPOFF_TIME_COLUMN,
    PICKUP_TIME_COLUMN,
    distance_band,
    duration_minutes,
    tip_percentage,
    filter_valid_trips,
    with_borough,
    with_pickup_hour,
)
from hailwind.session import checkpoint_dataframe
from hailwind.sources.warehouse import Layer, Warehouse

COMMISSION_RATE = 0.25

_ROUTE_COLUMNS = ["pu_location_id", "do_location_id"]
# Prevents floating-point error from flagging a fare that lies exactly on an IQR fence.
_IQR_FENCE_TOLERANCE = 1e-6


def compute_hourly_stats(trips: DataFrame) -> DataFrame:
    """Aggregate fares, revenue and tips by pickup hour, sorted by hour. Includes refunds."""
    fare = nan_to_null("fare_amount")
    return (
        with_pickup_hour(trips)
        .groupBy("pickup_hour")
        .agg(
            F.count(fare).alias("trip_count"),
            round_half_even(avg(fare), 2).alias("avg_fare"),
            round_half_even(sum_or_zero("total_amount"), 2).alias("total_revenue"),
            round_half_even(avg(tip_percentage()), 2).alias("avg_tip_pct"),
        )
        .orderBy("pickup_hour")
    )


def rank_busiest_hours(trips: DataFrame) -> DataFrame:
    """Rank pickup hours by descending trip count."""
    counts = value_counts(with_pickup_hour(trips), "pickup_hour", "trips")
    return top_n(counts, [desc("trips"), "pickup_hour"], 24, "busy_rank")


def compute_driver_earnings(
    trips: DataFrame, commission_rate: float = COMMISSION_RATE
) -> DataFrame:
    """Split each driver's fares into commission and earnings, and add a fleet total row."""
    aggregations = [
        F.count("*").alias("rides"),
        sum_or_zero("fare_amount").alias("fares"),
    ]
    driver_totals = trips.groupBy("driver_id").agg(*aggregations)
    # A rollup would double the rows to aggregate, and gives no total for an empty table.
    fleet_total = driver_totals.agg(
        zeroifnull(F.sum("rides")).alias("rides"), sum_or_zero("fares").alias("fares")
    )
    totals = driver_totals.withColumn("is_total", lit(False)).unionByName(
        fleet_total.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    return totals.select(
        "is_total",
        "driver_id",
        "rides",
        (col("fares") * commission_rate).alias("commission"),
        (col("fares") * (1 - commission_rate)).alias("earnings"),
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per group of duplicate trips, with its lowest ID and excess revenue.

    Duplicates have a non-null driver and pickup time and match on every column except ``trip_id``.
    """
    candidates = nans_to_nulls(trips).dropna(subset=["driver_id", PICKUP_TIME_COLUMN])
    excess_revenue = (col("records") - 1) * zeroifnull("total_amount")
    return (
        candidates.groupBy(*trips.drop("trip_id").columns)
        .agg(F.min("trip_id").alias("trip_id"), F.count("*").alias("records"))
        .filter(col("records") > 1)
        .select(
            "trip_id",
            "driver_id",
            PICKUP_TIME_COLUMN,
            "records",
            excess_revenue.alias("excess_revenue"),
        )
    )


def summarize_revenue_by_borough_and_band(
    trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Roll up revenue and tips for valid trips by borough and band, by borough, and overall."""
    band_totals = (
        with_borough(filter_valid_trips(trips), zones)
        .groupBy("borough", distance_band().alias("distance_band"))
        .agg(
            F.count("*").alias("trips"),
            sum_or_zero("total_amount").alias("revenue"),
            F.sum("fare_amount").alias("fares"),
            sum_or_zero("tip_amount").alias("tips"),
        )
    )
    grain = (
        when(grouping("borough") == 1, "all")
        .when(grouping("distance_band") == 1, "borough")
        .otherwise("band")
    )
    return (
        band_totals.rollup("borough", "distance_band")
        .agg(
            grain.alias("grain"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            (F.sum("fares") / F.sum("trips")).alias("avg_fare"),
            (F.sum("tips") / F.sum("fares")).alias("tip_share"),
        )
        .select(
            "grain",
            "borough",
            "distance_band",
            "trips",
            "revenue",
            "avg_fare",
            "tip_share",
        )
    )


def find_top_routes(trips: DataFrame, zones: DataFrame, count: int = 5) -> DataFrame:
    """Return the busiest routes per pickup borough, with their median duration and mean fare.

    Routes are ranked first so that medians are computed only for the top routes.
    """
    valid_trips = _filter_trips_with_route(trips).filter(
        col(DROPOFF_TIME_COLUMN) > col(PICKUP_TIME_COLUMN)
    )
    routes = valid_trips.groupBy(*_ROUTE_COLUMNS).agg(
        F.count("*").alias("trips"), avg("fare_amount").alias("avg_fare")
    )
    borough_routes = with_borough(routes, zones).filter(col("borough").isNotNull())
    top_routes = checkpoint_dataframe(
        top_n_per_group(
            borough_routes,
            ["borough"],
            [desc("trips"), *_ROUTE_COLUMNS],
            count,
            "route_rank",
        )
    )
    durations = lookup_join(
        valid_trips, top_routes.select(*_ROUTE_COLUMNS), _ROUTE_COLUMNS, "semi"
    ).select(*_ROUTE_COLUMNS, duration_minutes().alias("minutes"))
    medians = exact_quantiles(
        durations, _ROUTE_COLUMNS, "minutes", {"median_minutes": 0.5}
    )
    return top_routes.join(medians, _ROUTE_COLUMNS).select(
        "borough", "route_rank", *_ROUTE_COLUMNS, "trips", "median_minutes", "avg_fare"
    )


def find_fare_outliers(trips: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find valid trips with a fare over ``iqr_multiplier`` IQRs outside their band's Q1-Q3 range."""
    band = distance_band().alias("distance_band")
    fares = filter_valid_trips(trips).select("trip_id", band, "fare_amount")
    quartiles = exact_quantiles(
        fares, ["distance_band"], "fare_amount", {"q1": 0.25, "q3": 0.75}
    )
    fare = col("fare_amount")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1) + _IQR_FENCE_TOLERANCE
    outlier_side = when(fare < q1 - margin, "low").when(fare > q3 + margin, "high")
    # The broadcast side has one row for each of the four bands.
    fares_with_quartiles = fares.join(
        broadcast(checkpoint_dataframe(quartiles)), "distance_band"
    )
    return fares_with_quartiles.select(
        *fares.columns, "q1", "q3", outlier_side.alias("side")
    ).dropna(subset="side")


def compute_zone_flow_ranks(trips: DataFrame) -> DataFrame:
    """Compute each zone's outbound and inbound trip counts and PageRank (long-run share of cars)."""
    edges = checkpoint_dataframe(
        _filter_trips_with_route(trips)
        .groupBy(*_ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    endpoints = edges.selectExpr(
        "source AS node", "weight AS trips_out", "0 AS trips_in"
    ).union(edges.selectExpr("target", "0", "weight"))
    zone_totals = endpoints.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("trips_out", "trips_in"))
    )
    return zone_totals.join(pagerank(edges), "node").withColumnsRenamed(
        {"node": "location_id", "rank": "flow_rank"}
    )


def build_daily_borough_mart(
    trips: DataFrame, zones: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Build the staging, intermediate and mart layers, and return the materialized mart."""
    valid_trips = filter_valid_trips(trips).filter(col(PICKUP_TIME_COLUMN).isNotNull())
    staged_trips = warehouse.materialize("staged_trips", valid_trips, Layer.STAGING)
    borough_trips = warehouse.materialize(
        "borough_trips", with_borough(staged_trips, zones), Layer.INTERMEDIATE
    )
    mart = borough_trips.groupBy(
        to_date(PICKUP_TIME_COLUMN).alias("pickup_date"), "borough"
    ).agg(
        F.count("*").alias("trips"),
        F.sum("trip_distance").alias("total_miles"),
        avg("fare_amount").alias("avg_fare"),
        sum_or_zero("total_amount").alias("revenue"),
    )
    return warehouse.materialize("daily_borough_trips", mart, Layer.MART)


def _filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Keep valid trips with non-null pickup and dropoff zones."""
    origin, destination = map(col, _ROUTE_COLUMNS)
    return filter_valid_trips(trips).filter(
        origin.isNotNull() & destination.isNotNull()
    )
