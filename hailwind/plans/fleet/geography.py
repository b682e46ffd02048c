"""Geospatial fleet analytics: activity per taxi zone, hotspot regions and staging points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    hour,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
)

from hailwind.functions.columns import record
from hailwind.operators.cleaning import nans_to_nulls
from hailwind.operators.grid_regions import label_regions
from hailwind.operators.joins import lookup_join
from hailwind.operators.kmeans import find_centres, with_nearest_centre
from hailwind.operators.quality import Between
from hailwind.plans.fleet.rules import (
    LATITUDE_RULE,
    LONGITUDE_RULE,
    PING_SUITE,
    deduplicate_pings,
    filter_clean_timestamped_pings,
)
from hailwind.session import checkpoint_dataframe, materialize_to_parquet

# Miles per degree in the service area, which is small enough for a planar approximation.
MILES_PER_DEGREE_LATITUDE = 69.09
MILES_PER_DEGREE_LONGITUDE = 52.4

_BOUNDING_BOX_COLUMNS = ("min_lat", "max_lat", "min_lon", "max_lon")
_ZONE_CELLS_PER_DEGREE = 50


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` expressions for the grid cell containing a clean ping."""
    return {
        "cell_y": floor(col("latitude") * cells_per_degree).cast("int"),
        "cell_x": floor(col("longitude") * cells_per_degree).cast("int"),
    }


def with_zone(clean_pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``location_id`` and ``borough`` from the zone whose bounding box contains each clean ping.

    Where boxes overlap, the lowest id is used. An equi-join on grid cell gives each ping an array
    of candidate zones, which avoids both row fan-out and comparing every ping with every zone.
    """
    zones_by_cell = (
        nans_to_nulls(zones)
        .dropna(subset=_BOUNDING_BOX_COLUMNS)
        .withColumn("cell_y", explode(_cell_range("min_lat", "max_lat", LATITUDE_RULE)))
        .withColumn(
            "cell_x", explode(_cell_range("min_lon", "max_lon", LONGITUDE_RULE))
        )
        .groupBy("cell_y", "cell_x")
        .agg(
            sort_array(
                collect_list(struct("location_id", "borough", *_BOUNDING_BOX_COLUMNS))
            ).alias("near")
        )
    )

    def contains_ping(zone: Column) -> Column:
        latitude = col("latitude")
        longitude = col("longitude")
        return (
            (zone["min_lat"] <= latitude)
            & (latitude < zone["max_lat"])
            & (zone["min_lon"] <= longitude)
            & (longitude < zone["max_lon"])
        )

    pings_with_cell = clean_pings.withColumns(grid_cell(_ZONE_CELLS_PER_DEGREE))
    return (
        lookup_join(pings_with_cell, zones_by_cell, ["cell_y", "cell_x"])
        .withColumn("zone", get(F.filter("near", contains_ping), 0))
        .select(*clean_pings.columns, "zone.location_id", "zone.borough")
    )


def summarize_zone_activity(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ping count, distinct driver count and mean speed per zone and hour of day."""
    columns = ("driver_id", "latitude", "longitude", "speed_mph", "ping_timestamp")
    return (
        with_zone(
            deduplicate_pings(filter_clean_timestamped_pings(pings), *columns), zones
        )
        .groupBy("location_id", hour("ping_timestamp").alias("ping_hour"), "borough")
        .agg(
            count("*").alias("pings"),
            count_distinct("driver_id").alias("drivers"),
            avg("speed_mph").alias("avg_speed"),
        )
    )


def find_hotspot_regions(
    pings: DataFrame, cells_per_degree: int = 500, threshold_factor: float = 1.5
) -> DataFrame:
    """Group adjacent cells with at least ``threshold_factor`` times the mean ping count into regions."""
    cell_columns = grid_cell(cells_per_degree)
    pings_with_cell = deduplicate_pings(
        PING_SUITE.clean(pings).withColumns(cell_columns), *cell_columns
    )
    cell_counts = checkpoint_dataframe(
        pings_with_cell.groupBy(*cell_columns).agg(count("*").alias("pings"))
    )
    totals = cell_counts.select(record(cells=count("*"), pings=F.sum("pings"))).scalar()
    # Multiply instead of dividing so that rounding does not drop a cell exactly at the threshold.
    hotspot_cells = cell_counts.filter(
        col("pings") * totals["cells"] >= threshold_factor * totals["pings"]
    )
    labelled_cells = label_regions(hotspot_cells, "cell_y", "cell_x")
    regions = labelled_cells.groupBy("region_y", "region_x").agg(
        count("*").alias("region_cells"), F.sum("pings").alias("region_pings")
    )
    return labelled_cells.join(regions, ["region_y", "region_x"]).select(
        *cell_counts.columns, *regions.columns
    )


def find_staging_points(
    pings: DataFrame,
    num_points: int = 8,
    max_mph: float = 5.0,
    tolerance_miles: float = 0.04,
) -> DataFrame:
    """Cluster stationary and low-speed pings with k-means; return each centroid and its ping count."""
    slow_pings = PING_SUITE.clean(pings).filter(col("speed_mph") <= max_mph)
    positions = materialize_to_parquet(
        deduplicate_pings(slow_pings, "latitude", "longitude")
        .groupBy(
            (col("latitude") * MILES_PER_DEGREE_LATITUDE).alias("y"),
            (col("longitude") * MILES_PER_DEGREE_LONGITUDE).alias("x"),
        )
        .agg(count("*").alias("weight"))
    )
    centroids = find_centres(positions, num_points, tolerance_miles)
    centroid = get(
        lit(list(map(list, centroids))).cast("array<array<double>>"), "centre"
    )
    weighted_miles = col("distance") * col("weight")
    # The unpartitioned windows process only one row per staging point.
    return (
        with_nearest_centre(positions, centroids)
        .groupBy("centre")
        .agg(F.sum("weight").alias("pings"), F.sum(weighted_miles).alias("miles"))
        .withColumn("latitude", centroid[0] / MILES_PER_DEGREE_LATITUDE)
        .withColumn("longitude", centroid[1] / MILES_PER_DEGREE_LONGITUDE)
        .select(
            row_number()
            .over(Window.orderBy("latitude", "longitude"))
            .alias("point_no"),
            "latitude",
            "longitude",
            "pings",
            (col("miles") / col("pings")).alias("mean_miles"),
            F.sum("pings").over(Window.partitionBy()).alias("total_pings"),
        )
    )


def _cell_range(min_column: str, max_column: str, bounds: Between) -> Column:
    """Return the cell indices a bounding box spans on one axis, clamped to the service area."""
    edges = (
        least(greatest(edge, lit(bounds.low)), lit(bounds.high))
        for edge in (min_column, max_column)
    )
    return sequence(
        *(floor(edge * _ZONE_CELLS_PER_DEGREE).cast("int") for edge in edges)
    )
