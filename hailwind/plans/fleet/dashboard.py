"""Summary metrics, map points and speed alerts for the fleet dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    try_divide,
)

from hailwind.functions.numbers import round_half_even
from hailwind.operators.ranking import top_n
from hailwind.plans.fleet.rules import PING_SUITE, SPEEDING_MPH, is_speeding

MAP_PING_LIMIT = 500


def ping_count_aggregates() -> list[Column]:
    """Return aggregate expressions that compute ``total_pings`` and ``clean_pings`` in one scan."""
    is_clean = PING_SUITE.accepts()
    return [F.count("*").alias("total_pings"), count_if(is_clean).alias("clean_pings")]


def with_error_rate(counts: DataFrame, places: int | None = 1) -> DataFrame:
    """Add ``anomalies`` and ``error_rate_pct`` to ping counts. The rate is 0 if there are no pings."""
    anomalies = col("total_pings") - col("clean_pings")
    rate = coalesce(try_divide(100 * anomalies, col("total_pings")), lit(0.0))
    rounded_rate = rate if places is None else round_half_even(rate, places)
    return counts.withColumns({"anomalies": anomalies, "error_rate_pct": rounded_rate})


def compute_summary_metrics(pings: DataFrame) -> DataFrame:
    """Return one row with the total, clean and anomalous ping counts and the error percentage."""
    return with_error_rate(pings.agg(*ping_count_aggregates()))


def get_latest_pings(clean_pings: DataFrame, count: int = MAP_PING_LIMIT) -> DataFrame:
    """Return the latest clean pings across the fleet for the map. Null timestamps sort first."""
    points = clean_pings.selectExpr(
        "latitude AS lat",
        "longitude AS lon",
        "speed_mph",
        "driver_id",
        "ping_timestamp",
    )
    return points.orderBy(*_newest_first()).limit(count)


def get_speed_alerts(
    latest_pings: DataFrame, limit_mph: float = SPEEDING_MPH, count: int = 10
) -> DataFrame:
    """Return the fastest map pings above the speed limit, ranked by ``alert_rank``."""
    fastest_first = [desc("speed_mph"), *_newest_first()]
    alerts = top_n(
        latest_pings.filter(is_speeding(limit_mph)), fastest_first, count, "alert_rank"
    )
    return alerts.select("alert_rank", *latest_pings.columns)


def build_dashboard_panels(pings: DataFrame, clean_pings: DataFrame) -> DataFrame:
    """Build all dashboard panels from the current pings and clean table without writing anything.

    ``panel`` is 'figures', 'map' or 'alerts', and ``row_no`` orders the rows within a panel. Pings
    not yet loaded into the clean table count as anomalies.
    """
    counts = pings.agg(F.count("*").alias("total_pings"))
    counts = counts.withColumn("clean_pings", clean_pings.select(F.count("*")).scalar())
    latest_pings = get_latest_pings(clean_pings)
    panels = {
        "figures": with_error_rate(counts).select(lit(1).alias("row_no"), "*"),
        "map": top_n(latest_pings, _newest_first(), MAP_PING_LIMIT, "row_no"),
        "alerts": get_speed_alerts(latest_pings).withColumnRenamed(
            "alert_rank", "row_no"
        ),
    }
    labelled_panels = (
        df.select(lit(name).alias("panel"), "*") for name, df in panels.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_panels
    )
    return combined.drop("ping_timestamp")


def _newest_first() -> list[Column | str]:
    return [desc_nulls_first("ping_timestamp"), "driver_id", "lat", "lon", "speed_mph"]
