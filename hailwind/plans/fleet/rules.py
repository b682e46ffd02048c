"""Ping data quality rules and thresholds shared by all fleet jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hailwind.operators.quality import Between, NotNull, RuleSuite

# Plausible speed range, service area bounding box and speed alert threshold.
SPEED_RULE = Between("speed_mph", 0.0, 120.0)
LATITUDE_RULE = Between("latitude", 40.0, 42.0)
LONGITUDE_RULE = Between("longitude", -75.0, -72.0)
SPEEDING_MPH = 60.0

PING_SUITE = RuleSuite(
    "ping_quality", (SPEED_RULE, LATITUDE_RULE, LONGITUDE_RULE, NotNull("driver_id"))
)


def is_speeding(limit_mph: float = SPEEDING_MPH) -> Column:
    """Return whether a clean ping's speed is strictly above the limit."""
    return col("speed_mph") > limit_mph


def filter_clean_timestamped_pings(pings: DataFrame) -> DataFrame:
    """Return pings that pass the data quality rules and have a non-null timestamp."""
    return PING_SUITE.clean(pings).filter(col("ping_timestamp").isNotNull())


def deduplicate_pings(pings: DataFrame, *columns: str) -> DataFrame:
    """Select ``ping_id`` and the given columns, dropping duplicate deliveries.

    Rows with the same id are exact duplicates, so only the columns a job needs are shuffled.
    """
    return pings.select("ping_id", *columns).distinct()
