"""Fleet health metrics: sensor failures, ingest lag and active driver counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    when,
)

from hailwind.functions.columns import any_of, record
from hailwind.functions.numbers import is_above
from hailwind.functions.times import DAY, HOUR, floor_time, seconds_between
from hailwind.operators.cleaning import missing_flags
from hailwind.operators.quantiles import exact_quantiles
from hailwind.plans.fleet.rules import (
    PING_SUITE,
    SPEED_RULE,
    deduplicate_pings,
    filter_clean_timestamped_pings,
)
from hailwind.session import materialize_to_parquet

# HyperLogLog sketches with 2**15 registers have a standard error of 0.6%.
_SKETCH_BITS = 15


def summarize_sensor_failures(pings: DataFrame) -> DataFrame:
    """Count rejected pings per driver, with a breakdown by sensor failure type."""
    sensor_columns = ("latitude", "longitude", "speed_mph")
    is_missing = missing_flags(pings)
    is_rejected = ~PING_SUITE.accepts()
    return (
        deduplicate_pings(pings, "driver_id", "ping_timestamp", *sensor_columns)
        .groupBy("driver_id")
        .agg(
            count("*").alias("pings"),
            count_if(is_rejected).alias("rejected"),
            count_if((col("latitude") == 0) & (col("longitude") == 0)).alias(
                "at_origin"
            ),
            count_if(is_above("speed_mph", SPEED_RULE.high)).alias("too_fast"),
            count_if(col("speed_mph") < SPEED_RULE.low).alias("negative_speed"),
            count_if(any_of(is_missing[name] for name in sensor_columns)).alias(
                "missing_reading"
            ),
            (count_if(is_rejected) / count("*")).alias("error_rate"),
            F.max(when(is_rejected, col("ping_timestamp"))).alias("last_failure"),
        )
    )


def summarize_ingest_lag(pings: DataFrame, target_seconds: float = 1.0) -> DataFrame:
    """Compute lag statistics in seconds and count pings that missed the target, per ingest hour."""
    event_time = col("ping_timestamp")
    ingest_time = col("kafka_ingest_time")
    timestamped_pings = deduplicate_pings(
        pings, "ping_timestamp", "kafka_ingest_time"
    ).filter(event_time.isNotNull() & ingest_time.isNotNull())
    lags = materialize_to_parquet(
        timestamped_pings.select(
            floor_time(ingest_time, HOUR).alias("ingest_hour"),
            seconds_between(event_time, ingest_time).alias("lag"),
        )
    )
    totals = lags.groupBy("ingest_hour").agg(
        count("*").alias("pings"),
        count_if(col("lag") >= target_seconds).alias("slow_pings"),
        F.max("lag").alias("max_lag"),
    )
    quantiles = exact_quantiles(
        lags, ["ingest_hour"], "lag", {"p50_lag": 0.5, "p95_lag": 0.95}
    )
    return totals.join(quantiles, "ingest_hour").select(
        "ingest_hour", "pings", "slow_pings", "p50_lag", "p95_lag", "max_lag"
    )


def estimate_active_drivers(pings: DataFrame) -> DataFrame:
    """Estimate distinct driver counts per hour, per day and overall.

    A single scan builds hourly HyperLogLog sketches, which are merged for daily and overall counts.
    """
    hourly_sketches = (
        filter_clean_timestamped_pings(pings)
        .groupBy(floor_time(col("ping_timestamp"), HOUR).alias("hour"))
        .agg(
            count("*").alias("pings"),
            hll_sketch_agg("driver_id", _SKETCH_BITS).alias("ids"),
        )
    )
    periods = array(
        record(grain="hour", period_start=col("hour")),
        record(grain="day", period_start=floor_time(col("hour"), DAY)),
        record(grain="all", period_start=None),
    )
    return (
        hourly_sketches.select(inline(periods), "pings", "ids")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("pings").alias("pings"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("active_drivers"),
        )
    )
