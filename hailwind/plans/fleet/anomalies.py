"""Fit speed baselines per area and hour to detect anomalous pings that pass the static rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    hour,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from hailwind.functions.columns import record
from hailwind.functions.times import HOUR
from hailwind.operators.joins import lookup_join
from hailwind.plans.fleet.geography import grid_cell
from hailwind.plans.fleet.movement import TRACKING_GAP_SECONDS, compute_legs
from hailwind.plans.fleet.rules import SPEED_RULE
from hailwind.session import checkpoint_dataframe, materialize_to_parquet

# Model features: the device-reported speed and the speed implied by consecutive positions.
FEATURES = ("speed_mph", "implied_mph")

_PING_COLUMNS = ["ping_id", "driver_id", "ping_timestamp", "latitude", "longitude"]
_AREA_COLUMNS = ["cell_y", "cell_x"]
_CONTEXT_COLUMNS = [*_AREA_COLUMNS, "ping_hour"]
_CELLS_PER_DEGREE = 25
# GPS jitter of a few yards makes implied speed unreliable for legs shorter than this.
_MIN_LEG_SECONDS = 5.0
# An area or hour needs about this many pings before its own statistics outweigh the prior.
_PRIOR_PINGS = 30.0
_MIN_STDDEV_MPH = 3.0


def detect_anomalous_pings(pings: DataFrame) -> DataFrame:
    """Fit a baseline on all clean pings and return the anomalous ones.

    Pings from a shared account do not form a single trajectory, so only their reported speed is
    scored.
    """
    features = materialize_to_parquet(build_movement_features(pings))
    shared_accounts = checkpoint_dataframe(
        detect_shared_accounts(features).filter("is_shared")
    )
    masked_features = lookup_join(features, shared_accounts, "driver_id").withColumn(
        "implied_mph", when(col("is_shared").isNull(), col("implied_mph"))
    )
    return flag_anomalies(
        masked_features, checkpoint_dataframe(fit_movement_baseline(masked_features))
    )


def build_movement_features(pings: DataFrame) -> DataFrame:
    """Return each clean ping with its area, hour and ``FEATURES``.

    Implied speed is null after a tracking gap.
    """
    leg_hours = greatest("leg_seconds", lit(_MIN_LEG_SECONDS)) / HOUR
    implied_mph = when(
        col("leg_seconds") <= TRACKING_GAP_SECONDS, col("leg_miles") / leg_hours
    )
    context_cols = grid_cell(_CELLS_PER_DEGREE) | {"ping_hour": hour("ping_timestamp")}
    features = compute_legs(pings, "speed_mph").withColumns(
        context_cols | {"implied_mph": implied_mph}
    )
    return features.select(*_PING_COLUMNS, *_CONTEXT_COLUMNS, *FEATURES)


def detect_shared_accounts(
    features: DataFrame, min_jumps: int = 20, min_jump_ratio: float = 0.1
) -> DataFrame:
    """Count position jumps per driver and flag accounts likely shared by several vehicles."""
    jump_count = count_if(col("implied_mph") > SPEED_RULE.high)
    jump_ratio = zeroifnull(try_divide(jump_count, F.count("implied_mph")))
    return features.groupBy("driver_id").agg(
        F.count("implied_mph").alias("legs"),
        jump_count.alias("jumps"),
        jump_ratio.alias("jump_share"),
        ((jump_count >= min_jumps) & (jump_ratio >= min_jump_ratio)).alias("is_shared"),
    )


def fit_movement_baseline(features: DataFrame) -> DataFrame:
    """Fit a struct of ``mean`` and ``spread`` (standard deviation) per feature, area and hour.

    Sparse hours are smoothed toward their area's statistics, and areas toward the fleet's. The
    fleet-wide baseline is also included as a row with null area and hour. Impossible speeds are
    excluded, since a few position jumps would inflate the variance enough to mask each other.
    """
    power_sums = {}
    for name in FEATURES:
        value = when(col(name) <= SPEED_RULE.high, col(name))
        for power in range(3):
            power_sums[f"{name}_{power}"] = zeroifnull(F.sum(value**power))
    hourly_df = features.groupBy(*_CONTEXT_COLUMNS).agg(
        *(total.alias(name) for name, total in power_sums.items())
    )
    fleet_df = hourly_df.agg(*(F.sum(name).alias(name) for name in power_sums))
    fleet_sums = fleet_df.first()

    def estimate_moment(name: str, power: int) -> Column:
        sum_col = f"{name}_{power}"
        count_col = f"{name}_0"
        area_window = Window.partitionBy(*_AREA_COLUMNS)
        fleet_moment = lit(
            fleet_sums[sum_col] / fleet_sums[count_col]
            if fleet_sums[count_col]
            else None
        )
        area_moment = _smoothed_mean(
            F.sum(sum_col).over(area_window),
            F.sum(count_col).over(area_window),
            fleet_moment,
        )
        return _smoothed_mean(col(sum_col), col(count_col), area_moment)

    def build_baseline(name: str) -> Column:
        mean = estimate_moment(name, 1)
        variance = greatest(estimate_moment(name, 2) - mean**2, lit(_MIN_STDDEV_MPH**2))
        return record(mean=mean, spread=sqrt(variance))

    combined_df = hourly_df.unionByName(fleet_df, allowMissingColumns=True)
    return combined_df.select(
        *_CONTEXT_COLUMNS,
        record(**{n: build_baseline(n) for n in FEATURES}).alias("normal"),
    )


def flag_anomalies(
    features: DataFrame, model: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return the pings where any feature's absolute z-score exceeds ``threshold``.

    Each row reports the highest-scoring feature with its observed and expected values. Scores use
    the baseline for the ping's area and hour, or the fleet-wide baseline if the model has none.
    """

    def score_feature(name: str) -> Column:
        baseline = col("normal")[name]
        return record(
            anomaly_score=F.abs(col(name) - baseline["mean"]) / baseline["spread"],
            feature=name,
            observed_mph=col(name),
            expected_mph=baseline["mean"],
        )

    fleet_baseline = model.filter(col("ping_hour").isNull()).select("normal").scalar()
    return (
        lookup_join(features, model, _CONTEXT_COLUMNS)
        .withColumn("normal", coalesce("normal", fleet_baseline))
        .withColumn("worst", greatest(*map(score_feature, FEATURES)))
        .filter(col("worst.anomaly_score") > threshold)
        .select(*_PING_COLUMNS, "worst.*")
    )


def _smoothed_mean(total: Column, count: Column, prior: Column) -> Column:
    return (total + _PRIOR_PINGS * prior) / (count + _PRIOR_PINGS)
