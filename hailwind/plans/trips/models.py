"""Regression models for trip fares and durations."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    covar_pop,
    exp,
    greatest,
    hour,
    least,
    lit,
    minute,
    rint,
    sin,
    sqrt,
    var_pop,
    weekday,
    when,
    zeroifnull,
)

from hailwind.operators.joins import lookup_join
from hailwind.plans.trips.measures import (
    PICKUP_TIME_COLUMN,
    duration_minutes,
    filter_paid_trips,
)
from hailwind.session import checkpoint_dataframe

log = logging.getLogger(__name__)

# Trips beyond these limits indicate a meter left running or a recording error.
MAX_MILES = 100
MAX_MINUTES = 180

_MIN_MINUTES = 1 / 60
# Shrinkage strength: a zone with this many trips gets half its mean residual as its offset.
_PRIOR_TRIPS = 50
# Distance and duration are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a plausible distance and duration, adding the duration as ``minutes``."""
    miles = col("trip_distance")
    minutes = col("minutes")
    return trips.withColumn("minutes", duration_minutes()).filter(
        (miles > 0) & (miles <= MAX_MILES) & (minutes > 0) & (minutes <= MAX_MINUTES)
    )


def fit_tariff(trips: DataFrame) -> DataFrame:
    """Return one row with the least-squares base fare, per-mile rate and per-minute rate.

    The fit is solved in closed form from covariances computed in a single scan. The coefficients
    are null if distance and duration are collinear or either is constant.
    """
    training_trips = filter_plausible_trips(filter_paid_trips(trips))
    miles = "trip_distance"
    minutes = "minutes"
    fare = "fare_amount"
    miles_var = var_pop(miles)
    minutes_var = var_pop(minutes)
    miles_minutes_cov = covar_pop(miles, minutes)
    miles_fare_cov = covar_pop(miles, fare)
    minutes_fare_cov = covar_pop(minutes, fare)

    det = miles_var * minutes_var - miles_minutes_cov**2
    both_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    safe_det = when(
        both_vary & (det > _COLLINEARITY_TOLERANCE * miles_var * minutes_var), det
    )
    per_mile = (
        miles_fare_cov * minutes_var - minutes_fare_cov * miles_minutes_cov
    ) / safe_det
    per_minute = (
        minutes_fare_cov * miles_var - miles_fare_cov * miles_minutes_cov
    ) / safe_det
    residual_var = (
        var_pop(fare) - per_mile * miles_fare_cov - per_minute * minutes_fare_cov
    )
    return training_trips.agg(
        count("*").alias("trips"),
        (avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        sqrt(F.abs(residual_var)).alias("rmse"),
    )


@dataclass(frozen=True)
class DurationModel:
    """Regression of log duration on distance and time features, plus an offset per pickup zone.

    Traffic has a multiplicative effect on duration, which the log transform makes additive.
    The back-transformed prediction estimates the median, which minimizes absolute error.
    """

    intercept: float
    weights: tuple[float, ...]
    zone_offsets: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the model in two scans. Requires non-empty output of :func:`filter_plausible_trips`."""
        labeled_trips = trips.withColumns(_pickup_features()).withColumn(
            "label", F.log("minutes")
        )
        # Aggregate trips with identical features into one weighted training row.
        aggregated = labeled_trips.groupBy(*_pickup_features()).agg(
            avg("label").alias("label"), count("*").alias("rides")
        )
        features = array_to_vector(array(*_duration_features()))
        # Light regularization keeps the fit well-defined with few or very similar trips.
        regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="rides")
        model = regression.fit(
            checkpoint_dataframe(aggregated).withColumn("features", features)
        )
        weights = tuple(map(float, model.coefficients))
        residual = col("label") - _predict_log_minutes(model.intercept, weights)
        offsets = labeled_trips.groupBy("pu_location_id").agg(
            (F.sum(residual) / (count("*") + _PRIOR_TRIPS)).alias("zone_offset")
        )
        return cls(model.intercept, weights, checkpoint_dataframe(offsets))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` to trips with a distance and a pickup time."""
        minutes = exp(
            _predict_log_minutes(self.intercept, self.weights)
            + zeroifnull("zone_offset")
        )
        clamped_minutes = least(greatest(minutes, lit(_MIN_MINUTES)), lit(MAX_MINUTES))
        trips_with_offsets = lookup_join(
            trips.withColumns(_pickup_features()), self.zone_offsets, "pu_location_id"
        )
        return trips_with_offsets.select(
            *trips.columns, clamped_minutes.alias("predicted_minutes")
        )


def forecast_durations(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on trips before ``cutoff``, predict the rest, and log the mean absolute error."""
    plausible_trips = filter_plausible_trips(trips)
    is_before_cutoff = col(PICKUP_TIME_COLUMN) < lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    training_trips = plausible_trips.filter(is_before_cutoff)
    test_trips = plausible_trips.filter(~is_before_cutoff)
    if training_trips.isEmpty():
        predictions = test_trips.withColumn(
            "predicted_minutes", lit(None).cast("double")
        )
    else:
        predictions = DurationModel.fit(training_trips).predict(test_trips)
    forecast = predictions.selectExpr(
        "trip_id", "minutes AS actual_minutes", "predicted_minutes"
    )
    log.info(
        "Mean absolute error on later trips: %s minutes", mean_absolute_error(forecast)
    )
    return forecast


def mean_absolute_error(forecast: DataFrame) -> float | None:
    """Return the mean absolute error in minutes, or None if there are no predictions."""
    error = F.abs(col("predicted_minutes") - col("actual_minutes"))
    return forecast.agg(avg(error)).first()[0]


def _pickup_features() -> dict[str, Column]:
    """Return features known at pickup: log distance (about ±2% bins), half hour and weekend flag."""
    return {
        "log_miles": rint(F.log("trip_distance") * 25) / 25,
        "half_hour": hour(PICKUP_TIME_COLUMN) * 2
        + (minute(PICKUP_TIME_COLUMN) >= 30).cast("int"),
        "is_weekend": (weekday(PICKUP_TIME_COLUMN) >= 5).cast("double"),
    }


def _duration_features() -> list[Column]:
    day_angle = 2 * math.pi * col("half_hour") / 48
    fourier_terms = [
        trig_fn(day_angle * harmonic)
        for harmonic in (1, 2, 3)
        for trig_fn in (sin, cos)
    ]
    return [col("log_miles"), col("log_miles") ** 2, col("is_weekend"), *fourier_terms]


def _predict_log_minutes(intercept: float, weights: tuple[float, ...]) -> Column:
    return intercept + sum(
        w * feature for w, feature in zip(weights, _duration_features())
    )
