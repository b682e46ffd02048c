"""Tests for trip measure edge cases and for trip jobs that cannot be expressed in SQL."""

from datetime import datetime

import numpy as np
import pytest

from hailwind.plans.trips import measures, models, queries, reports
from hailwind.sql_files import load_sql
from tests.support import (
    NAN,
    NOON,
    assert_rows_equal,
    seconds_after_noon,
    column,
    run_sql,
    trips,
)

PLAUSIBLE_TRIPS_SQL = (
    f"FROM ({load_sql('measured_trips')}) "
    "WHERE trip_distance > 0 AND trip_distance <= 100 AND minutes > 0 AND minutes <= 180"
)


def make_trip(miles, minutes, fare=10.0, start=0):
    times = {
        measures.PICKUP_TIME_COLUMN: seconds_after_noon(start),
        measures.DROPOFF_TIME_COLUMN: seconds_after_noon(start + 60 * minutes),
    }
    return times | {"trip_distance": miles, "fare_amount": fare}


def test_tip_percentage_variants_differ_for_zero_and_negative_fares(spark):
    cases = {
        (20.5, 10.0): (48.78, 48.78),
        (0.0, 1.0): (None, 0.0),
        (-5.0, 1.0): (-20.0, 0.0),
        (-5.0, NAN): (None, 0.0),
        (NAN, 1.0): (None, None),
        (8.0, None): (None, None),
    }
    trips_df = trips(
        spark, *({"fare_amount": fare, "tip_amount": tip} for fare, tip in cases)
    )
    result_df = trips_df.select(
        measures.tip_percentage(), measures.tip_percentage_or_zero()
    )
    assert result_df.collect() == list(cases.values())


def test_distance_band_lower_bounds_are_inclusive(spark):
    miles = [-1.0, 0.99, 1.0, 5.0, 20.0, NAN, None]
    trips_df = trips(spark, *({"trip_distance": value} for value in miles))
    bands = column(trips_df.withColumn("band", measures.distance_band()), "band")
    assert bands == [
        "very short",
        "very short",
        "medium",
        "long",
        "very_long",
        None,
        None,
    ]


def test_durations_may_be_fractional_zero_or_negative(spark):
    trips_df = trips(
        spark,
        make_trip(1.0, 1.5),
        make_trip(1.0, 0),
        make_trip(1.0, -2),
        make_trip(NAN, 1),
    )
    result_df = measures.enrich_trips(trips_df).select("trip_duration_min", "speed_mph")
    assert_rows_equal(result_df, [(1.5, 40.0), (0.0, None), (-2.0, -30.0), (1.0, None)])


def test_earnings_distinguish_null_driver_from_grand_total(spark):
    fares = [(1, 100.0), (1, -20.0), (2, NAN), (None, 200.0)]
    trips_df = trips(
        spark,
        *({"driver_id": driver_id, "fare_amount": fare} for driver_id, fare in fares),
    )
    expected = [
        (False, 1, 2, 20.0, 60.0),
        (False, 2, 1, 0.0, 0.0),
        (False, None, 1, 50.0, 150.0),
    ]
    assert_rows_equal(
        reports.compute_driver_earnings(trips_df),
        [*expected, (True, None, 4, 70.0, 210.0)],
    )


def test_hourly_stats_are_sorted_and_exclude_missing_fares_from_count(spark):
    missing_fare_trip = {
        measures.PICKUP_TIME_COLUMN: seconds_after_noon(-3600),
        "fare_amount": NAN,
        "total_amount": None,
    }
    result_df = reports.compute_hourly_stats(
        trips(spark, {}, missing_fare_trip, {measures.PICKUP_TIME_COLUMN: None})
    )
    assert result_df.collect() == [(11, 0, None, 0.0, None), (12, 1, 10.0, 13.0, 20.0)]


def test_approximate_percentiles_are_within_rank_error(spark, data_dir):
    _, rows = run_sql(load_sql("trip_values"), data_dir)
    estimates = queries.trip_quartiles_approx(spark, data_dir).collect()
    assert len(estimates) == 16
    for name, percentile, count, estimate in estimates:
        non_null_values = np.array(
            [value for key, value in rows if key == name and value is not None]
        )
        assert count == len(non_null_values) and estimate in non_null_values
        assert (non_null_values < estimate).sum() <= (
            percentile / 100 + 0.001
        ) * count + 1
        assert (non_null_values <= estimate).sum() >= (
            percentile / 100 - 0.001
        ) * count - 1


def test_tariff_matches_least_squares_fit(spark, data_dir):
    sql = f"SELECT 1, trip_distance, minutes, fare_amount {PLAUSIBLE_TRIPS_SQL} AND fare_amount > 0"
    data = np.array(run_sql(sql, data_dir)[1])
    coefficients, (sum_squared_residuals,), *_ = np.linalg.lstsq(
        data[:, :3], data[:, 3]
    )
    expected = (
        len(data),
        *coefficients.tolist(),
        float(sum_squared_residuals / len(data)) ** 0.5,
    )
    assert_rows_equal(queries.trip_fare_model(spark, data_dir), [expected])


@pytest.mark.parametrize(
    "rides",
    [
        [(1.3, 7), (2.9, 11)],
        [(0.1, 0.3), (0.2, 0.6), (0.7, 2.1), (1.1, 3.3)],
        [(0.1, minutes) for minutes in range(1, 40)],
    ],
    ids=["two trips", "one speed", "one distance"],
)
def test_tariff_is_null_for_rank_deficient_input(spark, rides):
    trips_df = trips(
        spark, *(make_trip(*ride, fare=3.0 + n * n) for n, ride in enumerate(rides))
    )
    assert_rows_equal(
        models.fit_tariff(trips_df), [(len(rides), None, None, None, None)]
    )


def test_duration_model_outperforms_median_baseline(spark, data_dir):
    sql = f"SELECT trip_id, minutes, tpep_pickup_datetime {PLAUSIBLE_TRIPS_SQL}"
    rows = run_sql(sql, data_dir)[1]
    cutoff = datetime(2024, 2, 3)
    median = np.median(
        [minutes for _, minutes, pickup_time in rows if pickup_time < cutoff]
    )
    forecast_df = queries.trip_duration_model(spark, data_dir)
    assert_rows_equal(
        forecast_df.drop("predicted_minutes"),
        [row[:2] for row in rows if row[2] >= cutoff],
    )
    _, actual, predicted = np.array(forecast_df.collect()).T
    assert (predicted > 0).all()
    assert np.abs(predicted - actual).mean() <= 0.6 * np.abs(median - actual).mean()


def test_duration_model_trains_only_on_trips_before_cutoff(spark):
    holdout_trips = [
        make_trip(2.0, 10),
        make_trip(2.0, 170),
        make_trip(1e-9, 5) | {"pu_location_id": None},
    ]
    untrained_forecast_df = models.forecast_durations(
        trips(spark, *holdout_trips), NOON
    )
    assert column(untrained_forecast_df, "predicted_minutes") == [None] * 3
    trained_forecast_df = models.forecast_durations(
        trips(spark, *holdout_trips, make_trip(2.0, 8, start=-1)), NOON
    )
    assert column(trained_forecast_df, "predicted_minutes") == pytest.approx([8.0] * 3)
