"""Test that range-sliced operators match standard windows and joins regardless of slice boundaries."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from hailwind.operators import quantiles, sequences, slices
from hailwind.operators.quantiles import exact_quantiles, rows_at_positions
from hailwind.operators.time_joins import TimeJoinInput, asof_join, sum_over_intervals
from tests.support import NAN, assert_rows_equal, seconds_after_noon, column, table


def generate_random_rows(count, seed):
    """Generate (id, key, step, amount) rows with a hot key, null keys and many tied steps."""
    rng = random.Random(seed)
    return [
        (n, rng.choice([1, 1, 1, 2, 3, None]), rng.randrange(40), rng.randrange(10))
        for n in range(count)
    ]


@pytest.fixture
def rows(spark):
    return table(
        spark,
        "id long, key long, step long, amount long",
        generate_random_rows(200, seed=1),
    )


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    is_hot = col("id") < 400_000
    skewed_df = spark.range(1_200_000).select(
        when(is_hot, 0).otherwise(col("id")).alias("key"), lit(0).alias("time"), "id"
    )
    sizes_df = (
        slices.RangeSlices(skewed_df, ["key", "time", "id"])
        .rows()
        .groupBy(slices.SLICE_COLUMN)
        .count()
    )
    max_slice_rows, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert total_rows == 1_200_000
    assert max_slice_rows < 8 * slices.DEFAULT_SLICE_ROWS


def test_slice_count_is_bounded(rows, tiny_slices, monkeypatch):
    monkeypatch.setattr(slices, "MAX_SLICES", 6)
    slice_ids = column(
        slices.RangeSlices(rows, ["id"]).rows(), slices.SLICE_COLUMN, order="id"
    )
    assert slice_ids == sorted(slice_ids)
    # The five boundaries are inclusive upper bounds; the sixth slice is empty if the last row is a boundary.
    assert set(slice_ids) - {5} == set(range(5))


def test_lag_columns_match_window_lag(rows, tiny_slices):
    expected_col = lag("id").over(Window.partitionBy("key").orderBy("step", "id"))
    result_df = sequences.with_lag_columns(rows, ["key"], ["step", "id"], ["id"])
    assert_rows_equal(result_df, rows.withColumn("previous_id", expected_col))


@pytest.mark.parametrize(
    ("operator", "fold"),
    [(sequences.with_running_totals, F.sum), (sequences.with_running_maximum, F.max)],
)
def test_running_aggregates_carry_across_all_null_slices(
    rows, tiny_slices, operator, fold
):
    sparse_df = rows.withColumn("amount", when(col("amount") == 3, col("id")))
    expected_col = fold("amount").over(Window.orderBy("key", "step", "id"))
    result_df = operator(sparse_df, ["key", "step", "id"], ["amount"])
    assert_rows_equal(result_df, sparse_df.withColumn("amount", expected_col))


def test_runs_are_merged_across_slices(rows, tiny_slices):
    runs, prev = [], None
    for row in rows.orderBy("key", "step", "id").collect():
        if row.amount > 0:
            if not (
                prev
                and prev.amount > 0
                and prev.key == row.key
                and row.step - prev.step <= 2
            ):
                runs.append([])
            runs[-1].append(row)
        prev = row
    result_df = sequences.summarize_runs(
        rows,
        ["key"],
        ["step", "id"],
        member=col("amount") > 0,
        linked=col("step") - col("previous_step") <= 2,
        measures={"size": (F.sum, lit(1)), "end": (F.max, col("step"))},
    )
    assert_rows_equal(
        result_df, [(r[0].key, (r[0].step, r[0].id), len(r), r[-1].step) for r in runs]
    )


@pytest.mark.parametrize("limit", [0, 1000], ids=["by slices", "in memory"])
def test_exact_quantiles(spark, tiny_slices, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "MAX_SLICES_IN_MEMORY", limit)
    rng = random.Random(2)
    groups = {
        "spread": [rng.lognormvariate(0, 8) for _ in range(120)],
        "tied": [rng.choice([-0.0, 0.0, 0.0, 1.0, 2.5]) for _ in range(90)],
        "single": [4.0],
        None: [1.0, 2.0],
    }
    data = [
        (name, value)
        for name, values in groups.items()
        for value in (*values, NAN, None)
    ]
    input_df = table(spark, "name string, value double", [*data, ("empty", NAN)])
    probabilities = {"least": 0.0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "most": 1.0}
    expected = [
        (n, *np.quantile(v, list(probabilities.values())).tolist())
        for n, v in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(input_df, ["name"], "value", probabilities), expected
    )


def test_rows_at_positions_ignores_duplicate_and_out_of_range_positions(
    rows, tiny_slices
):
    def get_positions(row_count):
        return [lit(-1), lit(0), lit(199), row_count - 1, row_count]

    assert_rows_equal(
        rows_at_positions(rows, ["id"], get_positions), [(0, 0), (199, 199)]
    )


@pytest.fixture
def timelines(spark):
    """Return events and intervals both as tuples with times in seconds and as ``TimeJoinInput`` objects."""
    events = generate_random_rows(150, seed=3) + [(900, 1, None, 5)]
    intervals = [
        (n, key, start, start + length - 2)
        for n, key, start, length in generate_random_rows(60, seed=4)
    ]
    intervals += [
        (900, 1, None, 9),
        (901, 1, 3, None),
        (902, 9, 0, 40),
        (903, 1, -(10**9), 10**9),
    ]

    def to_timestamp(second):
        return None if second is None else seconds_after_noon(second)

    event_rows = [
        (n, key, to_timestamp(second), amount) for n, key, second, amount in events
    ]
    interval_rows = [
        (n, key, to_timestamp(start), to_timestamp(end))
        for n, key, start, end in intervals
    ]
    base_schema = "id long, key long, time timestamp_ntz"
    column_names = ("key", "time", "id")
    events_input = TimeJoinInput(
        table(spark, f"{base_schema}, amount long", event_rows), *column_names
    )
    intervals_input = TimeJoinInput(
        table(spark, f"{base_schema}, end timestamp_ntz", interval_rows), *column_names
    )
    return (
        [event for event in events if None not in event],
        intervals,
        events_input,
        intervals_input,
    )


def test_sum_over_intervals(timelines, tiny_slices):
    events, intervals, events_input, intervals_input = timelines
    expected = dict.fromkeys((interval[0] for interval in intervals), 0)
    for (n, key, start, end), (_, event_key, second, amount) in itertools.product(
        intervals, events
    ):
        if key == event_key and None not in (start, end) and start <= second < end:
            expected[n] += amount
    result_df = sum_over_intervals(
        intervals_input, "end", events_input, {"total": col("amount")}
    )
    assert_rows_equal(result_df, expected.items())


def test_asof_join_matches_latest_event_within_tolerance(timelines, tiny_slices):
    events, probes, events_input, probes_input = timelines
    expected = []
    for n, key, probe_time, _ in probes:
        candidates = [
            (probe_time - e[2], -e[0])
            for e in events
            if e[1] == key and probe_time is not None
        ]
        age, negated_id = min(
            (c for c in candidates if 0 <= c[0] <= 1), default=(None, None)
        )
        expected.append(
            (n, None, None) if age is None else (n, -negated_id, float(age))
        )
    result_df = asof_join(probes_input, events_input, within_seconds=1)
    assert_rows_equal(result_df.select("id", "event.id", "age_seconds"), expected)
