"""Edge-case tests for the fleet jobs, and tests for jobs with no SQL equivalent."""

import random

from hailwind.operators.record_checks import count_field_statuses, flag_records
from hailwind.plans.fleet import (
    anomalies,
    clean_table,
    dashboard,
    geography,
    movement,
    raw,
)
from hailwind.plans.fleet.messages import PING_SCHEMA
from hailwind.plans.fleet.queries import fleet_active_drivers_approx, gps_anomaly_model
from hailwind.plans.fleet.rules import PING_SUITE
from hailwind.sql_files import load_sql
from tests.support import (
    NAN,
    NOON,
    assert_rows_equal,
    seconds_after_noon,
    column,
    pings,
    run_sql,
    table,
)

RAW_TEXT_SCHEMA = "record_metadata string, record_content string"


def make_raw_rows(spark, *contents, metadata="{}"):
    return table(spark, RAW_TEXT_SCHEMA, [(metadata, content) for content in contents])


def test_casts_only_numbers_and_numeric_strings(spark, warehouse):
    convertible = {
        "7": (7, 7.0),
        "7.0": (7, 7.0),
        "7e1": (70, 70.0),
        '"-7"': (-7, -7.0),
        '"7.0"': (7, 7.0),
        "7.5": (None, 7.5),
        '"+.5"': (None, 0.5),
        "0": (0, 0.0),
        "1": (1, 1.0),
        str(2**63 - 1): (2**63 - 1, 2.0**63),
        str(2**63): (None, 2.0**63),
    }
    non_numeric = [
        "null",
        "true",
        "false",
        "[7]",
        '{"a": 7}',
        '""',
        '" 7"',
        '"7d"',
        '"NaN"',
        '"7\\n"',
    ]
    cases = convertible | dict.fromkeys(
        [*non_numeric, '"Infinity"', '"0x1p3"', '"7 mph"'], (None, None)
    )
    raw_df = make_raw_rows(
        spark, *(f'{{"driver_id": {text}, "speed_mph": {text}}}' for text in cases)
    )
    warehouse.replace(raw.RAW_TABLE, raw.as_variants(raw_df))
    for flat_df in (raw.flatten(raw_df), raw.define_flat_view(warehouse)):
        assert_rows_equal(flat_df.select("driver_id", "speed_mph"), cases.values())


def test_flatten_keeps_rows_with_invalid_content(spark):
    contents = [
        None,
        "{}",
        "[1]",
        '"beat"',
        '{"Speed_MPH": 1, "lat": 2, "timestamp": 20240201}',
    ]
    flat_df = raw.flatten(
        make_raw_rows(spark, *contents, metadata='{"CreateTime": 1706788800001}')
    )
    assert_rows_equal(
        flat_df, [(*[None] * 5, seconds_after_noon(0.001))] * len(contents)
    )
    for create_time in ("null", '"1706788800001"', "true", "1.5", str(2**62)):
        flat_df = raw.flatten(
            make_raw_rows(spark, "{}", metadata=f'{{"CreateTime": {create_time}}}')
        )
        assert column(flat_df, "kafka_ingest_time") == [None]


def test_flat_view_reflects_appends_to_raw_table(spark, warehouse):
    warehouse.declare(raw.RAW_TABLE, raw.RAW_SCHEMA)
    raw.define_flat_view(warehouse)
    for count in (1, 2, 3):
        warehouse.append(
            raw.RAW_TABLE, raw.as_variants(make_raw_rows(spark, '{"driver_id": 4}'))
        )
        assert column(warehouse.read(raw.FLAT_VIEW), "driver_id") == [4] * count


def test_validates_field_presence_and_type(spark):
    other_fields = '"latitude": 1, "longitude": 1e9, "speed_mph": -1.5, "timestamp": "soon", "extra": 1'
    driver_ids = ["7.0", str(2**31), '"7"', "7.5", "null"]
    contents = [f'{{"driver_id": {text}, {other_fields}}}' for text in driver_ids] + [
        f"{{{other_fields}}}",
        "[]",
        None,
    ]
    records_df = raw.as_variants(make_raw_rows(spark, *contents))
    flagged_df = flag_records(records_df, "record_content", PING_SCHEMA)
    assert column(flagged_df, "is_failing") == [False] + [True] * 7
    other_counts = [(field.name, 6, 2, 0, 0, 7) for field in PING_SCHEMA[1:]]
    counts_df = count_field_statuses(records_df, "record_content", PING_SCHEMA)
    assert_rows_equal(counts_df, [("driver_id", 1, 3, 1, 3, 7), *other_counts])


def test_accepts_boundary_values_and_rejects_missing_or_out_of_range_values(spark):
    boundary_pings = [
        {
            "speed_mph": 0.0,
            "latitude": 40.0,
            "longitude": -75.0,
            "ping_timestamp": None,
        },
        {"speed_mph": 120.0, "latitude": 42.0, "longitude": -72.0},
    ]
    bad_speed_pings = [{"speed_mph": speed} for speed in (-15.0, 120.01, NAN, None)]
    multi_violation_ping = {"latitude": 0.0, "longitude": 0.0, "driver_id": None}
    pings_df = pings(spark, *boundary_pings, *bad_speed_pings, multi_violation_ping)
    assert column(PING_SUITE.clean(pings_df), "ping_id") == [0, 1]
    broken_rules = column(PING_SUITE.rejected(pings_df), "broken_rules")
    assert broken_rules == ["speed_mph"] * 4 + ["latitude,longitude,driver_id"]
    assert_rows_equal(dashboard.compute_summary_metrics(pings_df), [(7, 2, 5, 71.4)])


def test_rebuild_overwrites_clean_table_even_if_validation_fails(spark, warehouse):
    clean_table.rebuild_clean_table(pings(spark, {"driver_id": 8}), warehouse)
    pings_df = pings(spark, {}, {}, {"speed_mph": 400.0})
    assert column(
        clean_table.rebuild_clean_table(pings_df, warehouse), "driver_id"
    ) == [1, 1]
    assert_rows_equal(
        warehouse.read(clean_table.REPORT_TABLE), PING_SUITE.validate(pings_df)
    )
    assert clean_table.rebuild_clean_table(pings(spark), warehouse).isEmpty()
    assert_rows_equal(
        warehouse.read(clean_table.REPORT_TABLE), PING_SUITE.validate(pings(spark))
    )


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    next_day_ping = {"ping_id": 5, "ping_timestamp": seconds_after_noon(86_400)}
    first_df = pings(
        spark, {"ping_id": 9, "kafka_ingest_time": None}, {"ping_id": 2}, next_day_ping
    )
    invalid_pings = [
        {"ping_id": 4, "speed_mph": NAN},
        {"ping_id": 6, "ping_timestamp": None},
    ]
    second_df = pings(spark, {"ping_id": 3}, *invalid_pings)
    for name, batches in {
        "a": (first_df, second_df, first_df),
        "b": (second_df, first_df),
    }.items():
        target_table = clean_table.IncrementalCleanTable(spark, str(tmp_path / name))
        for batch_df in batches:
            target_table.merge(batch_df)
        assert column(target_table.read(), "ping_id", order="ping_id") == [3, 5]


def test_speed_alerts_use_only_latest_pings(spark):
    recent_pings = [{"speed_mph": speed} for speed in (60.0, 61.0, 61.0)]
    null_ts_ping = {"speed_mph": 70.0, "ping_timestamp": None}
    pings_df = pings(
        spark,
        *recent_pings,
        null_ts_ping,
        {"speed_mph": 119.0, "ping_timestamp": seconds_after_noon(-1)},
    )
    alerts_df = dashboard.get_speed_alerts(
        dashboard.get_latest_pings(pings_df, count=4)
    )
    assert_rows_equal(
        alerts_df.select("alert_rank", "speed_mph"), [(1, 70.0), (2, 61.0), (3, 61.0)]
    )


def test_position_jumps_and_daily_distance_at_thresholds(spark, tiny_slices):
    track = [
        (0, 41.0),
        (0, 41.0),
        (0, 41.001),
        (300, 41.101),
        (600.5, 41.102),
        (601, 41.5),
    ]
    rows = [
        {"ping_timestamp": seconds_after_noon(second), "latitude": latitude}
        for second, latitude in track
    ]
    pings_df = pings(
        spark, *rows, rows[3] | {"ping_id": 3}, {"driver_id": 2, "latitude": 40.0}
    )
    jumps_df = movement.detect_position_jumps(pings_df).select(
        "ping_id", "previous_ping_id", "gap_seconds"
    )
    assert_rows_equal(jumps_df, [(2, 1, 0.0), (5, 4, 0.5)])
    assert_rows_equal(
        movement.compute_daily_distance(pings_df),
        [(1, NOON.date(), 1, 6.909409442795, 300.0)],
    )


def test_speeding_episode_ends_only_on_slow_ping_or_time_gap(spark, tiny_slices):
    track = [(0, 61.0), (10, 400.0), (300, 70.0), (601, 65.0), (602, 60.0), (603, 62.0)]
    rows = [
        {"ping_timestamp": seconds_after_noon(second), "speed_mph": speed}
        for second, speed in track
    ]
    episodes_df = movement.find_speeding_episodes(
        pings(spark, *rows, rows[2] | {"ping_id": 2})
    )
    expected = [(0, 2, 70.0), (3, 1, 65.0), (5, 1, 62.0)]
    assert_rows_equal(
        episodes_df.select("first_ping_id", "pings", "top_speed"), expected
    )


def test_assigns_lowest_matching_zone_id(spark):
    bounds_schema = "min_lat double, max_lat double, min_lon double, max_lon double"
    zone_rows = [
        (1, "a", 40.0, NAN, -75.0, -72.0),
        (2, "b", 40.0, 42.0, None, -72.0),
        (3, "c", 42.0, 40.0, -75.0, -72.0),
        (4, None, 41.0, 41.5, -74.0, -73.0),
        (5, "e", 41.2, float("inf"), -1e300, -73.9),
    ]
    zones_df = table(
        spark, f"location_id long, borough string, {bounds_schema}", zone_rows
    )
    pings_df = pings(
        spark, *({"latitude": latitude} for latitude in (40.9, 41.0, 41.3, 41.5, 42.0))
    )
    result_df = geography.with_zone(pings_df, zones_df)
    assert column(result_df, "location_id", order="ping_id") == [None, 4, 4, 5, 5]


def test_approx_active_driver_counts_are_within_tolerance(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in run_sql(load_sql("exact_active_drivers"), data_dir)[1]
    }
    estimates = fleet_active_drivers_approx(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for grain, start, count, approx_drivers in estimates:
        exact_count, exact_drivers = exact_counts[grain, start]
        assert count == exact_count
        assert abs(approx_drivers - exact_drivers) <= max(2, 0.05 * exact_drivers)


def test_anomaly_detection_uses_per_area_baseline(spark):
    rng = random.Random(6)
    town_lat = 40.51
    highway_lat = 41.51
    unseen_lat = 41.91

    def make_track(driver_id, latitude, mean_mph, count):
        base_ping = {"driver_id": driver_id, "latitude": latitude}
        speeds = [rng.gauss(mean_mph, 2) for _ in range(count)]
        return [
            base_ping | {"speed_mph": s, "ping_timestamp": seconds_after_noon(n)}
            for n, s in enumerate(speeds)
        ]

    train_df = pings(
        spark, *make_track(1, town_lat, 12, 1500), *make_track(2, highway_lat, 65, 1500)
    )
    model = anomalies.fit_movement_baseline(anomalies.build_movement_features(train_df))
    inliers = [
        *make_track(3, town_lat, 12, 50),
        *make_track(4, highway_lat, 65, 50),
        *make_track(5, unseen_lat, 40, 1),
    ]
    jump_pings = make_track(8, town_lat, 12, 1) + make_track(8, town_lat + 0.005, 12, 1)
    outliers = [
        *make_track(6, town_lat, 65, 1),
        *make_track(7, highway_lat, 12, 1),
        *jump_pings,
        {"speed_mph": NAN},
    ]
    holdout_df = anomalies.build_movement_features(pings(spark, *inliers, *outliers))
    flagged_df = anomalies.flag_anomalies(holdout_df, model)
    expected = [(6, "speed_mph"), (7, "speed_mph"), (8, "implied_mph")]
    assert_rows_equal(flagged_df.select("driver_id", "feature"), expected)


def test_anomaly_model_detects_sample_jumps_with_few_false_positives(spark, data_dir):
    _, jumps = run_sql(load_sql("gps_teleport_jumps"), data_dir)
    _, tracked_pings = run_sql(load_sql("tracked_pings"), data_dir)
    flagged_ids = set(column(gps_anomaly_model(spark, data_dir), "ping_id"))
    _, accounts = run_sql(load_sql("driver_shared_accounts"), data_dir)
    shared_driver_ids = {
        driver_id for driver_id, *_, is_shared in accounts if is_shared
    }
    non_shared_jumps = [row for row in jumps if row[1] not in shared_driver_ids]
    extreme_jump_ids = {
        row[0] for row in non_shared_jumps if row[4] <= 60 and row[5] > 5
    }
    assert extreme_jump_ids and extreme_jump_ids <= flagged_ids <= {
        row[0] for row in tracked_pings
    }
    assert len(flagged_ids - {row[0] for row in non_shared_jumps}) < 0.01 * len(
        tracked_pings
    )


def test_shared_account_jumps_are_not_flagged_as_anomalies(spark):
    def make_track(driver_id, latitudes):
        samples = enumerate(latitudes)
        return [
            {
                "driver_id": driver_id,
                "ping_timestamp": seconds_after_noon(n),
                "latitude": y,
            }
            for n, y in samples
        ]

    pings_df = pings(
        spark, *make_track(1, [41.0, 41.5] * 30), *make_track(2, [41.0] * 59 + [41.5])
    )
    accounts_df = anomalies.detect_shared_accounts(
        anomalies.build_movement_features(pings_df)
    )
    assert_rows_equal(accounts_df, [(1, 59, 59, 1.0, True), (2, 59, 1, 1 / 59, False)])
    assert column(anomalies.detect_anomalous_pings(pings_df), "ping_id") == [119]
