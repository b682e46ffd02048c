"""Tests for profiling, cleaning and data quality rules on small tables with missing values."""

import logging

import pytest

from hailwind.operators import cleaning, joins, profiling
from hailwind.operators.deduplication import get_latest_per_key, drop_existing_keys
from hailwind.operators.quality import Between, NotNull, RuleSuite
from tests.support import NAN, assert_rows_equal, column, get_physical_plan, table


@pytest.fixture
def gappy(spark):
    schema = "id int, label string, `seats.free` int, price double, unused double"
    rows = [(1, "", 1, 0.0, None), (2, "b", 2, -0.0, NAN), (3, "b", None, NAN, None)]
    return table(spark, schema, [*rows, (4, "c", 4, 6.0, None)])


def test_column_profile_counts_nan_but_not_empty_string_as_missing(gappy):
    profile = profiling.column_profile(gappy).select(
        "column_name", "missing_count", "missing_rank"
    )
    expected = [("unused", 4, 1), ("seats.free", 1, 2), ("price", 1, 3), ("id", 0, 4)]
    assert_rows_equal(profile, [*expected, ("label", 0, 5)])


def test_completeness_check_reports_first_column_with_missing_values(gappy):
    assert_rows_equal(
        profiling.check_completeness(gappy.drop("unused"), 4),
        [(4, 4, True, 1, "seats.free")],
    )
    assert_rows_equal(
        profiling.check_completeness(gappy.select("id"), 5), [(4, 1, False, 0, None)]
    )


def test_strict_completeness_check_raises_with_row_count(spark):
    with pytest.raises(ValueError, match="only 999 rows"):
        profiling.check_completeness(spark.range(999), strict=True)
    assert (
        profiling.check_completeness(spark.range(1000), strict=True).first().enough_rows
    )


def test_describe_skips_missing_values_per_column(gappy):
    expected = [
        ("price", 3, 2.0, 12**0.5, 0.0, 0.0, 0.0, 3.0, 6.0),
        ("unused", 0, *[None] * 7),
    ]
    assert_rows_equal(profiling.describe(gappy, ["price", "unused"]), expected)
    with pytest.raises(ValueError, match="label"):
        profiling.describe(gappy, ["label"])


def test_modes_return_all_ties(gappy):
    expected = [
        ("price", 0.0, 2),
        *(("seats.free", value, 1) for value in (1.0, 2.0, 4.0)),
    ]
    assert_rows_equal(
        profiling.compute_modes(gappy, ["seats.free", "price", "unused"]), expected
    )


def test_counts_exclude_rows_with_missing_grouping_key(gappy):
    assert_rows_equal(profiling.value_counts(gappy, "price"), [(0.0, 2), (6.0, 1)])
    assert_rows_equal(
        profiling.count_non_missing(gappy, "price"),
        [(0.0, 2, 2, 2, 0), (6.0, 1, 1, 1, 0)],
    )


def test_drops_and_imputes_missing_values(gappy):
    assert column(cleaning.drop_incomplete(gappy.drop("unused")), "id", order="id") == [
        1,
        2,
        4,
    ]
    imputed_df = cleaning.impute_means(gappy, ["seats.free", "price", "unused"])
    assert_rows_equal(imputed_df.filter("id = 3"), [(3, "b", 7 / 3, 2.0, None)])


def test_missing_value_is_rejected_but_not_counted_as_unexpected(gappy, caplog):
    suite = RuleSuite("prices", [Between("price", 0, 5), NotNull("label")])
    report = suite.validate(gappy)
    expected = [
        ("price", "between", 4, 1, False, False),
        ("label", "not_null", 4, 0, True, False),
    ]
    assert_rows_equal(report, expected)
    assert column(suite.clean(gappy), "id", order="id") == [1, 2]
    assert_rows_equal(
        suite.rejected(gappy).select("id", "broken_rules"), [(3, "price"), (4, "price")]
    )
    with caplog.at_level(logging.INFO, "hailwind"):
        assert not suite.log_report(report)
    assert "price between has 1 unexpected values in 4 rows" in caplog.text


def test_get_latest_per_key_returns_entire_latest_row(spark):
    rows = [(1, None, "a"), (1, 1, "b"), (1, 2, None), (1, 2, None), (None, None, "c")]
    df = table(spark, "key int, version int, note string", rows)
    assert_rows_equal(
        get_latest_per_key(df, ["key"], ["version"]), [(1, 2, None), (None, None, "c")]
    )


@pytest.mark.parametrize("max_rows", [0, 100])
def test_drops_existing_keys_with_and_without_broadcast(spark, monkeypatch, max_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    incoming_df = table(
        spark, "a int, b double", [(1, None), (1, 0.0), (2, None), (None, None)]
    )
    existing_df = table(spark, "a int, b double", [(1, None), (1, -0.0), (None, 1.0)])
    assert_rows_equal(
        drop_existing_keys(incoming_df, existing_df, ["a", "b"]),
        [(2, None), (None, None)],
    )


@pytest.mark.parametrize(
    ("limit", "value", "is_broadcast"),
    [
        ("MAX_BROADCAST_ROWS", 10, True),
        ("MAX_BROADCAST_ROWS", 9, False),
        ("MAX_BROADCAST_BYTES", 9, False),
    ],
)
def test_lookup_join_broadcasts_only_within_threshold(
    spark, monkeypatch, limit, value, is_broadcast
):
    monkeypatch.setattr(joins, limit, value)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = joins.lookup_join(session.range(30), session.range(10), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 30
