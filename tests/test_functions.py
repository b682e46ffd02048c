"""Tests for the timestamp, numeric, conversion, JSON and text functions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, parse_json, to_json

from hailwind.functions import conversions, json_values, times
from hailwind.functions.geo import great_circle_miles
from hailwind.functions.numbers import finite_or_null, null_if_in, round_half_even
from hailwind.functions.text import utf8_text, extract_words
from tests.support import NAN, table

VALUE = "value"
# This timestamp falls in a daylight saving gap in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 120000)


def assert_expression_results(spark, data_type, expression, cases):
    input_df = table(spark, f"{VALUE} {data_type}", [(value,) for value in cases])
    results = [row[0] for row in input_df.select(expression).collect()]
    assert dict(zip(cases, results)) == cases


def test_floor_time_rounds_down_before_and_after_epoch(spark):
    cases = {
        DST_GAP_TIMESTAMP: datetime(2024, 3, 10, 2),
        datetime(2024, 1, 1): datetime(2024, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23),
        None: None,
    }
    assert_expression_results(
        spark, "timestamp_ntz", times.floor_time(col(VALUE), times.HOUR), cases
    )


def test_epoch_millis_rounds_down(spark):
    cases = {
        DST_GAP_TIMESTAMP: 1710037800120,
        datetime(1969, 12, 31, 23, 59, 59, 999999): -1,
    }
    assert_expression_results(
        spark, "timestamp_ntz", times.epoch_millis(col(VALUE)), cases
    )


def test_format_iso_timestamp_emits_six_fractional_digits_or_none(spark):
    cases = {
        DST_GAP_TIMESTAMP: "2024-03-10T02:30:00.120000Z",
        datetime(987, 1, 2, 3, 4, 5): "0987-01-02T03:04:05Z",
        None: None,
    }
    assert_expression_results(
        spark, "timestamp_ntz", times.format_iso_timestamp(col(VALUE), "Z"), cases
    )


def test_timestamp_ntz_round_trips_through_timestamp_ltz(spark):
    round_trip = times.as_utc(
        times.format_iso_timestamp(col(VALUE), "Z").cast("timestamp_ltz")
    )
    assert_expression_results(
        spark, "timestamp_ntz", round_trip, {DST_GAP_TIMESTAMP: DST_GAP_TIMESTAMP}
    )


def test_parse_utc_timestamp_accepts_only_iso_datetimes(spark):
    valid_cases = {
        "2024-03-10T02:30:00.12": DST_GAP_TIMESTAMP,
        "2024-03-10T02:30:00.120000999Z": DST_GAP_TIMESTAMP,
        "2024-03-10T08:00:00.12+05:30": DST_GAP_TIMESTAMP,
        "2024-03-09T21:30:00.12-0500": DST_GAP_TIMESTAMP,
        "2024-03-10T03:30+01": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00,12": DST_GAP_TIMESTAMP,
        "20240310T023000Z": datetime(2024, 3, 10, 2, 30),
        "20240310T080000,12+0530": DST_GAP_TIMESTAMP,
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2024",
        "2024-03-10",
        "2024-02-30T00:00:00",
        "1710037800",
    ]
    invalid_inputs += [
        "2024-03-10T02:30:00+99:00",
        "2024-03-10T02:30:00 CET",
        "2024-03-10T02:30:00\n",
    ]
    expression = expr(conversions.parse_utc_timestamp(VALUE))
    assert_expression_results(
        spark, "string", expression, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_rounding_scales_in_doubles_and_breaks_ties_to_even(spark):
    cases = {
        0.125: 0.12,
        0.375: 0.38,
        1.015: 1.01,
        2.675: 2.68,
        -0.125: -0.12,
        None: None,
    }
    assert_expression_results(spark, "double", round_half_even(col(VALUE), 2), cases)


def test_non_finite_and_sentinel_values_become_null(spark):
    cases = {NAN: None, float("inf"): None, float("-inf"): None, 0.0: 0.0}
    assert_expression_results(spark, "double", finite_or_null(col(VALUE)), cases)
    assert_expression_results(
        spark, "int", null_if_in(col(VALUE), [0, -1]), {0: None, -1: None, 2: 2}
    )


def test_great_circle_miles(spark):
    miles = F.round(
        great_circle_miles(lit(41.0), lit(-74.0), col(VALUE), lit(-74.0)), 3
    )
    assert_expression_results(
        spark, "double", miles, {41.0: 0.0, 42.0: 69.094, None: None}
    )


def test_extract_words_splits_on_ascii_whitespace_and_trims_punctuation(spark):
    cases = {
        "\t(Don't) -- stop...\vme now!": ["Don't", "stop", "me now"],
        "“ok” a.b x": ["“ok”", "a.b", "x"],
        " :) ": [],
        None: [],
    }
    assert_expression_results(spark, "string", extract_words(col(VALUE)), cases)


def test_invalid_bytes_become_replacement_characters(spark):
    assert_expression_results(
        spark, "binary", utf8_text(col(VALUE)), {b"a\xffb": "a�b", None: None}
    )


# Deliberately malformed or non-object JSON inputs.
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"a"',
    '[{"a": 1}]',
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}]',
    '{"a": 1}]}',
    "{a: 1}",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '{"a": [tru]}',
    '{"b": [tru], "a": 1}',
    '{"a": "x\ny"}',
    '{"b": "\\q", "a": 1}',
]


def test_parse_text_fields_requires_single_json_object(spark):
    valid_cases = {
        ' {"a": "\\u00e9\\n"}\n': ("é\n",),
        '{"a": 1, "a": {"z": [1, true], "b": null}}': ('{"z":[1,true],"b":null}',),
        '{"a": 1, "a": null}': (None,),
        '{"a" : 12345678.5, "b": {"a": 2.50}}': ("12345678.5",),
        '{"a": 1e400}': ("1e400",),
        '{"a": "1.5"}': ("1.5",),
        '{"A": 1, "b": {"a": 2}, "corrupt": 3, "_seal": 4}': (None,),
    }
    parsed = json_values.parse_text_fields(col(VALUE), ["a"])
    assert_expression_results(
        spark, "string", parsed, valid_cases | dict.fromkeys(INVALID_JSON_OBJECTS)
    )


def test_parse_object_requires_single_json_object(spark):
    valid_cases = {" {} ": "{}", '{"a": 1, "a": {"b": 2, "b": 3}}': '{"a":{"b":3}}'}
    parsed = to_json(json_values.parse_object(col(VALUE)))
    with json_values.allow_duplicate_keys(spark):
        assert_expression_results(
            spark, "string", parsed, valid_cases | dict.fromkeys(INVALID_JSON_OBJECTS)
        )


@pytest.mark.parametrize(
    ("accessor", "cases"),
    [
        (
            json_values.json_kind,
            {"null": "null", "true": "boolean", "[]": "array", "{}": "object"},
        ),
        (
            json_values.json_kind,
            {"7.0": "integer", "1e30": "integer", '"7"': "string", None: None},
        ),
        (json_values.json_kind, {"7.5": "number", "9007199254740993.5": "number"}),
        (
            json_values.json_whole_number,
            {"7.0": 7, "7e2": 700, "9007199254740993": 2**53 + 1},
        ),
        (
            json_values.json_whole_number,
            dict.fromkeys(["7.5", '"7"', "true", "1e30", str(2**63)]),
        ),
        (json_values.json_number, {"7": 7.0, "0.1": 0.1, '"7"': None, "true": None}),
        (json_values.json_string, {'"7"': "7", '""': "", "7": None, "null": None}),
    ],
)
def test_variant_accessors_do_not_coerce_types(spark, accessor, cases):
    assert_expression_results(spark, "string", accessor(parse_json(VALUE)), cases)
