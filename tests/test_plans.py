"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from hailwind.catalog import get_all_queries
from hailwind.plans.fleet.messages import publish_pings
from hailwind.sources.topics import FolderTopic
from tests.support import pings, get_physical_plan


@pytest.fixture
def plan(spark, data_root):
    return lambda name: get_physical_plan(
        get_all_queries()[name](spark, str(data_root / "sf0.001"))
    )


def extract_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["post_sentiment_score", "post_parse_messages", "trip_enrich"]
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python", " ".join(extract_operators(plan(name))))


@pytest.mark.parametrize(
    "name", ["gps_quality_suite", "fleet_kpis", "trip_table_profile", "trip_fare_model"]
)
def test_aggregations_use_one_scan_and_one_shuffle(plan, name):
    operators = extract_operators(plan(name))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_speed_alerts_use_top_n_without_shuffle(plan):
    operators = extract_operators(plan("fleet_speed_alerts"))
    assert operators.count("TakeOrderedAndProject") == 2 and "Exchange" not in operators


def test_message_decoding_uses_single_arrow_udf_pass(plan):
    assert extract_operators(plan("gps_decode_topic")).count("ArrowEvalPython") == 1


def test_borough_lookup_uses_broadcast_join_without_shuffle(plan):
    operators = extract_operators(plan("trip_borough_join"))
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("driver_trip_lookup", "EqualTo(driver_id,1)"),
        ("trip_valid_filter", "GreaterThan(fare_amount,0.0)"),
        ("trip_drop_incomplete", "IsNotNull(tip_amount)"),
        ("trip_zone_preview", "In(pu_location_id, [1,2])"),
        ("driver_daily_distance", "LessThanOrEqual(speed_mph,120.0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, condition):
    assert condition in " ".join(re.findall("PushedFilters: .*", plan(name)))


def test_fleet_kpis_prunes_metadata_column(plan):
    assert re.findall("ReadSchema: (.*)", plan("fleet_kpis")) == [
        "struct<record_content:string>"
    ]


def test_describe_computes_moments_and_quartiles_in_one_scan(spark, data_root):
    stats_df = get_all_queries()["trip_describe"](spark, str(data_root / "sf0.001"))
    stats_df.collect()
    final_plan = get_physical_plan(stats_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_posts_are_scored_only_after_label_join(plan):
    plan_nodes = re.split(
        r"^\(\d+\) ", plan("sentiment_label_agreement"), flags=re.MULTILINE
    )[1:]
    join_index = next(
        n for n, node in enumerate(plan_nodes) if "Join" in node.split()[0]
    )
    assert all("regexp_extract_all" not in node for node in plan_nodes[:join_index])


def test_publish_pings_reads_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    pings_df = pings(spark, {}, {"latitude": None})
    topic = FolderTopic(spark, str(tmp_path))
    rejection_counts = publish_pings(
        pings_df.mapInArrow(count_rows, pings_df.schema), topic
    )
    assert (rejection_counts, rows_read.value) == ({"latitude is missing": 1}, 2)
    assert (
        publish_pings(pings_df.repartition(2).filter("latitude IS NULL"), topic)
        == rejection_counts
    )
