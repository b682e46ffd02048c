"""End-to-end tests that chain CLI commands into typical data pipelines."""

import json
from pathlib import Path

import pytest

from hailwind.catalog import get_all_queries
from hailwind.cli import main
from hailwind.plans.fleet.clean_table import IncrementalCleanTable
from hailwind.plans.orders.order_table import OrderHistory, OrderTable
from hailwind.sources.evolving_table import EvolvingTable
from hailwind.sources.topics import FolderTopic
from hailwind.sources.warehouse import UnknownTableError
from hailwind.sql_files import load_sql
from hailwind.streaming.ping_tables import LatestPositions
from hailwind.streaming.sentiment import read_window_averages
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows_equal,
    column,
    make_messages,
    ping_bytes,
    run_sql,
    table,
)


@pytest.fixture
def data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def hailwind(spark, data, tmp_path, warehouse):
    """Return a CLI runner that fills in {data}, {tmp} and {warehouse} for the current test."""
    warehouse_args = (
        f"--warehouse {warehouse.location} --namespace {warehouse.namespace}"
    )
    return lambda command: main(
        command.format(data=data, tmp=tmp_path, warehouse=warehouse_args).split(), spark
    )


def count(query_name, data, expr="*"):
    return run_sql(f"SELECT count({expr}) FROM ({load_sql(query_name)})", data)[1][0][0]


def test_lists_and_runs_queries(hailwind, spark, data, tmp_path, capsys):
    hailwind("list")
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())
    hailwind("query fleet_kpis --data {data} --output {tmp}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), load_sql("fleet_kpis"), data
    )


def test_published_pings_reach_all_monitors(hailwind, spark, data, warehouse, tmp_path):
    hailwind("publish-pings --pings {data}/gps_pings.parquet --topic {tmp}/topic")
    hailwind("land-pings --topic {tmp}/topic {warehouse} --progress {tmp}/landing")
    hailwind("fleet-monitor --topic {tmp}/topic {warehouse} --progress {tmp}/landing")
    raw_args = f"--raw {warehouse.location}/raw_pings"
    hailwind(f"quality-monitor {raw_args} {{warehouse}} --progress {{tmp}}/quality")
    hailwind(
        f"land-columns {raw_args} --table {{tmp}}/columns --progress {{tmp}}/spreading"
    )
    clean_count = count("clean_typed_pings", data, "ping_timestamp")
    assert warehouse.read("clean_pings").count() == clean_count
    assert warehouse.read("accepted_pings").count() == clean_count
    columns = EvolvingTable(spark, f"{tmp_path}/columns").columns()
    assert columns == ["driver_id", "latitude", "longitude", "speed_mph", "timestamp"]


def test_stored_tables_can_be_queried_without_their_catalog(
    hailwind, spark, warehouse, tmp_path
):
    hailwind(
        "fleet-monitor --topic {data}/gps_topic.parquet {warehouse} --progress {tmp}/p"
    )
    sql_template = "SELECT count(*), max(speed_mph) FROM {0}.flat_pings UNION ALL "
    sql_template += "SELECT count(*), max(speed_mph) FROM {0}.clean_pings"
    new_namespace = f"{warehouse.namespace}_fresh"
    options = f"--warehouse {warehouse.location} --namespace {new_namespace} --output {tmp_path}/out"
    using_args = ["--using", "flat_pings", "clean_pings"]
    main(
        ["sql", sql_template.format(new_namespace), *options.split(), *using_args],
        spark,
    )
    expected = spark.sql(sql_template.format(warehouse.namespace))
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_reporting_and_validation_from_another_namespace_do_not_modify_warehouse(
    hailwind, spark, warehouse, tmp_path, capsys
):
    def get_file_mtimes():
        warehouse_dir = Path(warehouse.location.removeprefix("file:"))
        return {path: path.stat().st_mtime_ns for path in warehouse_dir.rglob("*")}

    topic_args = "--topic {data}/gps_topic.parquet"
    hailwind(
        f"fleet-monitor {topic_args} {{warehouse}} --progress {{tmp}}/p --max-messages 150"
    )
    hailwind("compact {warehouse} --target-mb 64")
    mtimes_before = get_file_mtimes()
    reader_args = (
        f"--warehouse {warehouse.location} --namespace {warehouse.namespace}_b"
    )
    capsys.readouterr()
    hailwind(f"dashboard {reader_args}")
    records = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    (metrics,) = [record for record in records if record["panel"] == "figures"]
    assert metrics["total_pings"] == warehouse.read("raw_pings").count()
    assert metrics["clean_pings"] == sum(record["panel"] == "map" for record in records)

    rules = [{"expectation": "between", "column": "speed_mph", "high": 30}]
    (tmp_path / "slow.json").write_text(json.dumps(rules))
    hailwind(
        f"validate flat_pings {reader_args} --suite {{tmp}}/slow.json --output {{tmp}}/report"
    )
    violation_count = warehouse.read("flat_pings").filter("speed_mph > 30").count()
    expected = [
        ("speed_mph", "between", metrics["total_pings"], violation_count, False, False)
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/report"), expected)
    with pytest.raises(ValueError, match="names .*fare_amount"):
        hailwind(f"validate clean_pings {reader_args} --suite trips")
    with pytest.raises(UnknownTableError, match="misspelled"):
        hailwind(f"dashboard {reader_args} --clean misspelled")

    hailwind(f"reconcile {topic_args} {reader_args} --output {{tmp}}/audit")
    audit_df = spark.read.parquet(f"{tmp_path}/audit")
    assert set(column(audit_df, "status")) == {"stored", "undecodable"}
    hailwind(f"leftovers --table {warehouse.folder('raw_pings')}")
    unused_paths = capsys.readouterr().out.split()
    active_files = warehouse.read("raw_pings").inputFiles()
    assert unused_paths
    assert not any(
        path.removeprefix("file:") in file
        for path in unused_paths
        for file in active_files
    )
    assert get_file_mtimes() == mtimes_before


def test_ingests_additional_schema_using_its_declared_fields(
    hailwind, spark, warehouse, tmp_path
):
    (tmp_path / "third.avsc").write_text(
        '{"fields": [{"name": "driver_id", "type": "long"}]}'
    )
    FolderTopic(spark, f"{tmp_path}/topic").mirror(
        make_messages(spark, [ping_bytes(schema_id=3)])
    )
    schema_args = "--schema 3={tmp}/third.avsc"
    hailwind(
        f"land-pings --topic {{tmp}}/topic {{warehouse}} --progress {{tmp}}/p {schema_args}"
    )
    assert_rows_equal(warehouse.read("flat_pings"), [(7, None, None, None, None, NOON)])


def test_rebuilds_and_merges_clean_tables_and_tracks_positions(
    hailwind, spark, data, warehouse, tmp_path
):
    hailwind("rebuild-clean --raw {data}/raw_gps.parquet {warehouse} --keep-rejected")
    assert_matches_sql(
        warehouse.read("clean_pings"), load_sql("gps_clean_rebuild"), data
    )
    assert_matches_sql(
        warehouse.read("rejected_pings"), load_sql("gps_reject_audit"), data
    )
    hailwind("merge-clean --pings {data}/gps_pings.parquet --table {tmp}/merged")
    distinct_key_count = count(
        "tracked_pings", data, "DISTINCT (driver_id, ping_timestamp)"
    )
    assert (
        IncrementalCleanTable(spark, f"{tmp_path}/merged").read().count()
        == distinct_key_count
    )
    hailwind(
        "track positions --pings {data}/gps_pings.parquet --table {tmp}/t --progress {tmp}/p"
    )
    positions_df = LatestPositions(spark, f"{tmp_path}/t").read()
    assert_matches_sql(positions_df, load_sql("driver_latest_position_stream"), data)


def test_publishes_and_scores_posts(hailwind, data, warehouse):
    hailwind("publish-posts --posts {data}/posts.parquet --topic {tmp}/topic")
    source_args = (
        "--topic {tmp}/topic --lexicon {data}/sentiment_lexicon.parquet {warehouse}"
    )
    hailwind(f"score-posts {source_args} --progress {{tmp}}/a --max-messages 10000")
    hailwind(
        f"score-posts {source_args} --progress {{tmp}}/b --start latest --results fresh"
    )
    columns = ["tweet_text", "tweet_timestamp", "sentiment_score"]
    sql = f"SELECT {', '.join(columns)} FROM ({load_sql('scored_posts')})"
    assert_matches_sql(warehouse.read("sentiment_results").select(columns), sql, data)
    assert warehouse.read("fresh").isEmpty()
    length_scorer_args = "--topic {tmp}/topic --scorer builtins:len {warehouse}"
    hailwind(f"sentiment-batches {length_scorer_args} --progress {{tmp}}/c")
    assert warehouse.read("sentiment_by_batch").first().avg_sentiment > 1


def test_parses_aggregates_and_exports_post_topic(
    hailwind, spark, data, warehouse, tmp_path, monkeypatch
):
    hailwind("mirror-topic --topic {data}/post_topic.parquet --into {tmp}/t")
    topic_args = "--topic {tmp}/t"
    parse_args = "--malformed drop --max-messages 200"
    hailwind(
        f"parse-posts {topic_args} {{warehouse}} --progress {{tmp}}/a {parse_args}"
    )
    batch_sizes = column(
        warehouse.read("parsed_posts").groupBy("batch_no").count(), "count"
    )
    assert sum(batch_sizes) == count(
        "post_parse_messages", data, "nullif(is_malformed, true)"
    )
    assert max(batch_sizes) <= 200

    source_args = f"{topic_args} --lexicon {{data}}/sentiment_lexicon.parquet"
    hailwind(
        f"sentiment-windows {source_args} --table {{tmp}}/windows --progress {{tmp}}/b"
    )
    windows_df = read_window_averages(spark, f"{tmp_path}/windows")
    assert_matches_sql(windows_df, load_sql("sentiment_window_average_stream"), data)

    export_schema = "msg_partition int, msg_offset long, sentiment_score double"
    table(spark, f"{export_schema}, reader_id string, batch_no long", []).write.orc(
        f"{tmp_path}/remote"
    )
    monkeypatch.setenv("REMOTE", f"{tmp_path}/remote")
    sink_args = "--connector orc --connector-option path=$REMOTE"
    hailwind(f"export-scores {source_args} --progress {{tmp}}/c {sink_args}")
    sql = f"SELECT msg_partition, msg_offset, sentiment_score FROM ({load_sql('scored_messages')})"
    assert_matches_sql(
        spark.read.schema(export_schema).orc(f"{tmp_path}/remote"), sql, data
    )


def test_extracts_and_merges_orders(hailwind, spark, data, tmp_path):
    hailwind("extract-api --source {data}/api_pages.parquet --output {tmp}/extract")
    hailwind("merge-orders --extract {tmp}/extract --table {tmp}/orders")
    order_count = count("api_extract_to_parquet", data, "DISTINCT order_id")
    assert OrderTable(spark, f"{tmp_path}/orders").read().count() == order_count
    hailwind("merge-orders --extract {tmp}/extract --table {tmp}/history --history")
    history_df = OrderHistory(spark, f"{tmp_path}/history").read()
    assert 0 < history_df.filter("version_no = 1").count() <= order_count


def test_validates_and_loads_trips_and_builds_marts(hailwind, data, warehouse):
    with pytest.raises(ValueError, match="only 254 rows"):
        hailwind("profile {data}/taxi_zones.parquet")
    hailwind("append {data}/taxi_trips.parquet trips {warehouse}")
    trips_args = f"--trips {warehouse.location}/trips"
    hailwind(
        f"build-marts {trips_args} --zones {{data}}/taxi_zones.parquet {{warehouse}}"
    )
    assert_matches_sql(
        warehouse.read("daily_borough_trips"), load_sql("trip_layered_marts"), data
    )


def test_strict_trip_load_is_all_or_nothing(hailwind, spark, data, warehouse, tmp_path):
    spark.read.parquet(f"{data}/taxi_trips.parquet").limit(999).write.parquet(
        f"{tmp_path}/few"
    )
    load_args = "--zones {data}/taxi_zones.parquet {warehouse} --strict"
    with pytest.raises(ValueError, match="only 999 rows"):
        hailwind(f"load-trips --trips {{tmp}}/few {load_args}")
    assert not any(Path(warehouse.location.removeprefix("file:")).iterdir())

    for _ in range(2):
        hailwind(f"load-trips --trips {{data}}/taxi_trips.parquet {load_args}")
    assert_matches_sql(
        warehouse.read("trips_by_hour"), load_sql("trip_hourly_stats"), data
    )
    assert_matches_sql(
        warehouse.read("trip_file_profile"), load_sql("trip_table_profile"), data
    )
    stored_count = (
        warehouse.read("trips").count() + warehouse.read("quarantined_trips").count()
    )
    assert stored_count == count("trips_without_nan", data)
    assert (
        len(warehouse.read("trips").filter("pickup_date = '2024-02-01'").inputFiles())
        == 1
    )
