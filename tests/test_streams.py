"""Check that streams match batch results regardless of batching, arrival order and restarts."""

import time
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailwind.plans.fleet.raw import extract_raw_fields, define_raw_table
from hailwind.plans.posts.messages import Malformed
from hailwind.plans.posts.scoring import LexiconScorer
from hailwind.sources.files import StoragePath
from hailwind.sources.parquet import read_table, stream_parquet
from hailwind.sources.table_folder import BatchId
from hailwind.sources.topics import FolderTopic
from hailwind.sql_files import load_sql
from hailwind.streaming import landing, ping_tables, queries, sentiment
from hailwind.streaming.quality_monitor import QualityMonitor
from hailwind.streaming.runner import Run, spread, start_stream
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    seconds_after_noon,
    column,
    make_messages,
    ping_bytes,
    pings,
    table,
)

GOOD = 0.4588


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "progress"))


@pytest.fixture
def scorer(spark):
    schema = "term string, term_kind string, valence double"
    return LexiconScorer(table(spark, schema, [("good", "valence", 2.0)]))


def make_post(text, seconds=0):
    return f'{{"text": "{text}", "timestamp": "{seconds_after_noon(seconds).isoformat()}"}}'.encode()


def run_loads_with_restarts(loads, sink_factory, base_dir):
    """Restart the stream for each load, crashing after the second is written but not checkpointed."""
    input_dir = str(base_dir / "inbox")
    run = Run(str(base_dir / "progress"))

    def write_and_crash(df, batch_id):
        sink_factory().write(df, batch_id)
        raise OSError("crashed before saving progress")

    for index, load_df in enumerate(loads):
        load_df.write.parquet(input_dir, mode="append")
        stream = stream_parquet(load_df.sparkSession, input_dir)
        if index == 1:
            with pytest.raises(StreamingQueryException, match="crashed before"):
                start_stream(stream, run, write_and_crash).awaitTermination()
        start_stream(stream, run, sink_factory().write).awaitTermination()
    return sink_factory()


def split_into_unordered_loads(df):
    """Split rows randomly into two loads, so event times overlap and duplicates can span both."""
    return df.randomSplit([1.0, 1.0], seed=9)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (ping_tables.LatestPositions, "driver_latest_position_stream"),
        (ping_tables.DistinctReadings, "gps_dedup_stream"),
        (ping_tables.DrivingSessions, "driver_sessions_stream"),
        (ping_tables.SpeedAlerts, "speed_alert_stream"),
    ],
)
def test_ping_tables_handle_out_of_order_data_and_crash(
    spark, sample_dir, tmp_path, kind, statement
):
    loads = split_into_unordered_loads(read_table(spark, sample_dir, "gps_pings"))
    sink = run_loads_with_restarts(
        loads, lambda: kind(spark, str(tmp_path / "table")), tmp_path
    )
    assert_matches_sql(sink.read(), load_sql(statement), sample_dir)


def test_quality_monitor_outputs_recover_from_crash(
    spark, sample_dir, tmp_path, warehouse
):
    loads = split_into_unordered_loads(read_table(spark, sample_dir, "raw_gps"))
    monitor = run_loads_with_restarts(
        loads, lambda: QualityMonitor(warehouse), tmp_path
    )
    assert_matches_sql(
        monitor.read(), load_sql("gps_quality_monitor_stream"), sample_dir
    )
    assert_matches_sql(monitor.clean.read(), load_sql("gps_clean_rebuild"), sample_dir)
    assert_matches_sql(
        monitor.quarantine.read(), load_sql("gps_reject_audit"), sample_dir
    )


def test_window_averages_do_not_double_count(spark, sample_dir, tmp_path):
    scorer = LexiconScorer(read_table(spark, sample_dir, "sentiment_lexicon"))
    loads = split_into_unordered_loads(read_table(spark, sample_dir, "post_topic"))
    path = str(tmp_path / "table")
    sink = run_loads_with_restarts(
        loads, lambda: sentiment.WindowAverages(spark, path, scorer), tmp_path
    )
    assert_matches_sql(
        sink.read(), load_sql("sentiment_window_average_stream"), sample_dir
    )


def test_repartitions_only_large_batches_with_few_partitions(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    partitioned_df = spark.range(100, numPartitions=4)
    assert spread(partitioned_df) is partitioned_df
    assert spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == 1
    assert spread(spark.range(2_000_000, numPartitions=1)).rdd.getNumPartitions() > 1


def test_small_batch_writes_one_file_per_table(spark, topic, warehouse, run, tmp_path):
    job = landing.PingLanding(warehouse)
    topic.mirror(make_messages(spark, map(ping_bytes, range(50))))
    job.start(topic.stream(run.progress_folder), run).awaitTermination()
    monitor = QualityMonitor(warehouse)
    monitor.write(job.raw.read(), BatchId("a", 0))
    readings = ping_tables.DistinctReadings(spark, str(tmp_path / "readings"))
    for batch_no, batch_df in enumerate([pings(spark, {}), monitor.clean.read()]):
        readings.write(batch_df, BatchId("a", batch_no))
    file_counts = [
        len(sink.read().inputFiles()) for sink in (job.raw, monitor.clean, readings)
    ]
    assert file_counts == [1, 1, 2]


def test_late_ping_merges_sessions_ending_days_apart(spark, tmp_path):
    def make_half_hourly_pings(*steps):
        return pings(
            spark,
            *({"ping_timestamp": seconds_after_noon(1800 * step)} for step in steps),
        )

    loads = [
        make_half_hourly_pings(0, *range(2, 200), 200.001),
        make_half_hourly_pings(1),
        make_half_hourly_pings(),
    ]
    path = str(tmp_path / "table")
    sink = run_loads_with_restarts(
        loads, lambda: ping_tables.DrivingSessions(spark, path), tmp_path
    )
    isolated_ts = seconds_after_noon(1800 * 200.001)
    assert_rows_equal(
        sink.read(),
        [
            (1, seconds_after_noon(0), seconds_after_noon(1800 * 199), 200, 30.0),
            (1, isolated_ts, isolated_ts, 1, 30.0),
        ],
    )


def test_speed_alert_aggregates_across_batches_and_midnight(spark, tmp_path):
    midnight = 12 * 3600

    def make_speeding_pings(*seconds):
        overrides = [
            {"ping_id": s, "ping_timestamp": seconds_after_noon(midnight + s)}
            for s in seconds
        ]
        return pings(spark, *(override | {"speed_mph": 61.0} for override in overrides))

    loads = [
        make_speeding_pings(-60, -60),
        make_speeding_pings(-60, 239),
        pings(spark, {}),
        make_speeding_pings(10),
    ]
    sink = run_loads_with_restarts(
        loads, lambda: ping_tables.SpeedAlerts(spark, str(tmp_path / "t")), tmp_path
    )
    assert_rows_equal(
        sink.read(),
        [
            (
                1,
                seconds_after_noon(midnight - 60),
                seconds_after_noon(midnight + 240),
                3,
                61.0,
            )
        ],
    )


def test_fleet_monitor_processes_only_new_messages(spark, topic, warehouse, run):
    def run_monitor():
        stream = topic.stream(run.progress_folder)
        return landing.run_fleet_monitor(stream, warehouse, run.progress_folder)

    topic.mirror(make_messages(spark, [ping_bytes(readings=(41, -74, 80)), b"{}"]))
    assert_rows_equal(run_monitor(), [(2, 1, 1, 1, 0, 0.0, 0, 0, 0)])
    topic.mirror(
        make_messages(
            spark, [ping_bytes(readings=(0, 0, float("inf")))], first_offset=2
        )
    )
    for _ in range(2):
        assert_rows_equal(run_monitor(), [(3, 1, 2, 1, 1, 50.0, 0, 1, 1)])
    assert column(warehouse.read(landing.LATEST_TABLE), "driver_id") == [7]
    assert column(warehouse.read(landing.ALERTS_TABLE), "speed_mph") == [80.0]
    undecodable_df = warehouse.read(landing.UNDECODABLE_TABLE).select(
        "msg_value", "decode_status"
    )
    assert_rows_equal(undecodable_df, [(b"{}", "unframed")])


def test_backfill_ingests_only_missing_messages(spark, topic, warehouse, run, tmp_path):
    job = landing.PingLanding(warehouse)

    def ingest(payloads, first_offset):
        topic.mirror(make_messages(spark, payloads, first_offset))
        job.start(topic.stream(run.progress_folder), run).awaitTermination()

    ingest([ping_bytes(), ping_bytes(), None], 0)
    define_raw_table(warehouse, replace=True)
    ingest([ping_bytes()], 3)
    assert column(extract_raw_fields(job.raw.read()), "msg_offset") == [3]
    job.start_backfill(topic, Run(str(tmp_path / "replay"))).awaitTermination()
    assert column(
        extract_raw_fields(job.raw.read()), "msg_offset", order="msg_offset"
    ) == [0, 1, 3]
    assert column(job.undecodable.read(), "msg_offset") == [2]


def test_sentiment_job_scores_every_message(spark, data_dir):
    started_at = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    results_df = queries.sentiment_stream_to_table(spark, data_dir)
    assert_matches_sql(
        results_df.drop("processed_at"), load_sql("scored_messages"), data_dir
    )
    (processed_at,) = set(column(results_df, "processed_at"))
    assert started_at <= processed_at <= datetime.now(UTC).replace(tzinfo=None)


@pytest.mark.parametrize(
    "writes_first", [False, True], ids=["outage", "crash after writing"]
)
def test_sentiment_job_resumes_after_sink_failure(
    spark, topic, warehouse, run, scorer, writes_first
):
    results = sentiment.results_table(warehouse)

    class FailingSink:
        def write(self, df, batch_id):
            if writes_first:
                results.write(df, batch_id)
            raise OSError("the warehouse is down")

    def run_scoring(sink):
        stream = topic.stream(run.progress_folder)
        sentiment.start_scoring(stream, scorer, sink, run).awaitTermination()

    topic.mirror(make_messages(spark, [make_post("good"), None]))
    with pytest.raises(StreamingQueryException, match="warehouse is down"):
        run_scoring(FailingSink())
    topic.mirror(make_messages(spark, [make_post("good")], first_offset=2))
    for _ in range(2):
        run_scoring(results)
        stored_df = results.read().select("msg_offset", "sentiment_score")
        assert_rows_equal(stored_df, [(0, GOOD), (1, 0.0), (2, GOOD)])


def test_fail_policy_aborts_entire_batch_on_malformed_message(
    spark, topic, warehouse, run
):
    sink = sentiment.parsed_posts_table(warehouse)

    def run_parsing():
        stream = topic.stream(run.progress_folder)
        sentiment.start_parsing(stream, Malformed.FAIL, sink, run).awaitTermination()

    topic.mirror(make_messages(spark, [make_post("one")]))
    run_parsing()
    topic.mirror(make_messages(spark, [make_post("two"), b"{"], first_offset=1))
    with pytest.raises(StreamingQueryException, match="partition 0 at offset 2"):
        run_parsing()
    assert column(sink.read(), "tweet_text") == ["one"]


def test_live_stream_summarizes_each_micro_batch(
    spark, topic, warehouse, tmp_path, scorer
):
    summaries = sentiment.batch_summary_table(warehouse)
    live_run = Run(str(tmp_path / "progress"), cadence="1 second")
    topic.mirror(make_messages(spark, [make_post("good"), None]))
    stream = topic.stream(live_run.progress_folder)
    query = sentiment.start_batch_summaries(stream, scorer, summaries, live_run)
    try:
        query.processAllAvailable()
        time.sleep(1)
        topic.mirror(make_messages(spark, [make_post("good")], first_offset=2))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    actual = summaries.read().orderBy("processed_at").drop("processed_at").collect()
    assert actual == [(2, GOOD / 2), (1, GOOD)]


def test_batch_summaries_cover_every_message(spark, sample_dir):
    summary = queries.sentiment_cadence_summary(spark, sample_dir, cadence="1 second")
    aggregates = "count(*) AS post_count, avg(sentiment_score) AS avg_sentiment"
    sql = f"SELECT {aggregates} FROM ({load_sql('scored_messages')})"
    assert_matches_sql(summary.select("post_count", "avg_sentiment"), sql, sample_dir)


@pytest.mark.parametrize(("scale", "limit"), [("sf0.001", 70), ("sf0.1", 10_000)])
def test_catch_up_limits_batch_size_and_preserves_order_and_scores(
    spark, data_root, scale, limit
):
    data_dir = str(data_root / scale)
    result = queries.sentiment_bounded_catch_up(spark, data_dir, limit)
    sql = f"SELECT msg_partition, msg_offset, sentiment_score FROM ({load_sql('scored_messages')})"
    assert_matches_sql(result.drop("batch_no"), sql, data_dir)
    batches = [(row.msg_partition, row.batch_no) for row in sorted(result.collect())]
    assert batches == sorted(batches)
    batch_sizes = Counter(batch_no for _, batch_no in batches)
    assert len(batch_sizes) > 1 and max(batch_sizes.values()) <= limit


def test_smaller_backlog_batches_do_not_add_spark_jobs(
    spark, topic, warehouse, scorer, tmp_path
):
    def run_and_count_jobs(limit):
        results = sentiment.results_table(warehouse, f"results_{limit}")
        run = Run(str(tmp_path / f"progress-{limit}"))
        stream = topic.stream(run.progress_folder, max_messages=limit)
        query = sentiment.start_scoring(stream, scorer, results, run)
        query.awaitTermination()
        stored_df = results.read(with_batches=True).select(
            "msg_offset", "sentiment_score", "batch_no"
        )
        assert_rows_equal(stored_df, [(n, GOOD, n // limit) for n in range(40)])
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
        )

    topic.mirror(make_messages(spark, [make_post("good")] * 40))
    assert 0 < run_and_count_jobs(limit=2) <= run_and_count_jobs(limit=20)


def test_backlog_processing_resumes_after_failure_between_batches(
    spark, topic, warehouse, run, scorer, monkeypatch
):
    results = sentiment.results_table(warehouse)
    original_move_to = StoragePath.move_to

    def fail_in_third_batch(source, target):
        if "/_batch=2/" in str(source):
            raise OSError("the warehouse is down")
        original_move_to(source, target)

    def run_scoring(limit):
        stream = topic.stream(run.progress_folder, max_messages=limit)
        sentiment.start_scoring(stream, scorer, results, run).awaitTermination()

    def read_results():
        return results.read(with_batches=True).select(
            "msg_offset", "sentiment_score", "batch_no"
        )

    topic.mirror(make_messages(spark, [make_post("good")] * 14))
    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "move_to", fail_in_third_batch)
        with pytest.raises(StreamingQueryException, match="warehouse is down"):
            run_scoring(limit=3)
    assert_rows_equal(read_results(), [(n, GOOD, n // 3) for n in range(6)])
    assert warehouse.files(sentiment.RESULTS_TABLE).leftovers() == []
    run_scoring(limit=None)
    assert_rows_equal(read_results(), [(n, GOOD, n // 3) for n in range(14)])


def test_closed_windows_are_final_and_late_posts_are_retained(
    spark, warehouse, scorer, tmp_path
):
    payload_batches = [
        [make_post("good", 1), make_post("", 9), make_post("good", 75)],
        [make_post("", 2), make_post("", 200)],
    ]
    loads = [
        make_messages(spark, [*payloads, None], 10 * n)
        for n, payloads in enumerate(payload_batches)
    ]
    sink = run_loads_with_restarts(
        loads, lambda: sentiment.ClosedWindows(warehouse, scorer), tmp_path
    )
    expected = [
        (seconds_after_noon(0), seconds_after_noon(10), 2, GOOD / 2, "closed"),
        (seconds_after_noon(70), seconds_after_noon(80), 1, GOOD, "closed"),
        (seconds_after_noon(200), seconds_after_noon(210), 1, 0.0, "open"),
        (seconds_after_noon(0), seconds_after_noon(10), 1, 0.0, "late"),
    ]
    assert_rows_equal(sink.read(), expected)
    assert column(sink.late.read(), "msg_offset") == [10]


def test_closed_open_and_late_windows_cover_all_posts(
    spark, sample_dir, warehouse, tmp_path
):
    scorer = LexiconScorer(
        read_table(spark, sample_dir, "sentiment_lexicon"), max_inline_terms=0
    )
    messages_df = read_table(spark, sample_dir, "post_topic")
    loads = [
        messages_df.filter(col("msg_partition") == partition) for partition in range(3)
    ]
    windows_df = run_loads_with_restarts(
        loads, lambda: sentiment.ClosedWindows(warehouse, scorer), tmp_path
    ).read()
    assert set(column(windows_df, "status")) == {"closed", "open", "late"}
    weighted_mean = F.sum(col("avg_sentiment") * col("post_count")) / F.sum(
        "post_count"
    )
    combined_df = windows_df.groupBy("window_start", "window_end").agg(
        F.sum("post_count").alias("post_count"), weighted_mean.alias("avg_sentiment")
    )
    assert_matches_sql(
        combined_df, load_sql("sentiment_window_average_stream"), sample_dir
    )
