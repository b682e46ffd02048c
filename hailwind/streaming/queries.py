"""Run the streaming jobs once over the tables in a data directory.

Each job streams all available rows of its source table, writes its tables and checkpoint to a
scratch directory, and returns its output. The CLI runs the same jobs against persistent storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from hailwind.plans.fleet.raw import extract_raw_fields
from hailwind.plans.posts.messages import Malformed, MalformedPostError
from hailwind.plans.posts.scoring import (
    FunctionScorer,
    LexiconScorer,
    Scorer,
    ScorerFactory,
    strongest_word_scorer_factory,
)
from hailwind.session import create_scratch_folder
from hailwind.sources.batch_tables import INGEST_DATE_COLUMN, BatchSink, BatchTable
from hailwind.sources.parquet import read_table, stream_parquet, table_path
from hailwind.sources.topics import MESSAGE_ID, FolderTopic
from hailwind.sources.warehouse import Warehouse
from hailwind.streaming import landing, ping_tables, sentiment
from hailwind.streaming.quality_monitor import QualityMonitor
from hailwind.streaming.runner import LIVE_TRIGGER_INTERVAL, Run, start_stream


def gps_land_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ping topic into the raw table and return the fields of every ingested record."""
    job = landing.PingLanding(Warehouse.scratch(spark))
    job.start(
        _read_table_stream(spark, data_dir, "gps_topic"), _create_run(spark)
    ).awaitTermination()
    return extract_raw_fields(job.raw.read())


def fleet_topic_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fleet monitor from the ping topic to the dashboard and return its metrics."""
    messages = _read_table_stream(spark, data_dir, "gps_topic")
    return landing.run_fleet_monitor(
        messages, Warehouse.scratch(spark), create_scratch_folder(spark)
    )


def gps_quality_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw pings to clean or quarantine, and return the error rate per five-minute window."""
    return _write_stream_to_table(
        QualityMonitor(Warehouse.scratch(spark)),
        _read_table_stream(spark, data_dir, "raw_gps"),
    )


def driver_latest_position_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's latest clean position."""
    table = ping_tables.LatestPositions(spark, create_scratch_folder(spark))
    return _write_stream_to_table(
        table, _read_table_stream(spark, data_dir, "gps_pings")
    )


def gps_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, dropping redelivered and resent copies."""
    table = ping_tables.DistinctReadings(spark, create_scratch_folder(spark))
    return _write_stream_to_table(
        table, _read_table_stream(spark, data_dir, "gps_pings")
    )


def driver_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's pings with a 30-minute inactivity gap."""
    table = ping_tables.DrivingSessions(spark, create_scratch_folder(spark))
    return _write_stream_to_table(
        table, _read_table_stream(spark, data_dir, "gps_pings")
    )


def speed_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows in which a driver sent three or more pings above 60 mph."""
    table = ping_tables.SpeedAlerts(spark, create_scratch_folder(spark))
    return _write_stream_to_table(
        table, _read_table_stream(spark, data_dir, "gps_pings")
    )


def sentiment_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment job on the post topic, and return its results table."""
    return _run_scoring_job(spark, data_dir, _scorer(spark, data_dir))


def sentiment_stream_prepared_scorer(
    spark: SparkSession, data_dir: str, factory: ScorerFactory | None = None
) -> DataFrame:
    """Score the post topic with a function that is initialized once per task."""
    factory = factory or strongest_word_scorer_factory(
        table_path(data_dir, "sentiment_lexicon")
    )
    results = _run_scoring_job(spark, data_dir, FunctionScorer(factory=factory))
    return results.select(*MESSAGE_ID, "sentiment_score")


def sentiment_bounded_catch_up(
    spark: SparkSession, data_dir: str, limit: int = 10_000
) -> DataFrame:
    """Score the post backlog in bounded batches and return each post's score and batch number."""
    results = sentiment.results_table(Warehouse.scratch(spark))
    run = _create_run(spark)
    topic = FolderTopic(spark, table_path(data_dir, "post_topic"))
    messages = topic.stream(run.progress_folder, max_messages=limit)
    sentiment.start_scoring(
        messages, _scorer(spark, data_dir), results, run
    ).awaitTermination()
    return results.read(with_batches=True).select(
        *MESSAGE_ID, "sentiment_score", "batch_no"
    )


def sentiment_window_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sentiment score per 10-second event-time window."""
    table = sentiment.WindowAverages(
        spark, create_scratch_folder(spark), _scorer(spark, data_dir)
    )
    return _write_stream_to_table(
        table, _read_table_stream(spark, data_dir, "post_topic")
    )


def sentiment_closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed, open and late mean scores per 10-second window, with a 1-minute watermark."""
    table = sentiment.ClosedWindows(Warehouse.scratch(spark), _scorer(spark, data_dir))
    return _write_stream_to_table(
        table, _read_table_stream(spark, data_dir, "post_topic")
    )


def sentiment_cadence_summary(
    spark: SparkSession, data_dir: str, cadence: str = LIVE_TRIGGER_INTERVAL
) -> DataFrame:
    """Return the post count and mean score per trigger (default 10 seconds) until caught up."""
    summaries = sentiment.batch_summary_table(Warehouse.scratch(spark))
    messages = _read_table_stream(spark, data_dir, "post_topic")
    scorer = _scorer(spark, data_dir)
    run = Run(create_scratch_folder(spark), cadence)
    query = sentiment.start_batch_summaries(messages, scorer, summaries, run)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return summaries.read(with_batches=True).drop("reader_id", INGEST_DATE_COLUMN)


def post_malformed_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the post topic under each policy for malformed messages, and compare the outcomes."""
    warehouse = Warehouse.scratch(spark)
    messages = _read_table_stream(spark, data_dir, "post_topic")
    tables = {
        p: sentiment.parsed_posts_table(warehouse, f"posts_{p}") for p in Malformed
    }
    queries = {
        p: sentiment.start_parsing(messages, p, tables[p], _create_run(spark))
        for p in Malformed
    }
    return reduce(
        DataFrame.union,
        [_summarize_policy_outcome(p, queries[p], tables[p]) for p in Malformed],
    )


def _run_scoring_job(spark: SparkSession, data_dir: str, scorer: Scorer) -> DataFrame:
    results = sentiment.results_table(Warehouse.scratch(spark))
    messages = _read_table_stream(spark, data_dir, "post_topic")
    sentiment.start_scoring(
        messages, scorer, results, _create_run(spark)
    ).awaitTermination()
    return results.read()


def _summarize_policy_outcome(
    policy: Malformed, query: StreamingQuery, table: BatchTable
) -> DataFrame:
    failed = False
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if MalformedPostError.__name__ not in str(error):
            raise
        failed = True
    counts = table.read().agg(
        count("*").alias("rows_out"), count("corrupt_record").alias("corrupt_rows")
    )
    return counts.select(
        lit(policy.value).alias("policy"),
        lit(failed).alias("failed"),
        *(when(lit(not failed), col(name)).alias(name) for name in counts.columns),
    )


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table))


def _create_run(spark: SparkSession) -> Run:
    return Run(create_scratch_folder(spark))


def _write_stream_to_table(table: BatchSink, rows: DataFrame) -> DataFrame:
    start_stream(rows, _create_run(rows.sparkSession), table.write).awaitTermination()
    return table.read()


def _scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    return LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"))
