"""Streaming jobs that parse posts, score them, and track their average sentiment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, window
from pyspark.sql.streaming import StreamingQuery

from hailwind.functions.times import MINUTE, interval_seconds, utc_now
from hailwind.operators.caching import cached, with_pushdown_barrier
from hailwind.plans.posts import reports
from hailwind.plans.posts.messages import (
    POST_SCHEMA,
    Malformed,
    apply_malformed_policy,
    parse_messages,
)
from hailwind.plans.posts.scoring import Scorer
from hailwind.sources.batch_tables import BatchSink, BatchTable
from hailwind.sources.merge_table import MergeTable, by_day
from hailwind.sources.table_folder import BatchId, BatchRange
from hailwind.sources.topics import MESSAGE_ID
from hailwind.sources.warehouse import Warehouse
from hailwind.streaming.runner import Run, spread, start_stream

RESULTS_TABLE = "sentiment_results"

_TOTALS_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, post_count bigint, "
    "score_sum decimal(38, 12)"
)


def parsed_posts_table(warehouse: Warehouse, table: str = "parsed_posts") -> BatchTable:
    """Declare the output table for :func:`start_parsing`."""
    return BatchTable(warehouse, table, f"{POST_SCHEMA}, corrupt_record string")


def results_table(warehouse: Warehouse, table: str = RESULTS_TABLE) -> BatchTable:
    """Declare the output table for :func:`start_scoring`."""
    schema = f"{POST_SCHEMA}, sentiment_score double, processed_at timestamp_ntz"
    return BatchTable(warehouse, table, schema, col("processed_at"))


def batch_summary_table(
    warehouse: Warehouse, table: str = "sentiment_by_batch"
) -> BatchTable:
    """Declare the output table for :func:`start_batch_summaries`."""
    schema = "processed_at timestamp_ntz, post_count bigint, avg_sentiment double"
    return BatchTable(warehouse, table, schema, col("processed_at"))


def score_messages(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Parse and score each message. Malformed messages are kept, with nulls and a score of 0."""
    return scorer.score(parse_messages(messages).drop("is_malformed", "corrupt_record"))


def start_parsing(
    messages: DataFrame, policy: Malformed, sink: BatchSink, run: Run
) -> StreamingQuery:
    """Append parsed posts. Under the 'fail' policy, a malformed message aborts its whole batch."""

    def write_batch(df: DataFrame, batch_id: BatchId) -> None:
        sink.write(apply_malformed_policy(parse_messages(df), policy), batch_id)

    return start_stream(messages, run, write_batch)


def start_scoring(
    messages: DataFrame, scorer: Scorer, sink: BatchSink, run: Run
) -> StreamingQuery:
    """Start the sentiment job, appending each message with its score and batch processing time.

    For a :class:`BatchTable`, batches split from the same micro-batch are scored in parallel and
    share a ``processed_at`` timestamp. They are still appended sequentially.
    """

    def score_batch(df: DataFrame) -> DataFrame:
        return score_messages(spread(df), scorer).withColumn("processed_at", utc_now())

    def write_batch(df: DataFrame, batch_id: BatchId) -> None:
        sink.write(score_batch(df), batch_id)

    def write_batches(df: DataFrame, batches: BatchRange) -> None:
        sink.write_each(score_batch(df), batches)

    return start_stream(
        messages,
        run,
        write_batch,
        write_batches if isinstance(sink, BatchTable) else None,
    )


def start_batch_summaries(
    messages: DataFrame, scorer: Scorer, sink: BatchSink, run: Run
) -> StreamingQuery:
    """Append one row per batch with its post count and mean sentiment score."""

    def write_batch(df: DataFrame, batch_id: BatchId) -> None:
        summary = score_messages(spread(df), scorer).agg(
            count("*").alias("post_count"),
            avg("sentiment_score").alias("avg_sentiment"),
        )
        sink.write(summary.withColumn("processed_at", utc_now()), batch_id)

    return start_stream(messages, run, write_batch)


class WindowAverages:
    """Running average sentiment per event-time window. Late posts are always included."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scorer: Scorer,
        window_duration: str = "10 seconds",
    ) -> None:
        self._table = _window_table(spark, path)
        self._scorer = scorer
        self._width = window_duration

    def write(self, df: DataFrame, batch_id: BatchId) -> None:
        scores = _score_with_event_time(spread(df), self._scorer)
        with cached(reports.compute_window_totals(scores, self._width)) as totals:
            self._table.merge(totals, _sum_totals_by_window, batch_id)

    def read(self) -> DataFrame:
        return reports.compute_window_averages(self._table.read())


def read_window_averages(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :class:`WindowAverages` without needing a scorer, e.g. for a chart."""
    return reports.compute_window_averages(_window_table(spark, path).read())


class ClosedWindows:
    """Append-only, finalized window averages for consumers that cannot handle updates.

    The watermark trails the latest event time by ``watermark_delay_seconds``. A window closes at
    the end of the batch in which the watermark reaches the window's end. Posts for a closed window
    go to the ``late_posts`` table, so none are lost.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        scorer: Scorer,
        watermark_delay_seconds: int = MINUTE,
        window_duration: str = "10 seconds",
    ) -> None:
        late_schema = (
            "msg_partition int, msg_offset bigint, tweet_timestamp timestamp_ntz"
        )
        self.late = BatchTable(
            warehouse, "late_posts", f"{late_schema}, sentiment_score double"
        )
        self.closed = BatchTable(warehouse, "closed_windows", _TOTALS_SCHEMA)
        self._open = MergeTable(
            warehouse.spark,
            warehouse.folder("open_windows"),
            f"{_TOTALS_SCHEMA}, closed_until timestamp_ntz",
        )
        self._scorer = scorer
        self._patience = interval_seconds(watermark_delay_seconds)
        self._width = window_duration

    def write(self, df: DataFrame, batch_id: BatchId) -> None:
        """Process a batch. Open windows are committed last, so a retry sees the same state."""
        open_windows = self._open.read()
        previous_watermark = open_windows.select(F.max("closed_until")).scalar()
        with cached(_score_with_event_time(spread(df), self._scorer)) as scores:
            windowed_df = scores.withColumn(
                "window", window("tweet_timestamp", self._width)
            )
            is_late = coalesce(col("window.end") <= previous_watermark, lit(False))
            self.late.write(windowed_df.filter(is_late), batch_id)

            max_event_time = scores.select(F.max("tweet_timestamp")).scalar()
            watermark = greatest(previous_watermark, max_event_time - self._patience)
            is_closed = col("window_end") <= watermark
            totals = reports.compute_window_totals(
                windowed_df.filter(~is_late).drop("window"), self._width
            )
            merged_totals = _sum_totals_by_window(
                totals.union(open_windows.select(totals.columns))
            )
            self.closed.write(merged_totals.filter(is_closed), batch_id)

            def merge_open_windows(windows: DataFrame) -> DataFrame:
                return (
                    _sum_totals_by_window(windows)
                    .filter(~is_closed)
                    .withColumn("closed_until", watermark)
                )

            self._open.merge(totals, merge_open_windows, batch_id)

    def read(self) -> DataFrame:
        """Average all timestamped posts by window and ``status``: 'closed', 'open' or 'late'."""
        totals_by_status = {
            "closed": self.closed.read(),
            "open": self._open.read().drop("closed_until"),
            "late": reports.compute_window_totals(self.late.read(), self._width),
        }
        averages = (
            reports.compute_window_averages(totals).withColumn("status", lit(status))
            for status, totals in totals_by_status.items()
        )
        return reduce(DataFrame.union, averages)


def _window_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(spark, path, _TOTALS_SCHEMA, by_day("window_start"))


def _sum_totals_by_window(totals: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("post_count", "score_sum"))
    return totals.groupBy("window_start", "window_end").agg(*sum_exprs)


def _score_with_event_time(messages: DataFrame, scorer: Scorer) -> DataFrame:
    scored_df = score_messages(messages, scorer)
    return with_pushdown_barrier(
        scored_df.select(*MESSAGE_ID, "tweet_timestamp", "sentiment_score")
    )
