"""CLI with one subcommand per job. Run ``python -m hailwind --help`` to list them."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hailwind.catalog import get_all_queries
from hailwind.functions.avro import parse_schema
from hailwind.operators.profiling import column_profile, check_completeness, describe
from hailwind.operators.quality import RuleSuite
from hailwind.plans.fleet import clean_table, dashboard, raw
from hailwind.plans.fleet.messages import PING_SCHEMAS, SchemasById, publish_pings
from hailwind.plans.fleet.reconciliation import reconcile
from hailwind.plans.fleet.rules import PING_SUITE
from hailwind.plans.orders import extract
from hailwind.plans.orders.order_table import OrderHistory, OrderTable
from hailwind.plans.posts.messages import Malformed, encode_posts
from hailwind.plans.posts.scoring import FunctionScorer, LexiconScorer, Scorer
from hailwind.plans.posts.symbols import SymbolAwareScorer, read_lexicon, extend_lexicon
from hailwind.plans.trips.loading import TRIP_SUITE, load_trips
from hailwind.plans.trips.reports import build_daily_borough_mart
from hailwind.session import build_session
from hailwind.sources.batch_tables import BatchSink, ConnectorTable
from hailwind.sources.compaction import TARGET_FILE_BYTES, compact
from hailwind.sources.evolving_table import EvolvingTable
from hailwind.sources.paged_api import HttpService, LivePages, RecordedPages
from hailwind.sources.parquet import stream_parquet
from hailwind.sources.table_folder import TableFolder
from hailwind.sources.topics import (
    DEFAULT_PARTITIONS,
    FolderTopic,
    StartPosition,
    Topic,
    open_topic,
)
from hailwind.sources.warehouse import Warehouse
from hailwind.streaming import landing, ping_tables, sentiment
from hailwind.streaming.quality_monitor import QualityMonitor
from hailwind.streaming.runner import LIVE_TRIGGER_INTERVAL, Run, start_stream

TOKEN_ENV_VAR = "HAILWIND_API_TOKEN"
SUITES = {"pings": PING_SUITE, "trips": TRIP_SUITE}
PING_TABLES = {
    "positions": ping_tables.LatestPositions,
    "readings": ping_tables.DistinctReadings,
    "sessions": ping_tables.DrivingSessions,
    "alerts": ping_tables.SpeedAlerts,
}

Option = tuple[str, dict]
Command = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a SparkSession if none is provided."""
    parser = argparse.ArgumentParser(
        prog="hailwind", description="Fleet, post and trip jobs."
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    subparsers.add_parser("list", help="Name and explain the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:33}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hailwind").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(flag: str, help_text: str, **kwargs: object) -> Option:
    return flag, {"help": help_text, **kwargs}


def _required(flag: str, help_text: str) -> Option:
    return _option(flag, help_text, required=True)


def _pairs(flag: str, help_text: str) -> Option:
    """Define a repeatable KEY=VALUE option. Values expand $NAME env vars, e.g. for passwords."""

    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, os.path.expandvars(value)

    return _option(
        flag, help_text, type=pair, action="append", default=[], metavar="KEY=VALUE"
    )


_TOPIC_OPTIONS = (
    _required("--topic", "kafka://host:port/name, or a folder of messages"),
    _pairs("--kafka-option", "an option for the Kafka connector"),
)
_WAREHOUSE_OPTIONS = (
    _required("--warehouse", "the folder under which the tables lie"),
    _option("--namespace", "the tables' namespace in the catalog", default="hailwind"),
)
_CHECKPOINT_OPTION = _required(
    "--progress", "the folder in which this job saves its progress"
)
_RUN_OPTIONS = (
    _CHECKPOINT_OPTION,
    _option(
        "--live",
        f"keep running, with a batch every {LIVE_TRIGGER_INTERVAL} or as given; else stop once caught up",
        nargs="?",
        const=LIVE_TRIGGER_INTERVAL,
        metavar="CADENCE",
    ),
)
_MAX_MESSAGES_OPTION = _option(
    "--max-messages", "the most messages in one batch", type=int
)
_SUBSCRIPTION_OPTIONS = (
    *_TOPIC_OPTIONS,
    *_RUN_OPTIONS,
    _option(
        "--start",
        "where a first run begins",
        choices=list(StartPosition),
        default=StartPosition.EARLIEST,
    ),
    _MAX_MESSAGES_OPTION,
)
_SCORER_OPTIONS = (
    _option("--lexicon", "a Parquet word list of term, term_kind and valence"),
    _option(
        "--word-list", "a tab-separated list of terms and valences that take precedence"
    ),
    _option("--symbols", "also read emoticons, emoji and idioms", action="store_true"),
    _option(
        "--scorer",
        "a text scorer to use instead of a word list",
        metavar="MODULE:FUNCTION",
    ),
    _option(
        "--scorer-factory",
        "builds such a scorer, once per task",
        metavar="MODULE:FUNCTION",
    ),
)
_SCHEMA_OPTION = _pairs(
    "--schema", "a further schema id and the local file with its Avro schema"
)
_PARTITIONS_OPTION = _option(
    "--partitions", "partitions to fill", type=int, default=DEFAULT_PARTITIONS
)
_RAW_OPTION = _required(
    "--raw", "the raw table's folder, or Parquet files with its two columns"
)
_RAW_NAME_OPTION = _option(
    "--name", "the table's name in the warehouse", default=raw.RAW_TABLE
)
_PINGS_OPTION = _required("--pings", "Parquet files of typed pings")
_TRIP_OPTIONS = (
    _required("--trips", "Parquet files of trips"),
    _required("--zones", "Parquet files of taxi zones"),
)
_OUTPUT_OPTION = _option(
    "--output", "a new folder for the result; without it the first rows are shown"
)
_TABLE_OPTION = _required("--table", "the folder of the table")


@_command(
    "query",
    _option(
        "name",
        "one of the names that 'list' shows",
        choices=get_all_queries(),
        metavar="NAME",
    ),
    _required("--data", "the folder that holds the tables as <name>.parquet"),
    _OUTPUT_OPTION,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query."""
    _write_or_show(get_all_queries()[args.name](spark, args.data), args)


@_command(
    "sql",
    _option("statement", "a query that names tables as <namespace>.<table>"),
    *_WAREHOUSE_OPTIONS,
    _option(
        "--using", "the tables and views it reads, if there is no metastore", nargs="+"
    ),
    _OUTPUT_OPTION,
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against warehouse tables."""
    warehouse = _warehouse(spark, args)
    for table in args.using or ():
        warehouse.read(table)
    _write_or_show(spark.sql(args.statement), args)


@_command(
    "mirror-topic",
    *_TOPIC_OPTIONS,
    _required("--into", "a new folder for the messages"),
)
def _mirror_topic(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic's messages to a directory, preserving offsets."""
    target = FolderTopic(spark, args.into)
    if not target.read().isEmpty():
        raise SystemExit(f"{args.into} holds messages already")
    target.mirror(_open_topic_from_args(spark, args).read())


@_command("publish-pings", _PINGS_OPTION, *_TOPIC_OPTIONS, _PARTITIONS_OPTION)
def _publish_pings(spark: SparkSession, args: Namespace) -> None:
    """Publish pings as keyed Avro messages."""
    publish_pings(
        _read_batch(spark, args.pings),
        _open_topic_from_args(spark, args),
        args.partitions,
    )


@_command(
    "land-pings",
    *_SUBSCRIPTION_OPTIONS,
    *_WAREHOUSE_OPTIONS,
    _SCHEMA_OPTION,
    _option(
        "--backfill",
        "replay the topic; needs a new progress folder",
        action="store_true",
    ),
)
def _ingest_pings(spark: SparkSession, args: Namespace) -> None:
    """Ingest the ping topic into the raw table."""
    job = landing.PingLanding(_warehouse(spark, args), _schemas(args))
    if args.backfill:
        job.start_backfill(
            _open_topic_from_args(spark, args),
            _build_run_config(args),
            args.max_messages,
        ).awaitTermination()
    else:
        job.start(
            _stream_messages(spark, args), _build_run_config(args)
        ).awaitTermination()


@_command("land-columns", _RAW_OPTION, _TABLE_OPTION, *_RUN_OPTIONS)
def _ingest_columns(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw records with one column per field, evolving the schema as new fields appear."""
    records = _read_stream(spark, args.raw)
    table = EvolvingTable(spark, args.table)
    landing.start_schematized_landing(
        records, table, _build_run_config(args)
    ).awaitTermination()


@_command(
    "rebuild-clean",
    _RAW_OPTION,
    *_WAREHOUSE_OPTIONS,
    _option("--keep-rejected", "also store the rejected pings", action="store_true"),
)
def _rebuild_clean(spark: SparkSession, args: Namespace) -> None:
    """Validate the raw pings and overwrite the clean table."""
    pings = raw.flatten(_read_batch(spark, args.raw))
    warehouse = _warehouse(spark, args)
    clean_table.rebuild_clean_table(pings, warehouse)
    if args.keep_rejected:
        clean_table.quarantine_rejected(pings, warehouse)


@_command(
    "validate",
    _option("name", "a table or view of the warehouse"),
    *_WAREHOUSE_OPTIONS,
    _option(
        "--suite",
        "pings, trips, or a local JSON file with a list of rules",
        default="pings",
    ),
    _OUTPUT_OPTION,
)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate a table or view against a rule suite. Violations are reported but are not fatal."""
    if not (suite := SUITES.get(args.suite)):
        suite = RuleSuite.declared(
            Path(args.suite).stem, json.loads(Path(args.suite).read_text())
        )
    _write_or_show(
        suite.validate(_warehouse(spark, args).read(args.name)), args, len(suite.rules)
    )


@_command(
    "dashboard",
    *_WAREHOUSE_OPTIONS,
    _option("--view", "the view of all landed pings", default=raw.FLAT_VIEW),
    _option("--clean", "the table of clean pings", default=clean_table.CLEAN_TABLE),
)
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the dashboard metrics, map and alerts as JSON lines (read-only)."""
    warehouse = _warehouse(spark, args)
    panels = dashboard.build_dashboard_panels(
        warehouse.read(args.view), warehouse.read(args.clean)
    )
    for row in sorted(panels.collect(), key=lambda row: (row.panel, row.row_no)):
        non_null_fields = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        print(json.dumps(non_null_fields))


@_command(
    "reconcile",
    *_TOPIC_OPTIONS,
    *_WAREHOUSE_OPTIONS,
    _RAW_NAME_OPTION,
    _SCHEMA_OPTION,
    _OUTPUT_OPTION,
)
def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """List the topic offset ranges that are stored, duplicated, lost or pending in the raw table."""
    raw_df = _warehouse(spark, args).read(args.name)
    _write_or_show(
        reconcile(_open_topic_from_args(spark, args).read(), raw_df, _schemas(args)),
        args,
    )


@_command(
    "compact",
    *_WAREHOUSE_OPTIONS,
    _RAW_NAME_OPTION,
    _option(
        "--target-mb",
        "the size of file to aim at",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
    ),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files per date partition. Run while the table's writer is paused."""
    compact(_warehouse(spark, args), args.name, args.target_mb << 20)


@_command("leftovers", _TABLE_OPTION)
def _list_unreferenced_dirs(spark: SparkSession, args: Namespace) -> None:
    """Print a table's unreferenced subdirectories for an external retention job to delete."""
    for directory in TableFolder(spark, args.table).leftovers():
        print(directory)


@_command("merge-clean", _PINGS_OPTION, _TABLE_OPTION)
def _merge_clean(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of pings into the clean table, keeping one row per driver and timestamp."""
    clean_table.IncrementalCleanTable(spark, args.table).merge(
        _read_batch(spark, args.pings)
    )


@_command(
    "fleet-monitor",
    *_TOPIC_OPTIONS,
    *_WAREHOUSE_OPTIONS,
    _CHECKPOINT_OPTION,
    _MAX_MESSAGES_OPTION,
    _SCHEMA_OPTION,
)
def _fleet_monitor(spark: SparkSession, args: Namespace) -> None:
    """Ingest, validate and clean new pings, then refresh the dashboard tables."""
    messages = _open_topic_from_args(spark, args).stream(
        args.progress, max_messages=args.max_messages
    )
    warehouse = _warehouse(spark, args)
    landing.run_fleet_monitor(messages, warehouse, args.progress, _schemas(args)).show()
    warehouse.read(landing.ALERTS_TABLE).orderBy("alert_rank").show(truncate=False)


@_command("quality-monitor", _RAW_OPTION, *_WAREHOUSE_OPTIONS, *_RUN_OPTIONS)
def _quality_monitor(spark: SparkSession, args: Namespace) -> None:
    """Route incoming pings to the clean or quarantine table and track the error rate."""
    monitor = QualityMonitor(_warehouse(spark, args))
    start_stream(
        _read_stream(spark, args.raw), _build_run_config(args), monitor.write
    ).awaitTermination()


@_command(
    "track",
    _option("what", "the table to keep", choices=PING_TABLES),
    _PINGS_OPTION,
    _TABLE_OPTION,
    *_RUN_OPTIONS,
)
def _track(spark: SparkSession, args: Namespace) -> None:
    """Maintain latest positions, deduplicated readings, driving sessions or speed alerts."""
    table = PING_TABLES[args.what](spark, args.table)
    start_stream(
        _read_stream(spark, args.pings), _build_run_config(args), table.write
    ).awaitTermination()


@_command(
    "publish-posts",
    _required("--posts", "Parquet files of posts"),
    *_TOPIC_OPTIONS,
    _PARTITIONS_OPTION,
)
def _publish_posts(spark: SparkSession, args: Namespace) -> None:
    """Publish posts as JSON messages."""
    _open_topic_from_args(spark, args).publish(
        encode_posts(_read_batch(spark, args.posts), args.partitions)
    )


@_command(
    "parse-posts",
    *_SUBSCRIPTION_OPTIONS,
    *_WAREHOUSE_OPTIONS,
    _option(
        "--malformed",
        "the policy for bad messages",
        choices=list(Malformed),
        default="keep",
    ),
)
def _parse_posts(spark: SparkSession, args: Namespace) -> None:
    """Parse the post topic into typed columns and append the rows to a table."""
    messages = _stream_messages(spark, args)
    table = sentiment.parsed_posts_table(_warehouse(spark, args))
    sentiment.start_parsing(
        messages, args.malformed, table, _build_run_config(args)
    ).awaitTermination()


@_command(
    "score-posts",
    *_SUBSCRIPTION_OPTIONS,
    *_SCORER_OPTIONS,
    *_WAREHOUSE_OPTIONS,
    _option(
        "--results", "the name of the results table", default=sentiment.RESULTS_TABLE
    ),
)
def _score_posts(spark: SparkSession, args: Namespace) -> None:
    """Score posts from the topic and append them to the results table."""
    _score_to_sink(
        sentiment.results_table(_warehouse(spark, args), args.results), spark, args
    )


@_command(
    "export-scores",
    *_SUBSCRIPTION_OPTIONS,
    *_SCORER_OPTIONS,
    _required("--connector", "the Spark format of the target, such as jdbc"),
    _pairs("--connector-option", "an option for that connector"),
    _option(
        "--at-least-once",
        "accept a target without batch columns, which gets a retried batch twice",
        action="store_true",
    ),
)
def _export_scores(spark: SparkSession, args: Namespace) -> None:
    """Score posts from the topic and append them to a table in an external system."""
    options = dict(args.connector_option)
    target = ConnectorTable(
        spark, args.connector, options, at_least_once=args.at_least_once
    )
    _score_to_sink(target, spark, args)


@_command("sentiment-windows", *_SUBSCRIPTION_OPTIONS, *_SCORER_OPTIONS, _TABLE_OPTION)
def _sentiment_windows(spark: SparkSession, args: Namespace) -> None:
    """Maintain the mean post score per 10-second event-time window."""
    table = sentiment.WindowAverages(spark, args.table, _scorer(spark, args))
    start_stream(
        _stream_messages(spark, args), _build_run_config(args), table.write
    ).awaitTermination()


@_command(
    "close-windows", *_SUBSCRIPTION_OPTIONS, *_SCORER_OPTIONS, *_WAREHOUSE_OPTIONS
)
def _close_windows(spark: SparkSession, args: Namespace) -> None:
    """Append the total score of each finalized 10-second window and store late posts separately."""
    tables = sentiment.ClosedWindows(_warehouse(spark, args), _scorer(spark, args))
    start_stream(
        _stream_messages(spark, args), _build_run_config(args), tables.write
    ).awaitTermination()


@_command(
    "sentiment-batches", *_SUBSCRIPTION_OPTIONS, *_SCORER_OPTIONS, *_WAREHOUSE_OPTIONS
)
def _sentiment_batches(spark: SparkSession, args: Namespace) -> None:
    """Append the mean post score for each micro-batch."""
    messages = _stream_messages(spark, args)
    scorer = _scorer(spark, args)
    table = sentiment.batch_summary_table(_warehouse(spark, args))
    sentiment.start_batch_summaries(
        messages, scorer, table, _build_run_config(args)
    ).awaitTermination()


@_command(
    "extract-api",
    _required(
        "--source",
        f"a URL, with the token in ${TOKEN_ENV_VAR}, or Parquet files of recorded answers",
    ),
    _option("--feeds", "Parquet files with the values for {feed_id} in the URL"),
    _option("--connections", "the most requests at a time", type=int, default=8),
    _required("--output", "the folder of the extract"),
)
def _extract_api(spark: SparkSession, args: Namespace) -> None:
    """Fetch records from a paginated API and overwrite the Parquet extract."""
    if args.source.startswith(("http://", "https://")):
        if TOKEN_ENV_VAR not in os.environ:
            raise SystemExit(f"Set {TOKEN_ENV_VAR} to the service's bearer token")
        feeds = (
            _read_batch(spark, args.feeds)
            if args.feeds
            else spark.range(1).toDF("feed_id")
        )
        service = HttpService(args.source, os.environ[TOKEN_ENV_VAR])
        source = LivePages(service, feeds, args.connections)
    else:
        source = RecordedPages(_read_batch(spark, args.source))
    extract.write_extract(source, args.output)


@_command(
    "merge-orders",
    _required("--extract", "the output folder of extract-api"),
    _TABLE_OPTION,
    _option(
        "--history", "keep every version, with the period it held", action="store_true"
    ),
)
def _merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge an extract into the current orders table or the order history table."""
    updates = extract.extract_order_fields(extract.read_extract(spark, args.extract))
    (OrderHistory if args.history else OrderTable)(spark, args.table).merge(updates)


@_command(
    "profile",
    _option("path", "Parquet files"),
    _option("--min-rows", "fail if there are fewer rows", type=int, default=1000),
)
def _profile(spark: SparkSession, args: Namespace) -> None:
    """Enforce a minimum row count, then show the dataset's missing values and distributions."""
    df = _read_batch(spark, args.path)
    check_completeness(df, args.min_rows, strict=True).show(truncate=False)
    for report in (column_profile, describe):
        report(df).show(len(df.columns), truncate=False)


@_command(
    "append",
    _option("path", "Parquet files"),
    _option(
        "name", "the table, which is declared with the files' columns if it is absent"
    ),
    *_WAREHOUSE_OPTIONS,
)
def _append(spark: SparkSession, args: Namespace) -> None:
    """Append a batch to a warehouse table, matching columns by name."""
    df = _read_batch(spark, args.path)
    warehouse = _warehouse(spark, args)
    warehouse.declare(args.name, df.schema.toDDL())
    warehouse.append(args.name, df)


@_command(
    "load-trips",
    *_TRIP_OPTIONS,
    *_WAREHOUSE_OPTIONS,
    _option(
        "--strict", "store nothing if the file has too few rows", action="store_true"
    ),
)
def _load_trips(spark: SparkSession, args: Namespace) -> None:
    """Validate trips, quarantine invalid records, store the rest by date and report by hour."""
    trips = _read_batch(spark, args.trips)
    zones = _read_batch(spark, args.zones)
    load_trips(trips, zones, _warehouse(spark, args), args.strict)


@_command("build-marts", *_TRIP_OPTIONS, *_WAREHOUSE_OPTIONS)
def _build_marts(spark: SparkSession, args: Namespace) -> None:
    """Build the trip models and overwrite the daily borough mart."""
    trips = _read_batch(spark, args.trips)
    zones = _read_batch(spark, args.zones)
    build_daily_borough_mart(trips, zones, _warehouse(spark, args))


def _write_or_show(df: DataFrame, args: Namespace, num_rows: int = 20) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(num_rows, truncate=False)


def _read_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a ``TableFolder`` if it has table state, otherwise as plain Parquet."""
    table = TableFolder(spark, path)
    return table.read() if table.state() else spark.read.parquet(path)


def _read_stream(spark: SparkSession, path: str) -> DataFrame:
    table = TableFolder(spark, path)
    return table.stream() if table.state() else stream_parquet(spark, path)


def _open_topic_from_args(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, dict(args.kafka_option))


def _stream_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_topic_from_args(spark, args).stream(
        args.progress, args.start, args.max_messages
    )


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, args.warehouse)


def _build_run_config(args: Namespace) -> Run:
    return Run(args.progress, args.live)


def _schemas(args: Namespace) -> SchemasById:
    return PING_SCHEMAS | {
        int(schema_id): parse_schema(Path(path).read_text())
        for schema_id, path in args.schema
    }


def _scorer(spark: SparkSession, args: Namespace) -> Scorer:
    if sum(map(bool, (args.lexicon, args.scorer, args.scorer_factory))) != 1:
        raise SystemExit("Give one of --lexicon, --scorer and --scorer-factory")
    if args.scorer:
        return FunctionScorer(pkgutil.resolve_name(args.scorer))
    if args.scorer_factory:
        return FunctionScorer(factory=pkgutil.resolve_name(args.scorer_factory))
    lexicon = _read_batch(spark, args.lexicon)
    if args.word_list:
        lexicon = extend_lexicon(read_lexicon(spark, args.word_list), lexicon)
    return SymbolAwareScorer(lexicon) if args.symbols else LexiconScorer(lexicon)


def _score_to_sink(sink: BatchSink, spark: SparkSession, args: Namespace) -> None:
    messages = _stream_messages(spark, args)
    scorer = _scorer(spark, args)
    sentiment.start_scoring(
        messages, scorer, sink, _build_run_config(args)
    ).awaitTermination()
