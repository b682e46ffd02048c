"""Ingest the ping topic into the raw table and run the fleet monitor on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from hailwind.functions.columns import any_of
from hailwind.operators.caching import cached
from hailwind.operators.deduplication import drop_existing_keys
from hailwind.plans.fleet import dashboard
from hailwind.plans.fleet.clean_table import (
    CLEAN_TABLE,
    REPORT_TABLE,
    rebuild_clean_table,
)
from hailwind.plans.fleet.messages import (
    PING_SCHEMAS,
    SchemasById,
    decode_messages,
    to_raw_records,
)
from hailwind.plans.fleet.raw import (
    FLAT_VIEW,
    RAW_TABLE,
    as_variants,
    define_flat_view,
    extract_raw_fields,
    define_raw_table,
)
from hailwind.session import materialize_to_parquet
from hailwind.sources.batch_tables import BatchTable
from hailwind.sources.evolving_table import EvolvingTable
from hailwind.sources.table_folder import BatchId
from hailwind.sources.topics import MESSAGE_ID, MESSAGE_SCHEMA, StartPosition, Topic
from hailwind.sources.warehouse import Warehouse
from hailwind.streaming.runner import Run, start_stream

UNDECODABLE_TABLE = "undecodable_messages"
LATEST_TABLE = "latest_pings"
ALERTS_TABLE = "speed_alerts"


class PingLanding:
    """Creates the raw table and its view, and ingests one topic into the table.

    Every decodable ping is ingested, however implausible, so that sensor faults can be analyzed
    later. All other messages go to a dead-letter table with their raw bytes and decode status.
    """

    def __init__(
        self, warehouse: Warehouse, schemas: SchemasById = PING_SCHEMAS
    ) -> None:
        self._schemas = schemas
        self._warehouse = warehouse
        self.raw = define_raw_table(warehouse)
        dead_letter_schema = f"{MESSAGE_SCHEMA}, decode_status string"
        self.undecodable = BatchTable(
            warehouse, UNDECODABLE_TABLE, dead_letter_schema, col("msg_time")
        )
        define_flat_view(warehouse)

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start ingesting a stream of messages."""
        return start_stream(messages, run, self._land)

    def start_backfill(
        self, topic: Topic, run: Run, max_messages: int | None = None
    ) -> StreamingQuery:
        """Replay the topic from the earliest offset and ingest messages missing from the tables.

        Checkpoints cannot be rewound, so ``run`` needs a new checkpoint directory. Stop the regular
        job first, and resume it from the new checkpoint afterwards. The tables are scanned once for
        existing offsets; each batch is then deduplicated only against its own offset ranges.
        """
        for table in (RAW_TABLE, UNDECODABLE_TABLE):
            self._warehouse.files(table).finish_append()
        ingested_ids = extract_raw_fields(self.raw.read()).select(*MESSAGE_ID)
        undecodable_ids = self.undecodable.read().select(*MESSAGE_ID)
        existing_ids = materialize_to_parquet(
            ingested_ids.union(undecodable_ids).sortWithinPartitions(*MESSAGE_ID)
        )

        def ingest_missing(messages: DataFrame, batch_id: BatchId) -> None:
            partition, offset = map(col, MESSAGE_ID)
            offset_ranges = (
                messages.groupBy(partition).agg(F.min(offset), F.max(offset)).collect()
            )
            in_range = any_of(
                (partition == p) & offset.between(*bounds)
                for p, *bounds in offset_ranges
            )
            self._land(
                drop_existing_keys(messages, existing_ids.filter(in_range), MESSAGE_ID),
                batch_id,
            )

        replay_stream = topic.stream(
            run.progress_folder, StartPosition.EARLIEST, max_messages
        )
        return start_stream(replay_stream, run, ingest_missing)

    def _land(self, messages: DataFrame, batch_id: BatchId) -> None:
        with cached(decode_messages(messages, self._schemas)) as decoded_df:
            self.raw.write(to_raw_records(decoded_df, self._schemas), batch_id)
            undecodable_df = decoded_df.filter(col("decode_status") != "ok")
            if not undecodable_df.isEmpty():
                self.undecodable.write(undecodable_df, batch_id)


def start_schematized_landing(
    raw_df: DataFrame, table: EvolvingTable, run: Run
) -> StreamingQuery:
    """Ingest a stream of raw records with one column per field instead of variant columns."""
    return start_stream(
        raw_df, run, lambda df, batch_id: table.write(as_variants(df), batch_id)
    )


def run_fleet_monitor(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    schemas: SchemasById = PING_SCHEMAS,
) -> DataFrame:
    """Ingest new messages, validate the pings, and rebuild the clean and dashboard tables.

    Returns the summary metrics. Ingestion finishes first, so they all reflect the same snapshot.
    """
    PingLanding(warehouse, schemas).start(
        messages, Run(checkpoint_dir)
    ).awaitTermination()
    clean_df = rebuild_clean_table(warehouse.read(FLAT_VIEW), warehouse)
    latest_df = warehouse.replace(LATEST_TABLE, dashboard.get_latest_pings(clean_df))
    warehouse.replace(ALERTS_TABLE, dashboard.get_speed_alerts(latest_df))
    return compute_monitor_metrics(warehouse)


def compute_monitor_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row of message, ping and rule violation counts from the monitor's tables."""

    def count_rows(table: str) -> Column:
        return warehouse.read(table).select(count("*")).scalar()

    columns_by_rule = {
        "speed": "speed_mph",
        "latitude": "latitude",
        "longitude": "longitude",
    }
    violations = warehouse.read(REPORT_TABLE).agg(
        *(
            F.sum(when(col("column_name") == column, col("unexpected_count"))).alias(
                f"{name}_violations"
            )
            for name, column in columns_by_rule.items()
        )
    )
    counts = violations.withColumns(
        {
            "undecodable": count_rows(UNDECODABLE_TABLE),
            "total_pings": count_rows(RAW_TABLE),
            "clean_pings": count_rows(CLEAN_TABLE),
        }
    )
    return dashboard.with_error_rate(counts).select(
        (col("undecodable") + col("total_pings")).alias("messages"),
        "undecodable",
        "total_pings",
        "clean_pings",
        "anomalies",
        "error_rate_pct",
        *violations.columns,
    )
