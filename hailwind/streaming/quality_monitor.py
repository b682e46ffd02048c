"""Validate pings as they are ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailwind.functions.times import MINUTE, floor_time
from hailwind.operators.caching import cached
from hailwind.plans.fleet.clean_table import FLAT_SCHEMA
from hailwind.plans.fleet.dashboard import ping_count_aggregates, with_error_rate
from hailwind.plans.fleet.raw import flatten
from hailwind.plans.fleet.rules import PING_SUITE
from hailwind.sources.batch_tables import BatchTable
from hailwind.sources.merge_table import MergeTable, by_day
from hailwind.sources.table_folder import BatchId
from hailwind.sources.warehouse import Warehouse


class QualityMonitor:
    """Routes raw records to a clean or quarantine table and tracks the error rate per window.

    All three writes are idempotent per batch, so a failure between them causes no data loss or
    duplicates.
    """

    def __init__(self, warehouse: Warehouse, window_seconds: int = 5 * MINUTE) -> None:
        ingest_time = col("kafka_ingest_time")
        quarantine_schema = f"{FLAT_SCHEMA}, broken_rules string"
        self.clean = BatchTable(warehouse, "accepted_pings", FLAT_SCHEMA, ingest_time)
        self.quarantine = BatchTable(
            warehouse, "quarantined_pings", quarantine_schema, ingest_time
        )
        self._window_start = floor_time(ingest_time, window_seconds)
        self._windows = MergeTable(
            warehouse.spark,
            warehouse.folder("error_rates"),
            "window_start timestamp_ntz, total_pings bigint, clean_pings bigint",
            by_day("window_start"),
        )

    def write(self, df: DataFrame, batch_id: BatchId) -> None:
        with cached(flatten(df)) as pings:
            self.clean.write(PING_SUITE.clean(pings), batch_id)
            self.quarantine.write(PING_SUITE.rejected(pings), batch_id)
            counts = pings.groupBy(self._window_start.alias("window_start")).agg(
                *ping_count_aggregates()
            )
            self._windows.merge(counts, _sum_counts_by_window, batch_id)

    def read(self) -> DataFrame:
        """Return the current counts and error rate for each ingestion-time window."""
        return with_error_rate(self._windows.read(), places=None)


def _sum_counts_by_window(counts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("total_pings", "clean_pings"))
    return counts.groupBy("window_start").agg(*sum_exprs)
