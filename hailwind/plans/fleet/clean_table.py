"""The data quality job and its output tables: clean pings, rejected pings and the rule report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailwind.operators.caching import with_pushdown_barrier
from hailwind.operators.deduplication import get_latest_per_key
from hailwind.operators.quality import RuleSuite
from hailwind.plans.fleet.rules import PING_SUITE, filter_clean_timestamped_pings
from hailwind.sources.merge_table import MergeTable, by_hour
from hailwind.sources.warehouse import Warehouse

CLEAN_TABLE = "clean_pings"
REJECTED_TABLE = "rejected_pings"
REPORT_TABLE = "quality_report"
FLAT_SCHEMA = (
    "driver_id bigint, latitude double, longitude double, speed_mph double, "
    "ping_timestamp timestamp_ntz, kafka_ingest_time timestamp_ntz"
)


def rebuild_clean_table(
    pings: DataFrame, warehouse: Warehouse, suite: RuleSuite = PING_SUITE
) -> DataFrame:
    """Validate all pings and replace the clean table in one scan, then store and log the report.

    Sensor faults are routine, so a failed suite does not block the rebuild. Readers see the
    previous table until the new one is complete, and continue to see it if the rebuild fails.
    """
    report = suite.validate_and_clean(
        pings, lambda clean_df: warehouse.replace(CLEAN_TABLE, clean_df)
    )
    suite.log_report(warehouse.replace(REPORT_TABLE, report))
    return warehouse.read(CLEAN_TABLE)


def quarantine_rejected(
    pings: DataFrame, warehouse: Warehouse, suite: RuleSuite = PING_SUITE
) -> DataFrame:
    """Store exactly the pings excluded from the clean table, each with the rules it failed."""
    return warehouse.replace(
        REJECTED_TABLE, suite.rejected(with_pushdown_barrier(pings))
    )


class IncrementalCleanTable:
    """A clean table maintained by incremental upserts, with one row per driver and timestamp.

    A merge rewrites only the hourly partitions present in the batch. The ping with the latest
    ingest time is kept, so merges are idempotent and batches may arrive in any order.
    """

    _SCHEMA = (
        "driver_id bigint, ping_timestamp timestamp_ntz, ping_id bigint, latitude double, "
        "longitude double, speed_mph double, kafka_ingest_time timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(spark, path, self._SCHEMA, by_hour("ping_timestamp"))

    def merge(self, batch_df: DataFrame) -> None:
        key_cols = ["driver_id", "ping_timestamp"]
        version_cols = ["kafka_ingest_time", "ping_id"]
        self._table.merge(
            filter_clean_timestamped_pings(batch_df),
            lambda df: get_latest_per_key(df, key_cols, version_cols),
        )

    def read(self) -> DataFrame:
        return self._table.read()
