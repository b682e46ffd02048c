"""Order tables merged from incremental extracts: latest state and full version history."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from hailwind.functions.conversions import parse_utc_timestamp
from hailwind.operators.caching import RowCountObserver
from hailwind.operators.deduplication import get_latest_per_key
from hailwind.operators.sequences import (
    with_lag_columns,
    with_running_maximum,
    with_running_totals,
)
from hailwind.plans.orders.extract import RECORD_KEY
from hailwind.session import materialize_to_parquet
from hailwind.sources.merge_table import MergeTable

log = logging.getLogger(__name__)

_SCHEMA = (
    "order_id bigint, driver_id bigint, status string, fare_amount double, "
    "updated_at timestamp_ntz, feed_id bigint, page_no int, record_no int"
)
_TRACKED_COLUMNS = ("driver_id", "status", "fare_amount")
_VERSION_KEY = ["order_id", "updated_at"]
# Partition by ranges of 2**24 ids, so a batch of recent orders touches only a few partitions.
_RANGE_BITS = 24


class OrderTable:
    """The latest version of each order. Extracts may be replayed or arrive out of order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(
            spark, path, _SCHEMA, shiftright("order_id", _RANGE_BITS)
        )

    def merge(self, batch: DataFrame) -> int:
        """Upsert an extract's order fields and return the count of records with no order id.

        The most recently updated version replaces the whole row; ties go to the record listed last.
        """
        versions, dropped_count = _materialize_valid_records(
            batch, isnotnull("order_id"), "an order id"
        )
        order_by = ["updated_at", *RECORD_KEY]
        self._table.merge(
            versions, lambda rows: get_latest_per_key(rows, ["order_id"], order_by)
        )
        return dropped_count

    def read(self) -> DataFrame:
        """Return one row per order, with the feed that delivered its latest version."""
        return self._table.read().drop("page_no", "record_no")


class OrderHistory:
    """SCD Type 2 history of each order's driver, status and fare.

    Unchanged records are also stored, without a version number: a late-arriving record may land
    just before one, making it a new version. Batches can thus be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{_SCHEMA}, version_no int, valid_to timestamp_ntz"
        self._table = MergeTable(
            spark, path, schema, shiftright("order_id", _RANGE_BITS)
        )

    def merge(self, batch: DataFrame) -> int:
        """Merge an extract's order fields and return the count of records missing an id or timestamp.

        Records with the same order id and timestamp are deduplicated, keeping the one listed last.
        """
        has_version_key = isnotnull("order_id") & isnotnull("updated_at")
        records, dropped_count = _materialize_valid_records(
            batch, has_version_key, "an order id or a readable time"
        )
        unversioned = records.withColumns(
            {"version_no": lit(None), "valid_to": lit(None)}
        )
        self._table.merge(unversioned, _with_versions)
        return dropped_count

    def read(self) -> DataFrame:
        """Return one row per version. ``valid_to`` is null for the current version."""
        versions = self._table.read().filter(col("version_no").isNotNull())
        valid_from = col("updated_at").alias("valid_from")
        return versions.select(
            "order_id", "version_no", *_TRACKED_COLUMNS, valid_from, "valid_to"
        )


def _materialize_valid_records(
    batch: DataFrame, condition: Column, requirement: str
) -> tuple[DataFrame, int]:
    """Materialize a batch's valid records and count the invalid ones in a single pass."""
    parsed = batch.withColumn("updated_at", expr(parse_utc_timestamp("updated_at")))
    observer = RowCountObserver(parsed, {"left_out": ~condition})
    valid_records = materialize_to_parquet(observer.rows.filter(condition))
    if dropped_count := observer.counts()["left_out"]:
        log.warning("Left out %d records without %s", dropped_count, requirement)
    return valid_records, dropped_count


def _with_versions(rows: DataFrame) -> DataFrame:
    """Recompute ``version_no`` and ``valid_to``. Each step works on slices to tolerate key skew."""
    records = get_latest_per_key(
        rows.drop("version_no", "valid_to"), _VERSION_KEY, RECORD_KEY
    )
    with_state = materialize_to_parquet(records).withColumn(
        "state", struct(*_TRACKED_COLUMNS)
    )
    lagged = with_lag_columns(with_state, ["order_id"], ["updated_at"], ["state"])
    is_change = ~col("state").eqNullSafe(col("previous_state"))
    flagged = materialize_to_parquet(
        lagged.select(
            *records.columns,
            is_change.cast("long").alias("change_no"),
            isnull("previous_state").alias("is_first"),
        )
    )

    changes = with_running_totals(
        flagged.filter(col("change_no") > 0), _VERSION_KEY, ["change_no"]
    )
    changes = materialize_to_parquet(
        changes.withColumn("first_no", when(col("is_first"), col("change_no")))
    )
    end_times = changes.selectExpr(
        "order_id", "change_no - 1 AS change_no", "updated_at AS valid_to"
    )
    versions = (
        with_running_maximum(changes, _VERSION_KEY, ["first_no"])
        .withColumn("version_no", col("change_no") - col("first_no") + 1)
        .join(end_times, ["order_id", "change_no"], "left")
    )
    return versions.unionByName(
        flagged.filter(col("change_no") == 0), allowMissingColumns=True
    )
