"""Idempotent table sinks for streaming micro-batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StructType

from hailwind.functions.columns import all_of
from hailwind.functions.times import utc_now
from hailwind.operators.deduplication import drop_existing_keys
from hailwind.sources.table_folder import BatchId, BatchRange
from hailwind.sources.warehouse import Warehouse

INGEST_DATE_COLUMN = "ingest_date"
BATCH_COLUMNS = ("reader_id", "batch_no", INGEST_DATE_COLUMN)


class BatchSink(Protocol):
    """A streaming sink. Batch writes must be idempotent."""

    def write(self, df: DataFrame, batch: BatchId) -> None:
        """Write the rows of one batch."""

    def read(self) -> DataFrame:
        """Return all rows written so far."""


class BatchTable:
    """A warehouse table with one partition per ``ingest_date``, regardless of the batch count.

    The date is derived from ``ingest_time``, which defaults to the write time. Each batch is
    staged and committed only once complete, so neither queries nor streams on the table's
    files read a row twice.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        schema: str,
        ingest_time: Column | None = None,
        replace: bool = False,
    ) -> None:
        self._warehouse = warehouse
        self._table = table
        self._names = StructType.fromDDL(schema).names
        self._date = to_date(utc_now() if ingest_time is None else ingest_time)
        table_schema = (
            f"{schema}, reader_id string, batch_no bigint, {INGEST_DATE_COLUMN} date"
        )
        warehouse.declare(
            table, table_schema, partition_by=INGEST_DATE_COLUMN, replace=replace
        )

    def write(self, df: DataFrame, batch: BatchId) -> None:
        with_metadata = self._marked(df, batch)
        self._warehouse.append(self._table, with_metadata, batch)

    def write_each(self, df: DataFrame, batches: BatchRange) -> None:
        """Compute multiple batches in parallel and commit them in order."""
        with_metadata = self._marked(df, batches)
        self._warehouse.append_each(self._table, with_metadata, batches)

    def read(self, with_batches: bool = False) -> DataFrame:
        """Read the table, optionally including the ``BATCH_COLUMNS`` metadata."""
        df = self._warehouse.read(self._table)
        return df if with_batches else df.drop(*BATCH_COLUMNS)

    def _marked(self, df: DataFrame, batch: BatchId | BatchRange) -> DataFrame:
        with_metadata = df.withColumns(
            {**_marks(batch), INGEST_DATE_COLUMN: self._date}
        )
        return with_metadata.select(*self._names, *BATCH_COLUMNS)


@dataclass(frozen=True)
class ConnectorTable:
    """An existing external table, accessed through a Spark connector such as ``jdbc``.

    Only columns in the target schema are written. If these include ``reader_id``, ``batch_no``
    and a ``key`` that is unique within a batch, a retry appends only the missing rows.
    Otherwise ``write`` raises ``ValueError``, unless ``at_least_once`` is set to allow
    duplicates on retry.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(repr=False)
    key: Sequence[str] = ("msg_partition", "msg_offset")
    at_least_once: bool = False

    def read(self) -> DataFrame:
        """Scan the table. Downstream filters and projections are pushed down to the connector."""
        return self.spark.read.format(self.format).options(**self.options).load()

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name even if the connector resolves them by position."""
        aligned = df.select(*self.read().columns)
        aligned.write.format(self.format).options(**self.options).save(mode="append")

    def write(self, df: DataFrame, batch: BatchId) -> None:
        target = self.read()
        batch_metadata = _marks(batch)
        target_columns = {name.lower() for name in target.columns}
        missing_columns = [
            name
            for name in (*batch_metadata, *self.key)
            if name.lower() not in target_columns
        ]
        if missing_columns and not self.at_least_once:
            raise ValueError(
                f"The target lacks {missing_columns}, so a retried batch would be stored twice; "
                "add these columns, or ask for at-least-once delivery"
            )
        if not missing_columns:
            existing_rows = target.filter(
                all_of(col(name) == value for name, value in batch_metadata.items())
            )
            df = (
                df
                if existing_rows.isEmpty()
                else drop_existing_keys(df, existing_rows, self.key)
            )
        self.append(df.withColumns(batch_metadata))


def _marks(batch: BatchId | BatchRange) -> dict[str, Column]:
    return {
        "reader_id": lit(batch.reader_id),
        "batch_no": lit(batch.number).cast("long"),
    }
