"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``.

Both table types read and write only the partitions affected by a load, so the cost per load does
not grow with table history. Neither supports concurrent writers.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, hour, lit, pmod, to_date, unix_date
from pyspark.sql.types import StructType

from hailwind.operators.deduplication import drop_existing_keys
from hailwind.sources.table_folder import BatchId, TableFolder, TableState

# Partition IDs wrap around at this limit (a few years of hourly partitions), so bad timestamps
# cannot create an unbounded number of directories.
MAX_PARTITIONS = 2**15

_PARTITION_COLUMN = "part"
_NULL_TIME_PARTITIONS = 16


def by_day(timestamp_column: str) -> Column:
    """Return a daily partition expression for a timestamp column."""
    return unix_date(to_date(timestamp_column))


def by_hour(timestamp_column: str) -> Column:
    """Return an hourly partition expression for a timestamp column."""
    return by_day(timestamp_column).cast("long") * 24 + hour(timestamp_column)


class _PartitionedTable:
    """A table partitioned by the integer expression ``partition`` (default: a single partition)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ) -> None:
        self._spark = spark
        self._files = TableFolder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._is_split = partition is not None
        partition_id = pmod(
            lit(partition if self._is_split else 0), lit(MAX_PARTITIONS)
        )
        self._partition = coalesce(partition_id, self._partition_for_null()).cast("int")

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partition IDs of the rows in ``df``, treating missing columns as null."""
        partitions_df = df.to(self._schema).select(self._partition).distinct()
        return {partition_id for (partition_id,) in partitions_df.collect()}

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the table's current rows, optionally restricted to the given partitions."""
        if not self._files.state():
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._files.read(
            None if partition_ids is None else _names(partition_ids)
        ).drop(_PARTITION_COLUMN)

    def _partition_for_null(self) -> Column:
        return lit(-1)

    def _declare(self) -> TableState:
        return self._files.declare(
            StructType(list(self._schema)).add(_PARTITION_COLUMN, "integer"),
            _PARTITION_COLUMN,
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column and, if partitioned, rebalance to limit small files and skew."""
        partitioned_df = df.to(self._schema).withColumn(
            _PARTITION_COLUMN, self._partition
        )
        return (
            partitioned_df.hint("rebalance", _PARTITION_COLUMN)
            if self._is_split
            else partitioned_df
        )


class DistinctTable(_PartitionedTable):
    """An append-only table that deduplicates rows on write."""

    def add(self, df: DataFrame) -> None:
        """Append the distinct rows not already in the table, using null-safe equality."""
        self._declare()
        self._files.finish_append()
        incoming_df = df.to(self._schema)
        new_df = incoming_df.distinct()
        affected_partitions = self.partitions_of(incoming_df)
        if self._files.partitions(_names(affected_partitions)):
            new_df = drop_existing_keys(
                new_df, self.read(affected_partitions), incoming_df.columns
            )
        self._files.append(self._placed(new_df))

    def _partition_for_null(self) -> Column:
        """Hash-partition rows with a null timestamp, which never age out, to keep lookups small."""
        return -1 - pmod(F.hash(*self._schema.names), lit(_NULL_TIME_PARTITIONS))


class MergeTable(_PartitionedTable):
    """A table that is updated through atomic merges.

    A DataFrame from :meth:`read` stays valid through the next merge, but not the one after.
    """

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: BatchId | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing rows + changes_df)``.

        An already merged ``batch_id`` is skipped, so ``merge_fn`` can safely sum counts. It must
        not move a row outside the affected partitions. ``changes_df`` is evaluated twice.
        """
        if self._declare().has(batch_id) or not (
            affected_partitions := self.partitions_of(changes_df)
        ):
            return
        merged_df = merge_fn(
            changes_df.to(self._schema).union(self.read(affected_partitions))
        )
        self._files.replace_partitions(
            _names(affected_partitions), self._placed(merged_df), batch_id
        )


def _names(partition_ids: Collection[int]) -> list[str]:
    return [f"{_PARTITION_COLUMN}={partition_id}" for partition_id in partition_ids]
