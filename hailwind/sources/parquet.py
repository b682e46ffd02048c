"""Parquet helpers for batch reads, streaming reads and sorted exports."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hailwind.operators.joins import lookup_join
from hailwind.session import checkpoint_dataframe
from hailwind.sources.files import StoragePath

# Spark pads part file numbers to five digits; beyond that, files no longer sort correctly by name.
_MAX_SORTED_FILE_COUNT = 100_000
_PARTITION_BYTES = 128 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def scan_parquet(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    max_rows: int | None = None,
    order: Sequence[str] = ("_metadata.file_path", "_metadata.row_index"),
) -> DataFrame:
    """Read the given columns (default: all) of the first ``max_rows`` rows (None or 0: all).

    The limit is applied after sorting by ``order``, which defaults to file path and row index.
    """
    df = spark.read.parquet(path)
    if max_rows:
        df = df.orderBy(*order).limit(max_rows)
    return df.select(*columns) if columns else df


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream.

    By default, a backlog is processed in micro-batches sized by the session's shuffle partition
    count, which bounds how much data is cached per batch and reprocessed after a failure.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    # The default maxFileAge would skip files moved in with a modification time over a week old.
    reader = reader.options(maxFileAge="36500d", **(options or {}))
    reader = reader.option(
        "maxBytesPerTrigger", _shuffle_partitions(spark) * _PARTITION_BYTES
    )
    if StoragePath(spark, path).is_file():
        # The file source accepts only directories and globs, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append to a plain Parquet directory without committing files left by a killed job.

    Hadoop's committer stages files under the application attempt ID, which is always 0 in Spark.
    A random attempt ID gives this write its own staging directory.
    """
    committer_options = {
        "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
    }
    df.write.options(**committer_options).parquet(path, mode="append")


def write_sorted(df: DataFrame, path: str, order: Sequence[Column | str]) -> None:
    """Write to a new directory whose files, read in name order, are sorted by ``order``."""
    if _shuffle_partitions(df.sparkSession) > _MAX_SORTED_FILE_COUNT:
        sorted_df = df.repartitionByRange(
            _MAX_SORTED_FILE_COUNT, *order
        ).sortWithinPartitions(*order)
    else:
        sorted_df = df.orderBy(*order)
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)


def read_with_row_numbers(
    spark: SparkSession, path: str, output_column: str
) -> DataFrame:
    """Read a directory and add 1-based row numbers, ordered by file name and row index.

    Row numbers come from cumulative per-file row counts, which avoids a global sort of the data.
    """
    df = spark.read.parquet(path).select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    # This unpartitioned window processes only one row per file.
    row_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets_df = checkpoint_dataframe(
        df.groupBy("_file").count().select("_file", row_offset.alias("_before"))
    )
    row_number = col("_before") + col("_row") + 1
    return (
        lookup_join(df, offsets_df, "_file")
        .withColumn(output_column, row_number)
        .drop(*offsets_df.columns, "_row")
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
