"""Audits of topic messages, including malformed ones, and of their delivery to a table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    length,
    lit,
    shiftright,
    zeroifnull,
)

from hailwind.functions.frames import frame_schema_id, frame_status

# Offsets are unique within a partition, so a block holds at most 2**_OFFSET_BLOCK_BITS messages.
_OFFSET_BLOCK_BITS = 16


def audit_frames(messages: DataFrame) -> DataFrame:
    """Count message keys and values by frame header status and schema id.

    This surfaces messages that would crash a consumer that expects a valid header.
    """
    payloads = messages.selectExpr(
        "msg_time", "msg_key AS key", "msg_value AS value"
    ).unpivot("msg_time", ["key", "value"], "side", "data")
    data = col("data")
    return payloads.groupBy(
        "side",
        frame_status(data).alias("frame_status"),
        frame_schema_id(data).alias("schema_id"),
    ).agg(
        count("*").alias("messages"),
        F.sum(zeroifnull(length(data))).alias("total_bytes"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )


def audit_partitions(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report volume, offset gaps and keys split across partitions for each topic partition.

    Gaps suggest lost messages. Split keys suggest a producer that breaks per-key ordering.
    """
    topic_dfs = (
        df.withColumn("source_table", lit(name)) for name, df in topics.items()
    )
    partition_cols = ["source_table", "msg_partition"]
    messages = reduce(
        DataFrame.union,
        (
            df.select(*partition_cols, "msg_offset", "msg_key", "msg_value")
            for df in topic_dfs
        ),
    )
    report = _summarize_offsets(messages, partition_cols).join(
        _summarize_keys(messages, partition_cols), partition_cols, "left"
    )
    return report.fillna(0, ["key_count", "split_keys"])


def audit_delivery(sink_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarize the offsets stored in a sink table per topic partition, plus any ``extra_aggs``.

    The stored messages have no duplicates if and only if ``stored_rows`` equals
    ``distinct_offsets``.
    """
    return sink_df.groupBy("msg_partition").agg(
        count("*").alias("stored_rows"),
        count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        *extra_aggs,
    )


def _summarize_offsets(messages: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Find offset gaps in two stages: within each offset block, then between blocks."""
    offset_ranges = messages.select(
        *partition_cols,
        shiftright("msg_offset", _OFFSET_BLOCK_BITS).alias("block"),
        lit(1).alias("messages"),
        zeroifnull(length("msg_value")).alias("value_bytes"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        lit(0).alias("largest_gap"),
    )
    summary_df = _merge_offset_ranges(
        _merge_offset_ranges(offset_ranges, [*partition_cols, "block"]), partition_cols
    )
    missing_count = col("last_offset") - col("first_offset") - (col("messages") - 1)
    return summary_df.select(
        *summary_df.columns[:-1], missing_count.alias("missing_offsets"), "largest_gap"
    )


def _merge_offset_ranges(offset_ranges: DataFrame, group_cols: list[str]) -> DataFrame:
    previous_end = lag("last_offset").over(
        Window.partitionBy(*group_cols).orderBy("first_offset")
    )
    return (
        offset_ranges.withColumn("gap", col("first_offset") - previous_end - 1)
        .groupBy(*group_cols)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.max(greatest("gap", "largest_gap")).alias("largest_gap"),
        )
    )


def _summarize_keys(messages: DataFrame, partition_cols: list[str]) -> DataFrame:
    keys = (
        messages.filter(col("msg_key").isNotNull())
        .select(*partition_cols, "msg_key")
        .distinct()
    )
    partitions_per_key = count("*").over(Window.partitionBy("source_table", "msg_key"))
    return (
        keys.withColumn("is_split", partitions_per_key > 1)
        .groupBy(*partition_cols)
        .agg(count("*").alias("key_count"), count_if("is_split").alias("split_keys"))
    )
