"""Reconcile the raw table with its topic to find messages lost or duplicated during ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from hailwind.operators.sequences import summarize_runs
from hailwind.plans.fleet.messages import PING_SCHEMAS, SchemasById, decode_messages
from hailwind.plans.fleet.raw import extract_raw_fields
from hailwind.session import materialize_to_parquet
from hailwind.sources.topics import MESSAGE_ID


def reconcile(
    messages: DataFrame, raw_records: DataFrame, schemas: SchemasById = PING_SCHEMAS
) -> DataFrame:
    """Return one row per run of consecutive messages with the same ``status`` in a partition.

    The status is 'undecodable' if decoding fails, 'stored' if the message is in the table once and
    'doubled' if it is duplicated. A missing message is 'lost' if a later offset in its partition has
    landed, and 'waiting' otherwise. Offset gaps do not end a run. Neither input is modified.
    """
    is_decodable = (col("decode_status") == "ok").alias("readable")
    published = decode_messages(messages, schemas).select(
        *MESSAGE_ID, "msg_time", is_decodable
    )
    landed = extract_raw_fields(raw_records).select(*MESSAGE_ID, lit(1).alias("copy"))
    copy_counts = materialize_to_parquet(
        published.unionByName(landed, allowMissingColumns=True)
        .groupBy(*MESSAGE_ID)
        .agg(
            F.min("msg_time").alias("msg_time"),
            F.max("readable").alias("readable"),
            count("copy").alias("copies"),
        )
    )
    offset = col("msg_offset")
    copies = col("copies")
    max_landed_offset = F.max(offset).alias("last_landed")
    max_offsets = (
        copy_counts.filter(copies > 0).groupBy("msg_partition").agg(max_landed_offset)
    )
    status = (
        when(~col("readable"), "undecodable")
        .when(copies == 1, "stored")
        .when(copies > 1, "doubled")
        .when(offset < col("last_landed"), "lost")
        .otherwise("waiting")
    )
    # Safe to broadcast: there is at most one row per topic partition.
    with_max_offset = copy_counts.dropna(subset="readable").join(
        broadcast(max_offsets), "msg_partition", "left"
    )
    runs = summarize_runs(
        with_max_offset.withColumn("status", status),
        key=["msg_partition"],
        order=["msg_offset", "status"],
        member=lit(True),
        linked=col("previous_status") == col("status"),
        measures={
            "last_offset": (F.max, offset),
            "messages": (F.sum, lit(1)),
            "oldest_time": (F.min, col("msg_time")),
        },
    )
    return runs.select(
        "msg_partition",
        col("first.msg_offset").alias("first_offset"),
        "last_offset",
        "first.status",
        "messages",
        "oldest_time",
    )
