"""Serializes and parses posts as keyless messages that hold one JSON object each."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, to_json, when

from hailwind.functions.columns import record
from hailwind.functions.conversions import parse_utc_timestamp
from hailwind.functions.json_values import parse_text_fields
from hailwind.functions.text import utf8_text
from hailwind.functions.times import format_iso_timestamp
from hailwind.operators.caching import with_pushdown_barrier
from hailwind.sources.topics import DEFAULT_PARTITIONS

MESSAGE_FIELDS = ("user", "text", "location", "timestamp")
POST_SCHEMA = (
    "msg_partition int, msg_offset bigint, user_name string, tweet_text string, "
    "location string, tweet_timestamp timestamp_ntz"
)


class Malformed(StrEnum):
    """Policy for handling a message that is not a single JSON object."""

    KEEP = "keep"
    DROP = "drop"
    FAIL = "fail"


class MalformedPostError(ValueError):
    """Raised for a malformed message under the ``FAIL`` policy."""


def encode_posts(
    posts: DataFrame, num_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Serialize each post to a message, hash-partitioned by id. Nulls are written as JSON null."""
    payload = record(
        user=col("user_name"),
        text=col("tweet_text"),
        location=col("user_location"),
        timestamp=format_iso_timestamp(col("tweet_timestamp")),
    )
    return posts.select(
        "post_id",
        lit(None).cast("binary").alias("msg_key"),
        to_json(payload, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
        pmod(F.hash("post_id"), lit(num_partitions)).alias("msg_partition"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into the ``POST_SCHEMA`` columns, ``is_malformed`` and ``corrupt_record``.

    A malformed message yields nulls and keeps its payload in ``corrupt_record``. Missing fields
    and unparseable timestamps yield null without marking the message as malformed.
    """
    is_malformed = col("post").isNull()
    return (
        messages.withColumn("payload", utf8_text(col("msg_value")))
        .withColumn("post", parse_text_fields(col("payload"), MESSAGE_FIELDS))
        .select(
            "msg_partition",
            "msg_offset",
            col("post.user").alias("user_name"),
            col("post.text").alias("tweet_text"),
            col("post.location").alias("location"),
            expr(parse_utc_timestamp("post.timestamp")).alias("tweet_timestamp"),
            is_malformed.alias("is_malformed"),
            when(is_malformed, coalesce("payload", lit(""))).alias("corrupt_record"),
        )
    )


def apply_malformed_policy(parsed: DataFrame, policy: Malformed) -> DataFrame:
    """Keep malformed rows, drop them, or raise :class:`MalformedPostError` if any exist."""
    policy = Malformed(policy)
    if policy is Malformed.DROP:
        parsed = with_pushdown_barrier(parsed).filter(~col("is_malformed"))
    elif policy is Malformed.FAIL:
        malformed = parsed.filter("is_malformed").select("msg_partition", "msg_offset")
        if (row := malformed.first()) is not None:
            raise MalformedPostError(
                f"Malformed post in partition {row.msg_partition} at offset {row.msg_offset}"
            )
    return parsed.drop("is_malformed")
