"""Serialization of pings as Avro messages with a schema id header, keyed by driver."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    pmod,
    struct,
    to_variant_object,
    when,
)

from hailwind.functions.avro import AvroField, AvroSchema, from_avro, to_avro
from hailwind.functions.columns import any_of, record
from hailwind.functions.conversions import parse_utc_timestamp
from hailwind.functions.frames import frame_body, frame_schema_id, add_frame_header
from hailwind.functions.numbers import finite_or_null
from hailwind.functions.text import utf8_text
from hailwind.functions.times import epoch_millis, format_iso_timestamp
from hailwind.operators.caching import RowCountObserver
from hailwind.sources.topics import DEFAULT_PARTITIONS, Topic

log = logging.getLogger(__name__)

# Registered ping schemas by id. Newer devices use schema 2.
PING_SCHEMA = (
    AvroField("driver_id", "int"),
    AvroField("latitude", "double"),
    AvroField("longitude", "double"),
    AvroField("speed_mph", "double"),
    AvroField("timestamp", "string"),
)
PING_SCHEMA_ID = 1
PING_SCHEMAS = {
    PING_SCHEMA_ID: PING_SCHEMA,
    2: (*PING_SCHEMA, AvroField("heading", "double", optional=True)),
}

SchemasById = Mapping[int, AvroSchema]


def rejection_reason() -> Column:
    """Return why a ping fails schema validation, or null if it passes. Plausibility is not checked."""
    return coalesce(
        *(
            when(condition, reason)
            for reason, condition in _rejection_conditions().items()
        )
    )


def encode_pings(
    pings: DataFrame, num_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Encode each schema-valid ping as a message, partitioned by driver."""
    key = col("driver_id").cast("string").cast("binary")
    payload = struct(
        "driver_id",
        "latitude",
        "longitude",
        "speed_mph",
        format_iso_timestamp(col("ping_timestamp"), zone="+00:00").alias("timestamp"),
    )
    return pings.filter(rejection_reason().isNull()).select(
        "ping_id",
        key.alias("msg_key"),
        add_frame_header(PING_SCHEMA_ID, to_avro(payload, PING_SCHEMA)).alias(
            "msg_value"
        ),
        pmod(crc32(key), lit(num_partitions)).cast("int").alias("msg_partition"),
    )


def publish_pings(
    pings: DataFrame, topic: Topic, num_partitions: int = DEFAULT_PARTITIONS
) -> dict[str, int]:
    """Publish schema-valid pings, then log and return rejection counts by reason."""
    conditions = {
        reason: col("refusal") == reason for reason in _rejection_conditions()
    }
    observer = RowCountObserver(
        pings.withColumn("refusal", rejection_reason()), conditions
    )
    topic.publish(encode_pings(observer.rows, num_partitions))
    rejection_counts = {
        reason: count for reason, count in observer.counts().items() if count
    }
    for reason, count in sorted(rejection_counts.items()):
        log.warning("Refused %d pings: %s", count, reason)
    return rejection_counts


def decode_messages(
    messages: DataFrame, schemas: SchemasById = PING_SCHEMAS
) -> DataFrame:
    """Add ``schema_id``, ``decode_status`` and one ``record_<id>`` struct per known schema.

    The status is 'no_value', 'unframed', 'unknown_schema', 'bad_body' or 'ok'. The matching struct
    is populated only when the status is 'ok'. Malformed messages never fail the job.
    """
    value = col("msg_value")
    schema_id = col("schema_id")
    record_columns = {
        f"record_{known_id}": from_avro(
            when(schema_id == known_id, frame_body(value)), schema
        )
        for known_id, schema in schemas.items()
    }
    status = (
        when(value.isNull(), "no_value")
        .when(schema_id.isNull(), "unframed")
        .when(~schema_id.isin(list(schemas)), "unknown_schema")
        .when(any_of(col(name).isNotNull() for name in record_columns), "ok")
        .otherwise("bad_body")
    )
    with_schema_id = messages.withColumn("schema_id", frame_schema_id(value))
    return with_schema_id.withColumns(record_columns).withColumn(
        "decode_status", status
    )


def to_typed_pings(
    decoded: DataFrame, schemas: SchemasById = PING_SCHEMAS
) -> DataFrame:
    """Convert each row from :func:`decode_messages` to a typed ping without validating it."""
    fields_per_schema = [
        _field_values(schema_id, schema) for schema_id, schema in schemas.items()
    ]

    def coalesce_field(name: str) -> Column:
        return coalesce(*(fields.get(name, lit(None)) for fields in fields_per_schema))

    return decoded.withColumn("time_text", coalesce_field("timestamp")).select(
        "msg_partition",
        "msg_offset",
        utf8_text(col("msg_key")).alias("msg_key"),
        "decode_status",
        "schema_id",
        coalesce_field("driver_id").cast("bigint").alias("driver_id"),
        *(
            coalesce_field(name).alias(name)
            for name in ("latitude", "longitude", "speed_mph", "heading")
        ),
        expr(parse_utc_timestamp("time_text")).alias("ping_timestamp"),
    )


def to_raw_records(
    decoded: DataFrame, schemas: SchemasById = PING_SCHEMAS
) -> DataFrame:
    """Convert the 'ok' rows from :func:`decode_messages` to the raw table's two variant columns."""
    metadata = record(
        topic=col("topic"),
        partition=col("msg_partition"),
        offset=col("msg_offset"),
        key=utf8_text(col("msg_key")),
        CreateTime=epoch_millis(col("msg_time")),
    )
    payloads = [
        when(
            col("schema_id") == schema_id,
            to_variant_object(record(**_field_values(schema_id, schema))),
        )
        for schema_id, schema in schemas.items()
    ]
    return decoded.filter(col("decode_status") == "ok").select(
        to_variant_object(metadata).alias("record_metadata"),
        coalesce(*payloads).alias("record_content"),
    )


def _rejection_conditions() -> dict[str, Column]:
    required_columns = (
        "driver_id",
        "latitude",
        "longitude",
        "speed_mph",
        "ping_timestamp",
    )
    null_checks = {
        f"{name} is missing": col(name).isNull() for name in required_columns
    }
    return null_checks | {
        "driver_id exceeds 32 bits": col("driver_id").try_cast("int").isNull()
    }


def _field_values(schema_id: int, schema: AvroSchema) -> dict[str, Column]:
    """Return a decoded record's fields as JSON-compatible values."""
    converters = {"string": utf8_text, "double": finite_or_null}
    decoded = col(f"record_{schema_id}")
    return {
        field.name: converters.get(field.type, lit)(decoded[field.name])
        for field in schema
    }
