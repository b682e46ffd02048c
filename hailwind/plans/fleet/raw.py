"""The raw ping table, which stores records as received, and its typed view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_parse_json

from hailwind.functions.conversions import (
    millis_to_utc_timestamp,
    to_double,
    parse_utc_timestamp,
    to_bigint,
)
from hailwind.sources.batch_tables import BatchTable
from hailwind.sources.warehouse import Warehouse

RAW_TABLE = "raw_pings"
RAW_SCHEMA = "record_metadata variant, record_content variant"
FLAT_VIEW = "flat_pings"


def define_raw_table(warehouse: Warehouse, replace: bool = False) -> BatchTable:
    """Declare the raw table, partitioned by message creation date."""
    create_time_expr = millis_to_utc_timestamp(to_bigint(_CREATE_TIME_JSON))
    return BatchTable(warehouse, RAW_TABLE, RAW_SCHEMA, expr(create_time_expr), replace)


def as_variants(raw_records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the two raw columns as variants, parsing them if they are JSON strings."""
    column_types = dict(raw_records.dtypes)
    return raw_records.select(
        *(
            try_parse_json(name).alias(name) if column_types[name] == "string" else name
            for name in ("record_metadata", "record_content")
        ),
        *extra_columns,
    )


def flatten(raw_records: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each raw record into six typed columns, followed by ``extra_columns``.

    Missing or unparseable values become null instead of raising an error.
    """
    text_fields = as_variants(raw_records, *extra_columns).selectExpr(
        *_FIELD_TEXT_EXPRS, *extra_columns
    )
    return text_fields.selectExpr(*_TYPED_COLUMN_EXPRS, *extra_columns)


def define_flat_view(warehouse: Warehouse) -> DataFrame:
    """Create a view that applies the :func:`flatten` projection to the raw table's current rows."""
    subquery = f"SELECT {', '.join(_FIELD_TEXT_EXPRS)} FROM {warehouse.name(RAW_TABLE)}"
    query = f"SELECT {', '.join(_TYPED_COLUMN_EXPRS)} FROM ({subquery})"
    return warehouse.define_view(FLAT_VIEW, query, reads=[RAW_TABLE])


def extract_raw_fields(raw_records: DataFrame) -> DataFrame:
    """Extract message metadata and payload fields, leaving the ping timestamp as a string."""
    return raw_records.selectExpr(
        "record_metadata:partition::int AS msg_partition",
        "record_metadata:offset::bigint AS msg_offset",
        "record_metadata:key::string AS msg_key",
        "record_metadata:CreateTime::bigint AS create_time_ms",
        "record_content:driver_id::bigint AS driver_id",
        "record_content:latitude::double AS latitude",
        "record_content:longitude::double AS longitude",
        "record_content:speed_mph::double AS speed_mph",
        "record_content:heading::double AS heading",
        "record_content:timestamp::string AS ping_time_text",
    )


_CREATE_TIME_JSON = "to_json(try_variant_get(record_metadata, '$.CreateTime'))"
# Casting via a string handles numbers and numeric strings alike and rejects all other values.
_FIELD_TEXT_EXPRS = (
    *(
        f"""btrim(to_json(try_variant_get(record_content, '$.{name}')), '"') AS {name}_text"""
        for name in ("driver_id", "latitude", "longitude", "speed_mph")
    ),
    "try_variant_get(record_content, '$.timestamp', 'string') AS timestamp_text",
    f"{_CREATE_TIME_JSON} AS create_time_json",
)
_TYPED_COLUMN_EXPRS = (
    f"{to_bigint('driver_id_text')} AS driver_id",
    f"{to_double('latitude_text')} AS latitude",
    f"{to_double('longitude_text')} AS longitude",
    f"{to_double('speed_mph_text')} AS speed_mph",
    f"{parse_utc_timestamp('timestamp_text')} AS ping_timestamp",
    f"{millis_to_utc_timestamp(to_bigint('create_time_json'))} AS kafka_ingest_time",
)
