"""Validate semi-structured records against the required fields of an Avro schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    is_variant_null,
    try_variant_get,
    when,
)

from hailwind.functions.avro import SPARK_TYPES, AvroField, AvroSchema
from hailwind.functions.columns import any_of, record
from hailwind.functions.json_values import json_number, json_string, json_whole_number
from hailwind.operators.caching import with_pushdown_barrier

FIELD_STATUSES = ("ok", "absent", "null", "wrong_type")


def flag_records(df: DataFrame, payload_col: str, schema: AvroSchema) -> DataFrame:
    """Add ``field_status``, with one of ``FIELD_STATUSES`` per required field, and ``is_failing``.

    Only presence and type are checked, not whether a value is plausible. Extra fields are allowed.
    """
    required_fields = [field for field in schema if not field.optional]
    statuses = record(
        **{
            field.name: _field_status(col(payload_col), field)
            for field in required_fields
        }
    )
    is_failing = any_of(
        col("field_status")[field.name] != "ok" for field in required_fields
    )
    return df.withColumn("field_status", statuses).withColumn("is_failing", is_failing)


def count_field_statuses(
    df: DataFrame, payload_col: str, schema: AvroSchema
) -> DataFrame:
    """Return one row per required field with counts by status and the total of failing records."""
    flags_df = flag_records(df, payload_col, schema).select(
        "field_status", "is_failing"
    )
    field_counts = [
        record(
            field_name=name,
            **{
                f"{s}_count": count_if(col("field_status")[name] == s)
                for s in FIELD_STATUSES
            },
            failing_records=count_if("is_failing"),
        )
        for name in flags_df.schema["field_status"].dataType.names
    ]
    return (
        with_pushdown_barrier(flags_df)
        .agg(array(*field_counts).alias("fields"))
        .select(inline("fields"))
    )


def _field_status(payload: Column, field: AvroField) -> Column:
    value = try_variant_get(payload, f"$.{field.name}", "variant")
    if field.type == "string":
        typed_value = json_string(value)
    elif field.type == "double":
        typed_value = json_number(value)
    else:
        typed_value = json_whole_number(value).try_cast(SPARK_TYPES[field.type])
    return (
        when(typed_value.isNotNull(), "ok")
        .when(value.isNull(), "absent")
        .when(is_variant_null(value), "null")
        .otherwise("wrong_type")
    )
