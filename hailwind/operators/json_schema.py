"""JSON schema inference over all records, without sampling."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    lower,
    size,
    sort_array,
    when,
)

from hailwind.functions.json_values import json_kind

# Maximum number of fields promoted to typed columns. Tables also keep the full record as a variant.
MAX_COLUMNS = 256

_MAX_SAFE_INTEGER = 2**53


@dataclass(frozen=True)
class FieldProfile:
    """A field's name, its inferred type, and which types can store its integers losslessly."""

    name: str
    kind: str
    fits_bigint: bool
    fits_double: bool


def profile_fields(
    df: DataFrame, fields: Column, ignore_case: bool = False
) -> DataFrame:
    """Return the inferred type and the non-null and null counts for each key in the ``fields`` map.

    If all non-null values share a JSON type, that type is used. Otherwise it is 'number' for a mix
    of integers and other numbers, 'mixed' for any other mix, or 'unknown' if all values are null.
    """
    value = col("value")
    int_value = when(col("kind") == "integer", value.try_cast("bigint")).otherwise(0)
    is_safe_integer = col("whole").between(-_MAX_SAFE_INTEGER, _MAX_SAFE_INTEGER)
    type_stats_df = (
        df.select(explode_outer(fields).alias("field_name", "value"))
        .filter(col("field_name").isNotNull())
        .withColumn(
            "field_name", lower("field_name") if ignore_case else col("field_name")
        )
        .withColumn("kind", json_kind(value))
        .withColumn("whole", int_value)
        .groupBy("field_name", "kind")
        .agg(
            count("*").alias("records"),
            (count("whole") == count("*")).alias("fits_bigint"),
            (count_if(is_safe_integer) == count("*")).alias("fits_double"),
        )
    )
    is_not_null = col("kind") != "null"
    json_types = sort_array(collect_list(when(is_not_null, col("kind"))))
    return type_stats_df.groupBy("field_name").agg(
        when(size(json_types) == 0, "unknown")
        .when(size(json_types) == 1, json_types[0])
        .when(json_types == lit(["integer", "number"]), "number")
        .otherwise("mixed")
        .alias("inferred_type"),
        F.sum(when(is_not_null, col("records")).otherwise(0)).alias("filled_count"),
        F.sum(when(is_not_null, 0).otherwise(col("records"))).alias("null_count"),
        bool_and("fits_bigint").alias("fits_bigint"),
        bool_and("fits_double").alias("fits_double"),
    )


def list_fields(
    df: DataFrame,
    fields: Column,
    preferred: Collection[str] = (),
    ignore_case: bool = False,
) -> list[FieldProfile]:
    """Return the field profiles for a table schema, sorted by name with lowercase first on ties.

    At most ``MAX_COLUMNS`` are returned, prioritizing ``preferred`` fields, then non-null count.
    """
    is_preferred = col("field_name").isin(list(preferred))
    rows = (
        profile_fields(df, fields, ignore_case)
        .orderBy(is_preferred.desc(), desc("filled_count"), "field_name")
        .select("field_name", "inferred_type", "fits_bigint", "fits_double")
        .take(MAX_COLUMNS)
    )
    rows.sort(key=lambda row: (row.field_name.lower(), row.field_name.swapcase()))
    return [FieldProfile(*row) for row in rows]
