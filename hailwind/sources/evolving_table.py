"""A table with one column per JSON field and schema evolution (new columns, type widening)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    is_variant_null,
    lit,
    lower,
    map_filter,
    map_keys,
    map_values,
    reverse,
    struct,
    transform,
    try_element_at,
    when,
)

from hailwind.functions.columns import named
from hailwind.functions.json_values import json_fields
from hailwind.operators.caching import with_pushdown_barrier
from hailwind.operators.json_schema import MAX_COLUMNS, list_fields, profile_fields
from hailwind.operators.profiling import column_profile
from hailwind.sources.files import StoragePath
from hailwind.sources.table_folder import BatchId, TableFolder

# Maps each column name to its data type, or to None while only nulls have been seen.
ColumnTypes = dict[str, str | None]

_RAW_COLUMNS = ("record_metadata", "record_content")
# Maps inferred JSON types to Spark SQL types. Unlisted types fall back to string.
_TYPES = {
    "unknown": None,
    "boolean": "boolean",
    "integer": "bigint",
    "number": "double",
}


class EvolvingTable:
    """Stores ``record_content`` objects as typed columns alongside both raw variant columns.

    Column names are the lowercased field names. Types widen from bigint to double, and any other
    conflict widens to string. Existing files are never rewritten: each schema version gets a new
    directory, and older versions read a widened column from the variant to avoid precision loss.
    Fields beyond the first ``MAX_COLUMNS`` are stored only in the variant.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, path)

    def columns(self) -> list[str]:
        """Return the names of the typed payload columns in the order they were added."""
        schema_versions = self._layouts()
        return list(schema_versions[-1]) if schema_versions else []

    def write(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append the batch's rows whose content is a JSON object, evolving the schema as needed."""
        schema_versions = self._layouts()
        types = dict(schema_versions[-1]) if schema_versions else {}
        fields = json_fields(col("record_content"))
        for field in list_fields(df, fields, preferred=types, ignore_case=True):
            if field.name in types or len(types) < MAX_COLUMNS:
                json_type = (
                    "number"
                    if field.kind == "integer" and not field.fits_bigint
                    else field.kind
                )
                types[field.name] = _widen_type(
                    types.get(field.name), _TYPES.get(json_type, "string")
                )

        fields_df = _with_non_null_fields(df.select(*_RAW_COLUMNS), "record_content")
        typed_df = fields_df.filter(col("names").isNotNull()).select(
            *(
                col("row")[name].alias(_resolve_name_collision(name, types))
                for name in _RAW_COLUMNS
            ),
            *(_extract_field(name, dtype).alias(name) for name, dtype in types.items()),
        )
        if not schema_versions or types != schema_versions[-1]:
            self._files(len(schema_versions)).declare(typed_df.schema)
            self._note(len(schema_versions)).write_note(list(types.items()))
            schema_versions.append(types)
        self._files(len(schema_versions) - 1).append(typed_df, batch_id)

    def read(self) -> DataFrame:
        """Read all rows with the latest schema. A column is null in rows that predate it."""
        schema_versions = self._layouts()
        if not schema_versions:
            null_cols = (lit(None).cast("variant").alias(name) for name in _RAW_COLUMNS)
            return self._spark.range(0).select(*null_cols)
        dfs = [
            self._read_layout(i, types, schema_versions[-1])
            for i, types in enumerate(schema_versions)
        ]
        return reduce(DataFrame.union, dfs)

    def describe(self) -> DataFrame:
        """Return one row per payload field with its type, non-null count and total row count."""
        df, typed_columns = self.read(), self.columns()
        profile_df = column_profile(df).filter(col("column_name").isin(typed_columns))
        summary_df = profile_df.select(
            "column_name", "data_type", "filled_count", "row_count"
        )
        if len(typed_columns) == MAX_COLUMNS:
            summary_df = summary_df.union(_describe_unmapped_fields(df, typed_columns))
        return summary_df.toDF(
            "column_name", "column_type", "filled_rows", "table_rows"
        )

    def _read_layout(
        self, version: int, types: ColumnTypes, latest_types: ColumnTypes
    ) -> DataFrame:
        def resolve_column(name: str, dtype: str | None) -> Column:
            if not types.get(name):
                return lit(None).cast(dtype or "string")
            if types[name] == dtype:
                return named(name)
            fields = json_fields(
                named(_resolve_name_collision("record_content", types))
            )
            non_null_fields = map_filter(
                fields, lambda _, value: ~is_variant_null(value)
            )
            matching_fields = map_filter(
                non_null_fields, lambda key, _: lower(key) == name
            )
            return try_element_at(map_values(matching_fields), lit(-1)).cast(dtype)

        raw_cols = (
            named(_resolve_name_collision(c, types)).alias(
                _resolve_name_collision(c, latest_types)
            )
            for c in _RAW_COLUMNS
        )
        payload_cols = (
            resolve_column(name, dtype).alias(name)
            for name, dtype in latest_types.items()
        )
        return self._files(version).read().select(*raw_cols, *payload_cols)

    def _layouts(self) -> list[ColumnTypes]:
        schema_versions: list[ColumnTypes] = []
        while (types := self._note(len(schema_versions)).read_note()) is not None:
            schema_versions.append(dict(types))
        return schema_versions

    def _files(self, version: int) -> TableFolder:
        return TableFolder(self._spark, f"{self._folder}/layout-{version}")

    def _note(self, version: int) -> StoragePath:
        return self._folder / f"layout-{version}/_columns.json"


def _resolve_name_collision(
    raw_column: str, payload_columns: ColumnTypes | list[str]
) -> str:
    """Append underscores to a raw column name until it differs from every payload column."""
    while raw_column in payload_columns:
        raw_column += "_"
    return raw_column


def _widen_type(current_type: str | None, new_type: str | None) -> str | None:
    known_types = {current_type, new_type} - {None}
    if len(known_types) < 2:
        return current_type or new_type
    return "double" if known_types == {"bigint", "double"} else "string"


def _with_non_null_fields(df: DataFrame, content_column: str) -> DataFrame:
    """Return each ``row`` with the lowercased ``names`` and the ``values`` of its non-null fields.

    Variant keys are sorted, so reversing them puts a lowercase key ahead of its other casings.
    """
    non_null_fields = map_filter(
        json_fields(col(content_column)), lambda _, value: ~is_variant_null(value)
    )
    fields_df = df.select(struct("*").alias("row"), non_null_fields.alias("fields"))
    names = transform(map_keys("fields"), lambda name: lower(name))
    values = map_values("fields")
    return with_pushdown_barrier(
        fields_df.select("row", reverse(names), reverse(values))
    ).toDF("row", "names", "values")


def _extract_field(name: str, dtype: str | None) -> Column:
    """Extract and cast the first non-null field whose lowercased name equals ``name``."""
    index = array_position("names", name).cast("int") - 1
    return get("values", index).cast(dtype or "string")


def _describe_unmapped_fields(df: DataFrame, typed_columns: list[str]) -> DataFrame:
    """Profile the fields that have no typed column, including their inferred column types."""
    fields = json_fields(col(_resolve_name_collision("record_content", typed_columns)))
    json_type = col("inferred_type")
    column_type = (
        when((json_type == "integer") & col("fits_bigint"), "bigint")
        .when(json_type.isin("integer", "number"), "double")
        .when(json_type == "boolean", "boolean")
        .otherwise("string")
    )
    return (
        profile_fields(df, fields, ignore_case=True)
        .filter(~col("field_name").isin(typed_columns))
        .select(
            "field_name", column_type, "filled_count", df.select(count("*")).scalar()
        )
    )
