"""Strict JSON parsing and typed accessors for ``variant`` values."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    schema_of_variant,
    struct,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from hailwind.functions.columns import let, quote_identifier
from hailwind.session import session_setting

# JSON types keyed by the prefix of the type name that Spark reports for a variant.
_JSON_TYPES_BY_PREFIX = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "integer",
    "DEC": "number",
    "DOU": "number",
    "FLO": "number",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}
_OBJECT_START_PATTERN = r"^[ \t\r\n]*\{"
_JAVA_DOUBLE_PATTERN = r'^(-?\d+\.\d+(E-?\d+)?|"-?Infinity")$'
_MAX_DOUBLE_LENGTH = len("-2.2250738585072014E-308")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow duplicate JSON keys (last value wins) for queries built and run in this context."""
    return session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array with its hash as a sentinel, which parses as the second element only if none exists.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    content = let(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            variant_get(pair, "$[0]", "variant"),
        ),
    )
    return when(text.rlike(_OBJECT_START_PATTERN), content)


def parse_text_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse top-level fields into a struct, or null unless the text is exactly one JSON object.

    Strings are unescaped and other values are returned as compact JSON. Trailing content is
    detected as in :func:`parse_object`.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"pair":['), text, lit(',{"_seal":'), sentinel, lit("}]}"))
    fields = ", ".join(
        f"{quote_identifier(name)}: string" for name in (*field_names, "_seal")
    )
    parsed = from_json(
        wrapped, f"pair array<struct<{fields}>>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def extract_fields(result: Column) -> Column:
        record = get(result["pair"], 0)
        is_valid = result["corrupt"].isNull() & (
            get(result["pair"], 1)["_seal"] == sentinel
        )
        values = (
            _original_field_text(record[name], name, text).alias(name)
            for name in field_names
        )
        return when(is_valid & record.isNotNull(), struct(*values))

    return let(parsed, extract_fields)


def json_fields(value: Column) -> Column:
    """Return a variant object as a map of field names to variants, or null for other types."""
    return try_variant_get(value, "$", "map<string, variant>")


def json_kind(value: Column) -> Column:
    """Return 'null', 'boolean', 'integer' (any whole number), 'number', 'string', 'array' or 'object'."""
    # Variant casts are slow, so rely on the stored type where possible: 7.0 is a DECIMAL(1,0).
    spark_type = schema_of_variant(value)
    is_integral_double = (spark_type == "DOUBLE") & (value.try_cast("double") % 1 == 0)
    is_integral = spark_type.endswith(",0)") | is_integral_double
    return when(is_integral, "integer").otherwise(_variant_json_type(value))


def json_whole_number(value: Column) -> Column:
    """Return a JSON number as a bigint if its value is a 64-bit integer, otherwise null."""
    return when(json_kind(value) == "integer", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for other types."""
    return when(
        _variant_json_type(value).isin("integer", "number"), value.try_cast("double")
    )


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for other types."""
    return when(_variant_json_type(value) == "string", value.cast("string"))


def _original_field_text(value: Column, name: str, text: Column) -> Column:
    """Return a field's text, recovering floats from the source because the parser reformats them."""
    pattern = (
        rf"{re.escape(json.dumps(name, ensure_ascii=False))}\s*:\s*(-?\d[\d.eE+-]*)"
    )
    literals = regexp_extract_all(text, lit(pattern))
    parsed_number = btrim(value, lit('"')).try_cast("double")
    matches = F.filter(
        literals, lambda literal: literal.try_cast("double") == parsed_number
    )
    is_reformatted = (octet_length(value) <= _MAX_DOUBLE_LENGTH) & value.rlike(
        _JAVA_DOUBLE_PATTERN
    )
    return coalesce(when(is_reformatted, try_element_at(matches, lit(-1))), value)


def _variant_json_type(value: Column) -> Column:
    type_map = expr(
        "map("
        + ", ".join(
            f"'{prefix}', '{json_type}'"
            for prefix, json_type in _JSON_TYPES_BY_PREFIX.items()
        )
        + ")"
    )
    return try_element_at(type_map, substring(schema_of_variant(value), 1, 3))
