"""Extract the records from all feeds into one Parquet table with an inferred schema."""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, is_variant_null, try_variant_get, when

from hailwind.functions.json_values import (
    json_fields,
    json_number,
    json_string,
    json_whole_number,
)
from hailwind.operators.caching import RowCountObserver
from hailwind.operators.json_schema import FieldProfile, list_fields, profile_fields
from hailwind.plans.orders.paging import (
    FAILURE_REASONS,
    extract_delivered_records,
    compute_feed_status,
    parse_pages,
)
from hailwind.session import checkpoint_dataframe
from hailwind.sources.paged_api import PageSource
from hailwind.sources.table_folder import TableFolder

log = logging.getLogger(__name__)

RECORD_KEY = ("feed_id", "page_no", "record_no")

# Column metadata key for the name of the source JSON field.
_SOURCE_FIELD = "json_field"


def write_extract(source: PageSource, extract_dir: str) -> DataFrame:
    """Fetch all feeds, overwrite ``records`` and ``feeds`` in ``extract_dir``, and read the records back.

    ``feeds`` stores where and why each feed stopped. Failed feeds are logged and not retried.
    Each table keeps its existing rows until its replacement is fully written.
    """
    pages = parse_pages(source.pages())
    spark = pages.sparkSession
    observer = RowCountObserver(
        compute_feed_status(pages),
        {reason: col("stop_reason") == reason for reason in FAILURE_REASONS},
    )
    TableFolder(spark, f"{extract_dir}/feeds").replace(observer.rows)
    for stop_reason, count in observer.counts().items():
        if count:
            log.warning(
                "%d feeds failed with %s; see %s/feeds", count, stop_reason, extract_dir
            )
    records = extract_delivered_records(pages, read_feeds(spark, extract_dir))
    TableFolder(spark, f"{extract_dir}/records").replace(records_to_table(records))
    return read_extract(spark, extract_dir)


def read_extract(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the records written to ``extract_dir`` by :func:`write_extract`."""
    return TableFolder(spark, f"{extract_dir}/records").read()


def read_feeds(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read an extract's feed status table, which stores where and why each feed stopped."""
    return TableFolder(spark, f"{extract_dir}/feeds").read()


def records_to_table(records: DataFrame) -> DataFrame:
    """Flatten top-level fields into losslessly typed columns, keeping the full ``record`` variant.

    Nested and mixed-type fields remain variants. If there are too many fields, only the most
    populated become columns. Name collisions are case-insensitive and resolved with a numeric
    suffix; each column's metadata stores its source field name.
    """
    with_fields = records.withColumn("fields", json_fields(col("record")))
    used_names = {"", "record", *RECORD_KEY}
    columns = []
    for field in list_fields(with_fields, col("fields")):
        candidates = itertools.chain(
            [field.name], (f"{field.name}_{n}" for n in itertools.count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        value = col("fields")[field.name]
        typed_value = when(~is_variant_null(value), value.cast(_column_type(field)))
        columns.append(typed_value.alias(name, metadata={_SOURCE_FIELD: field.name}))
    return with_fields.select(*RECORD_KEY, *columns, "record")


def extract_order_fields(records: DataFrame) -> DataFrame:
    """Extract typed order fields, returning null for missing fields and type mismatches."""

    def get_field(name: str) -> Column:
        return try_variant_get("record", f"$.{name}", "variant")

    return records.select(
        *RECORD_KEY,
        json_whole_number(get_field("order_id")).alias("order_id"),
        json_whole_number(get_field("driver_id")).alias("driver_id"),
        json_string(get_field("status")).alias("status"),
        json_number(get_field("fare_amount")).alias("fare_amount"),
        json_string(get_field("updated_at")).alias("updated_at"),
    )


def infer_record_schema(pages: DataFrame) -> DataFrame:
    """Profile the delivered records' top-level fields: inferred type and non-null, null and absent counts."""
    parsed_pages = parse_pages(pages)
    feed_status = checkpoint_dataframe(compute_feed_status(parsed_pages))
    total_records = (
        feed_status.filter(~col("failed")).select(F.sum("records_seen")).scalar()
    )
    field_profiles = profile_fields(
        extract_delivered_records(parsed_pages, feed_status), json_fields(col("record"))
    )
    return field_profiles.select(
        "field_name",
        "inferred_type",
        "filled_count",
        "null_count",
        (total_records - col("filled_count") - col("null_count")).alias("absent_count"),
    )


def _column_type(field: FieldProfile) -> str:
    if field.kind == "integer" and field.fits_bigint:
        return "bigint"
    if field.kind == "number" and field.fits_double:
        return "double"
    primitive_types = {"boolean": "boolean", "string": "string", "unknown": "string"}
    return primitive_types.get(field.kind, "variant")
