"""Order jobs that run on recorded API responses in a data directory instead of the live service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailwind.plans.orders import extract, paging
from hailwind.session import create_scratch_folder
from hailwind.sources.paged_api import RecordedPages
from hailwind.sources.parquet import read_table


def api_extract_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract of all feeds to Parquet and return its orders."""
    extracted = extract.write_extract(
        _read_recorded_pages(spark, data_dir), create_scratch_folder(spark)
    )
    return extract.extract_order_fields(extracted)


def api_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where and why pagination stopped for each feed, and the record count up to there."""
    return paging.compute_feed_status(
        paging.parse_pages(_read_recorded_pages(spark, data_dir).pages())
    )


def api_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of the delivered records, with their inferred types and non-null counts."""
    return extract.infer_record_schema(_read_recorded_pages(spark, data_dir).pages())


def _read_recorded_pages(spark: SparkSession, data_dir: str) -> RecordedPages:
    return RecordedPages(read_table(spark, data_dir, "api_pages"))
