"""Determines where pagination stops for each feed and extracts records from the fetched pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    is_variant_null,
    lit,
    posexplode,
    shiftright,
    size,
    try_variant_get,
    when,
)

from hailwind.functions.json_values import parse_object, allow_duplicate_keys
from hailwind.operators.joins import lookup_join
from hailwind.session import materialize_to_parquet
from hailwind.sources.paged_api import FIRST_ERROR_STATUS

FAILURE_REASONS = ("http_error", "bad_body")

# Page numbers are unique within a feed, so a block holds at most 2**12 pages.
_BLOCK_BITS = 12


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into variant ``records``, or the ``stop_reason`` that ends its feed.

    The result is materialized so that downstream steps do not reparse the response bodies.
    """
    results = try_variant_get("body", "$.results", "variant")
    has_non_array_results = (
        col("records").isNull() & results.isNotNull() & ~is_variant_null(results)
    )
    reason = (
        when(col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .when(size("records") > 0, None)
        .when(col("body").isNull() | has_non_array_results, "bad_body")
        .otherwise("no_results")
    )
    with allow_duplicate_keys(pages.sparkSession):
        return materialize_to_parquet(
            pages.withColumn("body", parse_object(col("response_body")))
            .withColumn(
                "records", try_variant_get("body", "$.results", "array<variant>")
            )
            .select("feed_id", "page_no", "records", reason.alias("stop_reason"))
            .withColumn("record_count", size("records"))
        )


def compute_feed_status(parsed_pages: DataFrame) -> DataFrame:
    """Return each feed's stop page, stop reason and preceding record count, reading from page 1.

    Pages are pre-aggregated by block so that a very long feed is not processed by a single task.
    """
    has_valid_page_no = col("page_no") >= 1
    is_valid_page = has_valid_page_no & col("stop_reason").isNull()
    page_ranges = parsed_pages.select(
        "feed_id",
        shiftright("page_no", _BLOCK_BITS).alias("block"),
        when(has_valid_page_no, col("page_no")).alias("first_page"),
        has_valid_page_no.cast("int").alias("pages"),
        is_valid_page.cast("int").alias("good_pages"),
        when(is_valid_page, col("record_count")).otherwise(0).alias("records_seen"),
        "stop_reason",
    )
    feeds = _merge_page_ranges(
        _merge_page_ranges(page_ranges, ["feed_id", "block"]), ["feed_id"], start=lit(1)
    )
    reason = coalesce("stop_reason", lit("absent_page"))
    pages_read = col("good_pages") + col("stop_reason").isNotNull().cast("int")
    return feeds.select(
        "feed_id",
        (col("good_pages") + 1).cast("int").alias("stop_page"),
        reason.alias("stop_reason"),
        reason.isin(*FAILURE_REASONS).alias("failed"),
        "records_seen",
        (col("pages") - pages_read).alias("ignored_pages"),
    )


def extract_delivered_records(
    parsed_pages: DataFrame, feed_status: DataFrame
) -> DataFrame:
    """Explode the pages before each feed's stop page into one ``record`` variant per row.

    Failed feeds yield no records, since a partial extract could be mistaken for a complete one.
    The lookup only needs failed feeds and those with pages beyond their stop page.
    """
    feed_cutoffs = feed_status.filter(
        col("failed") | (col("ignored_pages") > 0)
    ).select(
        "feed_id", when(col("failed"), 1).otherwise(col("stop_page")).alias("end_page")
    )
    page_no = col("page_no")
    end_page = col("end_page")
    valid_pages = parsed_pages.filter((page_no >= 1) & col("stop_reason").isNull())
    return (
        lookup_join(valid_pages, feed_cutoffs, "feed_id")
        .filter(end_page.isNull() | (page_no < end_page))
        .select(
            "feed_id", "page_no", posexplode("records").alias("record_no", "record")
        )
        .withColumn("record_no", col("record_no") + 1)
    )


def _merge_page_ranges(
    page_ranges: DataFrame, group_keys: list[str], start: Column | None = None
) -> DataFrame:
    """Merge page ranges into one per group, reading from ``start`` or the group's first page.

    Each range holds its number of leading consecutive valid pages, their record count, and the
    stop reason of the next page, if present. A range is reached if and only if the valid pages
    before it have no gaps.
    """
    window = Window.partitionBy(*group_keys).orderBy("first_page")
    start = F.min("first_page").over(window) if start is None else start
    preceding_valid_pages = F.sum("good_pages").over(window) - col("good_pages")

    def value_if_reached(column_name: str, default: int | None) -> Column:
        return when(col("is_reached"), col(column_name)).otherwise(default)

    return (
        page_ranges.withColumn(
            "is_reached", col("first_page") == start + preceding_valid_pages
        )
        .groupBy(*group_keys)
        .agg(
            F.min("first_page").alias("first_page"),
            F.sum("pages").alias("pages"),
            F.sum(value_if_reached("good_pages", 0)).alias("good_pages"),
            F.sum(value_if_reached("records_seen", 0)).alias("records_seen"),
            F.max(value_if_reached("stop_reason", None)).alias("stop_reason"),
        )
    )
