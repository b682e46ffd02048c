"""Sources for a paginated HTTP API that ends pagination with an empty ``results`` list."""

from __future__ import annotations

import itertools
import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException, HTTPResponse
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, lit

from hailwind.session import create_scratch_folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_COLUMNS = ("feed_id", "page_no", "http_status", "response_body")
FIRST_ERROR_STATUS = 400
# Status recorded when a request gets no response, for example after a timeout.
NO_ANSWER_STATUS = 599

_FETCHED_SCHEMA = (
    "feed_id bigint, page_no int, http_status int, response_body string, last boolean"
)
_FETCHED_TYPES = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.bool_())


class PageSource(Protocol):
    """Interface for reading the pages of paginated listings, called feeds."""

    def pages(self) -> DataFrame:
        """Return a DataFrame of ``PAGE_COLUMNS``. It may include pages past the end of a feed."""


@dataclass(frozen=True)
class RecordedPages:
    """Replays previously recorded API responses."""

    answers: DataFrame

    def pages(self) -> DataFrame:
        return self.answers.select(*PAGE_COLUMNS)


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the API. ``{feed_id}`` in ``url`` is replaced with the feed ID."""

    url: str
    token: str = field(repr=False)
    page_size: int = 1000
    timeout_seconds: float = 30.0
    pause_seconds: float = 0.1
    send: Callable[..., HTTPResponse] = urlopen

    def fetch_ranges(
        self, range_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch page ranges sequentially, ending each range at its first page without results."""
        for page_range in itertools.chain.from_iterable(
            batch.to_pylist() for batch in range_batches
        ):
            for page_no in range(page_range["first_page"], page_range["end_page"]):
                status, body = self.fetch_page(page_range["feed_id"], page_no)
                is_last_page = not _has_results(body)
                values = (page_range["feed_id"], page_no, status, body, is_last_page)
                arrays = [
                    pa.array([value], dtype)
                    for value, dtype in zip(values, _FETCHED_TYPES)
                ]
                yield pa.record_batch(arrays, names=[*PAGE_COLUMNS, "last"])
                time.sleep(self.pause_seconds)
                if is_last_page:
                    break

    def fetch_page(self, feed_id: int, page_no: int) -> tuple[int, str | None]:
        """Fetch one page without retries and return its status and body (None on failure)."""
        url = self.url.replace("{feed_id}", str(feed_id))
        separator = "&" if "?" in url else "?"
        request = Request(f"{url}{separator}page={page_no}&per_page={self.page_size}")
        # Use an unredirected header so the token is not forwarded on redirects.
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with self.send(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except HTTPError as error:
            return error.code, None
        except (HTTPException, OSError):
            return NO_ANSWER_STATUS, None


@dataclass(frozen=True)
class LivePages:
    """Fetches the feeds listed in ``feeds`` (a ``feed_id`` column) on executors, in waves.

    Page counts are not known up front, so each wave doubles the number of page ranges requested
    per unfinished feed, up to one per connection. This parallelizes a long feed across tasks at
    the cost of at most one extra request per connection. Each wave is written to Parquet before
    the next begins, so downstream actions and executor loss never refetch a completed wave.
    """

    service: HttpService
    feeds: DataFrame
    connections: int = 8
    range_pages: int = 32

    def pages(self) -> DataFrame:
        spark = self.feeds.sparkSession
        scratch_dir = create_scratch_folder(spark)
        pending_feeds_df = (
            self.feeds.select(col("feed_id").cast("long")).dropna().distinct()
        )
        next_page = 1
        for wave in itertools.count():
            num_ranges = min(2**wave, self.connections)
            self._fetch(pending_feeds_df, next_page, num_ranges).write.parquet(
                f"{scratch_dir}/wave={wave}"
            )
            next_page += num_ranges * self.range_pages
            fetched_df = spark.read.schema(_FETCHED_SCHEMA).parquet(
                f"{scratch_dir}/wave={wave}"
            )
            feed_status_df = fetched_df.groupBy("feed_id").agg(
                bool_or("last").alias("ended")
            )
            pending_feeds_df = feed_status_df.filter(~col("ended")).select("feed_id")
            if pending_feeds_df.isEmpty():
                break
        return (
            spark.read.schema(_FETCHED_SCHEMA)
            .parquet(scratch_dir)
            .select(*PAGE_COLUMNS)
        )

    def _fetch(
        self, feeds_df: DataFrame, first_page: int, num_ranges: int
    ) -> DataFrame:
        start_pages = [
            first_page + index * self.range_pages for index in range(num_ranges)
        ]
        page_ranges_df = feeds_df.withColumn(
            "first_page", explode(lit(start_pages))
        ).withColumn("end_page", col("first_page") + self.range_pages)
        return page_ranges_df.repartition(self.connections).mapInArrow(
            self.service.fetch_ranges, _FETCHED_SCHEMA
        )


def _has_results(body: str | None) -> bool:
    try:
        results = json.loads(body)["results"]
    except (KeyError, TypeError, ValueError):
        return False
    return isinstance(results, list) and len(results) > 0
