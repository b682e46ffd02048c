"""Tests for pagination, the order extract and the order table. No test opens a network connection."""

import io
import json
import logging
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

from hailwind.plans.orders import extract, paging
from hailwind.plans.orders.order_table import OrderHistory, OrderTable
from hailwind.sources.paged_api import HttpService, LivePages, RecordedPages
from tests.support import NOON, assert_rows_equal, seconds_after_noon, column, table

PAGE_SCHEMA = "feed_id long, page_no int, http_status int, response_body string"
ORDER_SCHEMA = (
    "feed_id long, page_no int, record_no int, order_id long, driver_id long, status string, "
    "fare_amount double, updated_at string"
)


def make_response_body(*records):
    return json.dumps({"results": records})


def test_feed_status_reports_stop_page_and_reason(spark):
    body = make_response_body({})
    # Synthetic API responses, some deliberately malformed.
    feeds = {
        1: [
            (1, 200, make_response_body(1, 2)),
            (2, 200, body),
            (3, 200, make_response_body()),
            (4, 500, None),
            (9, 200, body),
        ],
        2: [(1, 200, body), (3, 200, body)],
        3: [(0, 500, body), (2, 200, body)],
        4: [(1, 399, body), (2, 400, body)],
        5: [(1, 200, body + "<hr>")],
        6: [(1, 200, '{"results": {}}')],
        7: [(1, 200, '{"results": [1], "results": null}')],
        8: [(1, 200, '{"Results": [1]}')],
        9: [(-1, 200, body)],
    }
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(feed_id, *page) for feed_id, rows in feeds.items() for page in rows],
    )
    pages_df = paging.parse_pages(pages_df)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    status_df = paging.compute_feed_status(pages_df)
    expected = [
        (1, 3, "no_results", False, 3, 2),
        (2, 2, "absent_page", False, 1, 1),
        (3, 1, "absent_page", False, 0, 1),
        (4, 2, "http_error", True, 1, 0),
        (5, 1, "bad_body", True, 0, 0),
        (6, 1, "bad_body", True, 0, 0),
        (7, 1, "no_results", False, 0, 0),
        (8, 1, "no_results", False, 0, 0),
        (9, 1, "absent_page", False, 0, 0),
    ]
    assert_rows_equal(status_df, expected)
    records_df = paging.extract_delivered_records(pages_df, status_df).select(
        *extract.RECORD_KEY
    )
    assert_rows_equal(records_df, [(1, 1, 1), (1, 1, 2), (1, 2, 1), (2, 1, 1)])


def test_multi_block_feed_stops_at_first_missing_page(spark):
    page_numbers = {
        1: range(1, 9000),
        2: [*range(1, 4096), *range(4097, 5000)],
        3: range(4096, 4099),
    }
    rows = [
        (feed_id, page, 200, make_response_body(1, 2))
        for feed_id, pages in page_numbers.items()
        for page in pages
    ]
    pages_df = paging.parse_pages(table(spark, PAGE_SCHEMA, rows))
    status_df = paging.compute_feed_status(pages_df).drop("stop_reason", "failed")
    assert_rows_equal(
        status_df, [(1, 9000, 2 * 8999, 0), (2, 4096, 2 * 4095, 903), (3, 1, 0, 3)]
    )


def test_extract_preserves_all_fields_losslessly(spark, tmp_path):
    records = [
        {
            "order_id": 2**53 + 1,
            "driver_id": 3.0,
            "status": "new",
            "Status": 1,
            "fare_amount": 7,
        }
        | {"": None},
        {
            "order_id": 1.5,
            "status": 5,
            "fare_amount": "7",
            "feed_id": "x",
            "a b.`c`": [1],
        },
        None,
        "no object",
    ]
    pages_df = table(spark, PAGE_SCHEMA, [(1, 1, 200, make_response_body(*records))])
    extract_df = extract.write_extract(RecordedPages(pages_df), str(tmp_path))
    assert dict(extract_df.dtypes[3:]) == {
        "_2": "string",
        "a b.`c`": "variant",
        "driver_id": "bigint",
        "fare_amount": "variant",
        "feed_id_2": "string",
        "order_id": "variant",
        "status": "variant",
        "Status_2": "bigint",
        "record": "variant",
    }
    null_rows = [(1, 1, record_no, *[None] * 5) for record_no in (2, 3, 4)]
    assert_rows_equal(
        extract.extract_order_fields(extract_df),
        [(1, 1, 1, 2**53 + 1, 3, "new", 7.0, None), *null_rows],
    )
    expected = [
        ("", "unknown", 0, 1, 3),
        ("a b.`c`", "array", 1, 0, 3),
        ("driver_id", "integer", 1, 0, 3),
        ("fare_amount", "mixed", 2, 0, 2),
        ("feed_id", "string", 1, 0, 3),
        ("order_id", "number", 2, 0, 2),
        ("status", "mixed", 2, 0, 2),
        ("Status", "integer", 1, 0, 3),
    ]
    assert_rows_equal(extract.infer_record_schema(pages_df), expected)


def test_write_extract_overwrites_previous_extract_and_logs_failures(
    spark, tmp_path, caplog
):
    (tmp_path / "notes.txt").write_text("kept")
    for order_id in (1, 2):
        pages_df = table(
            spark,
            PAGE_SCHEMA,
            [
                (1, 1, 200, make_response_body({"order_id": order_id})),
                (2, 1, 503, None),
            ],
        )
        with caplog.at_level(logging.WARNING, "hailwind"):
            extract_df = extract.write_extract(RecordedPages(pages_df), str(tmp_path))
        assert column(extract_df, "order_id") == [order_id]
    assert "1 feeds failed with http_error" in caplog.text
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_live_pagination_requests_each_page_once_until_feed_ends(spark, tmp_path):
    request_log_path = tmp_path / "asked.txt"

    def fake_send(request, timeout):
        """Serve n single-record pages for feed n, except that feeds 3 and 4 fail on page 2."""
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        feed_id = int(query["feed"])
        page = int(query["page"])
        with request_log_path.open("a") as log_file:
            log_file.write(f"{feed_id} {page}\n")
        if (feed_id, page) == (3, 2):
            raise TimeoutError()
        settings = (query["per_page"], request.get_header("Authorization"), timeout)
        if (feed_id, page) == (4, 2) or settings != ("1000", "Bearer t", 30):
            raise HTTPError(request.full_url, 403, "refused", {}, None)
        body = json.dumps({"results": [{"order_id": page}] if page <= feed_id else []})
        return addinfourl(io.BytesIO(body.encode()), {}, request.full_url, 200)

    # The URL and token are dummy test values.
    url = "https://shop.invalid/orders?feed={feed_id}"
    service = HttpService(url, token="t", pause_seconds=0, send=fake_send)
    feeds_df = table(spark, "feed_id long", [(0,), (2,), (3,), (4,), (13,)])
    source = LivePages(service, feeds_df, connections=3, range_pages=2)
    extract_df = extract.write_extract(source, str(tmp_path / "extract"))
    expected = [
        (feed_id, page, 1, page)
        for feed_id in (2, 13)
        for page in range(1, feed_id + 1)
    ]
    assert_rows_equal(extract_df.drop("record"), expected)
    failed_df = extract.read_feeds(spark, str(tmp_path / "extract")).filter("failed")
    assert column(failed_df, "feed_id", order="feed_id") == [3, 4]
    requests_made = request_log_path.read_text().splitlines()
    assert len(requests_made) == len(set(requests_made)) <= (1 + 3 + 2 + 2 + 14) + 3 * 2


def test_merge_keeps_latest_record_regardless_of_batch_order(spark, tmp_path):
    first_batch = [
        (2, 1, 1, 10, 5, "booked", 9.0, "2024-02-01T12:30:00+01:00"),
        (2, 1, 2, 11, 5, "late in page", 9.0, "unreadable"),
        (2, 1, 3, None, 5, "nameless", 9.0, None),
    ]
    second_batch = [
        (1, 1, 1, 10, None, "done", None, "2024-02-01T12:00:00Z"),
        (1, 9, 9, 11, 5, "lower feed", 9.0, None),
    ]
    for name, batches in {
        "a": (first_batch, second_batch, first_batch),
        "b": (second_batch, first_batch),
    }.items():
        orders = OrderTable(spark, str(tmp_path / name))
        for batch in batches:
            assert orders.merge(table(spark, ORDER_SCHEMA, batch)) == (
                1 if batch is first_batch else 0
            )
        expected = [
            (10, None, "done", None, NOON, 1),
            (11, 5, "late in page", 9.0, None, 2),
        ]
        assert_rows_equal(orders.read(), expected)


def test_wide_record_is_extracted_and_merged_without_truncation(spark, tmp_path):
    wide_record = {f"field{n}": n for n in range(5000)} | {
        "order_id": 7,
        "status": "done",
    }
    source = RecordedPages(
        table(
            spark,
            PAGE_SCHEMA,
            [(1, 1, 200, make_response_body(wide_record, {"order_id": 8}))],
        )
    )
    extract_df = extract.write_extract(source, str(tmp_path / "extract"))
    assert extract_df.filter("order_id = 7").first().record.toPython() == wide_record
    orders = OrderTable(spark, str(tmp_path / "orders"))
    orders.merge(extract.extract_order_fields(extract_df))
    assert_rows_equal(
        orders.read().select("order_id", "status"), [(7, "done"), (8, None)]
    )


def test_late_arriving_record_splits_scd2_version(spark, tmp_path, tiny_slices):
    def make_batch(feed_id, *records):
        rows = [
            (
                feed_id,
                1,
                n,
                order_id,
                None,
                status,
                9.0,
                "soon" if hour is None else str(seconds_after_noon(hour * 3600)),
            )
            for n, (order_id, hour, status) in enumerate(records)
        ]
        return table(spark, ORDER_SCHEMA, rows)

    first_df = make_batch(
        2, (1, 0, "new"), (1, 2, "new"), (1, 3, "done"), (2, 0, None), (2, None, "x")
    )
    second_df = make_batch(
        1, (1, 1, "held"), (1, 3, "lower feed"), (2, 1, None), (None, 1, "x")
    )
    history = OrderHistory(spark, str(tmp_path))
    assert [
        history.merge(batch_df) for batch_df in (first_df, second_df, first_df)
    ] == [1, 1, 1]
    expected = [
        (1, 1, "new", seconds_after_noon(0), seconds_after_noon(3600)),
        (1, 2, "held", seconds_after_noon(3600), seconds_after_noon(7200)),
        (1, 3, "new", seconds_after_noon(7200), seconds_after_noon(10_800)),
        (1, 4, "done", seconds_after_noon(10_800), None),
        (2, 1, None, seconds_after_noon(0), None),
    ]
    assert_rows_equal(history.read().drop("driver_id", "fare_amount"), expected)
