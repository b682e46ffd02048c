"""Test data builders and result assertions."""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailwind.sources.topics import MESSAGE_SCHEMA

NAN = math.nan
NOON = datetime(2024, 2, 1, 12)

PING_SCHEMA = (
    "ping_id bigint, driver_id bigint, latitude double, longitude double, speed_mph double, "
    "ping_timestamp timestamp_ntz, kafka_ingest_time timestamp_ntz"
)
TRIP_SCHEMA = (
    "trip_id bigint, driver_id bigint, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, "
    "pu_location_id bigint, do_location_id bigint, payment_type string, fare_amount double, "
    "tip_amount double, total_amount double"
)

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def seconds_after_noon(seconds: float) -> datetime:
    """Return ``NOON`` plus the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples or dicts."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)


def pings(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a DataFrame with one ping per dict, applying its overrides to valid defaults."""
    defaults = {"driver_id": 1, "latitude": 41.0, "longitude": -74.0, "speed_mph": 30.0}
    timestamps = {"ping_timestamp": NOON, "kafka_ingest_time": NOON}
    rows = [
        {"ping_id": n} | defaults | timestamps | override
        for n, override in enumerate(overrides)
    ]
    return table(spark, PING_SCHEMA, rows)


def trips(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a DataFrame with one trip per dict, applying its overrides to valid defaults."""
    columns = StructType.fromDDL(TRIP_SCHEMA).names
    defaults = dict(
        zip(
            columns,
            (
                0,
                1,
                NOON,
                seconds_after_noon(600),
                1,
                2.0,
                1,
                2,
                "card",
                10.0,
                2.0,
                13.0,
            ),
        )
    )
    rows = [
        defaults | {"trip_id": n} | override for n, override in enumerate(overrides)
    ]
    return table(spark, TRIP_SCHEMA, rows)


def make_messages(
    spark: SparkSession,
    values: Iterable[bytes | None],
    first_offset: int = 0,
    partition: int = 0,
) -> DataFrame:
    """Create a DataFrame of messages with null keys and consecutive offsets."""
    rows = [
        (n, partition, "t", None, value, NOON)
        for n, value in enumerate(values, first_offset)
    ]
    return table(spark, MESSAGE_SCHEMA, rows)


def encode_avro_number(number: int) -> bytes:
    """Encode an Avro int or long as a zigzag varint (unoptimized reference implementation)."""
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def ping_bytes(
    driver_id: int = 7,
    readings: Sequence[float] = (41.0, -74.0, 30.0),
    time: str = "2024-02-01T12:00:00+00:00",
    schema_id: int = 1,
) -> bytes:
    """Serialize a framed ping message with the five fields of schema 1."""
    time_bytes = time.encode()
    body = (
        encode_avro_number(driver_id)
        + struct.pack("<3d", *readings)
        + encode_avro_number(len(time_bytes))
        + time_bytes
    )
    return struct.pack(">bI", 0, schema_id) + body


def column(df: DataFrame, name: str, order: str | None = None) -> list:
    """Collect one column's values, optionally sorted by the ``order`` column."""
    return [
        row[0] for row in (df.orderBy(order) if order else df).select(name).collect()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def in_parallel(
    work: Callable, cases: Iterable[Hashable]
) -> Iterator[dict[Hashable, Future]]:
    """Submit ``work`` to a thread pool for each case and yield the futures keyed by case.

    Queries on small tables use only one core each, so they benefit from running concurrently.
    """
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {case: pool.submit(work, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameter values of the selected tests in the requesting module."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    return sorted({item.callspec.params["name"] for item in module_items})


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the Parquet files in ``data_dir`` with DuckDB and return Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        columns = [
            (n, _SPARK_TYPE_NAMES.get(t, t)) for n, t in zip(result.columns, types)
        ]
        return columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert result.dtypes == expected_dtypes
    assert_rows_equal(result, expected_rows)


def assert_rows_equal(
    result: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point rounding."""
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (result.collect(), expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> list[str]:
    """Build a sort key with non-float values first so that rounding does not reorder rows."""
    row = tuple(tuple(value) if isinstance(value, tuple) else value for value in row)
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_keys
        + [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)]
        + [repr(row)]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
