"""Tests for the Avro codec and ping messages against a byte-by-byte reference implementation."""

import io
import math
import random
import struct
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailwind.functions.avro import AvroField, from_avro, parse_schema, to_avro
from hailwind.plans.fleet import queries
from hailwind.plans.fleet.messages import decode_messages, publish_pings, to_typed_pings
from hailwind.sources.parquet import read_table
from hailwind.sources.topics import FolderTopic
from hailwind.streaming.queries import fleet_topic_to_dashboard, gps_land_raw_stream
from tests.support import (
    NAN,
    NOON,
    assert_rows_equal,
    encode_avro_number,
    make_messages,
    ping_bytes,
    pings,
    table,
)


def read_number(stream, bits):
    unsigned = 0
    for shift in range(0, bits, 7):
        (byte,) = struct.unpack("B", stream.read(1))
        unsigned += byte % 128 << shift
        if byte < 128 and unsigned < 2**bits:
            return -(unsigned + 1) // 2 if unsigned % 2 else unsigned // 2
    raise struct.error("number too long")


def read_ping(value):
    """Decode a ping into (status, schema ID, driver ID, lat, lon, speed, heading, time string)."""
    null_fields = (None,) * 6
    if value is None:
        return "no_value", None, *null_fields
    if len(value) < 5 or value[0]:
        return "unframed", None, *null_fields
    schema_id = int.from_bytes(value[1:5])
    stream = io.BytesIO(value[5:])
    if schema_id not in (1, 2):
        return "unknown_schema", schema_id, *null_fields
    try:
        driver_id = read_number(stream, 32)
        readings = struct.unpack("<3d", stream.read(24))
        size = read_number(stream, 64)
        (time_bytes,) = struct.unpack(f"{size}s", stream.read(min(size, len(value))))
        has_heading = schema_id == 2 and {0: False, 1: True}[read_number(stream, 64)]
        readings += struct.unpack("<d", stream.read(8)) if has_heading else (NAN,)
    except (KeyError, struct.error):
        return "bad_body", schema_id, *null_fields
    finite_readings = (
        reading if math.isfinite(reading) else None for reading in readings
    )
    return (
        "ok",
        schema_id,
        driver_id,
        *finite_readings,
        time_bytes.decode(errors="replace"),
    )


def read_time(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def get_message_id(message):
    key = None if message.msg_key is None else message.msg_key.decode()
    return message.msg_partition, message.msg_offset, key


@pytest.fixture
def decoded(spark, data_dir):
    """Pair each sample message with the reference decoder's output."""
    return [
        (m, read_ping(m.msg_value))
        for m in read_table(spark, data_dir, "gps_topic").collect()
    ]


def test_decoded_topic_matches_reference(spark, data_dir, decoded):
    expected = [
        (*get_message_id(m), *ping[:-1], read_time(ping[-1])) for m, ping in decoded
    ]
    assert_rows_equal(queries.gps_decode_topic(spark, data_dir), expected)


def test_raw_stream_ingests_decodable_messages(spark, data_dir, decoded):
    expected = [
        (
            *get_message_id(m),
            (m.msg_time - datetime(1970, 1, 1)) // timedelta(milliseconds=1),
            *ping[2:],
        )
        for m, ping in decoded
        if ping[0] == "ok"
    ]
    assert_rows_equal(gps_land_raw_stream(spark, data_dir), expected)


def test_topic_to_dashboard_metrics_match_reference(spark, data_dir, decoded):
    readings = [(ping[5], ping[3], ping[4]) for _, ping in decoded if ping[0] == "ok"]
    bounds = [(0, 120), (40, 42), (-75, -72)]
    check_results = [
        [
            None if value is None else low <= value <= high
            for value, (low, high) in zip(row, bounds)
        ]
        for row in readings
    ]
    total_count = len(readings)
    clean_count = sum(map(all, check_results))
    counts = (
        len(decoded),
        len(decoded) - total_count,
        total_count,
        clean_count,
        total_count - clean_count,
    )
    violations = [rule_results.count(False) for rule_results in zip(*check_results)]
    expected = (
        *counts,
        round(100 * (total_count - clean_count) / total_count, 1),
        *violations,
    )
    assert_rows_equal(fleet_topic_to_dashboard(spark, data_dir), [expected])


def test_published_pings_match_reference_and_are_partitioned_by_key(spark, data_dir):
    expected = []
    for ping_id, *fields, _ in read_table(spark, data_dir, "gps_pings").collect():
        driver_id, *readings, timestamp = fields
        if None not in fields:
            value = ping_bytes(
                driver_id, readings, timestamp.replace(tzinfo=UTC).isoformat()
            )
            expected.append((ping_id, str(driver_id), value.hex().upper()))
    published_df = queries.gps_publish_avro(spark, data_dir)
    assert_rows_equal(published_df.drop("msg_partition"), expected)
    key_partitions = (
        published_df.select("msg_key", "msg_partition").distinct().collect()
    )
    assert len(key_partitions) == len(dict(key_partitions)) and set(
        dict(key_partitions).values()
    ) == {0, 1, 2}


def test_decoder_handles_corrupt_messages(spark):
    # These messages are deliberately truncated or corrupted.
    rng = random.Random(0)
    valid_message = ping_bytes(-(2**31), schema_id=2) + b"\2" + struct.pack("<d", 90.0)
    values = [
        None,
        valid_message + b"more",
        *(valid_message[:size] for size in range(len(valid_message) + 1)),
    ]
    values += [
        ping_bytes(2**31),
        ping_bytes(schema_id=2**32 - 1),
        ping_bytes(time="x" * 20_000),
    ]
    values += [
        valid_message[:5] + b"\xff" * 60,
        valid_message[:34] + encode_avro_number(2**63 - 1),
    ]
    for _ in range(2000):
        corrupt_message = bytearray(valid_message)
        corrupt_message[rng.choice([4, 5, 9, 17, 34, 35, 60])] = rng.randrange(256)
        values.append(bytes(corrupt_message))
    result = to_typed_pings(decode_messages(make_messages(spark, values))).drop(
        "ping_timestamp"
    )
    assert_rows_equal(
        result, [(0, n, None, *read_ping(value)[:-1]) for n, value in enumerate(values)]
    )


def test_rejected_pings_are_reported_and_accepted_pings_round_trip(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    invalid_pings = [
        {"driver_id": 2**31},
        {"driver_id": None},
        {"latitude": None},
        {"latitude": None},
    ]
    input_df = pings(
        spark,
        {"driver_id": -(2**31), "speed_mph": NAN},
        {"speed_mph": 400.0},
        *invalid_pings,
    )
    rejection_counts = publish_pings(input_df, topic)
    assert rejection_counts == {
        "driver_id exceeds 32 bits": 1,
        "driver_id is missing": 1,
        "latitude is missing": 2,
    }
    decoded_df = to_typed_pings(decode_messages(topic.read()))
    expected = [(-(2**31), None, NOON), (1, 400.0, NOON)]
    assert_rows_equal(
        decoded_df.select("driver_id", "speed_mph", "ping_timestamp"), expected
    )


def test_all_supported_types_round_trip(spark):
    schema = parse_schema(
        '{"fields": [{"name": "a", "type": "long"}, {"name": "b", "type": ["null", "string"]},'
        '{"name": "c", "type": ["null", "int"]}, {"name": "d", "type": ["null", "double"]}]}'
    )
    rows = [
        (2**63 - 1, "é" * 100, -1, 5e-324),
        (-(2**63), "", 64, math.inf),
        (0, None, None, None),
    ]
    input_df = table(
        spark, "a long, b string, c int, d double", [*rows, (None, "x", 1, 1.0)]
    )
    body = to_avro(F.struct("*"), schema)
    decoded_df = input_df.select(from_avro(body, schema).alias("r")).select("r.*")
    assert_rows_equal(
        decoded_df.withColumn("b", col("b").cast("string")), [*rows, (None,) * 4]
    )


def test_rejects_nested_types():
    with pytest.raises(ValueError, match="unsupported"):
        AvroField("stops", {"type": "array", "items": "int"})
