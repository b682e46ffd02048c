"""Tests for folder-backed topics, Kafka options, and topic audits."""

from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from hailwind.operators.topic_audits import (
    audit_delivery,
    audit_frames,
    audit_partitions,
)
from hailwind.sources.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    StartPosition,
    open_topic,
)
from hailwind.streaming.runner import Run, start_stream
from tests.support import NOON, assert_rows_equal, column, make_messages, table


def read_batches(topic, checkpoint_dir, **options):
    """Consume the available messages and return the sorted offsets of each micro-batch."""
    batch_offsets = []

    def collect_offsets(batch_df, batch_id):
        batch_offsets.append(sorted(column(batch_df, "msg_offset")))

    stream = topic.stream(str(checkpoint_dir), **options)
    start_stream(stream, Run(str(checkpoint_dir)), collect_offsets).awaitTermination()
    return batch_offsets


def test_publish_assigns_unique_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "news"))
    for value in (b"first", b"second"):
        topic.publish(
            make_messages(spark, [value] * 20).select(
                "msg_key", "msg_value", "msg_partition"
            )
        )
    assert len(set(column(topic.read(), "msg_offset"))) == 40
    assert (
        column(topic.read(), "msg_value", "msg_offset")
        == [b"first"] * 20 + [b"second"] * 20
    )
    assert set(column(topic.read(), "topic")) == {"news"}


def test_parallel_publish_assigns_contiguous_offsets_without_reading_topic(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path))
    messages_df = spark.range(0, 100, 1, 4).selectExpr(
        "id",
        "binary(NULL) msg_key",
        "binary('') msg_value",
        "int(id % 3) msg_partition",
    )
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopic, "read")
        for first_id in (0, 100):
            topic.publish(messages_df.withColumn("id", col("id") + first_id))
        topic.publish(messages_df.limit(0))
    for partition in range(3):
        partition_df = topic.read().filter(col("msg_partition") == partition)
        assert column(partition_df, "msg_offset", order="id") == list(
            range(66 + 2 * (partition == 0))
        )


def test_backlog_is_read_in_order_in_bounded_batches(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.mirror(make_messages(spark, [b""] * 30).repartition(3))
    for limit in (9, 3):
        batches = read_batches(
            topic, tmp_path / f"progress-{limit}", max_messages=limit
        )
        assert sum(batches, []) == list(range(30))
        assert max(map(len, batches)) == limit


def test_each_backlog_batch_scans_only_its_own_messages(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    run = Run(str(tmp_path / "p"))
    batches = []
    message_ids = [
        (partition, 2**60 + n * n) for partition in (0, 2, 10) for n in range(7)
    ]
    topic.mirror(
        table(
            spark,
            MESSAGE_SCHEMA,
            [(n, p, "t", None, b"", NOON) for p, n in message_ids],
        )
    )

    def process_batch(batch_df, batch_id):
        batches.append(sorted(batch_df.select("msg_partition", "msg_offset").collect()))
        assert spark.read.parquet(*batch_df.inputFiles()).count() == len(batches[-1])

    start_stream(
        topic.stream(run.progress_folder, max_messages=5), run, process_batch
    ).awaitTermination()
    assert batches == [
        message_ids[start : start + 5] for start in range(0, len(message_ids), 5)
    ]
    assert not list((tmp_path / "p").rglob("*.parquet"))


def test_large_new_file_is_split_consistently_across_restart(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    run = Run(str(tmp_path / "p"))
    batch_offsets = {}

    def run_stream(limit, failing_batch=None):
        def process_batch(batch_df, batch_id):
            if batch_id.number == failing_batch:
                raise OSError("stopped midway")
            offsets = column(batch_df, "msg_offset", order="msg_offset")
            assert batch_offsets.setdefault(batch_id.number, offsets) == offsets

        stream = topic.stream(run.progress_folder, max_messages=limit)
        start_stream(stream, run, process_batch).awaitTermination()

    topic.mirror(make_messages(spark, [b""] * 2))
    run_stream(limit=4)
    topic.mirror(make_messages(spark, [b""] * 10, first_offset=2).coalesce(1))
    with pytest.raises(StreamingQueryException, match="stopped midway"):
        run_stream(limit=4, failing_batch=2)
    topic.mirror(make_messages(spark, [b""] * 6, first_offset=12))
    run_stream(limit=5)
    assert sum((batch_offsets[batch_number] for batch_number in range(6)), []) == list(
        range(18)
    )
    assert [len(offsets) for offsets in batch_offsets.values()] == [2, 4, 4, 2, 5, 1]


def test_start_at_latest_pushes_down_offset_filter(spark, tmp_path, capsys):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    run = Run(str(tmp_path / "progress"))
    topic.mirror(make_messages(spark, [b""] * 5))
    query = start_stream(
        topic.stream(run.progress_folder, StartPosition.LATEST), run, print
    )
    query.awaitTermination()
    query.explain()
    pushed_filters = capsys.readouterr().out.partition("PushedFilters: ")[2]
    assert pushed_filters.startswith(
        "[Or(Not(EqualTo(msg_partition,0)),GreaterThan(msg_offset,4))]"
    )


def test_start_at_latest_skips_only_messages_present_at_first_start(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.mirror(make_messages(spark, [b""] * 5, first_offset=2**40))
    assert read_batches(topic, tmp_path / "progress", start=StartPosition.LATEST) == []
    topic.mirror(make_messages(spark, [b""], first_offset=2**41))
    topic.mirror(make_messages(spark, [b""], partition=1))
    assert read_batches(topic, tmp_path / "progress", start=StartPosition.LATEST) == [
        [0, 2**41]
    ]
    assert read_batches(topic, tmp_path / "progress", start=StartPosition.LATEST) == []


def test_kafka_source_passes_options_and_renames_columns(spark):
    kafka_df = make_messages(spark, [b"v"]).toDF(
        "offset", "partition", "topic", "key", "value", "time"
    )
    mock_spark = Mock()
    mock_spark.readStream.load.return_value = kafka_df.withColumn(
        "timestamp", lit("2024-02-01T12:00:00Z").cast("timestamp")
    )
    topic = open_topic(
        mock_spark, "kafka://a:1,b:2/posts", {"kafka.security.protocol": "SSL"}
    )
    assert_rows_equal(
        topic.stream("unused", StartPosition.LATEST, 10_000),
        make_messages(spark, [b"v"]),
    )
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:1,b:2",
        "kafka.security.protocol": "SSL",
        "maxRecordsPerPartition": "500000",
        "subscribe": "posts",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10000",
    }
    with pytest.raises(ValueError, match="kafka://host"):
        open_topic(mock_spark, "kafka://a:1")


def test_kafka_sink_writes_key_value_and_partition(spark, monkeypatch):
    captured = {}

    def fake_save(writer, **options):
        captured.update(options, rows=[row.asDict() for row in writer._df.collect()])

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    open_topic(spark, "kafka://a:1/posts").publish(
        make_messages(spark, [b"v"], partition=2)
    )
    assert captured["rows"] == [{"key": None, "value": b"v", "partition": 2}]
    assert (captured["format"], captured["topic"], captured["mode"]) == (
        "kafka",
        "posts",
        "append",
    )


def test_frame_audit_classifies_payloads_by_wire_format(spark):
    values = [None, b"", b"\0\0\0\0", b"12345", b"\0\xff\xff\xff\xff"]
    audit_df = audit_frames(make_messages(spark, values)).drop(
        "first_seen", "last_seen"
    )
    expected = [
        ("key", "absent", None, 5, 0),
        ("value", "absent", None, 1, 0),
        ("value", "too_short", None, 2, 4),
        ("value", "bad_magic", None, 1, 5),
        ("value", "framed", 2**32 - 1, 1, 5),
    ]
    assert_rows_equal(audit_df, expected)


def test_partition_audit_detects_offset_gaps_within_and_between_blocks(spark):
    messages = [
        (0, 5, b"a"),
        (0, 9, b"a"),
        (0, 10**6, b"b"),
        (1, 65535, b"a"),
        (1, 65536, None),
    ]
    rows = [
        (offset, partition, "t", key, None, NOON) for partition, offset, key in messages
    ]
    topics = {
        "keyed": table(spark, MESSAGE_SCHEMA, rows),
        "plain": make_messages(spark, [b"xy"]),
    }
    expected = [
        ("keyed", 0, 3, 0, 5, 10**6, 10**6 - 7, 10**6 - 10, 2, 1),
        ("keyed", 1, 2, 0, 65535, 65536, 0, 0, 1, 1),
        ("plain", 0, 1, 2, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(audit_partitions(topics), expected)


def test_delivery_audit_detects_duplicate_messages(spark):
    stored_df = make_messages(spark, [b""] * 3, first_offset=5).union(
        make_messages(spark, [b""], 6)
    )
    assert_rows_equal(audit_delivery(stored_df), [(0, 4, 3, 5, 7)])
