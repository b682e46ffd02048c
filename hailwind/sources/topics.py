"""Message topics backed by Kafka or by a directory of Parquet files with the same schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from hailwind.functions.columns import all_of
from hailwind.functions.times import as_utc, utc_now
from hailwind.operators.caching import cached
from hailwind.sources.files import AtomicJsonDocument, StoragePath
from hailwind.sources.parquet import append_parquet, stream_parquet

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition int, topic string, "
    "msg_key binary, msg_value binary, msg_time timestamp_ntz"
)
MESSAGE_ID = ("msg_partition", "msg_offset")
DEFAULT_PARTITIONS = 3

# Column metadata key on ``msg_offset`` for a batch size limit that the source cannot enforce.
_BATCH_LIMIT_KEY = "max_messages"
_OFFSET_SHIFT_SCHEMA = pa.schema(
    {"_task": pa.int32(), "msg_partition": pa.int32(), "_shift": pa.int64()}
)


class StartPosition(StrEnum):
    """The starting position for a reader that has no checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


class Topic(Protocol):
    """Interface for reading from and publishing to a topic. Messages follow ``MESSAGE_SCHEMA``."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(
        self,
        checkpoint_dir: str,
        start: StartPosition = StartPosition.EARLIEST,
        max_messages: int | None = None,
    ) -> DataFrame:
        """Stream messages in micro-batches of at most ``max_messages``."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish rows with ``msg_key``, ``msg_value`` and ``msg_partition`` columns."""


def open_topic(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Topic:
    """The topic at ``kafka://host:port[,host:port]/name``, or else in the folder ``address``."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri)
    bootstrap_servers, _, topic_name = uri.removeprefix("kafka://").partition("/")
    if not bootstrap_servers or not topic_name:
        raise ValueError(f"Expected kafka://host:port/topic, got {uri!r}")
    return KafkaTopic(spark, bootstrap_servers, topic_name, options or {})


def batch_limit(stream_df: DataFrame) -> int | None:
    """Return the micro-batch size limit that the stream's runner must enforce, if any."""
    if "msg_offset" not in stream_df.columns:
        return None
    return stream_df.schema["msg_offset"].metadata.get(_BATCH_LIMIT_KEY)


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        as_utc(col("timestamp")).alias("msg_time"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka`` package on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return from_kafka_columns(
            self.spark.read.load(**self._settings(subscribe=self.name))
        )

    def stream(
        self,
        checkpoint_dir: str,
        start: StartPosition = StartPosition.EARLIEST,
        max_messages: int | None = None,
    ) -> DataFrame:
        options = self._settings(
            subscribe=self.name, startingOffsets=StartPosition(start).value
        )
        if max_messages:
            options["maxOffsetsPerTrigger"] = str(max_messages)
        return from_kafka_columns(self.spark.readStream.load(**options))

    def publish(self, messages_df: DataFrame) -> None:
        kafka_df = messages_df.selectExpr(
            "msg_key AS key", "msg_value AS value", "msg_partition AS partition"
        )
        kafka_df.write.save(mode="append", **self._settings(topic=self.name))

    def _settings(self, **overrides: str) -> dict[str, str]:
        defaults = {
            "format": "kafka",
            "kafka.bootstrap.servers": self.servers,
            # Split large Kafka partitions, which would otherwise each be read by a single task.
            "maxRecordsPerPartition": "500000",
        }
        return {**defaults, **self.options, **overrides}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, such as a broker archive.

    Streams read whole files, oldest first, and rely on ``start_stream`` to enforce
    ``max_messages``. Writes track the end offsets in a metadata file, so after the first write all
    writers must use this class. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        if self._is_empty():
            return self.spark.createDataFrame([], MESSAGE_SCHEMA)
        return self.spark.read.parquet(self.path)

    def stream(
        self,
        checkpoint_dir: str,
        start: StartPosition = StartPosition.EARLIEST,
        max_messages: int | None = None,
    ) -> DataFrame:
        if not self._folder.exists():
            raise FileNotFoundError(f"No message folder at {self.path}")
        skipped_offsets = self._skipped_offsets(checkpoint_dir, StartPosition(start))
        partition, offset = map(col, MESSAGE_ID)
        # Plain comparisons allow predicate pushdown, so old files are skipped using footer stats.
        is_new = all_of(
            (partition != int(p)) | (offset > last_offset)
            for p, last_offset in skipped_offsets.items()
        )
        messages_df = stream_parquet(self.spark, self.path, MESSAGE_SCHEMA).filter(
            is_new
        )
        return messages_df.withMetadata(
            "msg_offset", {_BATCH_LIMIT_KEY: max_messages or 0}
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Assign each partition's next offsets and append the messages, keeping extra columns.

        To avoid shuffling the messages, each task numbers its own, and the counts per task and
        partition determine the shift to the final offsets. A failed publish leaves an offset gap.
        """
        numbered_df = (
            messages_df.withColumn("_arrival", monotonically_increasing_id())
            .sortWithinPartitions("msg_partition", "_arrival")
            .withColumn("_task", spark_partition_id())
            .withColumn("_place", monotonically_increasing_id())
        )
        group_keys = ["_task", "msg_partition"]
        with cached(numbered_df):
            group_stats = sorted(
                numbered_df.groupBy(*group_keys)
                .agg(F.min("_place"), F.count("*"))
                .collect()
            )
            end_offsets, offset_shifts = self._end_offsets(), []
            for task_id, partition, first_row_id, count in group_stats:
                last_offset = end_offsets.get(str(partition), -1)
                shift = last_offset + 1 - first_row_id
                offset_shifts.append(
                    {"_task": task_id, "msg_partition": partition, "_shift": shift}
                )
                end_offsets[str(partition)] = last_offset + count
            self._ends.write(end_offsets)
            offset_shifts = self.spark.createDataFrame(
                pa.Table.from_pylist(offset_shifts, _OFFSET_SHIFT_SCHEMA)
            )
            envelope_cols = {
                "msg_offset": col("_place") + col("_shift"),
                "topic": lit(self._folder.name),
                "msg_time": utc_now(),
            }
            output_df = numbered_df.join(
                broadcast(offset_shifts), group_keys
            ).withColumns(envelope_cols)
            append_parquet(
                output_df.drop("_arrival", "_task", "_place", "_shift"), self.path
            )

    def mirror(self, messages_df: DataFrame) -> None:
        """Append messages read from another topic, preserving their offsets."""
        with cached(messages_df):
            end_offsets = self._end_offsets()
            new_offsets = _last_offsets(messages_df)
            self._ends.write(
                end_offsets
                | {
                    p: max(offset, end_offsets.get(p, offset))
                    for p, offset in new_offsets.items()
                }
            )
            append_parquet(messages_df.orderBy(*MESSAGE_ID), self.path)

    @property
    def _folder(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    @property
    def _ends(self) -> AtomicJsonDocument:
        return AtomicJsonDocument(self._folder, "end-offsets")

    def _is_empty(self) -> bool:
        return not self._folder.is_file() and not self._folder.names()

    def _end_offsets(self) -> dict[str, int]:
        """Return each partition's last offset. Only externally written archives need a scan."""
        if (stored_offsets := self._ends.read()) is not None:
            return stored_offsets
        return {} if self._is_empty() else _last_offsets(self.read())

    def _skipped_offsets(
        self, checkpoint_dir: str, start: StartPosition
    ) -> dict[str, int]:
        """Return the last offset to skip per partition, saved on first start and never changed."""
        offsets_file = StoragePath(self.spark, checkpoint_dir) / "start.json"
        if not offsets_file.exists():
            offsets_file.write_note(
                self._end_offsets() if start is StartPosition.LATEST else {}
            )
        return offsets_file.read_note()


def _last_offsets(messages_df: DataFrame) -> dict[str, int]:
    offsets_df = messages_df.groupBy("msg_partition").agg(F.max("msg_offset"))
    return {str(partition): offset for partition, offset in offsets_df.collect()}
