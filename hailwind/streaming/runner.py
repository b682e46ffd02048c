"""Start streaming queries that pass each micro-batch to a callback via ``foreachBatch``."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hailwind.operators.caching import cached
from hailwind.operators.sequences import with_running_totals
from hailwind.sources.files import AtomicJsonDocument, StoragePath
from hailwind.sources.table_folder import BATCH_PARTITION_COLUMN, BatchId, BatchRange
from hailwind.sources.topics import MESSAGE_ID, batch_limit

LIVE_TRIGGER_INTERVAL = "10 seconds"

_MESSAGES_PER_SPLIT = 250_000


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming job.

    Without a ``cadence`` the job processes all available data and then stops. Every job needs its
    own checkpoint directory on shared storage; restarting with the same directory resumes it.
    """

    progress_folder: str
    cadence: str | None = None


def start_stream(
    df: DataFrame,
    run: Run,
    write_batch: Callable[[DataFrame, BatchId], None],
    write_batches: Callable[[DataFrame, BatchRange], None] | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` for each non-empty batch, and commit the checkpoint after it returns.

    If ``write_batch`` raises, the query stops and the same batch is retried on restart.
    A micro-batch that exceeds the topic stream's message limit is split into offset ranges, each
    with its own batch number. If given, ``write_batches`` receives those batches in one call and
    must write them in order, which avoids one Spark job per batch when processing a backlog.
    """
    checkpoint_dir = StoragePath(df.sparkSession, run.progress_folder)
    reader_id_file = checkpoint_dir / "reader.json"
    if not reader_id_file.exists():
        reader_id_file.write_note(uuid.uuid4().hex)
    reader_id = reader_id_file.read_note()
    limit = batch_limit(df)
    plan_file = AtomicJsonDocument(checkpoint_dir, "cuts")

    def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        if micro_batch.isEmpty():
            return
        with cached(micro_batch) if limit else nullcontext():
            first_batch_number, boundaries = _plan_batch_boundaries(
                plan_file, micro_batch, micro_batch_id, limit
            )
            if not boundaries:
                write_batch(micro_batch, BatchId(reader_id, first_batch_number))
                return
            batches = _split_into_batches(
                micro_batch, reader_id, first_batch_number, boundaries
            )
            if write_batches:
                write_batches(micro_batch, batches)
            else:
                _write_batches_sequentially(
                    micro_batch, batches, write_batch, checkpoint_dir
                )

    trigger = {"processingTime": run.cadence} if run.cadence else {"availableNow": True}
    writer = df.writeStream.trigger(**trigger).option(
        "checkpointLocation", run.progress_folder
    )
    return writer.foreachBatch(process_micro_batch).start()


def spread(batch_df: DataFrame) -> DataFrame:
    """Rebalance a batch that would leave most cores idle, ahead of expensive per-row work.

    A batch is often one file or a few topic partitions. Spark sizes the output partitions, so a
    small batch stays in one and produces one file; a batch with enough partitions is not shuffled.
    Do not cache the result: Spark does not coalesce the small partitions of a cached plan.
    """
    cores = batch_df.sparkSession.sparkContext.defaultParallelism
    needs_rebalance = 2 * batch_df.rdd.getNumPartitions() < cores
    return batch_df.hint("rebalance") if needs_rebalance else batch_df


def _plan_batch_boundaries(
    plan_file: AtomicJsonDocument,
    messages: DataFrame,
    micro_batch_id: int,
    limit: int | None,
) -> tuple[int, list[list[int]]]:
    """Return the first batch number and the starting partition and offset of each later batch.

    The plan is saved before any data is written, so a retry uses the same boundaries even if the
    limit has changed.
    """
    plan = plan_file.read() or {"micro_batch": -1, "first_number": -1, "cuts": []}
    if plan["micro_batch"] != micro_batch_id:
        first_batch_number = (
            plan["first_number"]
            + len(plan["cuts"])
            + micro_batch_id
            - plan["micro_batch"]
        )
        boundaries = []
        if limit and messages.count() > limit:
            ids = messages.select(*MESSAGE_ID, lit(1).alias("place"))
            numbered_df = with_running_totals(ids, MESSAGE_ID, ["place"])
            row_index = col("place") - 1
            boundaries = (
                numbered_df.filter((row_index > 0) & (row_index % limit == 0))
                .drop("place")
                .collect()
            )
        plan = {
            "micro_batch": micro_batch_id,
            "first_number": first_batch_number,
            "cuts": sorted(boundaries),
        }
        plan_file.write(plan)
    return plan["first_number"], plan["cuts"]


def _split_into_batches(
    messages: DataFrame,
    reader_id: str,
    first_batch_number: int,
    boundaries: list[list[int]],
) -> BatchRange:
    batch_numbers = range(first_batch_number, first_batch_number + len(boundaries) + 1)
    num_splits = math.ceil(messages.count() / len(batch_numbers) / _MESSAGES_PER_SPLIT)
    split_id = pmod(F.hash(*MESSAGE_ID), lit(num_splits))
    return BatchRange(
        reader_id,
        batch_numbers,
        first_batch_number + _count_boundaries_reached(boundaries).cast("long"),
        split_id,
    )


def _count_boundaries_reached(boundaries: list[list[int]]) -> Column:
    """Count the sorted boundaries at or before each message, using binary search."""
    boundaries_json = json.dumps(
        [dict(zip(MESSAGE_ID, boundary)) for boundary in boundaries]
    )
    batch_starts = from_json(
        lit(boundaries_json), "array<struct<msg_partition int, msg_offset bigint>>"
    )
    steps = [2**bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(acc: Column, step: Column) -> Column:
        is_reached = struct(*MESSAGE_ID) >= get(batch_starts, acc + step - 1)
        return when(is_reached, acc + step).otherwise(acc)

    return aggregate(lit(steps), lit(0), advance)


def _write_batches_sequentially(
    messages: DataFrame,
    batches: BatchRange,
    write_batch: Callable[[DataFrame, BatchId], None],
    checkpoint_dir: StoragePath,
) -> None:
    """Write batches in order, staging them in separate partitions so each scans only its rows."""
    reader = messages.sparkSession.read.schema(messages.schema)
    staging_dir = checkpoint_dir.new_folder("batches")
    try:
        batches.gathered(messages).write.parquet(
            str(staging_dir), "append", partitionBy=BATCH_PARTITION_COLUMN
        )
        for batch_id in batches:
            if (
                partition_dir := staging_dir
                / f"{BATCH_PARTITION_COLUMN}={batch_id.number}"
            ).exists():
                write_batch(reader.parquet(str(partition_dir)), batch_id)
    finally:
        staging_dir.remove_if_own()
