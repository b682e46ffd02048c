"""Small-file compaction for partitioned tables that receive continuous appends."""

from __future__ import annotations

import itertools
import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, shiftright, split_part

from hailwind.sources.table_folder import TableFolder
from hailwind.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

# Keep runs of 2**12 consecutive rows together to preserve ingestion order and compression ratio.
_RUN_BITS = 12


def compact(
    warehouse: Warehouse, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact partitions whose files average under half of ``target_bytes`` and return their names.

    Rows are unchanged, and an interrupted rewrite leaves the original files active. Pause the job
    that appends to the table during compaction; it resumes from its checkpoint afterwards.
    """
    table_folder = warehouse.files(table)
    compacted_partitions = set()
    if not table_folder.finish_append().partition_column:
        raise ValueError(
            f"{table} has no partitions; replace it by its own rows instead"
        )
    # Merging small files reduces their total size, so the first pass may leave too many files.
    while file_counts := _target_file_counts(table_folder, target_bytes):
        table_folder.repack(
            file_counts,
            _repartition_for_output_files(table_folder.read(file_counts), file_counts),
        )
        compacted_partitions.update(file_counts)
    warehouse.read(table)
    log.info("Compacted %d partitions of %s", len(compacted_partitions), table)
    return sorted(compacted_partitions)


def _target_file_counts(table_folder: TableFolder, target_bytes: int) -> dict[str, int]:
    sizes_by_partition = {
        name: folder.sizes() for name, folder in table_folder.partitions().items()
    }
    return {
        name: math.ceil(sum(file_sizes) / target_bytes)
        for name, file_sizes in sizes_by_partition.items()
        if len(file_sizes) > 1 + 2 * sum(file_sizes) / target_bytes
    }


def _repartition_for_output_files(
    df: DataFrame, file_counts: dict[str, int]
) -> DataFrame:
    """Repartition so that each output file is written by its own task."""
    task_ranges = zip(
        file_counts,
        file_counts.values(),
        itertools.accumulate(file_counts.values(), initial=0),
    )
    task_ranges = df.sparkSession.createDataFrame(
        task_ranges, "_partition string, _files int, _first int"
    )
    path = col("_metadata.file_path")
    run_index = shiftright("_metadata.row_index", _RUN_BITS)
    keyed_rows = df.select(
        "*",
        split_part(path, lit("/"), lit(-2)).alias("_partition"),
        F.hash(path, run_index).alias("_run"),
    )
    task_id = col("_first") + pmod("_run", "_files")
    # The broadcast side has one row per partition.
    joined = keyed_rows.join(broadcast(task_ranges), "_partition")
    return joined.repartitionById(sum(file_counts.values()), task_id).drop(
        "_run", *task_ranges.columns
    )
