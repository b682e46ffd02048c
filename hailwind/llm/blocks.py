"""Run NumPy code on executors over blocks of texts, a few megabytes at a time."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailwind.session import create_scratch_folder
from hailwind.sources.files import StoragePath

BLOCK_BYTES = 4 * 2**20

Columns = Mapping[str, Any]

_PACKAGE_DIR = Path(__file__).parent.parent
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zf:
        for source in _PACKAGE_DIR.rglob("*.py"):
            zf.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = create_scratch_folder(spark)
    zip_path = StoragePath(spark, scratch_dir) / f"{scratch_dir.rpartition('/')[2]}.zip"
    zip_path.write_bytes(archive.getvalue())
    spark.sparkContext.addPyFile(zip_path.absolute())
    _contexts_with_package.add(spark.sparkContext)


def map_blocks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``work`` to each block of rows and return a DataFrame with the given ``schema``.

    Blocks are split by the byte size of the string or array column ``by``. Schema columns that
    ``work`` does not return are passed through from the input block.
    """
    distribute_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, by):
            out = work(block)
            columns = [
                out[name] if name in out else block[name] for name in arrow_schema.names
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def split_into_blocks(
    batches: Iterator[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of up to ``BLOCK_BYTES`` of column ``by``, plus at most one row."""
    for batch in batches:
        if pa.types.is_list(batch[by].type):
            sizes = 8 * np.diff(batch[by].offsets.to_numpy()).astype(np.int64)
        else:
            sizes = pc.binary_length(batch[by]).to_numpy()
        starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // BLOCK_BYTES, prepend=-1)
        )
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the per-string offsets."""
    arr = strings.cast(pa.large_binary())
    _, offsets_buf, data_buf = arr.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        arr.offset : arr.offset + len(arr) + 1
    ]
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_strings`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated list elements and the per-list offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def unflatten_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code in the output of :func:`factorize`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
