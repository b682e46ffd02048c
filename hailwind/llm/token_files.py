"""Write a tokenized corpus as flat binary files that a trainer can memory-map.

The output directory contains shards in ascending ``doc_id`` order. Each shard consists of three
headerless, little-endian files:

- ``<shard>.bin``: concatenated token ids, as uint16 or, if necessary, uint32;
- ``<shard>.idx``: uint64 offsets into the token ids, one per document plus a final end offset;
- ``<shard>.ids``: document ids as int64. Null ids sort last and are not written.

The Parquet table ``manifest`` is written last. It lists each shard's ``dtype``, counts and base
offsets (prefix sums of the counts). Every task attempt writes to a unique name, so a retry cannot
corrupt a shard; files from failed attempts are simply not listed in the manifest.
"""

from __future__ import annotations

import itertools
import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, zeroifnull
from tokenizers import Tokenizer

from hailwind.llm.blocks import (
    split_into_blocks,
    sizes_to_offsets,
    unflatten_strings,
    unflatten_lists,
    distribute_package,
)
from hailwind.llm.documents import select_keyed_texts, checkpoint_stage
from hailwind.llm.token_cache import ChunkCache, is_plain_byte_level, read_tokenizer
from hailwind.sources.files import StoragePath

_SHARD_SCHEMA = "shard string, dtype string, n_documents long, n_tokens long"
_CHUNKS_PER_CALL = 1024
_TOKENS_PER_BATCH = 2**21


def write_token_files(
    docs_df: DataFrame, output_dir: str, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode documents with the ``tokenizers`` library, write the shards and return the manifest.

    ``end_id`` is appended to every document, so null or empty text yields only that token.
    Duplicate rows are all written, consecutively. Extra columns are ignored, and empty input yields
    an empty manifest. ``output_dir`` must be shared by all executors and must not already contain
    a manifest.
    """
    spark = docs_df.sparkSession
    output_path = StoragePath(spark, output_dir)
    if (output_path / "manifest").exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    if not 0 <= end_id < 2**31:
        raise ValueError("The end id must be a non-negative 32-bit integer")
    output_path.make_folder()
    distribute_package(spark)
    tokenizer_json = read_tokenizer(tokenizer_path)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
    output_uri = output_path.absolute()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = split_into_blocks(batches)
        if (first_block := next(blocks, None)) is not None:
            blocks = itertools.chain([first_block], blocks)
            yield _write_shard(
                blocks, output_uri, _get_encoder(tokenizer_bc.value), end_id, dtype
            )

    sort_cols = [asc_nulls_last("doc_id"), col("variant")]
    sorted_df = (
        select_keyed_texts(docs_df)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    shards_df = checkpoint_stage(
        sorted_df.select("doc_id", "text").mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    # The unpartitioned window is safe: its input has only one row per shuffle partition.
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offsets = {
        "document_base": zeroifnull(F.sum("n_documents").over(preceding_window)),
        "token_base": zeroifnull(F.sum("n_tokens").over(preceding_window)),
    }
    shards_df.withColumns(base_offsets).write.parquet(f"{output_path}/manifest")
    return spark.read.parquet(f"{output_path}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. ``token_ids`` is an array or, if ``packed`` is
    set, a binary column of little-endian uint32 values.
    """
    distribute_package(spark)
    input_uri = StoragePath(spark, input_dir).absolute()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                shard = TokenShard(f"{input_uri}/{entry['shard']}", entry["dtype"])
                yield from _read_shard(shard, entry["token_base"], packed)

    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


class TokenShard:
    """Random-access reader for one shard, identified by its path without a file extension.

    Files on a mounted filesystem are memory-mapped; other filesystems use range reads.
    """

    def __init__(self, path: str, dtype: str) -> None:
        self._dtype = np.dtype(dtype)
        self._tokens = _open(f"{path}.bin")
        self.offsets = np.frombuffer(_open(f"{path}.idx").read_buffer(), "<i8")
        ids = pa.array(np.frombuffer(_open(f"{path}.ids").read_buffer(), "<i8"))
        self.doc_ids = pa.concat_arrays([ids, pa.nulls(len(self) - len(ids), ids.type)])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of the documents at indices ``[start, stop)``."""
        start_byte, end_byte = (
            int(self.offsets[i]) * self._dtype.itemsize for i in (start, stop)
        )
        self._tokens.seek(start_byte)
        return np.frombuffer(
            self._tokens.read_buffer(end_byte - start_byte), self._dtype
        )


def _write_shard(
    blocks: Iterator[pa.RecordBatch],
    output_dir: str,
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    end_id: int,
    dtype: str,
) -> pa.RecordBatch:
    """Stream a partition's documents into a shard and return its manifest row."""
    shard_name = f"shard-{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex[:12]}"
    filesystem, path = _resolve_filesystem(f"{output_dir}/{shard_name}")
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(filesystem.open_output_stream(f"{path}.{extension}"))
            for extension in ("bin", "idx", "ids")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for block in blocks:
            token_ids, offsets = encode(block["text"])
            tokens_file.write(np.insert(token_ids.astype(dtype), offsets[1:], end_id))
            offsets_file.write(
                (n_tokens + np.cumsum(np.diff(offsets) + 1)).astype("<u8")
            )
            doc_ids_file.write(block["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents += len(block)
            n_tokens += len(token_ids) + len(block)
    row = {
        "shard": shard_name,
        "dtype": dtype,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    return pa.RecordBatch.from_pylist([row])


def _read_shard(
    shard: TokenShard, token_base: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        np.diff(shard.offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
    )
    for start, stop in itertools.pairwise([*batch_starts, len(shard)]):
        offsets = shard.offsets[start : stop + 1]
        ids = shard.tokens(start, stop).astype("<i4")
        batch_offsets = offsets - offsets[0]
        if packed:
            token_ids = unflatten_strings(
                ids.view(np.uint8), batch_offsets * ids.itemsize
            ).cast(pa.binary())
        else:
            token_ids = unflatten_lists(ids, batch_offsets)
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start:stop],
                "start": token_base + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": token_ids,
            }
        )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return pyarrow.fs.LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", uri)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@lru_cache(maxsize=1)
def _get_encoder(content: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a batch encoding function from tokenizer JSON, cached per Python worker."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(inputs: list, is_pretokenized: bool) -> tuple[np.ndarray, np.ndarray]:
        options = {"is_pretokenized": is_pretokenized, "add_special_tokens": False}
        sequences = [
            tokenizer.encode_batch_fast([item], **options)[0].ids for item in inputs
        ]
        flat_ids = np.fromiter(itertools.chain.from_iterable(sequences), np.int32)
        return flat_ids, sizes_to_offsets(
            np.array([len(seq) for seq in sequences], np.int64)
        )

    if not is_plain_byte_level(json.loads(content)):
        return lambda texts: encode(texts.to_pylist(), is_pretokenized=False)

    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_chunks(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks in batches, recovering chunk boundaries from token byte lengths."""
        words = [chunk.decode(errors="replace") for chunk in chunks]
        batches = [
            words[i : i + _CHUNKS_PER_CALL]
            for i in range(0, len(words), _CHUNKS_PER_CALL)
        ]
        token_ids, _ = encode(batches, is_pretokenized=True)
        byte_offsets = sizes_to_offsets(
            np.array([len(word.encode()) for word in words], np.int64)
        )
        return token_ids, np.searchsorted(
            sizes_to_offsets(token_lengths[token_ids]), byte_offsets
        )

    return ChunkCache(encode_chunks).encode
