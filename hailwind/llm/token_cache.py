"""Tokenizer file loading, and a cache so a byte-level tokenizer encodes each distinct word once.

A byte-level tokenizer never merges a character with the whitespace after it. Splitting text before
each run of whitespace therefore leaves the tokens unchanged, and most chunks are cache hits.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailwind.llm.blocks import (
    flatten_strings,
    unflatten_strings,
    unflatten_lists,
    flatten_lists,
)
from hailwind.llm.words import is_space

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Encodes byte strings, returning a flat array of token ids and each string's offsets into it.
EncodeFn = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_MAX_CACHED_CHUNKS = 2**20
_MAX_CACHED_BYTES = 64 * 2**20
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON text, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
    return Path(path).read_text(encoding="utf-8")


def is_plain_byte_level(spec: dict) -> bool:
    """Return whether a parsed tokenizer file defines byte-level BPE that leaves text unmodified."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = spec.get("added_tokens", [])
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and all(
            "!" <= char <= "~" for token in added_tokens for char in token["content"]
        )
    )


class ChunkCache:
    """Encodes texts, calling ``encode`` only for chunks that are not cached.

    A full cache evicts its newer half, since frequent words tend to be cached early.
    """

    def __init__(self, encode: EncodeFn, capacity: int = _MAX_CACHED_CHUNKS) -> None:
        self._encode = encode
        self._capacity = capacity
        self._chunks = pa.array([], pa.large_binary())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts and each text's offsets into it."""
        data, text_offsets = flatten_strings(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        chunks = unflatten_strings(data, chunk_offsets).dictionary_encode()
        cache_indices = self._entries_of(chunks.dictionary)
        token_ids, token_offsets = flatten_lists(
            self._tokens.take(cache_indices[chunks.indices.to_numpy()])
        )
        while self._is_full():
            half = len(self._chunks) // 2
            self._chunks, self._tokens = self._chunks[:half], self._tokens[:half]
        return token_ids, token_offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def _entries_of(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, encoding and inserting any cache misses."""
        # Probe the block's chunks with the cached ones, not vice versa, to keep the hash table small.
        block_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[block_indices[block_indices >= 0]] = np.flatnonzero(
            block_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))

        new_chunks = distinct_chunks.take(misses)
        new_tokens = unflatten_lists(
            *self._encode(new_chunks.to_numpy(zero_copy_only=False).tolist())
        )
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._tokens = pa.concat_arrays([self._tokens, new_tokens])
        return cache_indices

    def _is_full(self) -> bool:
        size_bytes = self._chunks.nbytes + self._tokens.nbytes
        return len(self._chunks) > self._capacity or size_bytes > _MAX_CACHED_BYTES


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and ASCII whitespace not preceded by any whitespace."""
    space_mask = is_space(data)
    starts = np.flatnonzero(space_mask[2:] & ~space_mask[1:-1]) + 2
    preceding_bytes = data[starts - 2].astype(np.int32) << 8 | data[starts - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        starts[~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES, kind="table")]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
