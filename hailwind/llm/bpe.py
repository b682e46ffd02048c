"""Byte-level BPE encoding and decoding of documents, using a tokenizer's JSON file.

Token ids match the ``tokenizers`` library without added special tokens, truncation or padding,
but merges are applied by :mod:`hailwind.llm.merge_tree`. No shuffle is required.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from tokenizers import Regex, pre_tokenizers

from hailwind.llm.blocks import (
    Columns,
    flatten_strings,
    unflatten_strings,
    unflatten_lists,
    map_blocks,
    flatten_lists,
)
from hailwind.llm.documents import select_texts
from hailwind.llm.merge_tree import MergeTable
from hailwind.llm.token_cache import ChunkCache, is_plain_byte_level, read_tokenizer

# Byte-level pre-tokenization splits a text into pieces. Merges never cross piece boundaries.
_PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRE_TOKENIZER = pre_tokenizers.Split(Regex(_PRE_TOKEN_PATTERN.pattern), "isolated")


def encode_documents(
    docs: DataFrame, tokenizer_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id`` and ``token_ids`` for each input row.

    ``with_decoded`` adds a ``decoded`` column with the round-tripped text, computed in the same
    pass. A special token that appears literally in a text is encoded as that token.

    Null and empty texts have no tokens. Among pairs of equal rank, the leftmost merges first.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input yields
    no rows.
    """
    tokenizer = _broadcast_tokenizer(docs, tokenizer_path)

    def encode_block(block: pa.RecordBatch) -> Columns:
        codec = _get_codec(tokenizer.value)
        ids, offsets = codec.encode(block["text"])
        decoded = {"decoded": codec.decode(ids, offsets)} if with_decoded else {}
        return {"token_ids": unflatten_lists(ids, offsets), **decoded}

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_blocks(select_texts(docs), encode_block, schema)


def decode_documents(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and unknown token ids are skipped, and invalid
    UTF-8 bytes become the replacement character.
    """
    tokenizer = _broadcast_tokenizer(df, tokenizer_path)

    def decode_block(block: pa.RecordBatch) -> Columns:
        return {
            "text": _get_codec(tokenizer.value).decode(
                *flatten_lists(block["token_ids"])
            )
        }

    ids = coalesce(array_compact(col("token_ids").cast("array<int>")), array())
    df = df.select(col("doc_id").cast("long"), ids.alias("token_ids"))
    return map_blocks(df, decode_block, "doc_id long, text string", by="token_ids")


class BpeCodec:
    """Byte-level BPE encoder and decoder for blocks of texts."""

    def __init__(self, spec: dict) -> None:
        vocab = spec["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self._merges = MergeTable(
            [tuple(vocab[t] for t in (a, b, a + b)) for a, b in pairs]
        )
        self._id_of_byte = np.array(
            [vocab[c] for c in sorted(char_to_byte, key=char_to_byte.get)]
        )

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        id_to_bytes = {
            n: bytes(map(char_to_byte.get, token)) for token, n in vocab.items()
        }
        id_to_bytes |= {n: token.encode() for token, n in self._special_ids.items()}
        # The last entry is an empty sentinel for out-of-range ids.
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        )
        self._cache = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets."""
        return self._cache.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids and per-text offsets to strings. Inverse of :meth:`encode`."""
        clamped_ids = np.minimum(ids.astype(np.uint32), len(self._spellings) - 1)
        data, token_offsets = flatten_strings(self._spellings.take(clamped_ids))
        byte_strings = unflatten_strings(data, token_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in byte_strings]

    def _encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        chunk_pieces = [
            self._pieces(chunk.decode(errors="replace")) for chunk in chunks
        ]
        chunk_pieces = pa.array(chunk_pieces, pa.list_(pa.string()))
        pieces = chunk_pieces.flatten().dictionary_encode()
        data, offsets = flatten_strings(pieces.dictionary)
        merged = unflatten_lists(
            *self._merges.merge_pieces(self._id_of_byte[data], offsets)
        )

        # Remap special-token pieces to their own ids, which are appended after the merged pieces.
        indices = pieces.indices.to_numpy().copy()
        for index, token in enumerate(self._special_ids, len(merged)):
            indices[indices == pieces.dictionary.index(token).as_py()] = index
        special_ids = pa.array([[n] for n in self._special_ids.values()], merged.type)
        ids, offsets = flatten_lists(
            pa.concat_arrays([merged, special_ids]).take(indices)
        )
        return ids, offsets[chunk_pieces.offsets.to_numpy()]

    def _pieces(self, text: str) -> list[str]:
        prefix, *rest = self._special.split(text)
        pieces = _pre_tokenize(prefix)
        for i in range(0, len(rest), 2):
            pieces += [rest[i], *_pre_tokenize(rest[i + 1])]
        return pieces


def _pre_tokenize(text: str) -> list[str]:
    if text.strip().isprintable():
        return _PRE_TOKEN_PATTERN.findall(text)
    # Whether a new character is a letter depends on the Unicode version, so defer to `tokenizers`.
    return [piece for piece, _ in _PRE_TOKENIZER.pre_tokenize_str(text)]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Only non-printable bytes are remapped, from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = sorted(set(range(0x100)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(n): b for n, b in enumerate(remapped, 0x100)
    }


def _broadcast_tokenizer(df: DataFrame, path: str | None) -> Broadcast[str]:
    content = read_tokenizer(path)
    if not is_plain_byte_level(json.loads(content)):
        raise ValueError("Only byte-level BPE without a normalizer is supported")
    return df.sparkSession.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def _get_codec(content: str) -> BpeCodec:
    """Build the codec once per Python worker, so its chunk cache is reused across tasks."""
    return BpeCodec(json.loads(content))
