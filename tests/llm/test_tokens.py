"""Tests for BPE and token files, using the tokenizers library as the reference."""

import itertools
import json
import os
import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hailwind.llm.bpe import BpeCodec, decode_documents, encode_documents
from hailwind.llm.merge_tree import MergeTable
from hailwind.llm.token_cache import TOKENIZER_DIR_ENV_VAR, ChunkCache, read_tokenizer
from hailwind.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0",
    *map(chr, (0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x3000)),
]
TEXT_FRAGMENTS += [
    "  ",
    "\n\n",
    "<|endoftext|>",
    "<|end",
    "'s",
    "'LL",
    "'",
    "the",
    "aaa",
    chr(0xFEFF),
]
TEXT_FRAGMENTS += ["é", "à", "😀", "日", "42", "½", "!"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(json.loads(read_tokenizer()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(900)
    ]
    return [
        *make_edge_case_rows(),
        *((n, text, "web") for n, text in enumerate(random_texts)),
    ]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_merges_naive(symbols, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[p], n) for n, p in enumerate(itertools.pairwise(symbols)) if p in ranks
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], merges[rank][2], *symbols[pos + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(4))
def test_merge_tree_merges_leftmost_lowest_rank_pair(seed):
    rng = random.Random(seed)
    pairs = rng.sample(list(itertools.product(range(8), repeat=2)), 30)
    merges = [(left, right, rng.randrange(8)) for left, right in pairs]
    pieces = [
        rng.choices(range(3), k=length) for length in [*range(135), 256, 257, 700]
    ]
    offsets = np.cumsum([0, *map(len, pieces)])
    tokens, offsets = MergeTable(merges).merge_pieces(
        np.array(sum(pieces, [])), offsets
    )
    actual = [tokens[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [apply_merges_naive(piece, merges) for piece in pieces]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [encode_token_ids(library, text) for text in texts]
    assert codec.decode(ids, offsets) == texts


def test_character_classes_match_reference(codec, library):
    """An apostrophe groups with a preceding symbol but not a letter or digit, changing the IDs."""
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert np.array_equal(
        codec.encode(pa.array([text]))[0], encode_token_ids(library, text)
    )


def test_chunk_cache_encodes_correctly_at_capacity():
    cache_misses = []

    def encode_as_lengths(chunks):
        cache_misses.extend(chunks)
        return np.array([len(chunk) for chunk in chunks], np.int32), np.arange(
            len(chunks) + 1
        )

    cache = ChunkCache(encode_as_lengths, capacity=8)
    for text in (f" the {generate_text(seed, 20)}" for seed in range(5)):
        assert cache.encode(pa.array([text]))[0].tolist() == [
            len(w) + 1 for w in text.split()
        ]
    assert cache_misses.count(b" the") == 1


def test_documents_round_trip_without_shuffle(spark, library, rows):
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents(spark, rows)), with_decoded=True
    )
    actual = [
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in encoded_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (i, tuple(encode_token_ids(library, t)), t or "") for i, t, _ in rows
    )
    assert to_multiset(decode_documents(encoded_df)) == to_multiset(
        (i, text or "") for i, text, _ in rows
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    truncated_ids = encode_token_ids(library, "a😀")[:-1]
    id_lists = [None, [], [64, None, -5, 10**6, 65], truncated_ids]
    decoded_df = decode_documents(
        table(spark, "doc_id long, token_ids array<int>", enumerate(id_lists))
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "ab",
        library.decode(truncated_ids),
    ]


def test_token_files_store_all_documents_in_order(spark, library, rows, tmp_path):
    output_dir = tmp_path / "token files"
    docs = with_conflicting_columns(make_documents(spark, rows)).repartition(3)
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        manifest = (
            write_token_files(docs, str(output_dir), end_id=2)
            .orderBy("shard")
            .collect()
        )
    finally:
        spark.conf.unset(coalesce_conf_key)
    assert len(manifest) > 3

    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    expected = [(*encode_token_ids(library, text), 2) for _, text, _ in sorted_rows]
    all_tokens = np.concatenate(
        [np.memmap(output_dir / f"{entry.shard}.bin", "<u2") for entry in manifest]
    )
    assert all_tokens.tolist() == list(itertools.chain(*expected))
    second_shard = TokenShard(str(output_dir / manifest[1].shard), manifest[1].dtype)
    assert tuple(second_shard.tokens(3, 4)) == expected[manifest[1].document_base + 3]

    # Simulate an orphan file left by a task attempt on a lost executor.
    shutil.copy(
        output_dir / f"{manifest[0].shard}.bin",
        output_dir / "shard-0000000000-lost.bin",
    )
    offsets = itertools.accumulate(map(len, expected), initial=0)
    actual = [
        (*row[:3], tuple(row[3]))
        for row in read_token_files(spark, str(output_dir)).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (r[0], s, len(e), e) for r, s, e in zip(sorted_rows, offsets, expected)
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), end_id=2)


def test_token_files_support_custom_tokenizers_and_uint32_ids(spark, tmp_path):
    tokenizer_path = str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json"))
    docs = make_documents(spark, ["Hello  World", None])
    assert (
        write_token_files(docs, str(tmp_path), 70_000, tokenizer_path).first().dtype
        == "<u4"
    )
    packed_rows = (
        read_token_files(spark, str(tmp_path), packed=True).orderBy("start").collect()
    )
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in packed_rows] == [
        [
            *encode_token_ids(Tokenizer.from_file(tokenizer_path), "Hello  World"),
            70_000,
        ],
        [70_000],
    ]
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(docs, tokenizer_path)
