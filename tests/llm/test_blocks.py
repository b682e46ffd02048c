"""Test block splitting and word indexing at text and block boundaries."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hailwind.llm import blocks
from hailwind.llm.words import WordIndex
from tests.llm.corpora import words

TEXTS = st.lists(st.text(" \n\x0bab\x1cé😀", max_size=12), min_size=1, max_size=8)


def test_split_into_blocks_bounds_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100)
    texts = ["x" * size for size in (0, 0, 60, 60, 500, 0, 99, 1, 1, 100, 0)]
    batch = pa.record_batch({"text": texts})
    text_blocks = [
        block["text"].to_pylist()
        for block in blocks.split_into_blocks([batch[:0], batch[1:], batch])
    ]
    assert sum(text_blocks, []) == texts[1:] + texts
    assert all(block and len("".join(block[:-1])) < 100 for block in text_blocks)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS)
def test_words_and_windows_do_not_cross_text_boundaries(texts):
    index = WordIndex(pa.array(["before", *texts, "after"])[1:-1])
    decoded = [
        bytes(index.data[a:b]).decode() for a, b in zip(index.starts, index.ends)
    ]
    assert [decoded[a:b] for a, b in itertools.pairwise(index.bounds)] == list(
        map(words, texts)
    )

    windows = [
        tuple(tokens[n : n + 3])
        for tokens in map(words, texts)
        for n in range(len(tokens))
    ]
    hashes = index.window_hashes(np.arange(len(index)), 3).tolist()
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))
