"""Word index for a block of texts, stored as flat arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from hailwind.llm.blocks import (
    sizes_to_offsets,
    flatten_strings,
    unflatten_strings,
    factorize,
    offsets_to_segment_ids,
)

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which delimit words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    hashes = hashes * _GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    return hashes


class WordIndex:
    """Index of the words in a block of texts, numbered consecutively across all texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans words ``bounds[t]:bounds[t + 1]``
    and bytes ``byte_bounds[t]:byte_bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_bounds = flatten_strings(texts)
        self._inside = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_no(self) -> np.ndarray:
        """Index of the text containing each word."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def position(self) -> np.ndarray:
        """Zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """Number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def ids(self) -> np.ndarray:
        """Dictionary id of each word: less than ``len(self)`` and unique per distinct word."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        vocabulary = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = [xxhash.xxh3_64_intdigest(word, seed) for word in vocabulary]
        return np.array(hashes, np.uint64)[self.ids]

    def window_hashes(
        self, start_indices: np.ndarray, width: int, seed: int = 0
    ) -> np.ndarray:
        """Hash the ``width``-word n-gram at each start index, truncated at the end of its text."""
        hashes = self.hashes(seed)
        remaining = self.remaining[start_indices]
        ngram_hashes = np.zeros(len(start_indices), np.uint64)
        for offset in range(width):
            next_hashes = hashes.take(start_indices + offset, mode="clip")
            next_hashes[remaining <= offset] = 0
            ngram_hashes = mix_hashes(ngram_hashes + next_hashes)
        return ngram_hashes.view(np.int64)

    def covered(self, start_indices: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of words covered by the ``width``-word n-grams at ``start_indices``."""
        ngram_ends = np.zeros(len(self), np.int64)
        ngram_ends[start_indices] = start_indices + width
        return np.maximum.accumulate(ngram_ends) > np.arange(len(self))

    def repeated(self, width: int) -> np.ndarray:
        """Return a mask of words covered by a ``width``-word n-gram repeated in the same text."""
        start_indices = np.flatnonzero(self.remaining >= width)
        ngram_ids = self.text_no[start_indices]
        for offset in range(width):
            ngram_ids = factorize(
                ngram_ids * len(self) + self.ids[start_indices + offset]
            )
        return self.covered(start_indices[np.bincount(ngram_ids)[ngram_ids] > 1], width)

    def total_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = unflatten_strings(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode()
