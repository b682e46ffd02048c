"""Splits texts into passages and extracts feature vectors that depend only on the text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from hailwind.llm.blocks import (
    sizes_to_offsets,
    first_occurrence_mask,
    factorize,
    offsets_to_segment_ids,
)
from hailwind.llm.words import WordIndex

_BYTE_GROUPS = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in " \n" + string.punctuation),
]
# Class 0 holds the remaining control characters.
_BYTE_CLASS = np.array(
    [
        next(
            (class_id for class_id, group in enumerate(_BYTE_GROUPS, 1) if b in group),
            0,
        )
        for b in range(0x100)
    ],
    np.uint8,
)
_BYTE_CLASSES = len(_BYTE_GROUPS) + 1
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_REPEAT_WIDTH = 3

N_FEATURES = _BYTE_CLASSES + _WORD_LENGTHS + _WORD_BUCKETS + 5


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``N_FEATURES`` per passage, and each text's row offsets.

    Each text is split evenly into the fewest passages of at most ``passage_words`` words. A text
    with no words yields one empty passage. Features are square roots of the relative frequencies of
    byte classes, word lengths, word hash buckets, first occurrences and words in repeated n-grams,
    and of the relative passage length.
    """
    words = WordIndex(texts)
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    offsets = sizes_to_offsets(passage_counts)
    text_ids = words.text_no
    passage_ids = (
        offsets[text_ids]
        + words.position * passage_counts[text_ids] // words.counts[text_ids]
    )
    passage_lengths = np.bincount(passage_ids, minlength=offsets[-1])

    byte_offsets = np.append(words.starts, len(words.data))[
        sizes_to_offsets(passage_lengths)
    ]
    byte_offsets[offsets] = words.byte_bounds

    def compute_frequencies(
        segment_ids: np.ndarray, classes: np.ndarray, n_classes: int
    ) -> np.ndarray:
        bin_indices = segment_ids * n_classes
        bin_indices += classes
        histograms = np.bincount(
            bin_indices, minlength=offsets[-1] * n_classes
        ).reshape(-1, n_classes)
        return histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)

    feature_groups = [
        compute_frequencies(
            offsets_to_segment_ids(byte_offsets), _BYTE_CLASS[words.data], _BYTE_CLASSES
        ),
        compute_frequencies(
            passage_ids,
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        compute_frequencies(
            passage_ids, words.hashes().view(np.int64) % _WORD_BUCKETS, _WORD_BUCKETS
        ),
        compute_frequencies(
            passage_ids,
            first_occurrence_mask(factorize(passage_ids * len(words) + words.ids)),
            2,
        ),
        compute_frequencies(passage_ids, words.repeated(_REPEAT_WIDTH), 2),
        passage_lengths[:, None] / passage_words,
    ]
    return np.sqrt(np.hstack(feature_groups, dtype=np.float32)), offsets
