"""Deduplicates long word sequences using difference-cover anchors, keeping the first occurrence.

A difference cover is a set of residues such that any two positions can be shifted onto it by a
common offset smaller than the period. An *anchor* is a short window starting at a covered position.
It is short enough to fit inside a full window after that shift, so two identical full windows
always contain an identical anchor at the same offset. With a period of 13, anchors start at 4 of
every 13 positions.

1. Hash the anchors across the corpus and keep those that occur more than once.
2. Expand each to the full windows that contain it. Grouping these by their 96-bit hash finds every
   window with an earlier occurrence, without pairwise document comparison.
3. Remove the words in those windows.

Each block of texts resolves its own duplicates locally and shuffles a sequence under its real hash
only once, so even a passage that appears in a third of all documents does not create a hot key.
"""

from __future__ import annotations

import itertools
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, collect_set, count, rank

from hailwind.llm.blocks import (
    Columns,
    sizes_to_offsets,
    unflatten_strings,
    first_occurrence_mask,
    map_blocks,
    factorize,
    offsets_to_segment_ids,
    flatten_lists,
)
from hailwind.llm.documents import DOCUMENT_KEY, select_keyed_texts, checkpoint_stage
from hailwind.llm.words import WordIndex, mix_hashes

MAX_PERIOD = 31

_ANCHOR_SCHEMA = "order_id long, variant int, settled boolean, hash long, start int"
_WINDOW_SCHEMA = (
    "order_id long, variant int, settled boolean, check long, hash long, start int"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, removed array<struct<start int, end int>>, "
    "text string"
)


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = 20, period: int = 13
) -> DataFrame:
    """Remove duplicate word sequences from documents, keeping the first occurrence.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``text`` for each input row.

    A word is removed if it is in a window of ``window_words`` words that also starts earlier,
    either in a document with a smaller id or in the same document. Windows are matched against the
    original input. ``removed`` lists the removed ranges of word positions, with exclusive ends.
    ``text`` is the remaining text; words are removed along with their trailing whitespace. A larger
    ``period`` gives fewer but shorter anchors and does not change the result.

    Null texts are returned empty, and texts shorter than a window are unchanged. Null ids sort
    last. Duplicate rows count as one document and get the same result. Other columns are ignored,
    and empty input returns no rows.
    """
    if window_words < 1 or not 1 <= period <= MAX_PERIOD:
        raise ValueError(
            f"Windows need a word or more, and the period must be 1 to {MAX_PERIOD}"
        )
    period = min(period, window_words)
    cover = difference_cover(period)
    texts = select_keyed_texts(docs)

    def extract_block_anchors(block: pa.RecordBatch) -> Columns:
        return _extract_anchors(
            _sort_and_deduplicate(block), cover, period, window_words - period + 1
        )

    def extract_block_windows(block: pa.RecordBatch) -> Columns:
        return _extract_anchor_windows(
            _sort_and_deduplicate(block), period, window_words
        )

    anchors = map_blocks(texts, extract_block_anchors, _ANCHOR_SCHEMA)
    shared_anchors = _collect_starts_by_document(
        anchors, count("*").over(Window.partitionBy("hash")) > 1
    )

    # Sort so that a retried task produces the same blocks. This is free after a sort-merge join.
    candidate_docs = texts.join(shared_anchors, DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    windows = map_blocks(candidate_docs, extract_block_windows, _WINDOW_SCHEMA)
    window_spec = Window.partitionBy("hash", "check").orderBy(*DOCUMENT_KEY, "start")
    duplicates = _collect_starts_by_document(windows, rank().over(window_spec) > 1)

    annotated = texts.join(duplicates, DOCUMENT_KEY, "left").withColumn(
        "starts", coalesce("starts", array())
    )
    return map_blocks(
        annotated, lambda block: _remove_windows(block, window_words), _RESULT_SCHEMA
    )


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover every residue modulo ``period``."""
    subsets = (itertools.combinations(range(1, period), size) for size in range(period))
    candidates = ((0, *rest) for rest in itertools.chain.from_iterable(subsets))
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def _collect_starts_by_document(occurrences: DataFrame, condition: Column) -> DataFrame:
    """Collect per-document ``starts`` that match ``condition`` or were flagged in their block."""
    return checkpoint_stage(
        occurrences.withColumn("chosen", condition)
        .filter(col("chosen") | col("settled"))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("start").alias("starts"))
    )


def _sort_and_deduplicate(block: pa.RecordBatch) -> pa.RecordBatch:
    """Sort and deduplicate the block's rows by document key."""
    keys = np.column_stack([block[name].to_numpy() for name in DOCUMENT_KEY])
    return block.take(np.unique(keys, axis=0, return_index=True)[1])


def _extract_anchors(
    block: pa.RecordBatch, cover: tuple[int, ...], period: int, width: int
) -> Columns:
    """Extract all anchors, flagging those that occur more than once in the block as ``settled``."""
    words = WordIndex(block["text"])
    in_cover = np.isin(np.arange(period), cover)[words.position % period]
    starts = np.flatnonzero(in_cover & (words.remaining >= width))
    hashes = words.window_hashes(starts, width)
    codes = factorize(hashes)
    occurrences = _build_occurrences(
        block, words, starts, hashes, ~first_occurrence_mask(codes)
    )
    return {**occurrences, "settled": np.bincount(codes)[codes] > 1}


def _extract_anchor_windows(block: pa.RecordBatch, period: int, width: int) -> Columns:
    """Extract full windows containing a shared anchor, flagging in-block repeats as ``settled``."""
    words = WordIndex(block["text"])
    # A window starts less than one period before its anchor, so compute coverage in reverse.
    has_anchor = words.covered(
        len(words) - 1 - _starts_to_word_indices(block, words), period
    )[::-1]
    starts = np.flatnonzero(has_anchor & (words.remaining >= width))
    hashes = words.window_hashes(starts, width)
    # Put the extra 32 bits in the high half, next to the hash, for the best shuffle compression.
    checksums = words.window_hashes(starts, width, seed=1) << 32
    codes = factorize(hashes)
    is_first = first_occurrence_mask(codes)
    is_duplicate = ~is_first & (checksums == checksums[is_first][codes])
    occurrences = _build_occurrences(block, words, starts, hashes, is_duplicate)
    return {**occurrences, "check": checksums, "settled": is_duplicate}


def _build_occurrences(
    block: pa.RecordBatch,
    words: WordIndex,
    starts: np.ndarray,
    hashes: np.ndarray,
    is_duplicate: np.ndarray,
) -> Columns:
    """Build rows for the windows at ``starts``, salting the hashes of duplicates to avoid skew."""
    salted_hashes = mix_hashes((hashes + starts).view(np.uint64)).view(np.int64)
    text_indices = words.text_no[starts]
    return {
        **{name: block[name].take(text_indices) for name in DOCUMENT_KEY},
        "hash": np.where(is_duplicate, salted_hashes, hashes),
        "start": words.position[starts].astype(np.int32),
    }


def _starts_to_word_indices(block: pa.RecordBatch, words: WordIndex) -> np.ndarray:
    """Convert the per-document positions in the ``starts`` column to block-level word indices."""
    starts, offsets = flatten_lists(block["starts"])
    return words.bounds[offsets_to_segment_ids(offsets)] + starts


def _remove_windows(block: pa.RecordBatch, width: int) -> Columns:
    words = WordIndex(block["text"])
    is_removed = words.covered(_starts_to_word_indices(block, words), width)
    run_starts = np.flatnonzero(
        is_removed & ((words.position == 0) | ~np.roll(is_removed, 1))
    )
    run_ends = np.flatnonzero(
        is_removed & ((words.remaining == 1) | ~np.roll(is_removed, -1))
    )
    run_offsets = np.searchsorted(run_starts, words.bounds)
    positions = {
        "start": words.position[run_starts],
        "end": words.position[run_ends] + 1,
    }
    runs = pa.record_batch(positions).to_struct_array()

    next_word_starts = np.append(words.starts, len(words.data))[run_ends + 1]
    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        next_word_starts, words.byte_bounds[words.text_no[run_ends] + 1]
    )
    # The byte ranges between these boundaries are alternately kept and removed.
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    output_bytes = words.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    output_offsets = (
        words.byte_bounds - sizes_to_offsets(byte_ends - byte_starts)[run_offsets]
    )
    return {
        "n_words": words.counts,
        "n_removed": words.total_by_text(is_removed),
        "removed": pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), runs),
        "text": unflatten_strings(output_bytes, output_offsets).view(pa.large_string()),
    }
