"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from hailwind.llm.substring_dedup import difference_cover, remove_duplicate_substrings
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def deduplicate_brute_force(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0])
    ):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            removed_positions.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        deduped_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        )
        results[doc_id] = (doc_id, len(tokens), len(removed_positions), deduped_text)
    return [results[row[0]] for row in rows]


def make_corpus():
    """Build rows with shared passages, near-duplicates and self-repeating text.

    The shared passages are close to the window length and occur at every alignment.
    """
    rng = random.Random(8)
    texts = [
        f"{generate_text(rng.getrandbits(32), prefix_length)} {generate_text(shift * 99 + length, length)}"
        for shift in range(27)
        for length in (19, 20, 21)
        for prefix_length in (rng.randrange(14), shift)
    ]
    texts += [
        apply_random_edits(generate_text(1, 150), seed, seed % 8) for seed in range(40)
    ]
    texts += [generate_text(seed, 400, vocabulary=2) for seed in range(12)]
    texts += [
        f"{generate_text(3, period)}\n" * (60 // period)
        for period in (1, 2, 7, 13, 20, 21)
    ]
    return [
        (doc_id, text, "web")
        for doc_id, text in zip(rng.sample(range(999), 999), texts)
    ]


@pytest.mark.parametrize("period", [1, 2, 7, 10, 13, 21, 31])
def test_difference_cover_has_common_shift_for_every_position_pair(period):
    cover = set(difference_cover(period))
    for i in range(period):
        for j in range(period):
            assert any(
                {(i + d) % period, (j + d) % period} <= cover for d in range(period)
            )
    assert len(cover) <= 1.3 * period**0.5 + 1


@pytest.mark.parametrize(
    ("width", "period", "tasks"), [(20, 13, 1), (20, 13, 7), (5, 7, 3)]
)
def test_deduplication_matches_brute_force(spark, width, period, tasks):
    rows = [
        *make_corpus(),
        *make_edge_case_rows(),
        (5000, generate_text(2002, 50), "web"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).repartition(tasks)
    results = remove_duplicate_substrings(docs, width, period).collect()
    actual = [(*row[:3], " ".join(words(row.text))) for row in results]
    assert to_multiset(actual) == to_multiset(deduplicate_brute_force(rows, width))
    assert all(
        sum(span.end - span.start for span in row.removed) == row.n_removed
        for row in results
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b\tc\n", " x\n\na b c\ny  z a b c ", "a b c", None]
    results = (
        remove_duplicate_substrings(make_documents(spark, texts), window_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in results] == ["a b\tc\n", " x\n\ny  z ", "", ""]
    assert results[1].removed == [(1, 4), (6, 9)]


def test_keeps_shared_passage_once_for_duplicate_doc_ids(spark):
    docs = make_documents(
        spark, [(1, f"{word} {generate_text(1, 30)}") for word in ("this", "that")]
    )
    assert sorted(
        row.n_removed for row in remove_duplicate_substrings(docs).collect()
    ) == [0, 30]
