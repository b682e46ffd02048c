"""Test bottom-k sketches against exact set operations."""

import statistics

from pyspark.sql.functions import col, lit

from hailwind.llm.fingerprints import (
    BottomK,
    compare_texts,
    merge_sketches,
    sketch_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import table


def shingles(text):
    tokens = words(text)
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1)) if tokens}


def compare_text_pairs(spark, pairs):
    pairs_df = with_conflicting_columns(
        table(spark, "text string, other string", pairs)
    )
    results = compare_texts(
        pairs_df.withColumn("fingerprint", lit(0)), ["other"]
    ).collect()
    return [(row, shingles(row.text), shingles(row.other)) for row in results]


def test_small_sets_are_compared_exactly(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 90),
        apply_random_edits(generate_text(1, 90), 2, 3),
        generate_text(1, 40),
    ]
    for row, left, right in compare_text_pairs(
        spark, [(a, b) for a in texts for b in texts]
    ):
        assert row.n_shingles == len(left) == len(row.fingerprint) / 16
        assert row.near_other == (
            len(left & right) / len(left | right) if left | right else 1
        )
        assert row.within_other == (len(left & right) / len(left) if left else None)
        assert (row.fingerprint == row.other_fingerprint) == (left == right)


def test_estimates_for_large_sets_are_accurate_and_unbiased(spark):
    pairs = [
        (
            generate_text(n, 1500),
            apply_random_edits(generate_text(n, 1500 + 30 * n), n, 4 * n),
        )
        for n in range(60)
    ]
    errors = [
        (
            row.near_other - len(left & right) / len(left | right),
            row.within_other - len(left & right) / len(left),
            row.n_shingles / len(left) - 1,
        )
        for row, left, right in compare_text_pairs(spark, pairs)
    ]
    for metric_errors, max_stdev in zip(zip(*errors), (0.05, 0.07, 0.11)):
        assert abs(statistics.mean(metric_errors)) < max_stdev / 3
        assert statistics.stdev(metric_errors) < max_stdev


def test_merged_sketches_equal_sketch_of_union(spark):
    rows = [
        (n, generate_text(n % 7, 30 * n), ["a", "b", None][n % 3]) for n in range(20)
    ]
    docs = make_documents(spark, [*rows, (20, None, "blank")])
    sketcher = BottomK(k=16)
    exact_sketcher = BottomK(k=10**6)
    sketches_df = docs.select(
        "source",
        sketcher.sketch(col("text")).alias("sketch"),
        exact_sketcher.sketch(col("text")).alias("all"),
    )
    hashes_by_source = {}
    for row in sketches_df.collect():
        hashes_by_source.setdefault(row.source, set()).update(row.all)

    merged_df = merge_sketches(sketches_df, "source", sketcher)
    assert {r.group: r.sketch for r in merged_df.collect()} == {
        source: sorted(hashes)[:16] for source, hashes in hashes_by_source.items()
    }
    assert "16, Partial" in get_physical_plan(merged_df)

    tokens = words(generate_text(1, 200))
    text, prefix, suffix = (
        lit(" ".join(part)) for part in (tokens, tokens[:104], tokens[100:])
    )
    merged_sketch = sketcher.merge(sketcher.sketch(prefix), sketcher.sketch(suffix))
    assert spark.range(1).select(merged_sketch == sketcher.sketch(text)).first()[0]


def test_sketches_edge_case_rows_without_python_udfs_or_shuffle(spark):
    docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows())
    ).coalesce(1)
    sketches_df = sketch_documents(docs)
    assert not any(
        node in get_physical_plan(sketches_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    sizes = [(row.doc_id, len(row.sketch)) for row in sketches_df.collect()]
    assert sizes == [
        (doc_id, min(len(shingles(text)), 128))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert sketch_documents(make_documents(spark, [])).collect() == []
