"""Test source targets against reference water-filling, and samples against the sampling design."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, get, lit

from hailwind.llm.mixing import (
    MixConfig,
    allocate_copies,
    assign_cyclic_weights,
    mix_documents,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def allocate_by_water_filling(sizes, weights, budget, max_copies=3):
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        s for s in sizes if weights.get(s, 0) > 0
    }
    while uncapped:
        level = budget / sum(weights[source] for source in uncapped)
        targets |= {s: min(level * weights[s], max_copies * sizes[s]) for s in uncapped}
        capped = {s for s in uncapped if level * weights[s] > max_copies * sizes[s]}
        if not capped:
            break
        budget -= sum(targets[source] for source in capped)
        uncapped -= capped
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    counts = {
        "hot": 500,
        "Zebra": 60,
        "é": 3,
        "😀": 90,
        "\uffff": 40,
        "small": 20,
        None: 70,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    base_rows = [
        (n, generate_text(n, int(rng.lognormvariate(4, 1))), s)
        for n, s in enumerate(sources)
    ]
    return [*base_rows, *make_edge_case_rows(), (3000, "", "blank")]


def test_source_allocations_are_within_half_a_document_of_target(spark, rows):
    docs = with_conflicting_columns(make_documents(spark, rows))
    config = MixConfig(assign_cyclic_weights(docs))
    allocations = allocate_copies(docs, config).collect()
    assert to_multiset((r.doc_id, r.size) for r in allocations) == to_multiset(
        (i, len(words(t))) for i, t, _ in rows
    )

    source_by_id = {doc_id: source for doc_id, _, source in rows}
    rows_by_source = defaultdict(list)
    for row in allocations:
        rows_by_source[source_by_id[row.doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = allocate_by_water_filling(sizes, weights, sum(sizes.values()))
    assert (
        2
        < sum(targets[source] == 3 * sizes[source] for source in sizes)
        < len(sizes) - 2
    )
    for source, group in rows_by_source.items():
        assert {row.source_size for row in group} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in group)
        sampled_size = sum(row.copies * row.size for row in group)
        assert abs(sampled_size - targets[source]) <= max(row.size for row in group) / 2
        base_copies = targets[source] // max(sizes[source], 1)
        assert {row.copies for row in group if row.size} <= {
            base_copies,
            min(base_copies + 1, 3),
        }
        expected_size = sum((base_copies + row.inclusion) * row.size for row in group)
        assert expected_size == pytest.approx(targets[source])

    mixed_df = mix_documents(docs.repartition(5), config)
    assert mixed_df.dtypes == docs.dtypes
    expected_copies = Counter(
        row.doc_id for row in allocations for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_sample_has_exact_size_and_is_weighted_by_priority(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'' AS text", "'web' AS source"
    )
    docs = docs.union(spark.range(1).selectExpr("-1", "''", "'unweighted'"))
    priority = get(lit([1, 3, 1000]), (col("doc_id") % 3).cast("int"))
    config = MixConfig(
        {"web": 1, "absent": 5}, share=7200 / 12_001, size=lit(1), priority=priority
    )
    rates_df = (
        allocate_copies(docs, config)
        .groupBy(col("doc_id") % 3)
        .avg("inclusion", "copies")
    )
    _, inclusion_probs, sampled_rates = zip(*sorted(rates_df.collect()))
    assert inclusion_probs == pytest.approx((0, 0.2, 0.6, 1))
    assert sampled_rates == pytest.approx(inclusion_probs, abs=0.02)
    assert sum(sampled_rates) * 4000 == pytest.approx(7200)
