"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import string
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailwind.llm import set_linking
from hailwind.llm.components import connected_components
from hailwind.llm.jaccard_join import (
    SimilarityConfig,
    cluster_with_link_counts,
    one_of_each_group,
    cluster_near_duplicates,
)
from hailwind.llm.prefixes import PrefixScheme
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    tokens = words((text or "").translate(ASCII_LOWER))
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def find_connected_components(num_nodes, links):
    components = [{node} for node in range(num_nodes)]
    for src, dst in links:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def find_links_brute_force(shingle_sets, threshold):
    min_jaccard = Fraction(str(threshold))
    return [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= min_jaccard * (len(a) + len(b) - overlap)
    ]


def find_groups_brute_force(rows, width, threshold):
    shingle_sets = [shingles(row[1], width) for row in rows]
    links = find_links_brute_force(shingle_sets, threshold)
    member_ids = [
        [rows[n][0] for n in group]
        for group in find_connected_components(len(rows), links)
    ]
    min_ids = [
        min((i for i in ids if i is not None), default=None) for ids in member_ids
    ]
    return [
        (row[0], len(s), min_id) for row, s, min_id in zip(rows, shingle_sets, min_ids)
    ]


def generate_near_duplicates(seed):
    """Generate near-duplicates of varied length and similarity, with chains and a shared prefix."""
    rng, texts = random.Random(seed), []
    for length in (1, 2, 3, 5, 8, 11, 12, 17, 20, 33, 35, 60, 66, 130, 260, 500):
        text = generate_text(
            rng.getrandbits(32), length, vocabulary=rng.choice([6, 40, 100_000])
        )
        texts += [text, text.upper()]
        texts += [
            apply_random_edits(text, rng.getrandbits(32), 1 + n * length // 250)
            for n in range(9)
        ]
    chain = itertools.accumulate(
        range(40),
        lambda acc, n: apply_random_edits(acc, n, 2),
        initial=generate_text(seed, 150),
    )
    texts += [
        *chain,
        *(f"{generate_text(-seed, 100)} {generate_text(n, n % 25)}" for n in range(60)),
    ]
    texts += [apply_random_edits(generate_text(seed + 1, 120), n, 2) for n in range(80)]
    return [
        (doc_id, text, "web")
        for doc_id, text in zip(rng.sample(range(999), 999), texts)
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(3, 0.9, class_limits=(1, 4), block_tokens=1024),
        SimilarityConfig(5, 0.8, class_limits=(2, 30), block_tokens=2048),
        SimilarityConfig(1, 0.5, class_limits=(3,), block_tokens=4096),
        SimilarityConfig(2, 1.0),
    ],
    ids=str,
)
def test_clusters_match_brute_force(spark, similarity):
    rows = [*generate_near_duplicates(similarity.block_tokens), *make_edge_case_rows()]
    rows += [(None, rows[100][1], None), (2001, generate_text(99, 30), "web")]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows)), similarity
    )
    expected = find_groups_brute_force(
        rows, similarity.shingle_words, similarity.threshold
    )
    assert to_multiset(clusters_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(5, 0.8, class_limits=(2, 30), block_tokens=2048),
    ],
    ids=str,
)
def test_link_counts_match_brute_force(spark, similarity):
    rows = [*generate_near_duplicates(similarity.block_tokens), *make_edge_case_rows()]
    rows += [(None, rows[100][1], None), *rows[200:340:7], *rows[200:340:14]]
    width = similarity.shingle_words
    threshold = similarity.threshold
    links = find_links_brute_force([shingles(row[1], width) for row in rows], threshold)
    degrees = Counter(itertools.chain.from_iterable(links))
    groups = find_groups_brute_force(rows, width, threshold)
    clusters_df = cluster_with_link_counts(
        with_conflicting_columns(make_documents(spark, rows)), similarity
    )
    assert to_multiset(clusters_df) == to_multiset(
        (*group, degrees[n]) for n, group in enumerate(groups)
    )


def test_link_counts_handle_empty_input(spark):
    clusters_df = cluster_with_link_counts(make_documents(spark, []))
    assert clusters_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert clusters_df.isEmpty()


@pytest.mark.parametrize("threshold", ["1", "9/10", "4/5", "1/2", "1/5"])
def test_sets_at_the_threshold_share_a_signature(threshold):
    """Cover the worst case for prefix filtering, where the non-shared tokens sort first."""
    scheme = PrefixScheme(Fraction(threshold))
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 140), 255, 256, 257] * 4 + [1000]:
        tokens = rng.integers(-(2**63), 2**63, union_size)
        counts = rng.choice(rng.choice([2, 20, 300, 900], 2), union_size)
        order = (
            np.lexsort((tokens, counts))
            if rng.random() < 0.7
            else np.arange(union_size)
        )
        max_unshared = scheme.spare_tokens(union_size)
        num_left_only = rng.choice([0, max_unshared, rng.integers(max_unshared + 1)])
        left, right = (
            np.delete(order, slice(num_left_only, max_unshared)),
            order[num_left_only:],
        )
        signatures = [
            set(scheme.signatures(tokens[idx], counts[idx])) for idx in (left, right)
        ]
        assert signatures[0] & signatures[1]


def test_token_combinations_yield_fewer_candidates_than_single_frequent_tokens():
    rng = np.random.default_rng(2)
    tokens = rng.integers(-(2**63), 2**63, 2000)
    sets = [rng.choice(tokens, 100, replace=False) for _ in range(300)]

    def count_candidates(class_limits):
        scheme = PrefixScheme(Fraction(9, 10), class_limits)
        postings = Counter(
            sig for s in sets for sig in scheme.signatures(s, np.full(100, 15))
        )
        return sum(count * (count - 1) // 2 for count in postings.values())

    assert 20 * count_candidates(class_limits=(2, 4)) < count_candidates(
        class_limits=(100, 200)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(-4, 4)), min_size=1, max_size=8))
def test_encoded_set_overlaps_match_intersection_sizes(sets):
    encoded_sets = set_linking._EncodedSets(
        pa.chunked_array([list(map(list, sets))], pa.list_(pa.int64()))
    )
    for i, left in enumerate(sets):
        overlaps = encoded_sets.overlaps(i, np.arange(len(sets)))
        assert overlaps.tolist() == [len(left & right) for right in sets]


def test_tile_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    original_verify = set_linking._verified
    tile_counts = []

    def verify_spy(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(set_linking, "_verified", verify_spy)
    docs = make_documents(
        spark, [f"{generate_text(1, 100)} page{n}" for n in range(1600)]
    )
    clusters_df = cluster_near_duplicates(
        docs, SimilarityConfig(3, 0.9, block_tokens=16 * 256)
    )
    assert to_multiset(clusters_df.select("component_id")) == {(0,): 1600}
    assert sum(tile_counts) <= 100


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (9, text),
    ]
    rows += [
        (6, generate_text(2, 200)),
        (7, None),
        (8, ""),
        (None, generate_text(3, 9)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduped_df = one_of_each_group(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [rows[1], *rows[5:]]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    shuffled = rng.sample(range(100, 200), 100)
    links = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(shuffled),
        (7, 7),
        (3, 2),
    ]
    links += [(299, n) for n in range(200, 299)]
    links += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)]
    roots = [
        (node, min(group))
        for node, group in enumerate(find_connected_components(600, links))
    ]
    components_df = connected_components(table(spark, "a long, b long", links))
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in roots if node != root
    )
