"""Test document quality rules and host-level filtering."""

import random
from collections import Counter

import pytest

from hailwind.llm.host_rules import (
    METRIC_COLUMNS,
    filter_documents,
    fit_beta_prior,
    extract_host,
    evaluate_documents,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import table


def compute_text_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[n : n + 3]) for n in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated = {
        n + k for n, ngram in enumerate(trigrams) if counts[ngram] > 1 for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aé#<  \n\t", k=rng.randrange(90))) for _ in range(200)
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, text, "web") for n, text in enumerate(random_texts)),
    ]
    result_df = evaluate_documents(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert to_multiset(result_df.select("doc_id", *METRIC_COLUMNS)) == to_multiset(
        (i, *compute_text_metrics(t)) for i, t, _ in rows
    )


def test_each_rule_fails_only_beyond_its_threshold(spark):
    phrase = generate_text(1, 25)
    expected = {
        generate_text(2, 50): "",
        generate_text(2, 49): "short",
        None: "short",
        f"{phrase} {generate_text(3, 50)} {phrase}": "",
        f"{phrase} {generate_text(3, 49)} {phrase}": "repetitive",
        generate_text(4, 100) + "#" * 25: "",
        generate_text(4, 100) + "#" * 26: "symbols",
        "\nmenu\n".join(generate_text(n, 3) for n in range(30)): "dup_lines",
        generate_text(5, 60) + "x" * 2000: "long_words",
    }
    docs = make_documents(spark, [(n, text, None) for n, text in enumerate(expected)])
    results = evaluate_documents(docs).orderBy("doc_id").collect()
    assert [row.failed_rules for row in results] == list(expected.values())
    assert all(row.kept == (not row.failed_rules) for row in results)
    assert all(
        row.base_failed == (row.failed_rules in ("short", "repetitive"))
        for row in results
    )


def test_host_is_rejected_only_with_sufficient_evidence(spark):
    counts = {"farm": (90, 10), "tiny": (2, 1), None: (90, 10)}
    counts |= {f"site{n}": (3 + n % 5, 45) for n in range(40)}
    doc_specs = [
        (n, host)
        for host, (bad, good) in counts.items()
        for n in [0] * bad + [60] * good
    ]
    rows = [
        (n, generate_text(n, length), host)
        for n, (length, host) in enumerate(doc_specs)
    ]
    docs = with_conflicting_columns(make_documents(spark, [*rows, rows[-1]]))

    filtered_df = filter_documents(docs)
    retained = Counter(row.source for row in filtered_df.collect())
    assert filtered_df.dtypes == docs.dtypes
    assert (retained["farm"], retained["tiny"], retained[None], retained["site0"]) == (
        0,
        1,
        10,
        45,
    )
    assert retained["site39"] == 46


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(7)
    hosts = [(rng.randint(1, 60), rng.betavariate(2, 8)) for _ in range(4000)]
    counts = [
        (size, sum(rng.random() < rate for _ in range(size))) for size, rate in hosts
    ]
    prior = fit_beta_prior(table(spark, "n_documents long, n_failed long", counts))
    assert prior == pytest.approx((2, 8), rel=0.12)


@pytest.mark.parametrize(
    "counts", [[], [(5, 2)], [(1, 0), (1, 1)], [(3, 0), (4, 0)], [(3, 3)] * 2]
)
def test_beta_prior_is_valid_for_degenerate_counts(spark, counts):
    alpha, beta = fit_beta_prior(
        table(spark, "n_documents long, n_failed long", counts)
    )
    assert min(alpha, beta) >= 0 < alpha + beta


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "https://WWW.Example.org:8080/a?b",
        "http://news.example.org",
        "not a url",
        None,
    ]
    hosts = table(spark, "url string", zip(urls)).select(extract_host("url")).collect()
    assert [row[0] for row in hosts] == ["example.org", "news.example.org", None, None]
