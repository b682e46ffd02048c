"""Tests for secret span detection and ownership classification. All credentials are fake."""

import random
import re

from hailwind.llm.secret_scan import BASE_SECRET_KINDS, scan_secrets
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import table

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_base_spans(text, whole_matches=False):
    rules = [
        (SECRET_ASSIGNMENT_PATTERN, re.I | re.A, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 0, 20),
        ("[0-9a-f]+", 0, 0, 24),
    ]
    spans = [
        (match.start(0 if whole_matches else group), kind_index, match.end(group))
        for kind_index, (pattern, flags, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    ]
    return tuple(
        (BASE_SECRET_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    )


def test_base_spans_match_brute_force(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
    ]
    fragments += [
        "AKIA",
        "Q7Q7Q7Q7",
        "0a1b2c3d4e5f",
        "0a1b2c3d4e5f",
        "abc",
        "token=",
        "\n",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, text, "web") for n, text in enumerate(random_texts)),
    ]
    rows += [(None, "é" * 300_000 + " secret = abcdef", None)] * 2

    results = scan_secrets(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    actual = [
        (r.doc_id, tuple(s[:3] for s in r.spans if s.kind in BASE_SECRET_KINDS))
        for r in results
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, find_base_spans(text)) for doc_id, text, _ in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(BASE_SECRET_KINDS)


def test_ownership_separates_examples_from_leaks(spark):
    copied = "token=Zq81xLp0Vt7m"
    leaked = "token=Hr5nW2kd9Ys3"
    forked = "token=Bc4uE6gj1Ko8"
    common_token = "Qw3Er5Ty7Ui9Op1As2Df4Gh6Jk"
    single_owner_token = "Mn8Bv6Cx4Zl2Kj0Hg9Fd7Sa5Po"
    rows = [
        (n, f"{copied} {common_token}", f"repo{n % 6}", f"owner{n % 3}")
        for n in range(12)
    ]
    rows += [
        (20 + n, f"{leaked} {single_owner_token}", f"repo{n}", "owner0")
        for n in range(7)
    ]
    rows += [
        (30, forked, "repo0", "owner0"),
        (31, forked, "repo0", None),
        (31, forked, None, None),
    ]
    rows += [(40, "password: your-password-here, passwd=aaaaaaaa", "repo0", "owner0")]
    docs = table(
        spark, "doc_id long, text string, project string, account string", rows
    )

    results = scan_secrets(docs, repository="project", owner="account").collect()
    spans = {r.doc_id: [(s.kind, *s[3:]) for s in r.spans] for r in results}
    assert len(results) == len(rows)
    assert spans[0] == [("assign", 6, 3, "example")]
    assert spans[20] == [("assign", 7, 1, "live"), ("opaque", 7, 1, "live")]
    assert spans[30] == [("assign", 3, 2, "unclear")]
    assert spans[40] == [("assign", 1, 1, "unclear")] * 2


def test_whole_matches_classifies_assignments_by_value_only(spark):
    rows = [(1, "token=Zq81xLp0Vt7m", "one"), (2, "passwd: 'Zq81xLp0Vt7m'", "other")]
    rows += [(3, "password=Hr5nW2kd9Ys3", "one")]
    results = scan_secrets(make_documents(spark, rows), whole_matches=True).collect()
    assert {row.doc_id: row.spans for row in results} == {
        1: [("assign", 0, 18, 2, 2, "unclear")],
        2: [("assign", 0, 21, 2, 2, "unclear")],
        3: [("assign", 0, 21, 1, 1, "live")],
    }
