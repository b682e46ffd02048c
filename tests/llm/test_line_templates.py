"""Test line template mining against a pure-Python implementation of the template tree."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from hailwind.llm.line_templates import (
    TemplateTreeConfig,
    clean_lines,
    find_recurring_templates,
    remove_boilerplate,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def remove_template_lines_brute_force(rows, config):
    def parse_line(line):
        tokens = words(line)
        masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
        is_data = 2 * sum(a != b for a, b in zip(tokens, masked)) > len(tokens)
        return (len(tokens), *masked[: config.leading_tokens]), tuple(
            tokens if is_data else masked
        )

    def infer_template(leaf, pattern):
        counts = [supports[leaf, pos, token] for pos, token in enumerate(pattern)]
        prefix_len = min(len(pattern), config.leading_tokens)
        min_matches = prefix_len + math.ceil(
            (len(pattern) - prefix_len) * config.min_similarity
        )
        support = sorted(counts, reverse=True)[min_matches - 1] if pattern else 0
        if support >= config.min_documents:
            return tuple(
                t if 2 * count > support else "<*>" for t, count in zip(pattern, counts)
            )

    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    parsed_by_text = {
        row[1] or "": set(map(parse_line, (row[1] or "").split("\n")))
        for row in sorted_rows
    }
    all_parsed = [
        parsed for parsed_lines in parsed_by_text.values() for parsed in parsed_lines
    ]
    supports = Counter(
        (leaf, *slot) for leaf, pattern in all_parsed for slot in enumerate(pattern)
    )
    texts_by_template = defaultdict(list)
    for text, parsed_lines in parsed_by_text.items():
        for template in {infer_template(*parsed) for parsed in parsed_lines} - {None}:
            texts_by_template[template].append(text)

    def should_keep_line(line, text):
        texts = texts_by_template[infer_template(*parse_line(line))]
        return len(texts) < config.min_documents or (
            config.keep_first and texts[0] == text
        )

    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        retained_lines = [line for line in lines if should_keep_line(line, text)]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def make_page(page_number):
    day = ["Monday", "Friday", "Sunday"][page_number % 3]
    lines = [
        f"Last edited by {generate_text(page_number, 1)} on {day} in the forum",
        generate_text(page_number, 30),
        "",
        f"Page {page_number} of 900",
        f"It is a {generate_text(-page_number, 6)}",
        f"{page_number} {page_number + 1} {page_number * 7}",
        "All  rights reserved.\r",
    ]
    return "\n".join(lines)


def test_masks_variable_fields_and_preserves_prose(spark):
    docs = make_documents(
        spark, [make_page(page_number) for page_number in range(1, 41)]
    )
    assert sorted(find_recurring_templates(docs).collect()) == [
        ("All rights reserved.", 40),
        ("Last edited by <*> on <*> in the forum", 40),
        ("Page <*> of <*>", 40),
    ]
    first, second, *_ = clean_lines(docs).orderBy("doc_id").collect()
    assert first.text == make_page(1)
    assert (
        second.text
        == f"{generate_text(2, 30)}\n\nIt is a {generate_text(-2, 6)}\n2 3 14"
    )


@pytest.mark.parametrize(
    "tree",
    [
        TemplateTreeConfig(min_documents=3),
        TemplateTreeConfig(1, 0.7, 4, keep_first=False),
    ],
    ids=str,
)
def test_clean_lines_matches_brute_force(spark, tree):
    rng = random.Random(6)

    def generate_line():
        tokens = rng.choices(
            ["a", "b", "é", "7", "x9"], [9, 3, 1, 1, 1], k=rng.randrange(9)
        )
        return " ".join(tokens)

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(5))) for _ in range(150)
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, text, "web") for n, text in enumerate([*texts, *texts[:20]])),
    ]
    expected = list(remove_template_lines_brute_force(rows, tree))
    assert to_multiset(
        clean_lines(with_conflicting_columns(make_documents(spark, rows)), tree)
    ) == to_multiset(expected)
    assert 50 < sum(row[2] for row in expected) < sum(row[1] for row in expected) - 50


def test_preserves_exact_duplicates_and_drops_boilerplate_only_documents(spark):
    rows = [(n, f"{generate_text(n, 20)}\nShare this page") for n in range(12)]
    unchanged_rows = [
        *((20 + n, generate_text(99, 20)) for n in range(30)),
        (50, None),
        (51, " "),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, *unchanged_rows, (None, "Share this page\n")])
    )
    cleaned_df = remove_boilerplate(docs)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [
        rows[0],
        *((n, generate_text(n, 20)) for n in range(1, 12)),
        *unchanged_rows,
    ]
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(expected)
