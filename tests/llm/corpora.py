"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "order_id variant text_hash document row size copies host kept failed line leaf tokens digest "
    "first starts hash score label priority dropped had_no_text n_words its_source sketches col"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "  Leading\tand trailing \n\n",
    "no\u00a0break \u2003em\u2003 \u3000wide\u0085next \x1c\x1f \x00nul",
    "Ünï ÇÖDÉ ünï çödé 😀 😀😀 日本語 e\u0301 İ ß",
    "same line\nsame line\n\n\nsame line\r\n \n \nsame line",
    "la " * 300,
    "x" * 20_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate a text of `num_words` random words that contain no digits."""
    rng = random.Random(seed)
    to_letters = str.maketrans("0123456789", "ghijklmnop")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(to_letters) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng, tokens = random.Random(seed), words(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        new_word = generate_text(rng.getrandbits(32), 1)
        tokens[pos : pos + rng.randrange(2)] = rng.choice([[new_word], [new_word], []])
    return " ".join(tokens)


def make_documents(
    spark: SparkSession, rows: Iterable[str | None | Sequence]
) -> DataFrame:
    """Build a documents DataFrame from texts (IDs start at 0) or (id, text[, source]) tuples."""
    keyed_rows = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    records = [
        (i, text, "en", (*rest, "web")[0], len(text or ""))
        for i, text, *rest in keyed_rows
    ]
    return table(spark, SCHEMA, records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "a.b c")}
    )


def make_edge_case_rows() -> list[tuple]:
    """Build (id, text, source) rows with edge-case/long texts, null/extreme IDs and duplicates."""
    rows = [
        (1000 + n, text, [None, "web", ""][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        (2000, generate_text(-1, 60_000), "web"),
        *[(2001, generate_text(2001, 80), "web")] * 2,
        (None, generate_text(2002, 80), None),
        (-(2**63), generate_text(2003, 80), "web"),
        (2**63 - 2, generate_text(2004, 80), "web"),
    ]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
