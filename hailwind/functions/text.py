"""Column expressions for word extraction and text processing."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
    transform,
)

# Java matches explicit character lists three times as fast as the classes \s and \p{Punct}.
WHITESPACE = re.escape(string.whitespace)
PUNCTUATION = re.escape(string.punctuation)
# A token delimited by ASCII whitespace, excluding leading and trailing ASCII punctuation.
WORD_PATTERN = f"[^{WHITESPACE}{PUNCTUATION}][^{WHITESPACE}]*(?<![{PUNCTUATION}])"


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all words without normalizing them. Null input yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def lowercase_all(texts: Column) -> Column:
    """Lowercase each string in an array using Unicode case rules."""
    return transform(texts, lambda text: lower(text))


def has_lower_case(text: Column) -> Column:
    return text.rlike(r"\p{Ll}")


def is_upper_case(text: Column) -> Column:
    """Check whether the text has uppercase letters and no lowercase letters."""
    return ~has_lower_case(text) & text.rlike(r"\p{Lu}")


def count_occurrences(text: Column, char: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(char)))
