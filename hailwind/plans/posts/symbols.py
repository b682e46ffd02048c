"""Scoring that also handles emoticons, emoji, idioms, all-caps degree modifiers and question marks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    size,
    split,
    transform,
    when,
    zip_with,
)

from hailwind.functions.columns import any_of
from hailwind.functions.text import lowercase_all, extract_words
from hailwind.operators.caching import with_pushdown_barrier
from hailwind.plans.posts.scoring import LexiconScorer, ScoringRules

# Default valences for symbols and idioms that are missing from the caller's lexicon.
EXTRA_VALENCES = {
    2.5: (
        "<3",
        ":d",
        ":-d",
        "😍",
        "🥰",
        "❤",
        "🎉",
        "to die for",
        "over the moon",
        "second to none",
    ),
    2.0: (
        ":)",
        ":-)",
        "=)",
        "🙂",
        "😊",
        "😀",
        "😃",
        "😁",
        "👍",
        "the bomb",
        "on point",
    ),
    1.0: (";)", ";-)", ":p", "😉", "😂", "piece of cake"),
    -1.5: (":/", ":-/", "😕", "🙄", "yeah right", "under the weather"),
    -2.0: (
        ":(",
        ":-(",
        ":'(",
        "🙁",
        "☹",
        "😞",
        "😢",
        "👎",
        "kiss of death",
        "last straw",
    ),
    -2.5: (">:(", "</3", "😠", "😡", "😭", "💔", "rip off", "waste of time"),
}
# Phrases that modify the following words. "never so" matches as one term, so it does not negate.
EXTRA_MODIFIERS = {
    "booster": (
        "never so",
        "never this",
        "no doubt",
        "without doubt",
        "without a doubt",
    ),
    "dampener": ("kind of", "sort of", "a bit", "at least"),
    "negation": ("least",),
}

_SYMBOL_PATTERN = r"\p{So}"
_WORD_EDGE_PATTERN = rf"[^\s\p{{Punct}}{_SYMBOL_PATTERN}\p{{Sk}}\x{{FE0F}}\x{{200D}}]"
_WORD_PATTERN = rf"{_WORD_EDGE_PATTERN}(?:[^\s{_SYMBOL_PATTERN}]*{_WORD_EDGE_PATTERN})?"
# Matches a symbol, or text up to whitespace or a symbol, excluding trailing sentence punctuation.
_RAW_TOKEN_PATTERN = (
    rf"{_SYMBOL_PATTERN}|[^\s{_SYMBOL_PATTERN}]*[^\s{_SYMBOL_PATTERN}.,!?]"
)


class SymbolAwareScorer(LexiconScorer):
    """A scorer whose lexicon may also contain emoticons, emoji and phrases.

    Raw tokens and n-grams are looked up before tokenization is finalized, so the lexicon may
    contain any number of such terms.
    """

    def __init__(self, lexicon: DataFrame) -> None:
        extended_lexicon = extend_lexicon(
            lexicon, _build_extra_lexicon(lexicon.sparkSession)
        )
        rules = ScoringRules(
            capital_degree_boost=ScoringRules.capitals_boost,
            boost_by_question_marks=(0.0, 0.0, 0.36, 0.54, 0.96),
        )
        super().__init__(extended_lexicon, rules)
        lengths = extended_lexicon.select(size(split("term", " "))).distinct().collect()
        self._phrase_lengths = sorted((n for (n,) in lengths if n > 1), reverse=True)

    def _with_words(self, posts: DataFrame) -> DataFrame:
        return self._with_phrases_joined(self._with_tokens(posts))

    def _with_tokens(self, posts: DataFrame) -> DataFrame:
        """Tokenize, stripping surrounding punctuation except from lexicon terms such as emoticons."""

        def normalize_token(token: Column, entry: Column) -> Column:
            stripped = regexp_extract(token, f"{_SYMBOL_PATTERN}|{_WORD_PATTERN}", 0)
            return when(entry.isNotNull(), token).otherwise(stripped)

        tokenized = posts.withColumn(
            "_raw", extract_words(col("tweet_text"), _RAW_TOKEN_PATTERN)
        )
        tokenized = tokenized.withColumn("_raw_terms", lowercase_all(col("_raw")))
        with_entries = self._dictionary.look_up(tokenized, "_raw_terms", "_listed")
        tokens = array_remove(zip_with("_raw", "_listed", normalize_token), "")
        return with_pushdown_barrier(
            with_entries.select(*posts.columns, tokens.alias("_tokens"))
        )

    def _with_phrases_joined(self, posts: DataFrame) -> DataFrame:
        """Merge the longest lexicon phrase at each token into one word, unless an earlier one overlaps."""
        lengths = self._phrase_lengths

        def build_ngram(index: Column, length: int) -> Column:
            tokens = (
                coalesce(get("_tokens", index + n), lit("")) for n in range(length)
            )
            return concat_ws(" ", *tokens)

        def build_candidates(_: Column, index: Column) -> Column:
            return array(*(lower(build_ngram(index, length)) for length in lengths))

        def get_longest_span(_: Column, index: Column) -> Column:
            entries = (
                get("_listed", index * len(lengths) + n) for n in range(len(lengths))
            )
            match_lengths = (
                when(entry.isNotNull(), length)
                for entry, length in zip(entries, lengths)
            )
            return coalesce(*match_lengths, lit(1))

        def is_overlapped(spans_column: str, index: Column) -> Column:
            return any_of(
                get(spans_column, index - offset) > offset
                for offset in range(1, lengths[0])
            )

        def resolve_overlap(span: Column, index: Column) -> Column:
            return when(is_overlapped("_spans", index), 1).otherwise(span)

        def merge_phrase(token: Column, index: Column) -> Column:
            phrases = (
                when(get("_spans", index) == n, build_ngram(index, n)) for n in lengths
            )
            return when(is_overlapped("_spans", index), None).otherwise(
                coalesce(*phrases, token)
            )

        df = posts.withColumn(
            "_phrases", flatten(transform("_tokens", build_candidates))
        )
        df = with_pushdown_barrier(self._dictionary.look_up(df, "_phrases", "_listed"))
        df = with_pushdown_barrier(
            df.withColumn("_spans", transform("_tokens", get_longest_span))
        )
        df = with_pushdown_barrier(
            df.withColumn("_spans", transform("_spans", resolve_overlap))
        )
        return df.withColumn(
            "_words", array_compact(transform("_tokens", merge_phrase))
        )


def extend_lexicon(lexicon: DataFrame, extra_lexicon: DataFrame) -> DataFrame:
    """Append the terms from ``extra_lexicon`` that are not already in ``lexicon``."""
    columns = ("term", "term_kind", "valence")
    return lexicon.select(*columns).union(
        extra_lexicon.join(lexicon, "term", "anti").select(*columns)
    )


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read valence terms from a published lexicon: a TSV file of terms and their mean ratings."""
    ratings = spark.read.csv(
        path, schema="term string, valence double", sep="\t", quote=""
    ).dropna()
    return ratings.groupBy(
        lower("term").alias("term"), lit("valence").alias("term_kind")
    ).agg(avg("valence").alias("valence"))


def _build_extra_lexicon(spark: SparkSession) -> DataFrame:
    rows = [
        (term, "valence", value)
        for value, terms in EXTRA_VALENCES.items()
        for term in terms
    ]
    rows += [
        (term, kind, None) for kind, terms in EXTRA_MODIFIERS.items() for term in terms
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["term", "term_kind", "valence"])
    )
