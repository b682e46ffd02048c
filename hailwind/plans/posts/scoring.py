"""Sentiment scores between -1 and 1, from a lexicon or a user-supplied function.

The lexicon rules and their weights follow Hutto and Gilbert, "A Parsimonious Rule-based Model
for Sentiment Analysis of Social Media Text" (ICWSM 2014). They run as Spark expressions.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    get,
    least,
    lit,
    pandas_udf,
    signum,
    sqrt,
    transform,
    when,
)

from hailwind.functions.columns import let, record
from hailwind.functions.text import (
    has_lower_case,
    is_upper_case,
    lowercase_all,
    count_occurrences,
    extract_words,
)
from hailwind.operators.caching import with_pushdown_barrier
from hailwind.operators.dictionary import MAX_INLINE_TERMS, LookupTable

LABELS = ("positive", "neutral", "negative")

TextScorer = Callable[[str], float]
ScorerFactory = Callable[[], TextScorer]

# Scores closer to zero than this are neutral.
_NEUTRAL_THRESHOLD = 0.05
# Valences that cancel out leave a floating-point error, which punctuation must not amplify.
_SENTIMENT_EPSILON = 1e-9
_MAX_VALENCE = 4


class Scorer(Protocol):
    """Interface for scoring the sentiment of posts."""

    def score(self, posts: DataFrame) -> DataFrame:
        """Add the ``sentiment_score`` of ``tweet_text``; null or empty text scores 0."""


@dataclass(frozen=True)
class ScoringRules:
    """Parameters for adjusting a word's valence by context and normalizing the sum to a score."""

    capitals_boost: float = 0.733
    degree_boost: float = 0.293
    capital_degree_boost: float = 0.0
    weight_by_distance: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclamation_boost: float = 0.292
    max_exclamations: int = 4
    boost_by_question_marks: tuple[float, ...] = ()
    saturation: float = 15.0


class LexiconScorer:
    """Scores posts with a lexicon table of ``term``, ``term_kind`` and ``valence``.

    The kinds are 'valence', 'booster', 'dampener' and 'negation'. With a lexicon of typical size,
    scoring is a projection without a shuffle, and also works on streaming DataFrames.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        rules: ScoringRules | None = None,
        max_inline_terms: int = MAX_INLINE_TERMS,
    ) -> None:
        entries = lexicon.selectExpr("term", "term_kind AS kind", "valence")
        self._dictionary = LookupTable(entries, "term", max_inline_terms)
        self._rules = rules or ScoringRules()
        self._score = self._score_of(col("tweet_text")).alias("sentiment_score")

    def score(self, posts: DataFrame) -> DataFrame:
        tokenized = self._with_words(posts).withColumn(
            "_terms", lowercase_all(col("_words"))
        )
        with_entries = self._dictionary.look_up(tokenized, "_terms", "_entries")
        return with_entries.select(*posts.columns, self._score)

    def _with_words(self, posts: DataFrame) -> DataFrame:
        return posts.withColumn("_words", extract_words(col("tweet_text")))

    def _score_of(self, text: Column) -> Column:
        """Build the score expression from parallel arrays of words, terms and lexicon entries."""
        context = record(
            contrast_at=array_position("_terms", self._rules.contrast_word) - 1,
            has_lower_case=has_lower_case(text),
        )
        return let(
            let(context, self._sum_of_words), lambda total: self._scaled(total, text)
        )

    def _sum_of_words(self, context: Column) -> Column:
        def score_word(entry: Column, index: Column) -> Column:
            has_valence = (entry["kind"] == "valence") & entry["valence"].isNotNull()
            return when(
                has_valence, self._in_context(entry["valence"], index, context)
            ).otherwise(0.0)

        return aggregate(
            transform("_entries", score_word), lit(0.0), lambda acc, x: acc + x
        )

    def _in_context(self, valence: Column, index: Column, context: Column) -> Column:
        """Adjust a word's valence for capitalization, degree modifiers, negation and contrast."""
        rules = self._rules

        def boost_if_all_caps(position: Column, boost: float) -> Column:
            is_emphasized = context["has_lower_case"] & is_upper_case(
                get("_words", position)
            )
            return when(is_emphasized, boost).otherwise(0.0)

        adjusted = valence + signum(valence) * boost_if_all_caps(
            index, rules.capitals_boost
        )
        negation_factors = []
        for distance, weight in enumerate(rules.weight_by_distance, start=1):
            kind = get("_entries", index - distance)["kind"]
            direction = (
                when(kind == "booster", 1).when(kind == "dampener", -1).otherwise(0)
            )
            degree_boost = rules.degree_boost
            if rules.capital_degree_boost:
                degree_boost = degree_boost + boost_if_all_caps(
                    index - distance, rules.capital_degree_boost
                )
            adjusted = adjusted + signum(valence) * direction * degree_boost * weight
            negation_factors.append(
                when(kind == "negation", rules.negation_factor).otherwise(1.0)
            )
        for factor in negation_factors:
            adjusted = adjusted * factor

        contrast_index = context["contrast_at"]
        return adjusted * (
            when(index < contrast_index, rules.before_contrast)
            .when(
                (contrast_index >= 0) & (index > contrast_index), rules.after_contrast
            )
            .otherwise(1.0)
        )

    def _scaled(self, total: Column, text: Column) -> Column:
        """Apply punctuation emphasis to the valence sum and normalize it to [-1, 1]."""
        rules = self._rules
        exclamation_count = least(
            count_occurrences(text, "!"), lit(rules.max_exclamations)
        )
        emphasis = rules.exclamation_boost * exclamation_count
        if boosts := list(rules.boost_by_question_marks):
            question_mark_count = least(
                count_occurrences(text, "?"), lit(len(boosts) - 1)
            )
            emphasis += get(lit(boosts), question_mark_count)
        score = let(
            total + signum(total) * emphasis,
            lambda raw_score: F.round(
                raw_score / sqrt(raw_score * raw_score + rules.saturation), 4
            ),
        )
        return when(F.abs(total) >= _SENTIMENT_EPSILON, score).otherwise(0.0)


@dataclass(frozen=True)
class FunctionScorer:
    """Scores posts with a Python function that maps text to a number, such as a third-party model.

    Pass either ``function``, or a ``factory`` that is called once per task to build it.
    Null and empty texts score 0 without calling the function; all others are passed unchanged.
    The callable must be importable on the executors, unless it is a lambda or a nested function.
    """

    function: TextScorer | None = None
    factory: ScorerFactory | None = None

    def __post_init__(self) -> None:
        if (self.function is None) == (self.factory is None):
            raise ValueError("Give either a function or a factory")

    def score(self, posts: DataFrame) -> DataFrame:
        function, factory = self.function, self.factory

        @pandas_udf("double")
        def score_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            scorer = factory() if factory else function
            for texts in batches:
                # The guard is here because Spark runs a UDF on all rows, even inside a ``when``.
                yield pd.Series(
                    [scorer(text) if text else 0.0 for text in texts], dtype="float64"
                )

        # Spark cannot plan a Python UDF whose argument has nested lambdas, as parsed text does.
        return with_pushdown_barrier(posts).withColumn(
            "sentiment_score", score_texts("tweet_text")
        )


def strongest_word_scorer_factory(lexicon_path: str) -> ScorerFactory:
    """Return a factory that loads a lexicon and scores by the first word of max absolute valence."""

    def load_scorer() -> TextScorer:
        terms = pq.read_table(lexicon_path, filters=[("term_kind", "=", "valence")])
        valences = dict(zip(terms["term"].to_pylist(), terms["valence"].to_pylist()))

        def score(text: str) -> float:
            tokens = (
                raw_token.strip(string.punctuation)
                for raw_token in re.split(r"(?a)\s+", text)
            )
            token_valences = (
                valences.get(token.lower()) or 0.0 for token in tokens if token
            )
            return max(token_valences, key=abs, default=0.0) / _MAX_VALENCE

        return score

    return load_scorer


def sentiment_label(score: Column) -> Column:
    """Map a score to one of ``LABELS``."""
    return (
        when(score >= _NEUTRAL_THRESHOLD, "positive")
        .when(score <= -_NEUTRAL_THRESHOLD, "negative")
        .otherwise("neutral")
    )
