"""Document-level and host-level quality filtering.

A host whose pages mostly fail the rules is rejected entirely, since its other pages are rarely
better. Raw failure rates could reject a host based on a single page, so each rate is first shrunk
towards a beta prior fitted across all hosts (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    struct,
    try_parse_url,
    when,
    xxhash64,
)

from hailwind.functions.columns import any_of
from hailwind.llm.blocks import Columns, first_occurrence_mask, map_blocks, factorize
from hailwind.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    as_column,
    join_document_results,
    select_keyed_texts,
    checkpoint_stage,
)
from hailwind.llm.words import WordIndex
from hailwind.operators.joins import lookup_join

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_NGRAM_SIZE = 3
# Minimum and maximum prior strength (alpha + beta), as an equivalent number of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Document quality thresholds and the maximum failure rate allowed for a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_lines_per_100_words: int = 10
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions that apply to any kind of text: too short or repetitive."""
        n_words = col("n_words")
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Return all failure conditions over ``METRIC_COLUMNS``, keyed by rule name."""
        n_words = col("n_words")
        return self.base_failures() | {
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "dup_lines": 100 * col("n_dup_lines")
            > self.max_dup_lines_per_100_words * n_words,
            "long_words": col("word_chars") > self.max_mean_word_length * n_words,
        }


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without a leading ``www.``, or null if it has no host."""
    host = lower(try_parse_url(as_column(url), lit("HOST")))
    return regexp_replace(host, r"^www\.", "")


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, the ``METRIC_COLUMNS`` and the quality check results for each input row.

    ``word_chars`` counts code points in words, ``n_dup_lines`` non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` words in trigrams that occur more than once. A document is
    ``kept`` if it has no ``failed_rules`` and its host is not rejected.

    Null and empty texts have all-zero metrics and fail the ``short`` rule. Documents with a null
    host skip the host check. A value equal to a threshold passes. Each duplicate row counts towards
    its host's totals. Other columns are ignored, and empty input yields no rows.
    """
    return _apply_quality_rules(docs, as_column(host), rules).drop(*DOCUMENT_KEY)


def filter_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` marks as ``kept``, with all input columns."""
    host = as_column(host).cast("string")
    rejected = _apply_quality_rules(docs, host, rules).filter(~col("kept"))
    rejected = rejected.select(*DOCUMENT_KEY, xxhash64("host").alias("host_hash"))
    df = select_keyed_texts(docs, host_hash=xxhash64(host), document=struct("*"))
    return join_document_results(df, rejected, rejected.columns, "left_anti").select(
        "document.*"
    )


def evaluate_hosts(docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into counts, a smoothed failure rate and a reject flag."""
    hosts = checkpoint_stage(
        docs.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("n_documents"), count_if("failed").alias("n_failed"))
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (col("n_failed") + alpha) / (col("n_documents") + alpha + beta)
    # Round so that floating-point summation order does not affect the result.
    rate = F.round(rate, 9)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    The variance of the observed rates, minus the sampling variance, gives the correlation between
    two documents from the same host, which equals ``1 / (alpha + beta + 1)``.
    """
    size = col("n_documents").cast("double")
    failed = col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = hosts.agg(
        count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    min_strength, strength = _PRIOR_STRENGTH_BOUNDS
    if n_hosts > 1 and n_docs > n_hosts and 0 < mean < 1:
        chi_sq = (weighted_sum_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_sq - (n_hosts - 1)) / (
            n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength


def _apply_quality_rules(
    docs: DataFrame, host: Column, rules: QualityThresholds
) -> DataFrame:
    schema = "order_id long, variant int, doc_id long, host string, "
    schema += ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics = checkpoint_stage(
        map_blocks(
            select_keyed_texts(docs, host=host.cast("string")), _compute_metrics, schema
        )
    )

    failures = rules.failures()
    metrics = metrics.withColumn("failed", any_of(failures.values()))
    hosts = evaluate_hosts(metrics, rules.max_host_failure_rate)
    host_rejected = coalesce("host_rejected", lit(False))
    names = array_compact(
        array(*(when(failed, name) for name, failed in failures.items()))
    )
    return lookup_join(metrics, hosts, "host").select(
        *DOCUMENT_KEY,
        "doc_id",
        *METRIC_COLUMNS,
        any_of(rules.base_failures().values()).alias("base_failed"),
        (~col("failed") & ~host_rejected).alias("kept"),
        array_join(names, ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
    )


def _compute_metrics(block: pa.RecordBatch) -> Columns:
    words = WordIndex(block["text"])

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))

    continuation_bytes = count_bytes(words.data & 0xC0 == 0x80)
    return {
        "n_words": words.counts,
        "word_chars": words.total_by_text(words.ends - words.starts)
        - continuation_bytes,
        "n_symbols": count_bytes(_IS_SYMBOL[words.data]),
        "n_dup_lines": _count_duplicate_lines(block["text"]),
        "n_repeat_words": words.total_by_text(words.repeated(_REPEAT_NGRAM_SIZE)),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts.cast(pa.large_binary()), "\n")
    lines = lines_by_text.flatten()
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    is_first = first_occurrence_mask(
        factorize(text_indices * len(lines) + factorize(lines))
    )
    return np.bincount(text_indices[has_word & ~is_first], minlength=len(texts))
