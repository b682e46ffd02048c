"""Shared DataFrame helpers for document keys, word splitting, checkpointing and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all

from hailwind.operators.caching import with_pushdown_barrier
from hailwind.session import session_setting, materialize_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents. Neither column is ever null.
DOCUMENT_KEY = ["order_id", "variant"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def select_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols``, to avoid column name collisions."""
    columns = {
        "doc_id": col("doc_id").cast("long"),
        "text": text_or_empty(),
        **extra_cols,
    }
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def select_keyed_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Like :func:`select_texts`, but add ``DOCUMENT_KEY`` for joining results back to documents."""
    order_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return select_texts(
        docs, order_id=order_id, variant=F.hash(text_or_empty()), **extra_cols
    )


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return col(value) if isinstance(value, str) else value


def checkpoint_stage(df: DataFrame) -> DataFrame:
    """Checkpoint a step's result to shared storage and clean up its shuffle files.

    Losing an executor then costs at most the current step, and local disks hold only one step's
    shuffle files.
    """
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize_to_parquet(df)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, allowing skew join optimization.

    Adaptive execution splits a skewed partition only if the join has its own shuffle on each side,
    so the aggregate's output partitioning is hidden from the planner.
    """
    return df.join(with_pushdown_barrier(agg_df), on, how)


def join_document_results(
    docs: DataFrame, results: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join documents to narrow per-document results.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    sorting the document texts.
    """
    return docs.join(results.hint("shuffle_hash"), on, how)
