"""Top-N rankings, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits at most ``n`` rows."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark applies the limit in each task before the shuffle, so a large group stays cheap.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
