"""Deduplicate by key, within a table or between an incoming batch and a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc_nulls_last

from hailwind.functions.columns import all_of
from hailwind.operators.joins import fits_broadcast
from hailwind.operators.ranking import top_n_per_group


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` with nulls treated as oldest."""
    sort_cols = [desc_nulls_last(name) for name in version_cols]
    return top_n_per_group(df, key_cols, sort_cols, 1, "_rank").drop("_rank")


def drop_existing_keys(
    incoming_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Drop incoming rows whose key already exists in ``target_df``, using null-safe equality.

    If the incoming keys fit in a broadcast, they pre-filter the target to avoid shuffling it.
    """
    existing_keys_df = target_df.select(
        *(col(name).alias(f"_known_{name}") for name in key_cols)
    )
    incoming_keys_df = incoming_df.select(*key_cols)
    if fits_broadcast(incoming_keys_df):
        existing_keys_df = existing_keys_df.join(
            broadcast(incoming_keys_df), _null_safe_join_condition(key_cols), "semi"
        )
    return incoming_df.join(
        existing_keys_df, _null_safe_join_condition(key_cols), "anti"
    )


def _null_safe_join_condition(key_cols: Sequence[str]) -> Column:
    return all_of(col(name).eqNullSafe(col(f"_known_{name}")) for name in key_cols)
