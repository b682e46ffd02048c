"""Look up each term of an array column in a table, preserving term order."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from hailwind.functions.columns import let

MAX_INLINE_TERMS = 50_000

_NUM_BUCKETS = 4096


class LookupTable:
    """A lookup table with a unique string key, built once and reused across DataFrames or batches.

    A table with at most ``max_inline_terms`` rows is inlined in the query plan, so lookups need no
    shuffle. A larger table is joined to the exploded terms, which are collected back into arrays.
    """

    def __init__(
        self, table: DataFrame, key: str, max_inline_terms: int = MAX_INLINE_TERMS
    ):
        entry = struct(*(name for name in table.columns if name != key))
        self._entries = table.select(col(key).alias("_term"), entry.alias("_entry"))
        self._inline = self._as_literal(max_inline_terms)

    def look_up(self, df: DataFrame, terms_col: str, output_col: str) -> DataFrame:
        """Add an array with a struct of the non-key columns for each term, or null if unmatched."""
        if self._inline is None:
            return self._join(df, terms_col, output_col)
        entries = let(
            self._inline,
            lambda buckets: transform(
                terms_col, lambda term: get(buckets, _hash_bucket(term))[term]
            ),
        )
        return df.withColumn(output_col, entries)

    def _as_literal(self, max_terms: int) -> Column | None:
        """Inline the entries as small hash-bucketed maps, since Spark scans map keys linearly."""
        rows = self._entries.select(_hash_bucket(col("_term")), "*").take(max_terms + 1)
        if len(rows) > max_terms:
            return None
        buckets: list[dict] = [{} for _ in range(_NUM_BUCKETS)]
        for bucket, term, entry in rows:
            buckets[bucket][term] = entry.asDict()
        schema = ArrayType(
            MapType(StringType(), self._entries.schema["_entry"].dataType)
        )
        return from_json(lit(json.dumps(buckets, separators=(",", ":"))), schema)

    def _join(self, df: DataFrame, terms_col: str, output_col: str) -> DataFrame:
        """Look up each distinct array once, using a digest of its terms as the join key."""
        keyed_df = df.withColumn("_digest", sha2(to_json(terms_col), 256))
        matches_df = (
            keyed_df.select("_digest", terms_col)
            .distinct()
            .select("_digest", posexplode(terms_col).alias("_position", "_term"))
            .join(self._entries, "_term", "left")
            .groupBy("_digest")
            .agg(
                sort_array(collect_list(struct("_position", "_entry"))).alias("_found")
            )
        )
        entries = coalesce(col("_found._entry"), array())
        return keyed_df.join(matches_df, "_digest", "left").select(
            *df.columns, entries.alias(output_col)
        )


def _hash_bucket(term: Column) -> Column:
    return pmod(F.hash(term), lit(_NUM_BUCKETS))
