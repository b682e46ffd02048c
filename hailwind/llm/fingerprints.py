"""Bottom-k fingerprints of texts, as Spark expressions.

A sketch is the ascending array of the ``k`` smallest distinct hashes of a text's word shingles.
Sketches can be merged into the sketch of a union, and a full sketch contains every hash in the set
up to its maximum. Two sketches therefore sample their sets consistently up to the smaller maximum,
which allows overlap to be estimated. Results are exact for fewer than ``k`` shingles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hailwind.functions.columns import let, named, record
from hailwind.llm.documents import as_column, select_texts, split_words

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """A family of sketches that can be merged and compared with each other.

    The standard error is at most about ``0.5 / sqrt(k)`` for Jaccard similarity. The relative
    standard error is at most about ``1 / sqrt(k)`` for the distinct shingle count.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "A sketch needs k of 2 or more, and shingles of 1 word or more"
            )

    def sketch(self, text: Column) -> Column:
        """Compute a text's sketch. A short text is one shingle; null and blank texts have none."""

        def hash_shingles(words: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                window = (
                    get(words, start + offset) for offset in range(self.shingle_words)
                )
                return shiftrightunsigned(xxhash64(*window), 1)

            last_start = greatest(size(words) - self.shingle_words, lit(0))
            hashes = transform(sequence(lit(0), last_start), hash_shingle)
            return when(size(words) > 0, hashes).otherwise(array())

        words = transform(
            split_words(coalesce(text, lit(""))), lambda word: xxhash64(word)
        )
        return self._smallest(let(words, hash_shingles))

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their shingle sets."""
        return self._smallest(concat(*sketches))

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        estimate = (self.k - 1) * (float(_MAX_HASH) / (get(sketch, self.k - 1) + 1.0))
        return coalesce(estimate, size(sketch).cast("double"))

    def overlap(self, sketch: Column, other: Column) -> Column:
        """Return a struct of two overlap estimates between 0 and 1.

        ``resemblance`` is the Jaccard similarity of the shingle sets, or 1 if both are empty.
        ``containment`` is the fraction of the first set contained in the second. It is null if the
        first set is empty, or so much smaller that none of its hashes fall in the sampled range.
        """
        kth_hashes = (get(s, self.k - 1) for s in (sketch, other))

        def count_sampled(cutoff: Column) -> Column:
            left, right = (
                size(F.filter(s, lambda h: h <= cutoff)) for s in (sketch, other)
            )
            return record(
                own=left, theirs=right, shared=size(array_intersect(sketch, other))
            )

        def estimate_overlap(sizes: Column) -> Column:
            union_size = sizes.own + sizes.theirs - sizes.shared
            return record(
                resemblance=coalesce(try_divide(sizes.shared, union_size), lit(1.0)),
                containment=try_divide(sizes.shared, sizes.own),
            )

        return let(
            let(least(*kth_hashes, lit(_MAX_HASH)), count_sampled), estimate_overlap
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)


def sketch_to_hex(sketch: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def sketch_documents(docs: DataFrame, family: BottomK = BottomK()) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and the estimated ``n_shingles`` for each input row.

    Identical texts, including duplicate rows, have identical sketches. Null and blank texts have an
    empty sketch. Null ids are preserved, other columns are ignored, and empty input yields no rows.
    """
    sketched = select_texts(docs).select(
        "doc_id", family.sketch(col("text")).alias("sketch")
    )
    return sketched.withColumn("n_shingles", family.distinct_shingles(col("sketch")))


def merge_sketches(
    df: DataFrame, group: Column | str, family: BottomK = BottomK()
) -> DataFrame:
    """Merge the ``sketch`` column within each group, such as the pages of a book or a whole source.

    Returns ``group``, ``sketch`` and ``n_shingles``. Null keys form their own group. Each task
    emits at most ``k`` hashes per group, regardless of group size. (Spark applies this optimization
    for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.)
    """
    hashes = df.select(
        as_column(group).alias("group"), explode_outer("sketch").alias("hash")
    )
    row_num = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    return (
        hashes.distinct()
        .withColumn("place", row_num)
        .filter(col("place") <= family.k)
        .groupBy("group")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .withColumn("n_shingles", family.distinct_shingles(col("sketch")))
    )


def compare_texts(
    df: DataFrame, ref_cols: Sequence[str], family: BottomK = BottomK()
) -> DataFrame:
    """Compare the fingerprint of ``text`` with that of each reference text column in ``ref_cols``.

    Adds ``fingerprint`` and ``n_shingles``. Each reference column also adds ``<name>_fingerprint``,
    ``near_<name>`` (Jaccard similarity) and ``within_<name>`` (containment of ``text`` in it).
    Existing columns with these names are replaced. Null texts are treated as empty.
    """
    sketches = {name: family.sketch(named(name)) for name in ("text", *ref_cols)}
    sketched = df.select(struct("*").alias("row"), record(**sketches).alias("sketches"))
    base = col("sketches")["text"]
    new_cols = {
        "fingerprint": sketch_to_hex(base),
        "n_shingles": family.distinct_shingles(base),
    }
    for name in ref_cols:
        ref_sketch = col("sketches")[name]
        new_cols[f"{name}_fingerprint"] = sketch_to_hex(ref_sketch)
        new_cols[f"near_{name}"] = family.overlap(base, ref_sketch).resemblance
        new_cols[f"within_{name}"] = family.overlap(base, ref_sketch).containment
    compared = sketched.select("row", record(**new_cols).alias("added"))
    passthrough = (
        col("row")[name].alias(name) for name in df.columns if name not in new_cols
    )
    return compared.select(*passthrough, "added.*")
