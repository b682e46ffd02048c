"""Mixes sources to target weights by Pareto order sampling.

If a source's target is 2.4 times its size, each document gets two guaranteed copies. The remaining
0.4 is sampled without replacement: each document gets an inclusion probability, is ranked by its
random odds divided by its inclusion odds, and the lowest ranks are selected. The sample size is
fixed in advance, in the same unit as the targets, so the error is at most half a document.

Ranking produces only one cutoff rank per source, so the texts are never sorted or shuffled for it.
Each document's copy count is computed after a lookup join on its source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hailwind.llm.documents import (
    as_column,
    checkpoint_stage,
    text_or_empty,
    split_words,
)
from hailwind.operators.caching import with_pushdown_barrier
from hailwind.operators.joins import lookup_join
from hailwind.operators.sequences import with_running_totals

MAX_PRIORITY = 1000

# Small slices spread a skewed source evenly; the slice count is capped regardless of table size.
_SLICE_ROWS = 32


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Settings for mixing documents by their ``source`` column.

    - ``weights``: per-source weights, as a mapping or a DataFrame of ``source`` and ``weight``.
      Sources without a positive weight are excluded.
    - ``share``: the output size as a fraction of the total input size.
    - ``max_copies``: caps each target at this multiple of its source's size. The excess is
      redistributed to the other sources by weight.
    - ``size``: a document's size as an integer; defaults to its word count. With ``lit(1)`` the
      targets are document counts.
    - ``priority``: an integer from 1 to ``MAX_PRIORITY``. Within a source, a document's inclusion
      probability is proportional to it. Defaults to the bit length of the size, which gives a mild
      preference to longer documents.
    """

    weights: Mapping[str | None, float] | DataFrame
    share: float = 1.0
    max_copies: int = 3
    size: Column | str | None = None
    priority: Column | str | None = None
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by name with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sources = checkpoint_stage(
        sources.withColumns({"unnamed": isnull("source"), "place": lit(1)})
    )
    numbered_sources = with_running_totals(sources, ["unnamed", "source"], ["place"])
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered_sources.select(
        "source", get(lit([float(w) for w in cycle]), cycle_index).alias("weight")
    )


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` for each input row.

    A final column, ``inclusion``, is the probability of one extra copy beyond the guaranteed ones.
    The random draw depends only on the seed, id and text, so reruns are deterministic.

    Null is treated as a regular source. Documents of size 0, such as null and empty texts, get no
    copies. Duplicate rows each count towards the sizes; they have the same rank, so either all or
    none are sampled. Other columns are ignored, and empty input returns no rows.
    """
    columns = ["doc_id", "size", "source_size", "target", "copies", "inclusion"]
    return _compute_allocation(docs, config).select(*columns)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its :func:`allocate_copies` count, keeping all columns."""
    allocation = _compute_allocation(docs, config, struct("*").alias("document"))
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return allocation.select("document", exploded_copies).select("document.*")


def _compute_allocation(
    docs: DataFrame, config: MixConfig, *passthrough_cols: Column
) -> DataFrame:
    units = checkpoint_stage(_build_sampling_units(docs, config))
    priority_sizes = checkpoint_stage(
        units.groupBy("source", "priority").agg(F.sum("size").alias("size"))
    )
    sources = checkpoint_stage(
        _with_inclusion_levels(
            _compute_source_targets(priority_sizes, config), priority_sizes
        )
    )
    sources_and_cutoffs = sources.unionByName(
        _compute_rank_cutoffs(units, sources), allowMissingColumns=True
    )
    agg_exprs = (
        F.max(name).alias(name) for name in sources_and_cutoffs.drop("source").columns
    )
    sources = checkpoint_stage(sources_and_cutoffs.groupBy("source").agg(*agg_exprs))

    rows = _join_on_source(
        (
            _build_sampling_units(docs, config, *passthrough_cols)
            if passthrough_cols
            else units
        ),
        sources,
    )
    sampled_copies = coalesce(_sampling_rank() <= col("cutoff"), lit(False)).cast(
        "long"
    )
    copies = when(col("size") > 0, col("certain_copies") + sampled_copies).otherwise(0)
    return rows.withColumns({"copies": copies, "inclusion": _inclusion_probability()})


def _build_sampling_units(
    docs: DataFrame, config: MixConfig, *passthrough_cols: Column
) -> DataFrame:
    """Return each document's source, size, priority and odds ``u / (1 - u)`` for uniform ``u``."""
    size = (
        F.size(split_words(text_or_empty()))
        if config.size is None
        else as_column(config.size)
    )
    explicit_priority = (
        lit(None)
        if config.priority is None
        else coalesce(as_column(config.priority), lit(1))
    )
    doc_id = col("doc_id").cast("long")
    random_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), doc_id, text_or_empty()), 12
    )
    units = docs.select(
        doc_id.alias("doc_id"),
        col("source").cast("string"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        explicit_priority.cast("long").alias("priority"),
        ((random_bits + 0.5) / 2**52).alias("odds"),
        *passthrough_cols,
    )
    priority = coalesce("priority", length(F.bin("size")))
    return with_pushdown_barrier(units).withColumns(
        {
            "priority": least(greatest(priority, lit(1)), lit(MAX_PRIORITY)),
            "odds": col("odds") / (1 - col("odds")),
        }
    )


def _compute_source_targets(priority_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's ``source_size`` and ``target``, which is ``min(weight * level, cap)``.

    The level is found by water-filling: sources reach their caps in order of ``cap / weight``.
    Capping any prefix of that order gives a lower bound on the level, and the largest is exact.
    """
    weights = config.weights
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = priority_sizes.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    sources = checkpoint_stage(
        priority_sizes.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight"),
        )
        .filter(col("source_size").isNotNull())
    )
    cap = config.max_copies * col("source_size")
    weight = col("weight")
    total_size, total_cap = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, cap))
    ).first()

    # Accumulate in reverse capping order, so each running total covers the uncapped sources.
    uncapped = sources.filter(weight > 0).withColumns(
        {"turn": -cap / weight, "caps": cap}
    )
    uncapped = with_running_totals(uncapped, ["turn", "source"], ["caps", "weight"])
    remaining_budget = col("caps") - (total_cap or 0) + config.share * (total_size or 0)
    (level,) = uncapped.agg(F.max(remaining_budget / weight)).first()
    target = least(cap.cast("double"), weight * (level or 0.0))
    return sources.select("source", "source_size", target.alias("target"))


def _with_inclusion_levels(targets: DataFrame, priority_sizes: DataFrame) -> DataFrame:
    """Split each target into ``certain_copies`` and a ``sample_size``, and add the ``level``.

    Inclusion probabilities of ``min(priority * level, 1)`` give an expected size of
    ``sample_size``. The level is found as in :func:`_compute_source_targets`, over at most
    ``MAX_PRIORITY`` rows per source.
    """
    certain_copies = zeroifnull(floor(try_divide("target", "source_size")))
    sample_size = greatest(
        col("target") - certain_copies * col("source_size"), lit(0.0)
    )
    targets = targets.withColumns(
        {"certain_copies": certain_copies, "sample_size": sample_size}
    )

    priority_window = Window.partitionBy("source").orderBy("priority")
    capped_size = col("source_size") - F.sum("size").over(priority_window)
    uncapped_weight = F.sum(col("size") * col("priority")).over(priority_window)
    return (
        _join_on_source(priority_sizes, targets)
        .withColumn(
            "level", try_divide(col("sample_size") - capped_size, uncapped_weight)
        )
        .groupBy(*targets.columns)
        .agg(zeroifnull(F.max("level")).alias("level"))
    )


def _compute_rank_cutoffs(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Return, for each source, the rank whose cumulative size is closest to ``sample_size``."""
    ranked = (
        _join_on_source(units, sources)
        .groupBy("source", "sample_size", _sampling_rank().alias("rank"))
        .agg(F.sum("size").alias("size"))
        .withColumn("closing", lit(False))
    )
    # A trailing row subtracts each source's size, so one global running total resets per source.
    reset_rows = sources.select(
        "source", (-col("source_size")).alias("size"), lit(True).alias("closing")
    )
    rows = ranked.unionByName(reset_rows, allowMissingColumns=True)
    rows = checkpoint_stage(rows.withColumn("total", col("size")))
    return (
        with_running_totals(rows, ["source", "closing", "rank"], ["total"], _SLICE_ROWS)
        .filter(col("total") - col("size") / 2 <= col("sample_size"))
        .groupBy("source")
        .agg(F.max("rank").alias("cutoff"))
    )


def _inclusion_probability() -> Column:
    return least(col("priority") * col("level"), lit(1.0))


def _sampling_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 at probability 1, null at probability 0."""
    return col("odds") * try_divide(
        1 - _inclusion_probability(), _inclusion_probability()
    )


def _join_on_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "its_source")
    join_condition = col("source").eqNullSafe(col("its_source"))
    return lookup_join(rows, sources, join_condition).drop("its_source")
