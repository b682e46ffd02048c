"""Verifies sets that share a signature and joins them into components, without listing pairs.

Sets with common signatures are gathered at one *home*, and a crowded home is split into *blocks*
of bounded size. A *tile* is two blocks in one task. It compares the sets that share a signature,
skips those that it has already connected, and returns at most one link per set.

A first pass takes a number of tiles that is linear in the number of blocks, and connects a group of
near copies of any size. A second pass makes the result exact: it takes every two blocks in which a
signature still spans two components. Only sets that resemble each other closely without reaching
the threshold make that pass large, and even then it is spread over tasks of bounded size.

Counting links can skip no tile, but a tile still returns only one number per set.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from hailwind.functions.columns import record
from hailwind.llm.blocks import (
    sizes_to_offsets,
    unflatten_lists,
    factorize,
    offsets_to_segment_ids,
    distribute_package,
    flatten_lists,
)
from hailwind.llm.components import connected_components
from hailwind.llm.documents import join_aggregate, checkpoint_stage

# The mean number of tokens in a full block. A small set weighs more, to bound the number of sets.
BLOCK_TOKENS = 2**18
_MIN_SET_WEIGHT = 256


def link_sets(sets: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """``set_id`` and ``root``, the smallest id of its component, for each set that is not a root.

    ``sets`` has ``set_id`` and distinct ``tokens``, and ``members`` is from :func:`place_sets`.
    """
    near_tiles = checkpoint_stage(_neighbour_tiles(members))
    roots = connected_components(_verified(near_tiles, members, sets, threshold))
    far_tiles = _unresolved_tiles(members, roots).join(
        near_tiles, near_tiles.columns, "left_anti"
    )
    far_tiles = checkpoint_stage(far_tiles)
    if not far_tiles.isEmpty():
        roots = connected_components(
            roots.union(_verified(far_tiles, members, sets, threshold))
        )
    return roots.withColumnRenamed("node", "set_id")


def count_links(sets: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """``set_id`` and ``n_linked``, the sum of ``n_rows`` over the other sets that link with it.

    The arguments are those of :func:`link_sets`, with ``n_rows`` in ``sets``. A set without links
    has no row. Each set is in one block, so two sets meet in one tile and no link counts twice.
    """

    def count(tile: pa.Table) -> pa.Table:
        n_rows = tile["n_rows"].to_numpy()
        is_low = tile["is_low"].to_numpy()
        totals = _count_local_links(_TileComparator(tile, threshold), n_rows, is_low)
        return pa.table({"set_id": tile["set_id"], "n_linked": totals}).filter(
            totals > 0
        )

    return (
        _group_by_tile(checkpoint_stage(_all_tiles(members)), members, sets)
        .applyInArrow(count, "set_id long, n_linked long")
        .groupBy("set_id")
        .agg(F.sum("n_linked").alias("n_linked"))
    )


def place_sets(postings: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Each set with its shared ``signatures`` and its ``block``, a struct of home and part.

    ``postings`` has a row of ``signature``, ``set_id`` and the set's ``size`` for each signature;
    similar sets must share one.

    A set's home is the smallest id that two steps over signatures reach. The second step brings in
    the stragglers of a large group, each of which would else need its own tile with every block.
    """
    homed = _propagate_min_home(postings.withColumn("home", col("set_id")))
    homed = _propagate_min_home(homed.withColumn("signature", explode("signatures")))
    weight = greatest(col("size"), lit(_MIN_SET_WEIGHT))
    homes = homed.groupBy("home").agg(
        ceil(F.sum(weight) / block_tokens).alias("n_parts")
    )
    block = _block_key(col("home"), pmod(xxhash64("set_id"), col("n_parts")))
    placed = join_aggregate(homed, homes, "home")
    return checkpoint_stage(placed.select("set_id", "signatures", block.alias("block")))


def _propagate_min_home(postings: DataFrame) -> DataFrame:
    """The sets that share a signature, each with the lowest ``home`` of any set that it meets."""
    leads = postings.groupBy("signature").agg(
        F.min("home").alias("lead"), F.count("*").alias("n")
    )
    return checkpoint_stage(
        join_aggregate(postings, leads.filter(col("n") > 1), "signature")
        .groupBy("set_id", "size")
        .agg(F.min("lead").alias("home"), collect_list("signature").alias("signatures"))
    )


def _neighbour_tiles(members: DataFrame) -> DataFrame:
    """Each block with the one before it, and each home with the lowest that shares a signature."""
    before = _block_key(col("block.home"), greatest(col("block.part") - 1, lit(0)))
    chains = members.select(*_tile_key(col("block"), before))

    homes = members.select(explode("signatures").alias("signature"), "block.home")
    spans = homes.groupBy("signature").agg(
        F.min("home").alias("low"), F.max("home").alias("high")
    )
    bridges = (
        join_aggregate(homes, spans.filter(col("low") < col("high")), "signature")
        .filter(col("low") < col("home"))
        .select(
            *_tile_key(_block_key(col("low"), lit(0)), _block_key(col("home"), lit(0)))
        )
    )
    return chains.union(bridges).distinct()


def _unresolved_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Every two blocks with sets that share a signature but, so far, no component.

    The blocks in which a signature leads only to its largest component need not meet each other.
    They are left out of one side of the join, so their pairs are never formed.
    """
    rooted = members.join(roots, col("set_id") == col("node"), "left").select(
        explode("signatures").alias("signature"),
        "block",
        coalesce("root", "set_id").alias("root"),
    )
    low, high = col("low"), col("high")
    in_blocks = rooted.groupBy("signature", "block").agg(
        F.min("root").alias("low"), F.max("root").alias("high")
    )
    unsettled = in_blocks.groupBy("signature").agg(
        (F.min(low) < F.max(high)).alias("is_open")
    )
    entries = join_aggregate(in_blocks, unsettled.filter("is_open"), "signature")
    only_root = when(low == high, low).alias("only_root")
    entries = checkpoint_stage(entries.select("signature", "block", only_root))
    largest = (
        entries.groupBy("signature", "only_root")
        .agg(F.count("only_root").alias("n_blocks"))
        .groupBy("signature")
        .agg(F.max(struct("n_blocks", "only_root"))["only_root"].alias("largest_root"))
    )

    def differs(root: str) -> Column:
        return coalesce(col("only_root") != col(root), lit(True))

    outsiders = (
        join_aggregate(entries, largest, "signature")
        .filter(differs("largest_root"))
        .select(
            "signature",
            col("block").alias("outsider"),
            col("only_root").alias("its_root"),
        )
    )
    return (
        entries.join(outsiders, "signature")
        .filter(differs("its_root") & (col("block") != col("outsider")))
        .select(*_tile_key(col("block"), col("outsider")))
        .distinct()
    )


def _all_tiles(members: DataFrame) -> DataFrame:
    """Every block with itself, and with each block with which it shares a signature."""
    in_blocks = members.select(explode("signatures").alias("signature"), "block")
    in_blocks = checkpoint_stage(in_blocks.distinct())
    return (
        in_blocks.withColumnRenamed("block", "low_block")
        .join(in_blocks.withColumnRenamed("block", "high_block"), "signature")
        .filter(col("low_block") <= col("high_block"))
        .drop("signature")
        .distinct()
    )


def _block_key(home: Column, part: Column) -> Column:
    return record(home=home, part=part.cast("long"))


def _tile_key(one: Column, other: Column) -> tuple[Column, Column]:
    return least(one, other).alias("low_block"), greatest(one, other).alias(
        "high_block"
    )


def _verified(
    tiles: DataFrame, members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Links of ``node`` and ``root`` that connect all similar sets within each tile."""

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        set_ids = tile["set_id"].to_numpy()
        roots = set_ids[_find_local_roots(_TileComparator(tile, threshold))]
        return pa.table(
            {"node": set_ids[roots < set_ids], "root": roots[roots < set_ids]}
        )

    by_tile = _group_by_tile(tiles, members, sets.select("set_id", "tokens"))
    return by_tile.applyInArrow(link, "node long, root long")


def _group_by_tile(
    tiles: DataFrame, members: DataFrame, sets: DataFrame
) -> GroupedData:
    """The sets of each tile, with their ``signatures`` and whether their block ``is_low``."""
    distribute_package(sets.sparkSession)
    blocks = posexplode(array_distinct(array("low_block", "high_block")))
    sides = tiles.select(
        xxhash64("low_block", "high_block").alias("tile"), blocks.alias("side", "block")
    ).select("tile", "block", (col("side") == 0).alias("is_low"))
    # Once stored, its size is known, and a few tiles fetch their sets without shuffling the rest.
    wanted = checkpoint_stage(sides.join(members, "block").drop("block"))
    return wanted.join(sets, "set_id").groupBy("tile")


class _EncodedSets:
    """A tile's sets, renumbered so that a table of marks can intersect one with many.

    Each set is kept as its deviations from the majority: the rare elements that it has, and the
    common ones that it lacks. Two sets differ exactly where their deviations do, so comparing near
    copies costs as much as their edits, not their length.
    """

    def __init__(self, lists: pa.ChunkedArray) -> None:
        values, bounds = flatten_lists(lists.combine_chunks())
        self.sizes = np.diff(bounds)
        self._deviations, self._bounds = _deviations(factorize(values), bounds)
        self._lists = unflatten_lists(self._deviations, self._bounds)
        self._marks = np.zeros(len(values), bool)

    def overlaps(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many elements one set shares with each of some others."""
        if not len(others):
            return others
        own = self._deviations[self._bounds[one] : self._bounds[one + 1]]
        theirs, bounds = flatten_lists(self._lists.take(others))
        self._marks[own] = True
        in_both = np.diff(np.searchsorted(np.flatnonzero(self._marks[theirs]), bounds))
        self._marks[own] = False
        differences = len(own) + np.diff(bounds) - 2 * in_both
        return (self.sizes[one] + self.sizes[others] - differences) // 2


def _deviations(
    numbers: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each set differs from the elements that most sets have, end to end, and the bounds."""
    owners = offsets_to_segment_ids(bounds)
    n_sets = len(bounds) - 1
    is_common = 2 * np.bincount(numbers) > n_sets
    common = np.flatnonzero(is_common)
    held = is_common[numbers]
    # Over half of these cells stand for an element of a set, which bounds their number.
    lacks = np.ones((n_sets, len(common)), bool)
    lacks[owners[held], np.searchsorted(common, numbers[held])] = False
    lacking, places = np.nonzero(lacks)
    owners = np.concatenate([owners[~held], lacking])
    deviations = np.concatenate([numbers[~held], common[places]])
    sizes = np.bincount(owners, minlength=n_sets)
    return deviations[np.argsort(owners, kind="stable")], sizes_to_offsets(sizes)


class _TileComparator:
    """Compares the sets of a tile, which go by their places in it."""

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        self._tokens = _EncodedSets(rows["tokens"])
        self._signatures = _EncodedSets(rows["signatures"])
        self._threshold = threshold

    def __len__(self) -> int:
        return len(self._tokens.sizes)

    def similar(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that link with one set: by size, by signature, and then exactly."""
        at_best = np.minimum(self._tokens.sizes[one], self._tokens.sizes[others])
        others = others[self._reach_threshold(at_best, one, others)]
        others = others[self._signatures.overlaps(one, others) > 0]
        return others[
            self._reach_threshold(self._tokens.overlaps(one, others), one, others)
        ]

    def _reach_threshold(
        self, overlaps: np.ndarray, one: int, others: np.ndarray
    ) -> np.ndarray:
        unions = self._tokens.sizes[one] + self._tokens.sizes[others] - overlaps
        return (
            overlaps * self._threshold.denominator >= unions * self._threshold.numerator
        )


def _find_local_roots(tile: _TileComparator) -> np.ndarray:
    """For each set of a tile, the place of the first set in its component."""
    roots = np.arange(len(tile))
    for one in range(len(roots) - 1):
        others = tile.similar(
            one, one + 1 + np.flatnonzero(roots[one + 1 :] != roots[one])
        )
        if len(others):
            joined = np.zeros(len(roots), bool)
            joined[roots[one]] = joined[roots[others]] = True
            roots[joined[roots]] = joined.argmax()
    return roots


def _count_local_links(
    tile: _TileComparator, weights: np.ndarray, is_low: np.ndarray
) -> np.ndarray:
    """For each set, the weight of its partners in the other block, or in the tile's only block."""
    low = np.flatnonzero(is_low)
    high = np.flatnonzero(~is_low)
    totals = np.zeros(len(tile), np.int64)
    for one in low:
        others = tile.similar(one, high if len(high) else low[one + 1 :])
        totals[one] += weights[others].sum()
        totals[others] += weights[one]
    return totals
