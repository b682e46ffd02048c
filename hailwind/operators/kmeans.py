"""Weighted k-means for 2D points, using few passes over the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    sqrt,
)

Point = tuple[float, float]

# Initial centres are chosen on a grid that is coarsened to at most this many occupied cells.
MAX_INIT_CELLS = 4096

_NUM_INIT_RUNS = 8
_STEPS_PER_INIT_RUN = 100


def find_centres(points_df: DataFrame, k: int, tolerance: float) -> list[Point]:
    """Return sorted (y, x) cluster centres for distinct ``y``, ``x`` points with a ``weight``.

    Returns ``k`` centres, or one per point if there are fewer points. Every cluster is non-empty
    and its centre is within ``tolerance`` of its weighted mean. Each iteration aggregates all
    points once; good initialization keeps the iteration count low. Raises RuntimeError if the
    centres cycle, since they could then never converge.
    """
    centres = _init_centres(
        _aggregate_to_grid(points_df, first_width=16 * tolerance), k
    )
    seen = set()
    while tuple(centres) not in seen:
        seen.add(tuple(centres))
        cluster_stats = (
            count("*").alias("positions"),
            F.max("distance").alias("radius"),
        )
        assigned_df = with_nearest_centre(points_df, centres)
        clusters = (
            assigned_df.groupBy("centre")
            .agg(*_mean_position(), *cluster_stats)
            .collect()
        )
        means = [(cluster.y, cluster.x) for cluster in clusters]
        shifts = [
            math.dist(centres[c.centre], mean) for c, mean in zip(clusters, means)
        ]
        splittable_clusters = [cluster for cluster in clusters if cluster.positions > 1]
        if len(clusters) < k and splittable_clusters:
            widest_cluster = max(
                splittable_clusters, key=lambda cluster: cluster.radius
            )
            members_df = assigned_df.filter(col("centre") == widest_cluster.centre)
            farthest_point = members_df.orderBy(desc("distance"), "y", "x").first()
            means.append((farthest_point.y, farthest_point.x))
        elif len(clusters) == len(centres) and max(shifts, default=0) <= tolerance:
            return centres
        centres = sorted(set(means))
    raise RuntimeError(
        f"The centres repeat after {len(seen)} passes without converging"
    )


def with_nearest_centre(points_df: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add the nearest centre's index (``centre``) and ``distance``. Ties use the lowest index."""
    squared_distances = [(col("y") - y) ** 2 + (col("x") - x) ** 2 for y, x in centres]
    sq_dist_array = array(*squared_distances).cast("array<double>")
    return points_df.withColumns(
        {
            "centre": (
                array_position(sq_dist_array, array_min(sq_dist_array)) - 1
            ).cast("int"),
            "distance": sqrt(array_min(sq_dist_array)),
        }
    )


def _mean_position() -> list[Column]:
    """Return the weighted means of y and x, clamped to the group's range.

    Clamping stops rounding errors from moving a mean off a single point or onto its neighbour.
    """
    means = {axis: F.sum(col(axis) * col("weight")) / F.sum("weight") for axis in "yx"}
    return [least(greatest(m, F.min(a)), F.max(a)).alias(a) for a, m in means.items()]


def _aggregate_to_grid(points_df: DataFrame, first_width: float) -> np.ndarray:
    """Return the mean y, mean x and total weight of each occupied grid cell."""
    cell_width = first_width
    while True:
        grouped = points_df.groupBy(*(floor(col(axis) / cell_width) for axis in "yx"))
        cells_df = grouped.agg(*_mean_position(), F.sum("weight").alias("weight"))
        cell_rows = cells_df.select("y", "x", "weight").take(MAX_INIT_CELLS + 1)
        if len(cell_rows) <= MAX_INIT_CELLS:
            return np.array(sorted(cell_rows)).reshape(-1, 3)
        cell_width *= 2


def _init_centres(cells: np.ndarray, k: int) -> list[Point]:
    """Return the lowest-cost centres from several weighted k-means++ runs on the grid cells.

    MLlib's initialization ignores weights, so it wastes centres on a few distant outliers.
    """
    coords, weights = cells[:, :2], cells[:, 2]
    if len(cells) <= k:
        return sorted(map(tuple, coords.tolist()))
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, 2))
        sampling_weights = weights
        while len(centres) < k:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(coords, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_STEPS_PER_INIT_RUN):
            labels, previous_centres = (
                squared_distances(centres).argmin(axis=1),
                centres,
            )
            cluster_masks = [labels == label for label in np.unique(labels)]
            centres = np.array(
                [np.average(coords[m], 0, weights[m]) for m in cluster_masks]
            )
            if np.array_equal(centres, previous_centres):
                break
        return centres

    candidates = [run_kmeans() for _ in range(_NUM_INIT_RUNS)]
    best = min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
    return sorted(map(tuple, best.tolist()))
