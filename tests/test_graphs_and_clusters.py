"""Test region labelling, PageRank and k-means against brute-force reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from hailwind.operators import kmeans
from hailwind.operators.grid_regions import label_regions
from hailwind.operators.pagerank import pagerank
from hailwind.plans.fleet.geography import find_staging_points
from hailwind.plans.fleet.queries import fleet_staging_points
from hailwind.plans.trips.queries import zone_flow_rank
from hailwind.sql_files import load_sql
from tests.support import NAN, assert_rows_equal, column, pings, run_sql, table


def flood_fill(cells):
    regions = {}
    for start in sorted(cells):
        stack = [start]
        while stack:
            y, x = stack.pop()
            if (y, x) in cells and (y, x) not in regions:
                regions[y, x] = start
                stack += [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    return [(*cell, *region) for cell, region in regions.items()]


def solve_pagerank(edge_weights, damping=0.85):
    nodes = sorted({node for edge in edge_weights for node in edge})
    transition_matrix = np.array(
        [[edge_weights.get((src, dst), 0) for dst in nodes] for src in nodes],
        dtype=float,
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), (1 - damping) / len(nodes))
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, teleport_vector
    )
    return dict(zip(nodes, ranks.tolist()))


@pytest.mark.parametrize("tile_bits", [2, 7])
def test_label_regions_merges_connected_components_across_tiles(spark, tile_bits):
    rng = random.Random(5)
    random_cells = {
        (y, x) for y in range(-25, 25) for x in range(-25, 25) if rng.random() < 0.38
    }
    stripe_cells = {(y, x) for y in range(100, 140, 2) for x in range(100, 300)}
    connector_cells = {(y, 100 if y % 4 == 1 else 299) for y in range(101, 139, 2)}
    cells = random_cells | stripe_cells | connector_cells | {(5000, -5000)}
    result_df = label_regions(table(spark, "y int, x int", cells), "y", "x", tile_bits)
    assert_rows_equal(result_df, flood_fill(cells))


@pytest.mark.parametrize("damping", [0.3, 0.85])
def test_pagerank_with_dangling_nodes_and_self_loops(spark, damping):
    edge_weights = {(1, 2): 3, (1, 3): 1, (2, 1): 1, (2, 2): 2, (4, 3): 5}
    rows = [(*edge, weight) for edge, weight in edge_weights.items()]
    edges_df = table(spark, "source long, target long, weight long", rows)
    assert_rows_equal(
        pagerank(edges_df, damping, tolerance=1e-10),
        solve_pagerank(edge_weights, damping).items(),
    )
    with pytest.raises(RuntimeError, match="not converged"):
        pagerank(edges_df, damping, max_steps=1)


def test_kmeans_raises_when_centroids_cycle(spark):
    points_df = table(
        spark, "y double, x double, weight long", [(0.0, 0.0, 1), (1.0, 1.0, 1)]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="repeat after"
    ):
        patch.setattr(kmeans.math, "dist", lambda p, q: 1.0)
        kmeans.find_centres(points_df, k=1, tolerance=0.01)


def test_zone_ranks_match_stationary_distribution(spark, data_dir):
    sql = (
        f"SELECT pu_location_id, do_location_id FROM ({load_sql('trip_valid_filter')})"
    )
    routes = [route for route in run_sql(sql, data_dir)[1] if None not in route]
    out_counts, in_counts = (Counter(zones) for zones in zip(*routes))
    expected = [
        (n, out_counts[n], in_counts[n], rank)
        for n, rank in solve_pagerank(Counter(routes)).items()
    ]
    assert_rows_equal(zone_flow_rank(spark, data_dir), expected)


def assert_valid_staging_points(result_df, positions):
    points_pdf = result_df.orderBy("point_no").toPandas()
    positions_miles = np.array(positions) * (69.09, 52.4)
    centroids = points_pdf[["latitude", "longitude"]].to_numpy() * (69.09, 52.4)
    assert points_pdf.point_no.tolist() == list(
        range(1, min(8, len(set(positions))) + 1)
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    distances = np.linalg.norm(positions_miles[:, None] - centroids, axis=2)
    for index, point in points_pdf.iterrows():
        cluster_mask = distances.argmin(axis=1) == index
        assert (point.pings, point.total_pings) == (cluster_mask.sum(), len(positions))
        assert point.mean_miles == pytest.approx(
            distances[cluster_mask, index].mean(), abs=1e-9
        )
        assert (
            np.linalg.norm(
                positions_miles[cluster_mask].mean(axis=0) - centroids[index]
            )
            <= 0.05
        )


def test_staging_points_are_cluster_centroids(spark, data_dir):
    slow_pings_sql = (
        f"SELECT DISTINCT * FROM ({load_sql('clean_typed_pings')}) WHERE speed_mph <= 5"
    )
    _, positions = run_sql(
        f"SELECT latitude, longitude FROM ({slow_pings_sql})", data_dir
    )
    assert_valid_staging_points(fleet_staging_points(spark, data_dir), positions)


def test_outlier_does_not_get_its_own_staging_point(spark):
    cluster_centres = [(40.5 + 0.05 * n, -74.0) for n in range(8)]
    positions = cluster_centres * 2000 + [(41.3, -74.0)]
    idle_pings = (
        {"latitude": y, "longitude": x, "speed_mph": 0.0} for y, x in positions
    )
    assert min(column(find_staging_points(pings(spark, *idle_pings)), "pings")) == 2000


@pytest.mark.parametrize(
    "positions",
    [[(41.1, -74.0)] * 3 + [(41.1, -73.0)], [(41 + n * 1e-6, -74.0) for n in range(9)]],
    ids=["fewer positions than points", "all within a few feet"],
)
def test_staging_points_with_degenerate_input(spark, positions):
    idle_pings = [
        {"latitude": y, "longitude": x, "speed_mph": 5.0} for y, x in positions
    ]
    excluded_pings = [
        idle_pings[0] | {"ping_id": 0},
        {"speed_mph": 5.1},
        {"speed_mph": 0.0, "latitude": NAN},
    ]
    assert_valid_staging_points(
        find_staging_points(pings(spark, *idle_pings, *excluded_pings)), positions
    )
