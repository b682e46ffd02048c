"""Connected components of an edge list, using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the component size, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hailwind.llm.documents import join_aggregate, checkpoint_stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Roots have no row of their own. Each iteration is checkpointed, so losing an executor only
    requires recomputing the current one.
    """
    src, dst = pairs.columns
    edges = pairs.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = checkpoint_stage(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_stage(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_aggregate(edges, _min_neighbours(edges), "node")
    return joined.select(node.alias("node"), col("lowest").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller id has degree 1."""
    nodes = edges.select(posexplode(array("root", "node")).alias("points_down", "id"))
    degrees = nodes.groupBy("id").agg(
        F.max("points_down").alias("down"), count("*").alias("n")
    )
    return degrees.filter((col("down") == 1) & (col("n") > 1)).isEmpty()
