"""Weighted PageRank."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, zeroifnull

from hailwind.operators.caching import cached
from hailwind.session import checkpoint_dataframe

_STEPS_PER_CHECKPOINT = 10


def pagerank(
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_steps: int = 1000,
) -> DataFrame:
    """Compute PageRank (``node``, ``rank``) from edges with ``source``, ``target`` and ``weight``.

    With probability ``damping`` the random walk follows an outgoing edge in proportion to its
    weight; otherwise, and always from a dangling node, it teleports to a random node. Iteration
    stops when the L1 change in ranks is below ``tolerance``, and raises RuntimeError if it does
    not converge.

    Edges should be aggregated and checkpointed. They are partitioned by source once, so each
    iteration is a single shuffle. Dangling-node mass only scales the solution, so normalization is
    deferred to the end and several iterations run without an action in between. Their rank deltas
    are then extrapolated to accelerate convergence.
    """
    endpoints_df = edges_df.selectExpr("source AS node", "weight").union(
        edges_df.selectExpr("target", "0")
    )
    nodes_df = checkpoint_dataframe(
        endpoints_df.groupBy("node").agg(F.sum("weight").alias("outflow"))
    )
    n_nodes = nodes_df.count()
    ranks_df = nodes_df.select("node", lit(1 / max(n_nodes, 1)).alias("rank"))
    if not n_nodes:
        return ranks_df

    out_edges_df = edges_df.withColumnRenamed("source", "node").join(nodes_df, "node")
    transition_prob = damping * zeroifnull(try_divide("weight", "outflow"))
    # Self-loops with a null share keep every node in the result and carry its history forward.
    self_loops_df = nodes_df.selectExpr("node", "node", "NULL")
    transitions_df = out_edges_df.select(
        "node", "target", transition_prob.alias("share")
    ).union(self_loops_df)
    with cached(transitions_df.repartition("node")) as transitions_df:
        for _ in range(0, max_steps, _STEPS_PER_CHECKPOINT):
            delta_cols: list[str] = []
            for step in range(_STEPS_PER_CHECKPOINT):
                ranks_df = _update_ranks(
                    transitions_df,
                    ranks_df,
                    (1 - damping) / n_nodes,
                    delta_cols,
                    f"change_{step}",
                )
                delta_cols.append(f"change_{step}")
            ranks_df = checkpoint_dataframe(ranks_df)
            total_rank, l1_delta = ranks_df.agg(
                F.sum("rank"), F.sum(F.abs(delta_cols[-1]))
            ).first()
            if l1_delta < tolerance * total_rank:
                return ranks_df.select("node", (col("rank") / total_rank).alias("rank"))
            ranks_df = _extrapolate_ranks(ranks_df, delta_cols)
    raise RuntimeError(f"PageRank has not converged in {max_steps} steps")


def _update_ranks(
    transitions_df: DataFrame,
    ranks_df: DataFrame,
    teleport_prob: float,
    history_cols: list[str],
    delta_col: str,
) -> DataFrame:
    """Run one iteration, preserving ``history_cols`` and adding the rank delta as ``delta_col``."""
    previous = {
        name: expr(f"max({name}) FILTER (WHERE share IS NULL)")
        for name in ("rank", *history_cols)
    }
    new_rank = teleport_prob + zeroifnull(F.sum(col("rank") * col("share")))
    return (
        transitions_df.join(ranks_df.hint("shuffle_hash"), "node")
        .groupBy(col("target").alias("node"))
        .agg(
            new_rank.alias("rank"),
            *(previous[name].alias(name) for name in history_cols),
            (new_rank - previous["rank"]).alias(delta_col),
        )
    )


def _extrapolate_ranks(ranks_df: DataFrame, delta_cols: list[str]) -> DataFrame:
    """Return the weighted mean of recent ranks that minimizes the norm of their combined delta."""
    dot_products = ", ".join(
        f"sum({left} * {right})" for left in delta_cols for right in delta_cols
    )
    gram_matrix = np.reshape(
        ranks_df.selectExpr(f"array({dot_products})").first()[0], (len(delta_cols), -1)
    )
    regularized_gram = gram_matrix / gram_matrix.trace() + 1e-14 * np.eye(
        len(delta_cols)
    )
    weights = np.linalg.solve(regularized_gram, np.ones(len(delta_cols)))
    # Subtract each delta, scaled by the cumulative weight of the preceding iterations.
    cumulative_weights = np.cumsum(weights / weights.sum())[:-1].tolist()
    correction = sum(
        col(name) * weight for name, weight in zip(delta_cols[1:], cumulative_weights)
    )
    return ranks_df.select("node", (col("rank") - correction).alias("rank"))
