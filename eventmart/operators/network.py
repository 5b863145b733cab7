"""Shortest paths and PageRank on a directed graph, implemented as iterative joins.

Each join has one side of known size, which Spark broadcasts when it is small. For larger inputs,
the joins are structured so that adaptive query execution can split a high-degree node's edges.
"""

import math
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.measures import total
from eventmart.operators.frames import union_all
from eventmart.operators.joins import join_summaries, skew_join
from eventmart.session import IterationState, materialize

STEPS_PER_CHECK = 6

# Number of recent convergence checks whose results are combined into the next starting point.
EXTRAPOLATION_WINDOW = 8

# Regularization that keeps the extrapolation solvable when the residuals are linearly dependent.
RIDGE = 1e-12


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return every ``source`` and each other ``target`` it can reach in a two-column edge list.

    ``hops`` is the shortest path length, with no depth limit. Runs a breadth-first search from all
    sources at once, expanding only newly discovered pairs.
    """
    edges = materialize(
        edges.toDF("source", "target").where("source != target").distinct()
    )
    frontier, levels = edges, []
    for hops in count(1):
        levels.append(frontier.withColumn("hops", F.lit(hops)))
        visited = union_all(levels)
        next_edges = edges.toDF("via", "target")
        paths = skew_join(frontier.toDF("source", "via"), next_edges, ["via"])
        candidates = (
            paths.where("source != target").select("source", "target").distinct()
        )
        frontier = materialize(
            candidates.join(visited, ["source", "target"], "left_anti")
        )
        if frontier.isEmpty():
            return visited


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node`` from edges (source, target, weight > 0).

    A random walk follows an outgoing edge with probability ``damping``. Otherwise, or at a dangling
    node, it teleports to a random node. Since teleports are uniform in both cases, the scores are
    the solution of ``x = 1 + damping * inflow(x)``, normalized to sum to 1.

    Each step shrinks the error by a factor of ``damping``, so the residual over a few steps bounds
    the remaining error. Iteration stops once that bound, summed over all nodes, is within
    ``tolerance``. The bound holds from any starting point, so after each convergence check the
    iteration resumes from the combination of recent results that minimizes the residual (Anderson
    acceleration).
    """
    edges = edges.toDF("source", "target", "weight")
    edges = materialize(edges.withColumn("weight", F.col("weight").cast("double")))
    out_weights = edges.groupBy("source").agg(
        F.sum("weight").alias("outflow"), F.count("*").alias("n")
    )
    transition_prob = (damping * F.col("weight") / F.col("outflow")).alias("share")
    edges_with_totals = join_summaries(edges, out_weights, "source", "n")
    transitions = materialize(
        edges_with_totals.select("source", "target", transition_prob)
    )
    endpoints = edges.select(
        F.posexplode(F.array("target", "source")).alias("has_links", "node")
    )
    nodes = materialize(
        endpoints.groupBy("node").agg((1 - damping * F.max("has_links")).alias("jumps"))
    )

    def propagate_ranks(ranks: DataFrame) -> DataFrame:
        joined = skew_join(transitions, ranks.toDF("source", "mass"), ["source"])
        inflow = joined.select("target", F.col("mass") * F.col("share"))
        contributions = nodes.select("node", F.lit(1.0).alias("mass")).union(inflow)
        return contributions.groupBy("node").agg(F.sum("mass").alias("mass"))

    def prepend_to_history(latest: Column, name: str) -> Column:
        return F.slice(F.array_prepend(name, latest), 1, history_size).alias(name)

    empty_array = F.array().cast("array<double>")
    start_state = nodes.withColumns(
        {"before": F.lit(1.0), "masses": empty_array, "changes": empty_array}
    )
    rank_history = F.col("masses")
    residuals = F.col("changes")
    contraction = damping**STEPS_PER_CHECK
    iteration_state = IterationState()
    history_size, prev_residual_norm = EXTRAPOLATION_WINDOW, math.inf
    for check_count in count(1):
        ranks = start_state.select("node", "before")
        for _ in range(STEPS_PER_CHECK):
            ranks = propagate_ranks(ranks)
        state = iteration_state.advance(
            ranks.join(start_state, "node").select(
                *nodes.columns,
                prepend_to_history(F.col("mass"), "masses"),
                prepend_to_history(F.col("mass") - F.col("before"), "changes"),
            )
        )
        lags = range(min(check_count, history_size))
        residual_norm, total_rank, node_count, teleport_mass, inner_products = (
            state.agg(
                total(F.abs(residuals[0])),
                total(rank_history[0]),
                F.count("*"),
                F.array(*(F.sum(rank_history[lag] * F.col("jumps")) for lag in lags)),
                F.array(
                    *(
                        F.sum(residuals[min(i, j)] * residuals[max(i, j)])
                        for i in lags
                        for j in lags
                    )
                ),
            ).first()
        )
        if 2 * residual_norm * contraction <= tolerance * total_rank * (
            1 - contraction
        ):
            return state.select("node", (rank_history[0] / total_rank).alias("score"))
        # Shrink the history when extrapolation underperforms plain steps, to guarantee termination.
        if residual_norm > contraction * prev_residual_norm:
            history_size = max(history_size - 1, 1)
        prev_residual_norm = residual_norm
        weights = _min_norm_weights(np.reshape(inner_products, (len(lags), len(lags))))
        # Rescale so teleported mass is conserved, which removes the slowest-decaying error term.
        weights *= node_count / (weights @ teleport_mass)
        start_state = state.withColumn(
            "before", sum(rank_history[lag] * float(weights[lag]) for lag in lags)
        )


def _min_norm_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 for the min-norm combination of vectors with this Gram matrix."""
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + RIDGE * np.eye(len(norms)), 1 / norms) / norms
    return weights / weights.sum()
