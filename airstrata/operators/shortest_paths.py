"""Shortest paths using the Bellman-Ford algorithm.

Each iteration is one join and one aggregation. Several iterations run as one Spark plan, which is
then checkpointed and tested for convergence in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.workspace import materialize, materialize_with_metrics

_ITERATIONS_PER_PLAN = 5


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` and minimum ``total_cost`` from any source ``node`` to each node.

    Edges are directed from ``src`` to ``dst`` and have a non-negative integer ``cost``. The two minima
    may come from different paths. Unreachable nodes are omitted.
    """
    # Zero-cost self-loops preserve each node's row and previous cost across an iteration.
    nodes = (
        edges.select(F.col("dst").alias("node"))
        .union(sources.select("node"))
        .distinct()
    )
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0 AS cost", "0 AS hop")
    all_edges = materialize(
        edges.selectExpr("src", "dst", "cost", "1 AS hop").union(self_loops)
    )

    distances = sources.selectExpr("node AS src", "0 AS hops", "0L AS total_cost")
    while True:
        for _ in range(_ITERATIONS_PER_PLAN):
            distances = _relax_edges(distances, all_edges)
        distances, metrics = materialize_with_metrics(
            distances,
            improved=F.expr("count_if(total_cost IS DISTINCT FROM cost_before)"),
        )
        if metrics["improved"] == 0:
            return distances.selectExpr("src AS node", "hops", "total_cost")


def _relax_edges(distances: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        edges.join(distances.hint("shuffle_hash"), "src")
        .groupBy(F.expr("dst AS src"))
        .agg(
            F.expr("min(hops + hop) AS hops"),
            F.expr("min(total_cost + cost) AS total_cost"),
            F.expr("min(total_cost) FILTER (WHERE hop = 0) AS cost_before"),
        )
    )
