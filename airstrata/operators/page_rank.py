"""Weighted PageRank using iterative joins and aggregations.

Solves ``mass = 1 + damping * inflow``, discarding the mass of dangling nodes (those without
outgoing edges). Redistributing it uniformly would only scale the solution, so the final
normalization accounts for it. Several iterations run as one Spark plan, which is then
checkpointed and tested for convergence in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.session import temporary_defaults
from airstrata.workspace import materialize, materialize_with_metrics

_ITERATIONS_PER_PLAN = 6
# Checkpointing an adaptive plan loses its partitioning, so the edges would be reshuffled repeatedly.
_DISABLE_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the ``score`` of every ``node`` within the relative ``tolerance``; scores sum to 1.

    Edges are directed from ``src`` to ``dst``, both integer IDs, and have a positive ``weight``.

    If an iteration adds between ``least`` and ``most`` to every mass, each previous mass was between
    ``1 - most`` and ``1 - least`` times its converged value. The same holds for their sum, so the
    ratio of these two factors bounds the error of every score and serves as the convergence criterion.
    """
    delta = F.col("mass") - F.col("mass_before")
    with temporary_defaults(edges.sparkSession, _DISABLE_AQE_SETTINGS):
        normalized_edges = materialize(
            _normalize_edge_weights(edges).repartition("src")
        )
        # Initialize to the mean of the solution for a graph without dangling nodes.
        masses = normalized_edges.filter("share = 0").select(
            "src", F.lit(1 / (1 - damping)).alias("mass")
        )
        while True:
            for _ in range(_ITERATIONS_PER_PLAN):
                masses = _propagate_mass(masses, normalized_edges, damping)
            masses, metrics = materialize_with_metrics(
                masses, least=F.min(delta), most=F.max(delta)
            )
            if metrics["most"] is None or 1 - metrics["least"] <= (1 + tolerance) * (
                1 - metrics["most"]
            ):
                break
    total_mass = masses.agg(F.sum("mass_before")).scalar()
    return masses.select(
        F.col("src").alias("node"), (F.col("mass_before") / total_mass).alias("score")
    )


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Normalize weights per source node and add zero-weight self-loops so iterations retain every node."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    normalized = edges.join(out_weights, "src").selectExpr(
        "bigint(src)", "bigint(dst)", "weight / outflow"
    )
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    return normalized.union(nodes.selectExpr("node", "node", "0.0D")).toDF(
        "src", "dst", "share"
    )


def _propagate_mass(masses: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    return (
        edges.join(masses.hint("shuffle_hash"), "src")
        .groupBy(F.expr("dst AS src"))
        .agg(
            F.expr(f"1 + {damping}D * sum(share * mass) AS mass"),
            F.expr("max(mass) FILTER (WHERE share = 0) AS mass_before"),
        )
    )
