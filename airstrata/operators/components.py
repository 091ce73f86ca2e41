"""Connected components of an undirected graph.

Each task first computes local components from its own edges. These are then merged using the
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows logarithmically with path length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.operators.batches import register_pickle_by_value
from airstrata.workspace import materialize

register_pickle_by_value(__name__)

_SALT_BUCKETS = 64


def connected_components(
    nodes_df: DataFrame, edges_df: DataFrame, edges_per_merge: int = 2_000_000
) -> DataFrame:
    """Add ``component`` to ``nodes_df``: the minimum ``node`` ID in each node's connected component.

    Node IDs are integers, and each edge connects ``src`` and ``dst``. A task holds about
    ``edges_per_merge`` edges in memory at a time.
    """
    pairs_df = edges_df.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
    # From here on, every edge points from a larger node ID to a smaller one.
    directed_edges_df = materialize(
        pairs_df.mapInArrow(
            lambda batches: _merge_in_chunks(batches, edges_per_merge),
            "node BIGINT, other BIGINT",
        ).distinct()
    )
    while not _is_star_forest(directed_edges_df):
        directed_edges_df = materialize(_small_star(_large_star(directed_edges_df)))
    labelled_df = nodes_df.join(directed_edges_df, "node", "left")
    return labelled_df.withColumn("component", F.coalesce("other", "node")).drop(
        "other"
    )


def _merge_in_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk.append(
                np.stack(
                    [
                        column.to_numpy()
                        for column in batch.slice(start, chunk_size).columns
                    ]
                )
            )
            num_edges += chunk[-1].shape[1]
            if num_edges >= chunk_size:
                yield _merge_components(np.hstack(chunk))
                chunk, num_edges = [], 0
    if chunk:
        yield _merge_components(np.hstack(chunk))


def _merge_components(edges: np.ndarray) -> pa.RecordBatch:
    """Run union-find on a 2 x n edge array, mapping each non-root node to its component's minimum ID."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    src, dst = node_indices.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        src_root, dst_root = root[src], root[dst]
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[root][is_non_root]}
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("other", "node"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = by_node.agg(F.count("*").alias("links"), F.min("other").alias("least"))
    return degrees_df.filter("links > 1 AND least < node").isEmpty()


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``least``.

    The join is salted to handle skew, as the root of a large component has most of the edges.
    """
    salted_df = edges_df.withColumn("salt", F.pmod(F.hash("other"), _SALT_BUCKETS))
    min_neighbour_df = (
        salted_df.groupBy("node", "salt")
        .agg(F.min("other").alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy("node")))
    )
    return salted_df.join(min_neighbour_df, ["node", "salt"])


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges_df))
        .filter("other > node")
        .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges_df)
        .select(src.alias("node"), F.col("least").alias("other"))
        .distinct()
    )
