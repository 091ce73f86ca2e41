"""Near-duplicate detection using SimHash fingerprints and a range join on their segment bit counts.

Each fingerprint is embedded as the number of set bits in each of its 32 two-bit segments. The Manhattan
distance between two embeddings never exceeds the Hamming distance between their fingerprints, so a
range join on the embeddings finds every match. An exact Hamming check then removes false positives.

In 32 dimensions a grid cell has too many neighbours to search. However, points within distance ``d``
differ in at most ``d`` coordinates. The coordinates are therefore split into groups, and a grid is built
for each combination of all but ``d`` groups. Nearby points share a cell in at least one of these grids.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.llm.frames import (
    document_key,
    join_on_skewed_key,
    unwrap_row,
    to_utf8_bytes,
    wrap_row,
)
from airstrata.operators.batches import map_sorted_groups, register_pickle_by_value
from airstrata.operators.components import connected_components
from airstrata.operators.lookups import Lookup
from airstrata.operators.selection import first_per_key
from airstrata.workspace import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

SEED = 42
SEGMENTS = 32

_LOW_BITS_MASK = 0x5555555555555555
_SHINGLES_PER_BATCH = 1 << 15
# Probability that two random segments have the same bit count.
_SEGMENT_MATCH_PROBABILITY = 0.375
_MIN_GROUPS_PER_GRID = 3


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is one shingle; one with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(b" ".join, zip(*[words[start:] for start in range(width)]))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", num_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per document.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. There are no false negatives.

    Null texts and texts with no words have fingerprint zero and are matched normally. Every row is
    returned, including duplicates. Rows are matched on text only, never on a shared id. ``component_id``
    is null only if all ids in the component are null. Other columns are ignored, and empty input gives
    empty output.
    """
    members = _assign_clusters(documents, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unchanged row with the smallest id per cluster (see :func:`cluster_near_duplicates`)."""
    canonical_keys = (
        _assign_clusters(documents, shingle_words, max_distance)
        .filter("key = leader")
        .select("key")
    )
    deduplicated = first_per_key(
        wrap_row(documents, key=document_key()), ["key"], ["key"]
    )
    return unwrap_row(deduplicated.join(canonical_keys.distinct(), "key", "semi"))


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``key`` and ``fingerprint``, with its cluster's canonical key as ``leader``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = F.arrow_udf(compute_fingerprints, "bigint")(to_utf8_bytes())
    members = materialize(
        documents.select(
            document_key().alias("key"), fingerprint_col.alias("fingerprint")
        )
    )
    rank = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes = members.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min(rank).alias("rank")
    )
    # Materialize the edges, or the join and the component merge would each need a Python worker in the same task.
    edges = materialize(
        link_fingerprints(members.select("fingerprint"), max_distance).distinct()
    )
    nodes = materialize(connected_components(nodes, edges))

    leaders = nodes.groupBy("component").agg(F.min("rank")["key"].alias("leader"))
    assignments = join_on_skewed_key(
        nodes.selectExpr("node AS fingerprint", "component"),
        "component",
        lambda _: leaders,
    )
    return join_on_skewed_key(
        members, "fingerprint", lambda _: assignments.drop("component")
    )


def segment_counts(fingerprints: Column) -> Column:
    """Embed fingerprints by replacing each two-bit segment with its bit count in unary (00, 01, 11).

    With this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    low, high = (
        F.shiftrightunsigned(fingerprints, shift).bitwiseAND(_LOW_BITS_MASK)
        for shift in (0, 1)
    )
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, cell_size: int = 512
) -> DataFrame:
    """Build (``src``, ``dst``) edges that transitively connect fingerprints within ``max_distance`` bits.

    Tasks emit only spanning-forest edges, which avoids a pair explosion in dense clusters. A cell with
    more than ``cell_size`` points is hashed into stripes, and each pair of stripes (a tile) is compared
    in one task.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"The distance must be from 0 to {SEGMENTS - 1}.")
    embedded = fingerprints.select(
        "fingerprint", segment_counts(F.col("fingerprint")).alias("point")
    )
    points, metrics = materialize_with_metrics(embedded.distinct(), points=F.count("*"))
    masks = _build_grid_masks(max_distance, metrics["points"], cell_size)
    cells = F.transform(
        F.lit(masks), lambda mask: F.xxhash64(mask, F.col("point").bitwiseAND(mask))
    )
    bucketed = points.withColumn("cell", F.explode(cells))

    stripe_counts = bucketed.groupBy("cell").agg(
        F.ceil(F.count("*") / cell_size).alias("stripes")
    )
    bucketed = (
        Lookup.of(stripe_counts.filter("stripes > 1"))
        .join(bucketed, ["cell"], "left")
        .fillna({"stripes": 1})
    )
    stripe = F.pmod(F.xxhash64("fingerprint"), "stripes")
    tiled = bucketed.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1))
    ).select(
        F.xxhash64("cell", F.least(stripe, "other"), F.greatest(stripe, "other")).alias(
            "tile"
        ),
        "fingerprint",
        "point",
    )

    def join_within_tiles(tiles: pa.Table, tile_starts: np.ndarray) -> pa.Table:
        values, node_ids = np.unique(
            tiles["fingerprint"].to_numpy(), return_inverse=True
        )
        bits = values.view(np.uint64)
        roots = np.arange(len(values))
        for left, right in _range_join(
            tiles["point"].to_numpy().view(np.uint64), tile_starts, max_distance
        ):
            left, right = node_ids[left], node_ids[right]
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            _union_sets(roots, left[is_match], right[is_match])
        while (roots[roots] != roots).any():
            roots = roots[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table({"src": values[non_roots], "dst": values[roots[non_roots]]})

    return map_sorted_groups(
        tiled, ["tile"], ["point"], join_within_tiles, "src BIGINT, dst BIGINT"
    )


def _build_grid_masks(max_distance: int, num_points: int, cell_size: int) -> np.ndarray:
    """Return a segment bitmask for each grid. Larger inputs use more, finer grids to keep cells small."""
    groups = min(max_distance + _MIN_GROUPS_PER_GRID, SEGMENTS)
    while (
        groups < SEGMENTS
        and num_points
        * _SEGMENT_MATCH_PROBABILITY ** (SEGMENTS * (1 - max_distance / groups))
        > cell_size
    ):
        groups += 1
    masks = [
        sum(3 << 2 * segment for segment in range(group, SEGMENTS, groups))
        for group in range(groups)
    ]
    return np.array(
        [sum(subset) for subset in combinations(masks, groups - max_distance)],
        np.uint64,
    ).view(np.int64)


def _range_join(
    points: np.ndarray, tile_starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows in the same tile within Manhattan distance ``radius``, one batch per lag."""
    is_boundary = np.append(tile_starts, True)
    left, lag = np.arange(len(points)), 1
    while len(left := left[~is_boundary[left + lag]]):
        matches = left[np.bitwise_count(points[left] ^ points[left + lag]) <= radius]
        yield matches, matches + lag
        lag += 1


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in a union-find forest, in place. The smaller node is always the parent."""
    endpoints = np.stack([left, right])
    while endpoints.size:
        roots = parents[endpoints]
        while (parents[roots] != roots).any():
            roots = parents[roots]
        parents[endpoints] = roots
        endpoints = roots[:, roots[0] != roots[1]]
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
