"""Pack document chunks into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006). Let ``N(g)`` be the
number of open sequences with ``g`` tokens of remaining capacity. Each chunk is placed to minimize the sum
of ``N(g)`` squared. This keeps a few sequences open at every remaining capacity, so later chunks fit exactly.

Chunks are hash-partitioned into groups with representative length distributions, and each group is packed
independently. Packing only needs the lengths; the token ids stay in the JVM.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.frames import unwrap_row, wrap_row
from airstrata.operators.batches import register_pickle_by_value
from airstrata.operators.lookups import Lookup
from airstrata.workspace import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

_SEQUENCE_BITS = 32
_REPACK_PASSES = 3


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = 20_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a DataFrame with ``doc_id``, ``piece`` and ``length`` columns.

    Each sequence holds at most ``capacity`` tokens, laid out contiguously from offset 0. Each task packs
    about ``pieces_per_group`` chunks at a time; larger groups pack slightly more efficiently.

    Every row is assigned exactly once, including duplicates and rows with a null id. Ties are broken by id.
    Rows whose length is null or outside ``[1, capacity]`` get null results. Empty input gives empty output.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; all other columns are preserved.
    """
    indexed_df = wrap_row(pieces, serial=F.monotonically_increasing_id())
    materialized_df, metrics = materialize_with_metrics(indexed_df, pieces=F.count("*"))
    num_groups = max(math.ceil(metrics["pieces"] / pieces_per_group), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "piece", "serial")]
        group = group.sort_by([("length", "descending"), *tiebreakers])
        bin_ids, offsets = _pack_and_repack(group["length"].to_numpy(), capacity)
        base_id = group["group"][0].as_py() << _SEQUENCE_BITS
        return pa.table(
            {
                "serial": group["serial"],
                "sequence_id": base_id + bin_ids,
                "offset": offsets,
            }
        )

    lengths_df = materialized_df.select(
        "serial", "row.doc_id", "row.piece", "row.length"
    )
    assignments_df = (
        _assign_groups(
            lengths_df.filter(F.col("length").between(1, capacity)),
            num_groups,
            pieces_per_group,
        )
        .repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "serial BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    return unwrap_row(
        materialized_df.join(assignments_df, "serial", "left"), "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its chunks' ``ids``, ``doc_ids`` and ``offsets``, ordered by offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences_df = (
        packed_df.dropna(subset="sequence_id").groupBy("sequence_id").agg(parts)
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _assign_groups(
    lengths_df: DataFrame, num_groups: int, pieces_per_group: int
) -> DataFrame:
    """Add a ``group`` column by hashing the id, so that packing is independent of row order.

    Only a heavily duplicated id can skew a group. Rows in a skewed group are rehashed by ``serial``.
    """
    id_bucket = F.pmod(F.xxhash64(F.coalesce("doc_id", "serial"), "piece"), num_groups)
    bucketed_df = materialize(lengths_df.withColumn("group", id_bucket))
    skewed_groups = Lookup.of(
        bucketed_df.groupBy("group")
        .count()
        .filter(F.col("count") > 2 * pieces_per_group)
    )
    group = F.when(F.isnull("count"), F.col("group")).otherwise(
        F.pmod(F.xxhash64("serial"), num_groups)
    )
    return (
        skewed_groups.join(bucketed_df, ["group"], "left")
        .withColumn("group", group)
        .drop("count")
    )


def _pack_and_repack(
    lengths_desc: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack all items, then repack the bins whose load is below the mean."""
    bins, offsets = _pack_in_best_order(lengths_desc, capacity)
    for _ in range(_REPACK_PASSES):
        loads = np.bincount(bins, lengths_desc)
        is_underfilled = loads < loads.mean()
        if len(indices := np.flatnonzero(is_underfilled[bins])):
            new_bins, new_offsets = _pack_in_best_order(lengths_desc[indices], capacity)
            if new_bins.max() < is_underfilled.sum():
                bins[indices], offsets[indices] = len(loads) + new_bins, new_offsets
                bins = np.unique_inverse(bins).inverse_indices
    return bins, offsets


def _pack_in_best_order(
    lengths_desc: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Try several item orderings and return the packing with the fewest bins.

    The algorithm is designed for random order, but longest-first order leaves fewer partially filled
    bins at the end. Which works better depends on how many items have the same length.
    """
    noise = np.random.default_rng(0).random(len(lengths_desc))
    ranks = np.linspace(0, 1, len(lengths_desc))
    packings = []
    for sort_keys in (
        ranks,
        noise,
        np.where(2 * lengths_desc > capacity, 0, noise),
        ranks + noise,
    ):
        order = np.argsort(sort_keys, kind="stable")
        packings.append(
            np.stack(pack_sum_of_squares(lengths_desc[order], capacity))[
                :, np.argsort(order)
            ]
        )
    return tuple(min(packings, key=lambda packing: packing[0].max()))


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return their bins and offsets. Ties are broken by best fit."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a bin is removed or added at each gap size. Empty and full bins cost zero.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0
    num_bins = 0
    for i, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        old_gap = new_gap + length
        if old_gap == capacity:
            open_bins[old_gap].append(num_bins)
            num_bins += 1
        open_bins[new_gap].append(open_bins[old_gap].pop())
        bins[i], offsets[i] = open_bins[new_gap][-1], capacity - old_gap
        for gap in {old_gap, new_gap} - {0, capacity}:
            count = len(open_bins[gap])
            remove_cost[gap], add_cost[gap] = (
                1 - 2 * count if count else np.inf
            ), 1 + 2 * count
    return bins, offsets
