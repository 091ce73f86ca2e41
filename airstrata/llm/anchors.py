"""Split texts into short pieces so that identical windows always fall in pieces with the same anchor.

A window's anchor is the minimum hash of its fixed-size substrings (its minimizer), so it depends only
on the window's content. A piece is a run of consecutive windows with the same anchor. Pieces with
different anchors cannot share a window, so their suffixes can be sorted in separate tasks.

A *fragment* is a row of ``doc``, ``origin`` and ``bytes``: a byte range and its start position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.arrays import (
    rebatch_by_bytes,
    flatten_bytes,
    expand_run_indices,
    find_run_starts,
    mix_bits,
)
from airstrata.llm.frames import stash, total_bytes
from airstrata.operators.batches import register_pickle_by_value
from airstrata.session import get_shuffle_partitions

register_pickle_by_value(__name__)

WINDOWS_PER_PIECE = 72

_PIECE_SCHEMA = "doc BIGINT, origin BIGINT, start INT, windows TINYINT, anchor BIGINT"
_PIECES_PER_CHUNK = 200_000
_PIECES_PER_OUTPUT_BATCH = 100_000
_CHUNK_HOT_ANCHOR_THRESHOLD = 32
_WINDOWS_PER_BLOCK = 1 << 15
_BUCKETS_PER_TASK = 4


def find_candidate_pieces(
    fragments_df: DataFrame, window_size: int, anchor_bytes: int, hot_threshold: int
) -> DataFrame:
    """Return pieces whose anchor occurs more than once, as only these can contain a duplicate window.

    Pieces are fragments with a ``size`` and an ``anchor``. ``bytes`` is null if the same content was seen
    at an earlier position, so a task emits only one copy. ``crowded`` flags hot anchors: it is the same
    for all pieces of an anchor, and true whenever the anchor has more than ``hot_threshold`` pieces.
    """
    chunk_bytes = (
        _PIECES_PER_CHUNK * min(window_size - anchor_bytes + 2, WINDOWS_PER_PIECE) // 2
    )
    num_partitions = get_shuffle_partitions(fragments_df.sparkSession)
    num_buckets = max(
        total_bytes(fragments_df, "bytes") // chunk_bytes,
        _BUCKETS_PER_TASK * num_partitions,
    )

    def split_and_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "bytes", chunk_bytes):
            yield _bucket_by_anchor(
                _split_into_pieces(chunk, window_size, anchor_bytes),
                num_buckets,
                hot_threshold,
            )

    # Shuffle positions as one row of arrays per chunk and bucket, which is much cheaper than one row per piece.
    packed_schema = ", ".join(
        "{} ARRAY<{}>".format(*field.split())
        for field in f"{_PIECE_SCHEMA}, weight INT".split(",")
    )
    # Sort the fragments so that chunking is deterministic across task retries.
    candidates_df = (
        fragments_df.sortWithinPartitions("doc", "origin")
        .mapInArrow(split_and_bucket, f"bucket BIGINT, {packed_schema}")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _filter_shared_anchors(bucket, hot_threshold),
            f"{_PIECE_SCHEMA}, crowded BOOLEAN",
        )
        .repartition("doc", "origin")
        .groupBy("doc", "origin")
        .agg(
            F.collect_set(F.struct("start", "windows", "anchor", "crowded")).alias(
                "pieces"
            )
        )
    )
    pieces_df = fragments_df.join(candidates_df, ["doc", "origin"]).mapInArrow(
        lambda batches: _extract_piece_bytes(batches, window_size),
        "doc BIGINT, origin BIGINT, size INT, anchor BIGINT, crowded BOOLEAN, bytes BINARY",
    )
    return stash(pieces_df, "pieces")


def split_duplicates(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split pieces into the first occurrence of each byte string and its duplicates at later positions."""
    pieces = pieces.sort_by([("doc", "ascending"), ("origin", "ascending")])
    unique_position_indices = np.union1d(
        find_run_starts(pieces["doc"].to_numpy()),
        find_run_starts(pieces["origin"].to_numpy()),
    )
    content_ids = (
        pieces["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    _, first_indices = np.unique(content_ids, return_index=True)
    return pieces.take(np.sort(first_indices)), pieces.take(
        np.setdiff1d(unique_position_indices, first_indices)
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _find_anchor_runs(
    data: np.ndarray, window_size: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset and anchor of each run of windows, and the anchors that recur within a run."""
    block_results = []
    for block_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BLOCK):
        block = data[
            block_start : block_start + _WINDOWS_PER_BLOCK + window_size
        ].astype(np.uint64)
        hashes = _rolling_reduce(
            block, anchor_bytes, lambda left, right: mix_bits(mix_bits(left) + right)
        )
        minimizers = _rolling_reduce(hashes, window_size - anchor_bytes + 1, np.minimum)
        starts = find_run_starts(minimizers)
        outgoing_hashes = hashes[: len(minimizers) - 1]
        block_results.append(
            (
                block_start + starts,
                minimizers[starts],
                np.unique(outgoing_hashes[outgoing_hashes == minimizers[1:]]),
            )
        )
    starts, anchors, recurring = map(np.concatenate, zip(*block_results))
    change_indices = find_run_starts(anchors)
    return starts[change_indices], anchors[change_indices], recurring


def _split_into_pieces(
    fragments: pa.RecordBatch, window_size: int, anchor_bytes: int
) -> dict[str, np.ndarray]:
    """Split fragments, each at least one window long, into pieces. Those that may repeat internally get weight 2."""
    data, offsets = flatten_bytes(fragments["bytes"])
    run_starts, anchors, recurring = _find_anchor_runs(data, window_size, anchor_bytes)
    window_ends = offsets[1:] - window_size + 1
    boundaries = np.sort(np.concatenate([run_starts, offsets, window_ends]))
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    fragment_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    sizes[starts >= window_ends[fragment_indices]] = 0

    run_indices, piece_indices = expand_run_indices(-(-sizes // WINDOWS_PER_PIECE))
    offsets_in_run = piece_indices * WINDOWS_PER_PIECE
    starts = starts[run_indices] + offsets_in_run
    fragment_indices = fragment_indices[run_indices]
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return {
        "doc": fragments["doc"].to_numpy()[fragment_indices],
        "origin": fragments["origin"].to_numpy()[fragment_indices],
        "start": (starts - offsets[fragment_indices]).astype(np.int32),
        "windows": np.minimum(
            sizes[run_indices] - offsets_in_run, WINDOWS_PER_PIECE
        ).astype(np.int8),
        "anchor": anchors.view(np.int64),
        "weight": 1
        + pc.is_in(anchors, pa.array(recurring)).cast(pa.int32()).to_numpy(),
    }


def _bucket_by_anchor(
    pieces: dict[str, np.ndarray], num_buckets: int, hot_threshold: int
) -> pa.RecordBatch:
    """Hash-partition pieces by anchor, returning one row per bucket.

    An anchor that is frequent within this chunk is marked as hot through the weight of its pieces. One
    piece carries that weight to the anchor's bucket; the rest are spread over all buckets to avoid skew.
    """
    _, first_indices, anchor_ids, counts = np.unique_all(pieces["anchor"])
    should_spread = counts[anchor_ids] > _CHUNK_HOT_ANCHOR_THRESHOLD
    pieces["weight"][should_spread] = hot_threshold + 1
    should_spread[first_indices] = False
    bucket = np.where(
        should_spread,
        pieces["doc"] ^ pieces["origin"] ^ pieces["start"],
        pieces["anchor"],
    )
    bucket = (mix_bits(bucket.view(np.uint64)) % np.uint64(num_buckets)).astype(
        np.int64
    )

    order = np.argsort(bucket, kind="stable")
    starts = find_run_starts(bucket[order])
    offsets = np.append(starts, len(order)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in pieces.items()
    }
    return pa.record_batch({"bucket": bucket[order[starts]], **list_columns})


def _filter_shared_anchors(bucket: pa.Table, hot_threshold: int) -> pa.Table:
    pieces = pa.table(
        {name: pc.list_flatten(bucket[name]) for name in bucket.column_names[1:]}
    )
    anchor_ids = (
        pieces["anchor"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    anchor_weights = np.bincount(anchor_ids, pieces["weight"].to_numpy())[anchor_ids]
    return (
        pieces.drop_columns("weight")
        .append_column("crowded", [anchor_weights > hot_threshold])
        .filter(anchor_weights > 1)
    )


def _extract_piece_bytes(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        buffer = memoryview(data)
        candidates = batch["pieces"].flatten()
        parent_indices = pc.list_parent_indices(batch["pieces"]).to_numpy()
        for chunk_start in range(0, len(candidates), _PIECES_PER_OUTPUT_BATCH):
            chunk = candidates.slice(chunk_start, _PIECES_PER_OUTPUT_BATCH)
            fragment_indices = parent_indices[
                chunk_start : chunk_start + _PIECES_PER_OUTPUT_BATCH
            ]
            starts = chunk.field("start").to_numpy()
            sizes = chunk.field("windows").to_numpy().astype(np.int32) + (
                window_size - 1
            )
            byte_ranges = zip(
                (offsets[fragment_indices] + starts).tolist(), sizes.tolist()
            )
            pieces = {
                "doc": batch["doc"].to_numpy()[fragment_indices],
                "origin": batch["origin"].to_numpy()[fragment_indices] + starts,
                "size": sizes,
                "anchor": chunk.field("anchor"),
                "crowded": chunk.field("crowded"),
                "bytes": pa.array(
                    (
                        bytes(buffer[offset : offset + size])
                        for offset, size in byte_ranges
                    ),
                    pa.binary(),
                ),
            }
            unique_pieces, duplicates = split_duplicates(pa.table(pieces))
            yield from unique_pieces.to_batches()
            null_bytes = pa.nulls(len(duplicates), pa.binary())
            yield from duplicates.drop_columns("bytes").append_column(
                "bytes", null_bytes
            ).to_batches()
