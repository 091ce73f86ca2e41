"""Exact substring deduplication using suffix sorting.

1. Split the texts into short pieces such that identical windows share an anchor (:mod:`anchors`).
2. Hash-partition the pieces by anchor into collections of a few thousand strings.
3. Sort the suffixes of each collection column by column (:mod:`collection_bwt`) over several passes.
   Each pass streams the partial BWT and LCP arrays from shared storage and writes the next checkpoint,
   so a task holds one collection at a time and losing an executor costs only one pass.
4. Identify duplicates as adjacent suffixes with a sufficiently long common prefix.

Hashes only determine where bytes are compared, so collisions cannot cause false matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.anchors import (
    WINDOWS_PER_PIECE,
    find_candidate_pieces,
    split_duplicates,
)
from airstrata.llm.arrays import flatten_bytes
from airstrata.llm.collection_bwt import STORED_SCHEMA, CollectionIndex
from airstrata.llm.frames import stash, text_of, unwrap_row, to_utf8_bytes, wrap_row
from airstrata.operators.batches import register_pickle_by_value
from airstrata.session import get_shuffle_partitions

register_pickle_by_value(__name__)

_MAX_DOC_ID = 2**63 - 1
_OFFSET_BITS = 31
_COLLECTION_SCHEMA = f"docs BINARY, origins BINARY, sizes BINARY, {STORED_SCHEMA}"
_COLLECTIONS_PER_TASK = 2


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    collection_size: int = 3_000,
    columns_per_pass: int = 64,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by byte offset. Matches may overlap, never cross documents,
    and are evaluated against the original input. Adds ``removed``, the maximal removed spans as ``start``
    and exclusive ``end`` offsets into the UTF-8 encoding of ``text``, and ``kept``, the remaining bytes.
    A span boundary may split a multi-byte character. ``collection_size`` and ``columns_per_pass`` do not
    affect the result.

    Every row is returned. Null text is treated as empty, and null ids sort last. Duplicate rows count as
    one document and get the same result; different texts with the same id are ordered by hash.
    Existing ``removed`` or ``kept`` columns are overwritten.
    """
    if min(min_bytes, collection_size, columns_per_pass) < 1:
        raise ValueError("All sizes must be positive.")
    # A position is (doc, origin), where origin packs the text hash in the high bits and the byte offset in the low.
    position = {
        "doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)),
        "origin": F.shiftleft(F.hash(text_of()).cast("bigint"), _OFFSET_BITS),
    }
    texts = (
        wrap_row(documents, **position, bytes=to_utf8_bytes())
        .drop("row")
        .filter(F.length("bytes") >= min_bytes)
    )

    pieces = find_candidate_pieces(
        texts, min_bytes, math.ceil(0.32 * min_bytes), collection_size
    )
    # Common phrases produce skewed anchors that overflow a collection. Re-anchor those pieces on whole windows.
    is_skewed = F.col("crowded") & F.col("bytes").isNotNull()
    skewed = pieces.filter(is_skewed).select("doc", "origin", "bytes")
    pieces = pieces.filter(~is_skewed).union(
        find_candidate_pieces(skewed, min_bytes, min_bytes, collection_size)
    )

    suffix_matches = _find_duplicate_spans(
        pieces.dropna(subset="bytes"), min_bytes, collection_size, columns_per_pass
    )
    repeats = (
        pieces.filter("bytes IS NULL")
        .select("doc", "origin", "size")
        .union(suffix_matches)
    )
    start = F.col("origin").bitwiseAND((1 << _OFFSET_BITS) - 1)
    spans_by_document = (
        repeats.select(
            "doc",
            (F.col("origin") - start).alias("origin"),
            start.alias("start"),
            "size",
        )
        .repartition("doc", "origin")
        .groupBy("doc", "origin")
        .agg(F.collect_list(F.struct("start", "size")).alias("repeats"))
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
    )
    text = to_utf8_bytes("row.text")
    # Only texts with spans to remove are sent to the Python worker.
    result = remove_spans_udf(F.when(F.col("repeats").isNotNull(), text), "repeats")
    joined = wrap_row(documents, **position).join(
        spans_by_document, ["doc", "origin"], "left"
    )
    output_columns = {
        "removed": F.col("result.removed"),
        "kept": F.coalesce("result.kept", text),
    }
    return unwrap_row(
        joined.withColumn("result", result).withColumns(output_columns), *output_columns
    )


def _find_duplicate_spans(
    pieces: DataFrame, min_bytes: int, collection_size: int, columns_per_pass: int
) -> DataFrame:
    """Return the spans (``doc``, ``origin``, ``size``) within the pieces whose windows all occur earlier."""
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    num_collections = max(
        math.ceil(pieces.count() / collection_size),
        _COLLECTIONS_PER_TASK * num_partitions,
    )

    def run_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection, index in _advance_indexes(batches, columns_per_pass):
            yield pa.RecordBatch.from_pylist([collection | index.store()])

    def run_final_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection, index in _advance_indexes(batches, columns_per_pass):
            yield _extract_duplicate_spans(collection, index, min_bytes)

    bucketed = pieces.withColumn(
        "collection", F.pmod(F.xxhash64("anchor"), num_collections)
    ).drop("size", "crowded")
    initial_state = (
        bucketed.repartition(num_partitions, "collection")
        .groupBy("collection")
        .applyInArrow(
            lambda group: _init_collection(group, min_bytes, columns_per_pass),
            _COLLECTION_SCHEMA,
        )
    )
    checkpoint = stash(initial_state, "suffixes")
    for _ in range(
        math.ceil((min_bytes + WINDOWS_PER_PIECE - 1) / columns_per_pass) - 2
    ):
        checkpoint = stash(
            checkpoint.mapInArrow(run_pass, _COLLECTION_SCHEMA), "suffixes"
        )
    return checkpoint.mapInArrow(run_final_pass, "doc BIGINT, origin BIGINT, size INT")


def _init_collection(pieces: pa.Table, min_bytes: int, num_columns: int) -> pa.Table:
    """Build one row with the positions of the distinct strings, then of their duplicates, and the initial index."""
    sizes = np.diff(flatten_bytes(pieces["bytes"].combine_chunks())[1])
    distinct_pieces, duplicates = split_duplicates(
        pieces.append_column("size", [sizes])
    )
    distinct_pieces = distinct_pieces.filter(
        _may_match(distinct_pieces, min_bytes)
    ).sort_by("size")
    data, offsets = flatten_bytes(distinct_pieces["bytes"].combine_chunks())
    index = CollectionIndex.begin(data, np.diff(offsets))
    index.insert_columns(num_columns)
    combined = pa.concat_tables([distinct_pieces, duplicates])
    positions = {
        f"{name}s": combined[name].to_numpy().tobytes()
        for name in ("doc", "origin", "size")
    }
    return pa.Table.from_pylist([positions | index.store()])


def _may_match(distinct_pieces: pa.Table, min_bytes: int) -> np.ndarray:
    """Return a mask of the pieces that share an anchor with another distinct piece or may match themselves.

    A piece can only match itself if the bytes common to all its windows (its core) occur in it twice.
    """
    _, anchor_ids, counts = np.unique(
        distinct_pieces["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    cores = (
        (piece, piece[len(piece) - min_bytes : min_bytes])
        for piece in distinct_pieces["bytes"].to_numpy()
    )
    may_match = (counts[anchor_ids] > 1) | [
        piece.find(core) != piece.rfind(core) for piece, core in cores
    ]
    may_match[0] = True  # The index requires at least one string.
    return may_match


def _advance_indexes(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[tuple[dict, CollectionIndex]]:
    for batch in batches:
        for row in range(batch.num_rows):
            (collection,) = batch.slice(row, 1).to_pylist()
            index = CollectionIndex.load(collection)
            index.insert_columns(num_columns)
            yield collection, index


def _extract_duplicate_spans(
    collection: dict, index: CollectionIndex, min_bytes: int
) -> pa.RecordBatch:
    docs, origins, sizes = (
        np.frombuffer(collection[name], np.int64)
        for name in ("docs", "origins", "sizes")
    )
    num_distinct = len(index.lengths)
    corpus_order = np.lexsort([origins[:num_distinct], docs[:num_distinct]])
    classes = index.window_classes(min_bytes)[corpus_order]

    is_duplicate = classes >= 0
    windows = np.flatnonzero(is_duplicate)
    is_duplicate.flat[
        windows[np.unique(classes.flat[windows], return_index=True)[1]]
    ] = False
    piece_ids, boundaries = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    piece_ids = corpus_order[piece_ids[::2]]
    starts = boundaries[::2]
    ends = boundaries[1::2]
    return pa.record_batch(
        {
            "doc": np.append(docs[piece_ids], docs[num_distinct:]),
            "origin": np.append(origins[piece_ids] + starts, origins[num_distinct:]),
            "size": np.append(
                ends - starts + min_bytes - 1, sizes[num_distinct:]
            ).astype(np.int32),
        }
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent duplicate spans and remove them from each text."""
    removed = [[] for _ in range(len(texts))]
    remaining = [None] * len(texts)
    for row in np.flatnonzero(repeats.is_valid()):
        starts, sizes = (field.to_numpy() for field in repeats[row].values.flatten())
        starts, ends = np.sort(starts), np.sort(starts + sizes)
        has_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
        text = texts[row].as_py()
        removed[row] = list(zip(starts, ends))
        remaining[row] = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return pa.StructArray.from_arrays(
        [pa.array(removed, spans_type), pa.array(remaining, pa.binary())],
        ["removed", "kept"],
    )
