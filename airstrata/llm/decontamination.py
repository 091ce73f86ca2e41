"""Detect short benchmark items in long documents using MinHash containment search.

MinHash estimates Jaccard similarity, which is close to zero for a short item inside a long document.
Following Zhu et al., "LSH Ensemble" (2016), the search is therefore partitioned by size. Items are
grouped into size classes by shingle count, and for each class, documents are split into blocks no
larger than its items. If a document contains a fraction ``t`` of an item's shingles, each MinHash of
the item equals that of some block with probability at least ``t / 2``, regardless of where the
shingles occur. The number of hash functions is chosen to meet the requested false negative rate, and
candidates are verified against the actual shingles.

Tasks prefilter document signatures with a size-bounded Bloom filter, so only the few candidate
documents are joined to the benchmark items.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    expand_run_indices,
    mix_bits,
)
from airstrata.llm.frames import (
    broadcast_with_code,
    document_key,
    stash,
    unwrap_row,
    to_utf8_bytes,
    wrap_row,
)
from airstrata.operators.batches import register_pickle_by_value
from airstrata.operators.lookups import Lookup
from airstrata.workspace import materialize

register_pickle_by_value(__name__)

_CHUNK_BYTES = 512 * 1024
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# No-break space, and the spaces, dashes and quotation marks from U+2000 to U+203F.
_UNICODE_PUNCTUATION_PATTERN = re.compile(rb"\xc2\xa0|\xe2\x80.", re.DOTALL)
_FILTER_BITS_PER_KEY = 256
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 12, 24, 36)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-7,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``containment`` is at least ``threshold``.

    Containment is the fraction of the item's distinct word shingles that occur anywhere in the document,
    ignoring case and punctuation. Reported values are exact, but a true match is missed with a probability
    of about ``false_negative_rate``. An item with fewer than ``shingle_words`` words must occur as a
    contiguous phrase.

    Documents and items with null text or no words never match. Duplicate rows produce each pair once,
    and null IDs are preserved. Other columns are ignored, and empty input produces no pairs.
    """
    matches = _find_benchmark_matches(
        documents, benchmark, shingle_words, threshold, false_negative_rate
    )
    return matches.select("key.doc_id", "item_id", "containment")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-7,
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination` and return the remaining rows unchanged."""
    matches = _find_benchmark_matches(
        documents, benchmark, shingle_words, threshold, false_negative_rate
    )
    contaminated_keys = Lookup.of(matches.select("key").distinct())
    return unwrap_row(
        contaminated_keys.join(wrap_row(documents, key=document_key()), ["key"], "anti")
    )


def words_of(text: bytes) -> list[bytes]:
    """Tokenize UTF-8 text into lowercase words, splitting on whitespace and punctuation."""
    normalized = text.decode(errors="replace").lower().encode()
    if b"\xe2\x80" in normalized or b"\xc2\xa0" in normalized:
        normalized = _UNICODE_PUNCTUATION_PATTERN.sub(b" ", normalized)
    return normalized.translate(_PUNCTUATION_TO_SPACE).split()


def _find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    false_negative_rate: float,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1 or not 0 < false_negative_rate < 1:
        raise ValueError(
            "Shingles need a word, and the threshold and miss probability must be shares."
        )
    num_hashes = math.ceil(math.log(false_negative_rate) / math.log(1 - threshold / 2))
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=num_hashes, dtype=np.uint64)
        * np.uint64(2)
        + 1
    )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signature_type = pa.struct(
            {"width": pa.int32(), "block": pa.int32(), "minima": pa.list_(pa.int64())}
        )
        return pa.array(
            [
                _compute_item_signature(text.as_py(), width, multipliers)
                for text in texts
            ],
            signature_type,
        )

    signature_col = F.arrow_udf(
        compute_signatures, "width INT, block INT, minima ARRAY<BIGINT>"
    )("item")
    items = (
        benchmark.select("item_id", to_utf8_bytes().alias("item"))
        .distinct()
        .withColumn("signed", signature_col)
    )
    items = materialize(
        items.withColumn("serial", F.monotonically_increasing_id())
    ).filter("signed.width > 0")
    minhash_index = Lookup.of(
        items.select(F.explode("signed.minima").alias("minimum"), "serial")
    )
    size_classes = dict(
        items.groupBy("signed.width")
        .agg(F.sort_array(F.collect_set("signed.block")))
        .collect()
    )
    broadcast_filter = broadcast_with_code(
        documents.sparkSession, _BloomFilter.of(minhash_index.rows)
    )

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
            minhashes = _prefilter_document_minhashes(
                chunk["text"], size_classes, multipliers, broadcast_filter.value
            )
            yield chunk.append_column("minima", minhashes).filter(
                minhashes.value_lengths().to_numpy() > 0
            )

    texts = documents.select(document_key().alias("key"), to_utf8_bytes().alias("text"))
    candidate_docs = texts.mapInArrow(
        prefilter_batches, f"{texts.schema.toDDL()}, minima ARRAY<BIGINT>"
    )
    candidate_docs = stash(candidate_docs.dropDuplicates(["key"]), "suspects")

    hash_matches = minhash_index.join(
        candidate_docs.select("key", F.explode("minima").alias("minimum")), ["minimum"]
    )
    candidate_pairs = Lookup.of(items.drop("signed")).join(
        hash_matches.select("key", "serial").distinct(), ["serial"]
    )
    candidate_items = candidate_pairs.groupBy("key").agg(
        F.collect_list(F.struct("item_id", "item")).alias("items")
    )
    containment_udf = F.arrow_udf(
        lambda text, item_texts: _compute_containments(text, item_texts, width),
        "array<double>",
    )
    scored_docs = candidate_docs.join(candidate_items, "key").select(
        "key",
        F.col("items.item_id").alias("item_id"),
        containment_udf("text", "items.item").alias("containment"),
    )
    return scored_docs.select(
        "key", F.inline(F.arrays_zip("item_id", "containment"))
    ).filter(F.col("containment") >= threshold)


@dataclass(frozen=True)
class _BloomFilter:
    bits: np.ndarray

    @classmethod
    def of(cls, index_df: DataFrame) -> _BloomFilter:
        """Build a Bloom filter on the ``minimum`` column. Hitting the size cap only adds false positives."""
        num_bits = min(
            1 << (max(index_df.count(), 1) * _FILTER_BITS_PER_KEY).bit_length(),
            _MAX_FILTER_BITS,
        )
        probes = [
            F.shiftrightunsigned("minimum", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        positions = index_df.select(F.explode(F.array(*probes)).alias("place"))
        bitmasks = positions.groupBy(F.expr("place DIV 64")).agg(
            F.expr("bit_or(shiftleft(1L, int(place % 64)))")
        )
        indices, values = bitmasks.toArrow().columns
        bitset = np.zeros(num_bits // 64, "<i8")
        bitset[indices.to_numpy()] = values.to_numpy()
        return cls(bitset.view(np.uint8))

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the indices of the values that may be in the filter."""
        indices = None
        for shift in _PROBE_SHIFTS:
            positions = (values >> shift) & (8 * len(self.bits) - 1)
            passed = np.flatnonzero(
                (self.bits.take(positions >> 3) >> (positions.astype(np.uint8) & 7)) & 1
            )
            indices = passed if indices is None else indices[passed]
            values = values[passed]
        return indices


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    shingles = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles = mix_bits(shingles + word_hashes[offset : offset + len(shingles)])
    return shingles


def _minhashes_to_join_keys(minhashes: np.ndarray, block_size: int) -> np.ndarray:
    """Convert MinHash values to uniformly distributed join keys that only match within a size class."""
    return mix_bits(minhashes + np.uint64(block_size)).view(np.int64)


def _compute_item_signature(
    text: bytes, width: int, multipliers: np.ndarray
) -> tuple[int, int, np.ndarray | None]:
    """Return an item's shingle width, the block size of its size class, and its MinHash join keys."""
    if not (words := words_of(text)):
        return 0, 0, None
    width = min(width, len(words))
    shingles = np.unique(_hash_shingles(_hash_words(words), width))
    block_size = 1 << (len(shingles).bit_length() - 1)
    return (
        width,
        block_size,
        _minhashes_to_join_keys(
            np.array([(shingles * factor).min() for factor in multipliers]), block_size
        ),
    )


def _prefilter_document_minhashes(
    texts: pa.Array,
    size_classes: dict[int, list[int]],
    multipliers: np.ndarray,
    bloom_filter: _BloomFilter,
) -> pa.ListArray:
    """Return each text's block-level MinHash join keys that pass the Bloom filter."""
    hashes_by_doc = [_hash_words(words_of(text.as_py())) for text in texts]
    word_hashes = np.concatenate(hashes_by_doc)
    lengths = np.array([len(hashes) for hashes in hashes_by_doc])
    hits = [np.empty((0, 2), np.int64)]
    for width, block_sizes in size_classes.items():
        counts = np.maximum(lengths - width + 1, 0)
        doc_indices, positions = expand_run_indices(counts)
        shingles = _hash_shingles(word_hashes, width)[
            lengths_to_offsets(lengths)[doc_indices] + positions
        ]
        # Block sizes are powers of two, so each size class's MinHashes can be rolled up from the previous class.
        levels = []
        for prev_size, block_size in zip([1, *block_sizes], block_sizes):
            offsets = lengths_to_offsets(counts)
            counts = -(-counts // (block_size // prev_size))
            doc_indices, positions = expand_run_indices(counts)
            levels.append(
                (
                    block_size,
                    doc_indices,
                    offsets[doc_indices] + positions * (block_size // prev_size),
                )
            )
        for factor in multipliers:
            minhashes = shingles * factor
            for block_size, doc_indices, block_starts in levels:
                minhashes = np.minimum.reduceat(minhashes, block_starts)
                join_keys = _minhashes_to_join_keys(minhashes, block_size)
                passed = bloom_filter.find(join_keys)
                hits.append(np.column_stack([doc_indices[passed], join_keys[passed]]))
    doc_indices, join_keys = np.unique(np.concatenate(hits), axis=0).T
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)), join_keys
    )


def _compute_containments(texts: pa.Array, items: pa.Array, width: int) -> pa.Array:
    def iter_shingles(words: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
        return zip(*[words[offset:] for offset in range(size)])

    containments = []
    for text, candidates in zip(texts, items):
        item_shingles = [
            set(iter_shingles(item, min(width, len(item))))
            for item in map(words_of, candidates.as_py())
        ]
        all_item_shingles, words, matched_shingles = (
            set().union(*item_shingles),
            words_of(text.as_py()),
            set(),
        )
        for size in set(map(len, all_item_shingles)):
            matched_shingles |= all_item_shingles.intersection(
                iter_shingles(words, size)
            )
        containments.append(
            [
                len(shingles & matched_shingles) / len(shingles)
                for shingles in item_shingles
            ]
        )
    return pa.array(containments, pa.list_(pa.float64()))
