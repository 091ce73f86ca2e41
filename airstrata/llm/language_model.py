"""Score documents with a byte-level PPM model (:mod:`ppm`) and a word-frequency baseline.

Both models are stored as tables that grow with the corpus and are never pruned. Scoring broadcasts a
bounded number of the most frequent entries, which cover nearly all of a text. The remaining n-grams and
words are looked up with salted joins, so the texts themselves are never shuffled.

ASCII letters are lowercased, and words are split on ASCII whitespace. Both models also predict an
end-of-text marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.llm import ppm
from airstrata.llm.arrays import rebatch_by_bytes, flatten_bytes
from airstrata.llm.frames import broadcast_with_code, join_on_skewed_key, stash, text_of
from airstrata.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinels for text boundaries: words never contain a space, and valid UTF-8 never contains 0xFF.
END_TOKEN = " "
BOUNDARY_BYTE = 0xFF

_CHUNK_BYTES = 1024 * 1024
_MAX_PENDING_COUNTS = 500_000
_MAX_FREQUENT_WORD_LENGTH = 48


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model and word-frequency baseline trained on a corpus."""

    #: Maximum context length in bytes.
    order: int
    #: See :func:`ppm.build_trie`.
    trie: DataFrame
    #: The ``count`` of each ``word``, including :data:`END_TOKEN`.
    words: DataFrame
    #: Total token count and vocabulary size of ``words``.
    tokens: int
    vocabulary: int


def train(documents: DataFrame, order: int = 4) -> LanguageModel:
    """Train a model by counting all n-grams and words in the ``text`` column.

    Null text is treated as empty, duplicate rows are counted each time, and empty input produces an empty model.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {ppm.MAX_ORDER}.")
    partial_counts = documents.select(_valid_text()).mapInArrow(
        lambda batches: _count_ngrams_and_words(batches, order),
        "gram BIGINT, word STRING, count BIGINT",
    )
    # Counts are already pre-aggregated within each task.
    totals = (
        partial_counts.repartition("gram", "word")
        .groupBy("gram", "word")
        .agg(F.sum("count").alias("count"))
    )
    counts = stash(totals, "counts")
    words = counts.where("word IS NOT NULL").select("word", "count")
    trie = stash(ppm.build_trie(counts.where("gram IS NOT NULL"), order), "trie")
    return LanguageModel(
        order,
        trie,
        words,
        *words.agg(F.zeroifnull(F.sum("count")), F.count("*")).first(),
    )


def score(
    documents: DataFrame, model: LanguageModel, max_broadcast_entries: int = 1_000_000
) -> DataFrame:
    """Score each document, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``n_bytes``.

    ``score`` is the PPM model's log10 probability of the whole text, so its code length is
    ``-score / log10(2)`` bits. Tokens are the words plus the end token; ``n_known`` counts those seen in
    training, and ``base_score`` is the log10 probability of all tokens with add-one smoothing. At most
    ``max_broadcast_entries`` n-grams and as many short words are broadcast, regardless of model size.
    This limit affects the scores only through floating-point rounding.

    Null text is treated as empty and contains only the end token. Each row is scored independently, even
    if its ID is null or duplicated. Other columns are ignored, and empty input produces no rows.
    """
    max_order_ngrams = model.trie.where(f"gram >= {256 ** (model.order + 1)}")
    short_words = model.words.where(F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    broadcast_model = broadcast_with_code(
        documents.sparkSession,
        _BroadcastModel(
            model.order,
            _filter_most_frequent(max_order_ngrams, max_broadcast_entries)
            .select("gram", "log_prob")
            .toArrow(),
            _filter_most_frequent(short_words, max_broadcast_entries).toArrow(),
        ),
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "text", 4 * _CHUNK_BYTES):
            local_model = broadcast_model.value
            # Word lookups have a fixed cost per batch, but n-gram lookups are memory-intensive, so use smaller batches.
            sub_batches = rebatch_by_bytes([chunk], "text", _CHUNK_BYTES // 8)
            ngrams = pa.concat_batches(
                [
                    local_model.look_up_grams(pc.ascii_lower(batch["text"]))
                    for batch in sub_batches
                ]
            )
            words = local_model.look_up_words(pc.ascii_lower(chunk["text"]))
            names = ["serial", "doc_id", *ngrams.column_names, *words.column_names]
            yield pa.record_batch(
                [chunk["serial"], chunk["doc_id"], *ngrams.columns, *words.columns],
                names,
            )

    row_id = F.monotonically_increasing_id().alias("serial")
    partial_scores = documents.select(
        row_id, F.col("doc_id").cast("bigint"), _valid_text()
    ).mapInArrow(
        score_batches,
        "serial BIGINT, doc_id BIGINT, n_bytes BIGINT, score DOUBLE, rare_grams ARRAY<BIGINT>, "
        "n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, rare_words ARRAY<STRING>",
    )
    partial_scores = stash(partial_scores, "scores")

    rare_ngrams = partial_scores.select("serial", F.explode("rare_grams").alias("gram"))
    rare_ngrams = join_on_skewed_key(
        rare_ngrams,
        "gram",
        lambda keys_df: ppm.predict(keys_df, model.trie, model.order),
    )
    # Salt this join too: a word that is long or was rare in training can still appear in every document.
    rare_words = partial_scores.select("serial", F.explode("rare_words").alias("word"))
    rare_words = join_on_skewed_key(rare_words, "word", lambda _: model.words)
    combined_scores = partial_scores.drop("rare_grams", "rare_words")
    for rare_scores in (
        rare_ngrams.selectExpr("serial", "log_prob AS score"),
        rare_words.selectExpr(
            "serial", "1L AS n_known", "log10(count + 1) AS log_counts"
        ),
    ):
        combined_scores = combined_scores.unionByName(
            rare_scores, allowMissingColumns=True
        )
    smoothed_total = F.lit(model.tokens + model.vocabulary + 1)
    return (
        combined_scores.groupBy("serial")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            (F.sum("log_counts") - F.sum("n_tokens") * F.log10(smoothed_total)).alias(
                "base_score"
            ),
            F.sum("score").alias("score"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .drop("serial")
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(text_of()).alias("text")


def _filter_most_frequent(entries: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent entries, keeping whole log-scale buckets of ``count``."""
    bucket = F.floor(16 * F.log2("count"))
    histogram = (
        entries.groupBy(bucket.alias("level"))
        .agg(F.count("*").alias("entries"))
        .collect()
    )
    for row in sorted(histogram, reverse=True):
        if (limit := limit - row.entries) < 0:
            return entries.where(bucket > row.level)
    return entries


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end-of-text marker, plus each text's n-gram offsets."""
    data, offsets = flatten_bytes(texts)
    # Separate texts with ``order + 1`` boundary bytes so that no context spans two texts.
    padded = np.insert(data, np.repeat(offsets, order + 1), BOUNDARY_BYTE)
    ngrams = np.ones(len(padded) - order, np.int64)
    for byte_idx in range(order + 1):
        ngrams <<= 8
        ngrams |= padded[byte_idx : byte_idx + len(ngrams)]
    padding_indices = (offsets + np.arange(len(offsets)) * (order + 1))[
        1:, None
    ] - np.arange(order)
    return np.delete(ngrams, np.append(0, padding_indices)), offsets + np.arange(
        len(offsets)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and end tokens, plus each text's token offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = pa.concat_arrays(
        [pa.array(["", END_TOKEN]), word_lists.flatten()]
    ).dictionary_encode()
    token_ids = np.insert(
        encoded.indices.to_numpy()[2:], word_lists.offsets.to_numpy()[1:], 1
    )
    token_ids = token_ids[token_ids > 0] - 1
    offsets = np.append(0, np.flatnonzero(token_ids == 0) + 1)
    return pa.DictionaryArray.from_arrays(token_ids, encoded.dictionary[1:]), offsets


def _count_ngrams_and_words(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"gram": pa.int64(), "word": pa.string(), "count": pa.int64()})
    pending: dict[str, list[pa.Table]] = {"gram": [], "word": []}

    def merge_counts(key: str) -> pa.Table:
        totals = (
            pa.concat_tables(pending[key])
            .group_by(key, use_threads=False)
            .aggregate([("count", "sum")])
        )
        pending[key] = [totals.rename_columns([key, "count"])]
        return pa.concat_tables(
            [schema.empty_table(), *pending[key]], promote_options="default"
        )

    for chunk in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
        texts = pc.ascii_lower(chunk["text"])
        ngrams = np.unique_counts(_extract_ngrams(texts, order)[0])
        tokens = _tokenize(texts)[0]
        pending["gram"].append(
            pa.table({"gram": ngrams.values, "count": ngrams.counts})
        )
        pending["word"].append(
            pa.table({"word": tokens.dictionary, "count": np.bincount(tokens.indices)})
        )
        for key, tables in pending.items():
            if (
                sum(map(len, tables)) > _MAX_PENDING_COUNTS
                and len(totals := merge_counts(key)) > 0.7 * _MAX_PENDING_COUNTS
            ):
                yield from totals.to_batches(_MAX_PENDING_COUNTS // 10)
                pending[key] = []
    for key, tables in pending.items():
        if tables:
            yield from merge_counts(key).to_batches(_MAX_PENDING_COUNTS // 10)


@dataclass
class _BroadcastModel:
    """The subset of a model broadcast to executors. Lookups return per-text partial sums and unmatched entries."""

    order: int
    grams: pa.Table
    words: pa.Table

    @cached_property
    def _gram_index(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.grams["gram"].to_numpy()), np.append(
            self.grams["log_prob"].to_numpy(), 0
        )

    def look_up_grams(self, texts: pa.Array) -> pa.RecordBatch:
        ngrams, offsets = _extract_ngrams(texts, self.order)
        index, log_probs = self._gram_index
        entry_indices = index.get_indexer(ngrams)
        rare_indices = np.flatnonzero(entry_indices < 0)
        columns = {
            "n_bytes": np.diff(offsets) - 1,
            "score": np.add.reduceat(log_probs[entry_indices], offsets[:-1]),
            "rare_grams": pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets), ngrams[rare_indices]
            ),
        }
        return pa.record_batch(columns)

    def look_up_words(self, texts: pa.Array) -> pa.RecordBatch:
        tokens, offsets = _tokenize(texts)
        token_ids = pc.index_in(self.words["word"], tokens.dictionary)
        counts = np.zeros(len(tokens.dictionary))
        counts[token_ids.drop_null().to_numpy()] = (
            self.words["count"].filter(token_ids.is_valid()).to_numpy()
        )
        log_counts = np.log10(counts + 1)[tokens.indices.to_numpy()]
        rare_indices = np.flatnonzero(log_counts == 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        columns = {
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets - rare_offsets),
            "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
            "rare_words": pa.ListArray.from_arrays(
                rare_offsets, tokens.take(rare_indices).dictionary_decode()
            ),
        }
        return pa.record_batch(columns)
