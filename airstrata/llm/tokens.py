"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from airstrata.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    expand_run_indices,
)
from airstrata.llm.frames import broadcast_with_code, text_of
from airstrata.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 * 1024 * 1024
_REMEMBERED_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 100
_SEPARATOR = "~"

_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_MARKS = ".,;:!?"
# Preprocessing config of CLIP-style tokenizers: lowercase the text and split after each run of letters.
_CUTS_AT_LETTERS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def tokenize_in_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_token_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length``
    and ``ids`` (packed little-endian uint32). ``tokenizer_file`` is a ``tokenizers`` JSON file and is
    only read on the driver. If the tokenizer discards whitespace, ``by_word`` produces the same ids
    several times faster by encoding each distinct word once.

    A null or empty text yields only the EOS token. Every row is encoded, including those with a null or
    duplicate id. Other columns are ignored, and empty input produces no rows.
    """
    if max_tokens < 1:
        raise ValueError("A piece must hold at least one token.")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    encoder = broadcast_with_code(
        documents.sparkSession,
        (_create_word_encoder if by_word else _TextEncoder)(tokenizer),
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for chunk in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
            ids, offsets = encoder.value.encode(chunk["text"])
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_of()).alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    )


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids(text) for text in texts]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        ids, counts = self._encode_each(texts.to_pylist())
        return ids, lengths_to_offsets(counts)


class _WordEncoder(_TextEncoder):
    """Encoder that stores each word's token ids in a size-bounded cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        if (
            self._ids(f" {_SEPARATOR} \n{_SEPARATOR}").tolist()
            != 2 * self._ids(_SEPARATOR).tolist()
        ):
            raise ValueError(
                "This tokenizer keeps white space, so it cannot encode word by word."
            )
        (self.separator,) = self._ids(_SEPARATOR)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call to amortize call overhead, or individually if any contains the separator."""
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        is_separator = ids == self.separator
        if is_separator.sum() != len(words):
            return self._encode_each(words)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        return _encode_in_batches(self._encode_together, words)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding and caching any cache misses."""
        while self.words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to appear early.
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.ids) // 2],
            )
        matches = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses], new_words = len(self.words) + np.arange(
                len(misses)
            ), words.take(misses)
            self.ids = pa.concat_arrays([self.ids, self._encode_new(new_words)])
            self.words = pa.concat_arrays([self.words, new_words])
        return self.ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )


class _StemEncoder(_WordEncoder):
    """Encoder that caches "Word", "word," and "word." as one stem, for tokenizers matching :data:`_CUTS_AT_LETTERS`.

    A stem is a run of lowercase Latin-1 letters, which these tokenizers' preprocessing leaves unchanged,
    so stems are passed directly to the model. All other words go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    @cached_property
    def bare(self) -> Tokenizer:
        """Minimal tokenizer around the model, built lazily on the worker to share the full tokenizer's vocabulary."""
        stem_tokenizer = Tokenizer(self.tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(False, use_regex=False)
        stem_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        return stem_tokenizer

    def _encode_stems(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(
            self.bare.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[
                0
            ].ids,
            ID_TYPE,
        )
        word_ends = np.flatnonzero(self.ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(stems)
            else self._encode_together(stems)
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_stem = pc.and_(
            pc.equal(pc.utf8_ltrim(words, _LETTERS), ""), pc.not_equal(words, "")
        )
        non_stem_ids = _encode_in_batches(
            self._encode_together, words.filter(pc.invert(is_stem))
        )
        stem_ids = _encode_in_batches(self._encode_stems, words.filter(is_stem))
        return pa.concat_arrays([non_stem_ids, stem_ids]).take(
            pc.sort_indices(pc.sort_indices(is_stem))
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_splittable = pc.equal(pc.ascii_ltrim(suffixes, _MARKS), "")
        base_words = pc.if_else(
            is_splittable, pc.utf8_lower(pc.ascii_rtrim(words, _MARKS)), words
        )
        parts = pa.concat_arrays(
            [base_words, pc.if_else(is_splittable, suffixes, "")]
        ).dictionary_encode()
        ids = (
            super()
            ._look_up(parts.dictionary)
            .take(parts.indices.to_numpy().reshape(2, -1).T.ravel())
        )
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)


def _create_word_encoder(tokenizer: Tokenizer) -> _WordEncoder:
    config = json.loads(tokenizer.to_str())
    supports_stems = (
        all(config[step] == expected for step, expected in _CUTS_AT_LETTERS.items())
        and config["model"].get("end_of_word_suffix") == "</w>"
        and all(
            token["content"].strip(_LETTERS + _MARKS)
            for token in config["added_tokens"]
        )
    )
    return (_StemEncoder if supports_stems else _WordEncoder)(tokenizer)


def _encode_in_batches(
    encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], words: pa.Array
) -> pa.ListArray:
    if not len(words):
        return pa.array([], pa.list_(pa.uint32()))
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    ids, counts = map(
        np.concatenate,
        zip(*[encode(list(batch)) for batch in batched(word_list, _WORDS_PER_CALL)]),
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), ids)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    doc_idx, piece_idx = expand_run_indices(-(-token_counts // max_tokens))
    start = piece_idx * max_tokens
    length = np.minimum(token_counts[doc_idx] - start, max_tokens)
    byte_offsets = (
        pa.array(lengths_to_offsets(length) * ID_TYPE.itemsize)
        .cast(pa.int32())
        .buffers()[1]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(length), [None, byte_offsets, pa.py_buffer(ids)]
            ),
        }
    )
