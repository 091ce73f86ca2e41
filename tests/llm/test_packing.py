import bisect
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airstrata.llm import tokens
from airstrata.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from airstrata.llm.tokens import tokenize_in_pieces
from tests.llm.builders import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    sorted_rows,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "Don't <|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b 'S ~ x~y ~~ 12,5€",
    "é ́e ΟΔΟΣ İ   \u0085 日本語 🙂🙂 ​",
]


def tokenizer_file(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_chunks(rows, chunk_size, filename="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def count_gapless_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunk_token_ids_match_tokenizer_output(spark, name, by_word):
    rows = [
        *edge_case_rows(),
        *enumerate(EDGE_CASE_TEXTS, 20),
        (30, "a " * 63),
        (31, "a " * 64),
    ]
    chunks_df = tokenize_in_pieces(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_file(name),
        64,
        0,
        by_word,
    )
    assert sorted_rows(chunks_df.collect()) == sorted_rows(
        expected_chunks(rows, 64, name)
    )


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_in_pieces(
            documents(spark, []), tokenizer_file("byte_bpe_50k.json"), 64, by_word=True
        )


def test_each_bin_assignment_minimizes_sum_of_squares():
    def sum_of_squares(loads):
        return sum(
            count**2 for load, count in Counter(loads.values()).items() if load < 20
        )

    lengths = random.Random(5).choices(range(1, 21), k=300)
    loads = {}
    for length, assigned_bin, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), 20)
    ):
        candidates = [
            loads | {bin_id: load + length}
            for bin_id, load in (loads | {-1: 0}).items()
            if load + length <= 20
        ]
        assert offset == loads.get(assigned_bin, 0)
        loads[assigned_bin] = offset + length
        assert sum_of_squares(loads) == min(map(sum_of_squares, candidates))


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_index) if best_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def test_grouped_packing_of_skewed_lengths_is_close_to_global_best_fit(spark):
    chunks_df = spark.range(9_000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 70, 1 + pmod(hash(id), 200)) AS length",
    )
    rows = pack_pieces(chunks_df, 256, pieces_per_group=3_000).collect()
    assert len(rows) == 9_000
    assert count_gapless_sequences(rows, 256) <= 1.02 * best_fit_decreasing(
        [row.length for row in rows], 256
    )


def test_skewed_doc_id_is_distributed_across_groups(spark):
    chunks_df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "0 AS piece", "1 + id % 50 AS length"
    )
    rows = pack_pieces(chunks_df, 64, pieces_per_group=500).collect()
    count_gapless_sequences(rows, 64)
    group_sizes = Counter(row.sequence_id >> 32 for row in rows)
    assert group_sizes.total() == 6_000
    assert max(group_sizes.values()) < 700


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    chunks_df = tokenize_in_pieces(
        documents(spark, edge_case_rows()), tokenizer_file(), 512, by_word=True
    )
    packed_df = pack_pieces(with_conflicting_columns(chunks_df), 512)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(
        expected_chunks(edge_case_rows(), 512)
    )
    assert count_gapless_sequences(rows, 512) == len(sequences)
    for row in rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
    assert_input_columns_preserved(packed_df)


def test_invalid_lengths_get_null_offsets(spark):
    chunks_df = spark.sql(
        "VALUES (1, 0, NULL), (2, 0, 0), (3, 0, 9), (4, NULL, 8) AS t(doc_id, piece, length)"
    )
    assert [row.offset for row in sorted(pack_pieces(chunks_df, 8).collect())] == [
        None,
        None,
        None,
        0,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_in_pieces(documents(spark, []), tokenizer_file(), 8), 8
        ).collect()
        == []
    )


def test_word_is_encoded_once_regardless_of_case_and_trailing_punctuation():
    encoder = tokens._create_word_encoder(Tokenizer.from_file(tokenizer_file()))
    encoder.encode(pa.array(["Größe größe, größe. GRÖßE, Été", "été. ÉTÉ"]))
    assert sorted(filter(None, encoder.words.to_pylist())) == [",", ".", "größe", "été"]


def test_word_encoder_matches_tokenizer_on_random_text_despite_cache_eviction(
    monkeypatch,
):
    # Fragments for generating synthetic random text.
    fragments = [
        *map(chr, range(0x100)),
        *"aeJIs.,!?' " * 12,
        *"̌́̇İΣǅ日🙂",
        "'ll",
        "</w>",
        "<|endoftext|>",
    ]
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    encoder = tokens._create_word_encoder(tokenizer)
    for size in 0, 1, 2, 3, 5, 40:
        texts = ["".join(rng.choices(fragments, k=size)) for _ in range(2_000)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected
