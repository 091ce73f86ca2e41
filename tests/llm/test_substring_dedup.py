import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airstrata.llm.anchors import find_candidate_pieces
from airstrata.llm.collection_bwt import CollectionIndex
from airstrata.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.brute_force import without_repeats
from tests.llm.builders import (
    assert_input_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
)


def assert_matches_brute_force(result_df, rows, min_length):
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    expected = dict(
        zip(
            distinct_rows,
            without_repeats(
                [(text or "").encode() for _, text in distinct_rows], min_length
            ),
        )
    )
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (list(map(tuple, row.removed)), row.kept) == expected[
            row.doc_id, row.text
        ], row.doc_id


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=12).map(bytes),
        min_size=1,
        max_size=8,
    )
)
def test_bwt_and_lcp_match_naive_suffix_sort(strings):
    strings.sort(key=len)
    index = CollectionIndex.begin(
        np.frombuffer(b"".join(strings), np.uint8), np.array(list(map(len, strings)))
    )
    for _ in range(3):
        index = CollectionIndex.load(index.store())
        index.insert_columns(4)
    suffixes = sorted(
        (text[start:], i, start)
        for i, text in enumerate(strings)
        for start in range(len(text) + 1)
    )
    expected_lcp = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert index.lcp.tolist() == [0, *expected_lcp]
    assert all(
        index.bwt[rank] == strings[i][start - 1]
        for rank, (_, i, start) in enumerate(suffixes)
        if start
    )


def test_duplicate_must_span_at_least_100_bytes_within_one_document(spark):
    passage = random_text(0).encode("ascii", "ignore").decode()
    rows = [
        (5, f"<{passage[:100]}>"),
        (4, passage),
        (6, f"[{passage[1:100]}]"),
        (7, passage[:60]),
        (8, passage[60:120]),
    ]
    removed_spans = {
        row.doc_id: list(map(tuple, row.removed))
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    }
    assert removed_spans == {4: [], 5: [(1, 101)], 6: [], 7: [], 8: []}


@pytest.mark.parametrize(
    ("length", "options"),
    [(100, {}), (100, {"collection_size": 20}), (9, {"columns_per_pass": 25})],
)
def test_matches_brute_force_for_duplicates_periodic_text_and_common_phrase(
    spark, length, options
):
    rng = random.Random(4)
    phrase = random_text(1, 12)
    source = random_text(2, 600)
    texts = [
        random_text(i, 15) + phrase + random_text(i % 9, 15) for i in range(100, 250)
    ] + [source[:700]] * 80
    texts += [
        source[(start := rng.randrange(3_000)) : start + rng.randrange(400)]
        + random_text(i, 9)
        for i in range(60)
    ]
    texts += [
        (random_text(period)[:period] * 500)[: 99 + period + extra]
        for period in range(1, 120)
        for extra in (0, 1)
    ]
    texts += ["a" * 70_000, "".join(rng.choices("ab", k=3_000))]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, rows), length, **options),
        rows,
        length,
    )


def test_detects_single_repeat_within_the_same_document(spark):
    rows = [
        (
            period,
            (random_text(period).encode("ascii", "ignore")[:period] * 99)[
                : 100 + period
            ].decode(),
        )
        for period in range(8, 110)
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, rows)), rows, 100
    )


def test_candidates_are_deduplicated_within_each_task(spark):
    duplicates_df = spark.range(3_000, numPartitions=2).select(
        F.col("id").alias("doc"),
        F.lit(0).cast("bigint").alias("origin"),
        F.lit(random_text(0, 40).encode()).alias("bytes"),
    )
    assert find_candidate_pieces(duplicates_df, 100, 32, 500).dropna(
        subset="bytes"
    ).select("doc").distinct().count() in (1, 2)


def test_handles_edge_case_rows(spark):
    result_df = remove_duplicate_substrings(
        edge_case_documents(spark).withColumn("kept", F.lit(1))
    )
    assert_matches_brute_force(result_df, edge_case_rows(), 100)
    assert_input_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
