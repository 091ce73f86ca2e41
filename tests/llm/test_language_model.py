import math
from collections import Counter

import pytest

from airstrata.llm import ppm
from airstrata.llm.language_model import score, train
from tests.llm.brute_force import WORD, Ppm, lower
from tests.llm.builders import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
    sorted_rows,
)

TRAINING_TEXTS = [
    random_text(1),
    random_text(1),
    random_text(2).upper(),
    None,
    "",
    "abracadabra " + "x" * 100,
]


def expected_scores(training_texts, rows, order):
    def tokenize(text):
        return [*WORD.findall(lower(text)), None]

    model = Ppm(training_texts, order)
    counts = Counter(token for text in training_texts for token in tokenize(text))
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        yield doc_id, len(frequencies), sum(
            map(bool, frequencies)
        ), unigram_score, model.score(text), len((text or "").encode())


@pytest.mark.parametrize(
    ("order", "frequent_entries"), [(4, 1_000_000), (6, 40), (0, 0)]
)
def test_edge_case_scores_match_brute_force_regardless_of_broadcast_size(
    spark, order, frequent_entries
):
    model = train(documents(spark, enumerate(TRAINING_TEXTS)), order)
    actual = sorted_rows(
        score(edge_case_documents(spark), model, frequent_entries).collect()
    )
    assert actual == [
        pytest.approx(row)
        for row in sorted_rows(expected_scores(TRAINING_TEXTS, edge_case_rows(), order))
    ]


def test_probabilities_sum_to_one_for_each_context(spark):
    model = train(documents(spark, enumerate(TRAINING_TEXTS)), 2)
    contexts = ", ".join(
        f"{int.from_bytes(b'\x01' + context)}L" for context in (b"ab", b"zb", b"zz")
    )
    ngrams_df = (
        spark.range(256)
        .selectExpr("id", f"explode(array({contexts})) AS context")
        .selectExpr("context * 256 + id AS gram")
    )
    probabilities_df = ppm.predict(ngrams_df, model.trie, 2).selectExpr(
        "gram DIV 256 AS context", "pow(10, log_prob) AS chance"
    )
    assert [
        total
        for _, total in probabilities_df.groupBy("context").sum("chance").collect()
    ] == pytest.approx([1, 1, 1])


def test_held_out_text_scores_higher_than_its_reverse(spark):
    model = train(documents(spark, [(i, random_text(i)) for i in range(40)]))
    forward, backward = sorted(
        score(
            documents(spark, [(0, random_text(99)), (1, random_text(99)[::-1])]), model
        ).collect()
    )
    assert forward.score > backward.score / 2


def test_handles_empty_training_and_scoring_inputs(spark):
    model = train(documents(spark, []))
    assert score(documents(spark, [(1, "a b")]), model).collect() == [
        pytest.approx((1, 3, 0, 0, -4 * math.log10(256), 3))
    ]
    assert score(documents(spark, []), model).collect() == []
