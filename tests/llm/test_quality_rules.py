"""Tests for the quality rules. The low-quality and abusive texts are synthetic test data."""

import time

import pytest

from airstrata.llm.quality import (
    RULES,
    RuleProfile,
    TextMetrics,
    apply_cascade,
    drop_low_quality,
    evaluate_quality,
    profile_rules,
)
from tests.llm.builders import (
    assert_input_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
    sorted_rows,
)


def test_text_metrics_match_hand_computed_values():
    metrics = TextMetrics("a b c é#\n \na b c é#\n \na b c x <\x0bz z z z".encode())
    assert (
        metrics.n_words,
        metrics.word_chars,
        metrics.n_symbols,
        metrics.n_dup_lines,
    ) == (16, 20, 3, 1)
    assert metrics.n_repeat_words == 10 + 4


@pytest.mark.parametrize(
    ("rule", "passes", "fails"),
    [
        ("too_short", random_text(0, 50), random_text(0, 49)),
        (
            "repeated_words",
            random_text(0, 30) + " again" * 30,
            random_text(0, 30) + " again" * 31,
        ),
        ("repeated_lines", "a\na\na\nb", "a\na\na\na\nb"),
        ("symbols", random_text(0, 100) + "#" * 10, random_text(0, 100) + "#" * 11),
        ("odd_word_length", "abc def", "abc de"),
        ("few_letters", "abcdefg123", "abcdef123."),
        ("shouting", "ABcd", "ABCd"),
        ("abuse", "take out the trash, all the trash", "You stupid idiot!"),
    ],
)
def test_each_rule_at_its_threshold(rule, passes, fails):
    assert [
        bool(RULES[rule](TextMetrics(text.encode()))) for text in (passes, fails)
    ] == [False, True]


def test_rule_order_accounts_for_rows_rejected_by_earlier_rules():
    outcomes = {
        frozenset({"cheap", "echo"}): 50,
        frozenset({"costly"}): 40,
        frozenset(): 10,
    }
    assert RuleProfile({"echo": 2, "costly": 9, "cheap": 1}, outcomes).best_order() == [
        "cheap",
        "costly",
        "echo",
    ]


def test_cost_and_selectivity_are_measured_on_a_bounded_sample(spark):
    rules = {
        "slow": lambda metrics: time.sleep(0.001) or metrics.n_words == 1,
        "never": lambda metrics: False,
        "fast": lambda metrics: metrics.n_words == 2,
    }
    profile = profile_rules(
        documents(spark, [(i, "word " * (i % 3)) for i in range(3_000)]), rules, 300
    )
    assert profile.best_order() == ["fast", "slow", "never"]
    assert 200 < sum(profile.outcomes.values()) < 400


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = {
        "empty": lambda metrics: not metrics.words,
        "fails_on_empty": lambda metrics: 1 / metrics.n_words > 1,
    }
    result_df = apply_cascade(documents(spark, [(1, ""), (2, "word")]), rules)
    assert sorted(result_df.select("doc_id", "rejected_by").collect()) == [
        (1, "empty"),
        (2, None),
    ]


def test_handles_edge_case_rows(spark):
    result_df = evaluate_quality(edge_case_documents(spark))
    expected = [(doc_id, len(text or "") > 100) for doc_id, text in edge_case_rows()]
    assert sorted_rows(result_df.select("doc_id", "kept").collect()) == sorted_rows(
        expected
    )
    assert_input_columns_preserved(result_df)


def test_filtering_preserves_input_column_named_kept(spark):
    input_df = documents(spark, [(1, random_text(1)), (2, "short")]).withColumnRenamed(
        "lang", "kept"
    )
    assert (
        drop_low_quality(input_df).collect() == input_df.filter("doc_id = 1").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
