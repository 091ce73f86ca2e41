"""Test poll decoding. All responses, including the deliberately malformed ones, are synthetic."""

import json

import pytest

from airstrata.operators.decoding import decode_polls, classify_polls
from airstrata.quality.feeds import count_cast_outcomes
from airstrata.schemas import REPORT_COLUMNS
from airstrata.sources.files import load_schema
from tests.builders import poll, polls, vector
from tests.compare import normalize_rows

VALID_BODY = json.dumps({"states": [vector(), None]})

TRIAGE_CASES = [
    (200, VALID_BODY, "ok", 2),
    (200, f" \n{VALID_BODY}\n", "ok", 2),
    (200, '{"st\\u0061tes": [[]], "other": {"a": 1, "a": 2}}', "ok", 1),
    (200, '{"states": []}', "empty", 0),
    (200, '{"states": null}', "empty", 0),
    (200, '{"States": [[1]], "nested": {"states": [[1]]}}', "empty", 0),
    (200, '{"states": "[[1]]"}', "error", 0),
    (200, '{"states": ""}', "error", 0),
    (200, '{"states": {}}', "error", 0),
    (200, "{'states': [[1]]}", "error", 0),
    (200, VALID_BODY[:-1], "error", 0),
    (200, VALID_BODY + " trailing", "error", 0),
    (200, VALID_BODY + "]}", "error", 0),
    (200, VALID_BODY + '],"x":[1', "error", 0),
    (200, VALID_BODY + '],"closed":true} <html>', "error", 0),
    (200, VALID_BODY + ',{"closed":true}]} <html>', "error", 0),
    (200, VALID_BODY + '],"replies":[' + VALID_BODY, "error", 0),
    (200, '{"states": [[1]], "closed": true}]} <html>', "error", 0),
    (200, f"{VALID_BODY},{VALID_BODY}", "error", 0),
    (200, f"[{VALID_BODY}]", "error", 0),
    (200, "null", "error", 0),
    (200, "7", "error", 0),
    (200, '""', "error", 0),
    (200, "<html></html>", "error", 0),
    (200, "", "error", 0),
    (200, None, "error", 0),
    (429, VALID_BODY, "rate_limited", 0),
    (500, VALID_BODY, "error", 0),
    (None, VALID_BODY, "error", 0),
]

CONVERSION_CASES = [
    ("velocity", "12.5", 12.5),
    ("velocity", 7, 7.0),
    ("velocity", 0.1 + 0.2, 0.1 + 0.2),
    ("velocity", True, 1.0),
    ("velocity", "x", None),
    ("velocity", "", None),
    ("velocity", "12d", None),
    ("velocity", "0x1p3", None),
    ("velocity", "-1e2", -100.0),
    ("velocity", 10**39, 1e39),
    ("velocity", {"m": 1}, None),
    ("position_source", 3.7, 3),
    ("position_source", -3.7, -3),
    ("position_source", "3", 3),
    ("position_source", "3.7", None),
    ("position_source", False, 0),
    ("position_source", 2**31, None),
    ("last_contact", "1767225600", 1_767_225_600),
    ("last_contact", 1e30, None),
    ("on_ground", "n/a", None),
    ("squawk", 2143, "2143"),
    ("squawk", 10**39 + 7, str(10**39 + 7)),
    ("squawk", "'\"]", "'\"]"),
    ("squawk", "0021", "0021"),
    ("squawk", [1], None),
    ("squawk", {"a": 1}, None),
    ("callsign", "[1] Ø  \n", "[1] Ø  \n"),
    ("callsign", "", ""),
    ("sensors", [2, None, 1, 2], (2, None, 1, 2)),
    ("sensors", [], ()),
    ("sensors", "none", None),
]


def test_classifies_all_polls_and_decodes_only_successful_ones(spark):
    polls_df = polls(
        spark,
        [poll(i, status=case[0], body=case[1]) for i, case in enumerate(TRIAGE_CASES)],
    )
    classified_df = (
        classify_polls(polls_df).orderBy("poll_id").select("outcome", "state_count")
    )
    assert normalize_rows(classified_df) == [case[2:] for case in TRIAGE_CASES]
    assert sorted(row.poll_id for row in decode_polls(polls_df).collect()) == [0, 1, 2]


@pytest.mark.parametrize("in_one_reply", [True, False])
def test_values_are_cast_or_set_to_null(spark, in_one_reply):
    states = [vector(**{name: raw}) for name, raw, _ in CONVERSION_CASES]
    responses = (
        [poll(1, states)]
        if in_one_reply
        else [poll(i, [state]) for i, state in enumerate(states)]
    )
    decoded_df = (
        decode_polls(polls(spark, responses))
        .orderBy("poll_id", "state_index")
        .select(*REPORT_COLUMNS)
    )
    assert normalize_rows(decoded_df) == [
        tuple(vector(**{name: value})) for name, _, value in CONVERSION_CASES
    ]


def test_malformed_vectors_do_not_affect_other_vectors(spark):
    states = [None, vector()[:16], "[1]", [*vector(), 4], {"0": 1}, [], 7]
    decoded_df = decode_polls(polls(spark, [poll(1, states)])).select(
        "state_index", *REPORT_COLUMNS
    )
    assert normalize_rows(decoded_df) == [
        (1, *vector()[:16], None),
        (3, *vector()),
        (5, *[None] * 17),
    ]


@pytest.mark.parametrize(
    "value",
    ['{"a":1,"a":2}', '[{"a":1,"a":2}]', "9" * 1200],
    ids=["key", "nested", "digits"],
)
def test_unsupported_variant_value_does_not_affect_other_values(spark, value):
    valid = json.dumps(vector())
    polls_df = polls(
        spark,
        [
            poll(
                1, body=f'{{"states":[{valid},["abc002",{value},"X"],{value},{valid}]}}'
            )
        ],
    )
    assert normalize_rows(
        classify_polls(polls_df).select("outcome", "state_count")
    ) == [("ok", 4)]
    decoded_rows = normalize_rows(
        decode_polls(polls_df).filter("icao24 IS NOT NULL").select(*REPORT_COLUMNS)
    )
    partial_row = ("abc002", value if value.isdigit() else None, "X", *[None] * 14)
    assert decoded_rows == [tuple(vector()), partial_row, tuple(vector())]


def test_cast_outcome_counts_cover_all_vectors(spark):
    states = [vector(), vector(velocity="x"), vector(velocity=None), vector()[:3], None]
    counts_df = count_cast_outcomes(polls(spark, [poll(1, states)]), load_schema())
    assert normalize_rows(counts_df.filter("column_name = 'velocity'")) == [
        (9, "velocity", 1, 1, 1, 1)
    ]


def test_cast_outcome_counts_include_all_columns_for_empty_input(spark):
    counts_df = count_cast_outcomes(polls(spark, []), load_schema())
    assert normalize_rows(counts_df) == [
        (i, name, 0, 0, 0, 0) for i, name in enumerate(REPORT_COLUMNS)
    ]
