"""Tests for secret scanning. All credentials are synthetic test data and grant no access."""

import random
import string

import pytest
from pyspark.sql import functions as F

from airstrata.llm.secret_examples import generate_synthetic_findings
from airstrata.llm.secret_scan import (
    CANDIDATE_PATTERN,
    REDACTED,
    PREFILTER_PATTERN,
    redact_secrets,
    scan_secrets,
    train_classifier,
)
from tests.llm.builders import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
    sorted_rows,
    with_conflicting_columns,
)


def random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = random_string(40, "0123456789abcdef")
SECRETS = [
    ('𝄞 bako token = "{}" ritu', HEX),
    ('LOUD!! TOKEN = "{}"!! WORDS', HEX.upper()),
    ("paste {} into the box", "ghp_" + random_string(36)),
    ("mysql://root:{}@localhost/shop", random_string(11)),
    ("SERVICE_SECRET={}", random_string(43) + "="),
    (
        "{}",
        f"-----BEGIN EC PRIVATE KEY-----\n{random_string(64)}\n{random_string(60)}\n-----END EC PRIVATE KEY-----",
    ),
]
NON_SECRETS = [
    f"reverted commit {HEX} today",
    "paid with 4929173650128846 yesterday",
    'api_key = "YOUR_API_KEY_HERE"',
    "token = session.token()",
    "call createDefaultRequestHandler first",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_classifier(generate_synthetic_findings(spark))


def test_locates_secrets_without_flagging_non_secrets(spark, forest):
    texts = [template.format(secret) for template, secret in SECRETS] + NON_SECRETS
    texts.append("\n".join(texts))
    findings = sorted(
        scan_secrets(documents(spark, enumerate(texts)), forest).collect()
    )
    assert len(findings) == 2 * (len(SECRETS) + len(NON_SECRETS))
    secrets = [
        texts[row.doc_id][row.start : row.start + row.length]
        for row in findings
        if row.is_secret
    ]
    assert secrets == 2 * [secret for _, secret in SECRETS]


def test_detects_and_redacts_short_passwords_in_whitespace_aligned_config(
    spark, forest
):
    password, padding = "Xk3!pq9z", " " * 500
    config_lines = [
        'password = "{}"',
        'password    = "{}"',
        "db_passwd\t=\t{}",
        '"secret" \t:   "{}",',
        "api_key:      {}",
        f"pwd{padding}={padding}'{{}}'",
    ]
    template = "\n".join([*config_lines, "colour      = yellow"])
    text = template.replace("{}", password)
    input_df = documents(spark, [(1, text)])
    findings = [
        (text[row.start : row.start + row.length], row.is_secret)
        for row in scan_secrets(input_df, forest).collect()
    ]
    assert findings == len(config_lines) * [(password, True)]
    assert redact_secrets(input_df, forest).first().text == template.replace(
        "{}", REDACTED
    )


def test_detects_url_password_starting_with_a_quote(spark, forest):
    text = "https://token:'Xk3pq9z,w7@localhost"
    findings = scan_secrets(documents(spark, [(1, text)]), forest).collect()
    assert [text[row.start : row.start + row.length] for row in findings] == [
        "'Xk3pq9z,w7"
    ]


def test_recall_and_false_positive_rate_on_held_out_findings(spark, forest):
    held_out_df = generate_synthetic_findings(spark, 1_200, seed=1).select(
        F.col("is_secret").cast("bigint").alias("doc_id"),
        F.concat("before", "candidate", "after").alias("text"),
        "path",
    )
    flagged_by_label = dict(
        scan_secrets(held_out_df, forest, path_column="path")
        .filter("is_secret")
        .groupBy("doc_id")
        .count()
        .collect()
    )
    assert (
        flagged_by_label[1] >= 0.95 * 600 and flagged_by_label.get(0, 0) <= 0.02 * 600
    )


def test_classifier_learns_from_labels_and_requires_both_classes(spark):
    training_df = spark.range(40).selectExpr(
        f"'{HEX}' AS candidate",
        "NULL AS before",
        "'' AS after",
        "if(id % 2 = 0, '.env', 'tests/a') AS path",
        "id % 2 = 0 AS is_secret",
    )
    forest = train_classifier(training_df, trees=1)
    input_df = training_df.selectExpr(
        "bigint(is_secret) AS doc_id", "candidate AS text", "path AS source"
    )
    assert set(
        scan_secrets(input_df, forest).select("doc_id", "is_secret").collect()
    ) == {(0, False), (1, True)}
    with pytest.raises(ValueError, match="both"):
        train_classifier(training_df.filter("is_secret"))


def test_redaction_preserves_non_secret_content_in_edge_case_rows(spark, forest):
    text_with_secret = f'{random_text(1)} token = "{HEX}" {NON_SECRETS[1]}'
    rows = [
        *edge_case_rows(),
        (None, text_with_secret),
        (20, text_with_secret),
        (20, text_with_secret),
        (21, "x" * 200_000),
        (22, "1" * 200_000),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    redacted_df = redact_secrets(input_df, forest, length_column="n_chars")
    expected = [(doc_id, text and text.replace(HEX, REDACTED)) for doc_id, text in rows]
    assert sorted_rows(redacted_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )
    assert (
        redacted_df.dtypes == input_df.dtypes
        and redacted_df.filter("n_chars <> length(text)").isEmpty()
    )
    assert_input_columns_preserved(redacted_df)
    assert sorted_rows(
        scan_secrets(input_df, forest).filter("is_secret").select("doc_id").collect()
    ) == [(20,), (20,), (None,)]


def test_empty_input_returns_no_rows(spark, forest):
    assert scan_secrets(documents(spark, []), forest).collect() == []


def test_prefilter_matches_all_texts_with_candidates_but_not_plain_prose(spark):
    fragments = [
        *"=:\"' \t\n@-_/é𝄞1aZ",
        "key",
        "PWD",
        "Token",
        "secret",
        "abcdefgh",
        "://me:",
        "eyJabcdefgh",
        ".abcdefgh",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(60_000)]
    texts += (
        [template.format(secret) for template, secret in SECRETS]
        + NON_SECRETS
        + ["eyJabcdefgh.abcdefgh.abcdefgh"]
    )
    text_col = F.col("text")
    prefilter_results = (
        documents(spark, enumerate(texts))
        .filter(text_col.rlike(CANDIDATE_PATTERN))
        .select(text_col.rlike(PREFILTER_PATTERN))
        .collect()
    )
    assert len(prefilter_results) > 1_000 and all(row[0] for row in prefilter_results)
    assert (
        documents(spark, [(0, f"Note: in 1999 {random_text(1)}")])
        .filter(text_col.rlike(PREFILTER_PATTERN))
        .isEmpty()
    )
