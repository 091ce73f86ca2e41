"""Labeled findings for bootstrapping the secret classifier before reviewed findings are available.

Real credentials cannot be shipped, so the examples are synthetic: hashes formatted as credentials or
common false positives, each embedded in a typical context.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm.secret_scan import DICTIONARY

# SQL expression for each candidate kind, over the random columns built by ``generate_synthetic_findings``.
_VALUE_EXPRESSIONS = {
    "vendor_key": "vendor || left(alphanumeric, size)",
    "cloud_key": "'AKIA' || upper(left(alphanumeric, 16))",
    "web_token": "concat_ws('.', 'eyJ' || left(alphanumeric, 20), reverse(alphanumeric), left(hex, size))",
    "key_block": "'-----BEGIN PRIVATE KEY-----' || repeat(base64, size DIV 8) || '-----END PRIVATE KEY-----'",
    "random": "left(alphanumeric, size)",
    "base64": "left(base64, size)",
    "hex": "left(hex, 32 + size % 5 * 8)",
    "upper_hex": "upper(left(hex, 32 + size % 5 * 8))",
    "password": "left(alphanumeric, 5 + size % 8) || substring('!#%*', size % 5, 1) || left(digits, 2)",
    "uuid": "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
    "number": "left(digits, 16 + size % 6)",
    "camel_name": "first || initcap(second) || initcap(third) || left(digits, size % 3)",
    "file_name": "concat_ws('/', first, second, third || '_' || left(digits, 1 + size % 8))",
    "placeholder": "if(size % 2 = 0, upper(concat_ws('_', first, second, third)), first || '-' || second)",
    "variable": "if(size % 2 = 0, first || '.' || second || '()', '$' || '{' || upper(third) || '}')",
    "mask": "if(size % 2 = 0, vendor, '') || repeat(substring('xX0*', 1 + size % 4, 1), size)",
    "plain_word": "translate(left(digits, 6 + size % 8), '0123456789', 'aeinorstlu')",
}
_KEY_KINDS = ("vendor_key", "cloud_key", "web_token", "key_block")
_RANDOM_KINDS = ("random", "base64", "hex", "upper_hex")
_NAME_KINDS = (
    "camel_name",
    "file_name",
    "placeholder",
    "variable",
    "mask",
    "plain_word",
)

# Context templates, with § as the placeholder for the candidate.
_ASSIGNMENT_CONTEXTS = (
    'api_key = "§"',
    "AUTH_TOKEN=§",
    '"clientSecret": "§",',
    "password: §",
    "db_passwd='§';",
    "export ACCESS_KEY=§",
    "postgres://app:§@db.example.org",
    "then set token = '§' and restart",
)
_SECRET_KEYWORD_CONTEXTS = (
    "Authorization: Bearer §",
    "the secret is § for now",
    "log in with key § today",
    "use § as the token",
)
_IDENTIFIER_CONTEXTS = (
    "commit §",
    "sha256: §",
    'checksum = "§"',
    "request_id=§",
    '"integrity": "§",',
    "ETag: §",
    "fixed in revision § last week",
    "your order § has shipped",
    "public_key_fingerprint = §",
    "§ is the hash",
)
_NEUTRAL_CONTEXTS = (
    "§",
    "and then § was there",
    "see § for more",
    "value = §",
    "items: §,",
)

_NEUTRAL_PATHS = ("", "web", "forum", "src/app/main.py", "notes.txt")
_SECRET_PATHS = (
    *_NEUTRAL_PATHS,
    *_NEUTRAL_PATHS,
    ".env",
    "config/prod.yml",
    "deploy/settings.py",
    "tests/test_login.py",
)
_HARMLESS_PATHS = (
    *_NEUTRAL_PATHS,
    *_NEUTRAL_PATHS,
    "docs/setup.md",
    "tests/fixtures.py",
    "package-lock.json",
    "config/app.yml",
)

# Each case is (candidate kinds, context templates, is_secret).
_CASES = (
    (
        _KEY_KINDS,
        _ASSIGNMENT_CONTEXTS + _SECRET_KEYWORD_CONTEXTS + _NEUTRAL_CONTEXTS * 2,
        True,
    ),
    (_RANDOM_KINDS, _ASSIGNMENT_CONTEXTS + _SECRET_KEYWORD_CONTEXTS, True),
    (("password", "password", "uuid", *_RANDOM_KINDS), _ASSIGNMENT_CONTEXTS, True),
    (("uuid", "number", *_RANDOM_KINDS), _IDENTIFIER_CONTEXTS, False),
    (
        ("uuid", "number", "number", "hex", "upper_hex", *_NAME_KINDS[:3]),
        _NEUTRAL_CONTEXTS,
        False,
    ),
    (_NAME_KINDS, _ASSIGNMENT_CONTEXTS + _SECRET_KEYWORD_CONTEXTS, False),
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic findings in the training schema, half of them labeled as secrets."""

    def choose_by_hash(choices: Sequence[str], salt: str) -> Column:
        index = F.pmod(F.hash("hex", F.lit(salt)), len(choices))
        return F.split(F.lit("\n".join(choices)), "\n")[index]

    cases = [
        F.struct(
            choose_by_hash(kinds, "shape").alias("shape"),
            choose_by_hash(contexts, "around").alias("around"),
            F.lit(label).alias("is_secret"),
        )
        for kinds, contexts, label in _CASES
    ]
    base64 = F.regexp_replace(F.base64(F.unhex("hex")), r"\s|=", "")
    random_df = spark.range(count, numPartitions=2).selectExpr(
        "id", f"sha2(concat({seed}, '/', id), 512) AS hex"
    )
    random_df = random_df.select(
        "hex",
        base64.alias("base64"),
        F.translate(base64, "+/", "").alias("alphanumeric"),
        F.translate("hex", "abcdef", "").alias("digits"),
        (20 + F.pmod(F.hash("hex"), 41)).alias("size"),
        choose_by_hash(
            ("ghp_", "sk-", "sk_live_", "xoxb-", "AIza", "glpat-", "hf_"), "vendor"
        ).alias("vendor"),
        *[
            choose_by_hash(DICTIONARY, name).alias(name)
            for name in ("first", "second", "third")
        ],
        F.inline(
            F.slice(F.array(*cases), (F.col("id") % len(cases) + 1).cast("int"), 1)
        ),
    )
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {expression}"
        for kind, expression in _VALUE_EXPRESSIONS.items()
    )
    path = F.when(F.col("is_secret"), choose_by_hash(_SECRET_PATHS, "path")).otherwise(
        choose_by_hash(_HARMLESS_PATHS, "path")
    )
    return random_df.select(
        F.expr(f"CASE shape {when_clauses} END").alias("candidate"),
        F.substring_index("around", "§", 1).alias("before"),
        F.substring_index("around", "§", -1).alias("after"),
        path.alias("path"),
        "is_secret",
    )
