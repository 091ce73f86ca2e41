"""Detect credentials in text: high-recall regexes extract candidates and a random forest classifies them.

The classifier follows Saha et al., "Secrets in source code: reducing false positives using machine
learning" (2020). Features include candidate length, character class transition rates, dictionary word
coverage, the document path and the surrounding words. Scanning uses only native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.llm.forest import Forest, fit_forest
from airstrata.llm.frames import text_of, unwrap_row, wrap_row
from airstrata.workspace import materialize_with_metrics

REDACTED = "[REDACTED]"

# Words that are common in identifiers, paths and placeholders but unlikely in random strings.
DICTIONARY = """
    access account admin api app auth base build cache change check client code config connection content
    create data default demo dev dummy empty enter env error example factory false field file find from get
    handler here host image index input insert internal item key lib list load local log main manager message
    model name new none not null number object optional page password path placeholder private project public
    read redacted replace request required response sample secret server service session set setting src store
    string system test text the this time todo token true type update url user util value version view with
    xxx your
""".split()
# Keyword patterns that indicate a credential, a harmless identifier, or a sample or config path.
_SECRET_WORDS = "secret|token|passw|passphrase|pwd|credential|bearer|auth|private|key"
_HARMLESS_WORDS = (
    "sha\\d*|md5|hash|checksum|digest|integrity|commit|revision|etag|uuid|guid|id|fingerprint|public|example"
    "|order|card|serial|version"
)
_SAMPLE_PATHS = "test|spec|example|sample|fixture|mock|docs?\\b|readme|lock"
_CONFIG_PATHS = (
    "env\\b|conf|settings|credential|secret|deploy|\\.(ya?ml|ini|properties|pem)$"
)

_CONTEXT_CHARS = 80
_TOKEN_CHAR = r"[\w+/-]"
_KNOWN_SECRET_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]{16,}+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
        # The password in a URL.
        r"(?<=:)(?<=://[\w.-]{1,32}:)[^\s@/]{4,}+(?=@)",
    ]
)
# A long token with a digit or a lowercase-to-uppercase transition, which rules out ordinary words.
_LONG_TOKEN_PATTERN = rf"(?={_TOKEN_CHAR}{{16}})(?={_TOKEN_CHAR}*?(?:\d|[a-z][A-Z])){_TOKEN_CHAR}++(?:==?(?![\w\"']))?"
# The text between a credential-like name and its value. The previous match may have consumed the operator.
_SECRET_NAME_PATTERN = "(?i:password|passwd|pwd|secret|token|key)"
_OPERATOR_PATTERN = r"""["']?[ \t]*+[=:]"""
_ASSIGNMENT_PATTERN = rf"""(?:(?<=\w)(?={_OPERATOR_PATTERN})(?<={_SECRET_NAME_PATTERN}){_OPERATOR_PATTERN}|(?<=[=:])(?<={_SECRET_NAME_PATTERN}["']?[=:]))[ \t]*+["']??"""
# A lookbehind cannot match unbounded whitespace, so group 1 captures the assignment. The rest is the candidate.
CANDIDATE_PATTERN = rf"""({_ASSIGNMENT_PATTERN})(?:{_KNOWN_SECRET_PATTERN}|[^\s"',;]{{6,}}+)|(?<!{_TOKEN_CHAR})(?:{_KNOWN_SECRET_PATTERN}|{_LONG_TOKEN_PATTERN})"""
# Any text containing a candidate matches one of these. Each is anchored on an uppercase letter, digit or
# assignment operator, so the prefilter rejects most characters with a single check.
_PREFILTER_ALTERNATIVES = [
    r"(?<=-----B|eyJ)",
    r"(?<=:)//",
    rf"""(?<=[=:])(?<=(?:{_SECRET_NAME_PATTERN}|["' \t])[=:])""",
    rf"(?<=\d|[a-z][A-Z]){_TOKEN_CHAR}*+(?<={_TOKEN_CHAR}{{16}})",
]
PREFILTER_PATTERN = rf"[0-9A-Z=:](?:{'|'.join(_PREFILTER_ALTERNATIVES)})"


def extract_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build the feature struct from a candidate, its surrounding text and the document path."""
    length = F.length(candidate)

    def normalize_by_length(count: Column) -> Column:
        return count / F.greatest(length, F.lit(1))

    def coverage(pattern: str) -> Column:
        return normalize_by_length(
            length - F.length(F.regexp_replace(candidate, pattern, ""))
        )

    def match_rate(pattern: str) -> Column:
        return normalize_by_length(F.regexp_count(candidate, F.lit(pattern)))

    # Collapse alignment whitespace so it cannot push the config key out of the context window.
    unpadded = F.regexp_replace(before, r"[ \t]{2,}+", " ")
    prefix = F.substring_index(F.right(unpadded, F.lit(_CONTEXT_CHARS)), "\n", -1)
    suffix = F.substring_index(F.left(after, F.lit(_CONTEXT_CHARS)), "\n", 1)
    words_before = F.substring_index(_normalize_words(prefix), " ", -3)
    words_after = F.substring_index(_normalize_words(suffix), " ", 3)
    features = {
        "length": length,
        "class_changes": match_rate(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"
        ),
        "digit_changes": match_rate(r"\d(?=\D)|\D(?=\d)"),
        "case_changes": match_rate("[a-z](?=[A-Z])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": coverage(r"\d"),
        "separators": coverage(r"[-_./]"),
        "dictionary_coverage": coverage(
            "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "in_sample_path": F.lower(path).rlike(_SAMPLE_PATHS),
        "in_settings_path": F.lower(path).rlike(_CONFIG_PATHS),
        "is_assigned": prefix.rlike(r"""[=:]\s*["']?$"""),
        "secret_word_before": words_before.rlike(_SECRET_WORDS)
        | prefix.rlike(r"://[\w.-]+:$"),
        "secret_word_after": words_after.rlike(_SECRET_WORDS),
        "harmless_word_near": F.concat_ws(" ", words_before, words_after).rlike(
            rf"\b({_HARMLESS_WORDS})\b"
        ),
    }
    return F.struct(
        *[value.cast("double").alias(name) for name, value in features.items()]
    )


def train_classifier(
    findings: DataFrame,
    max_examples: int = 50_000,
    trees: int = 24,
    depth: int = 9,
    seed: int = 0,
) -> Forest:
    """Fit a random forest on labeled findings: ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``.

    Uses a random sample of about ``max_examples`` rows. Unlabeled rows are dropped, and other nulls are
    treated as empty strings. Raises ``ValueError`` unless both classes are present.
    """
    labeled_df = findings.dropna(subset="is_secret")
    sample_df = labeled_df.sample(
        min(max_examples / max(labeled_df.count(), 1), 1.0), seed
    )
    features = extract_features(*map(text_of, ("candidate", "before", "after", "path")))
    train_df = sample_df.select(
        features.alias("features"), F.col("is_secret").cast("double").alias("label")
    )
    train_df, metrics = materialize_with_metrics(
        train_df.select("features.*", "label"), share=F.avg("label")
    )
    if metrics["share"] in (None, 0, 1):
        raise ValueError("Training needs both true and false findings.")
    return fit_forest(train_df, train_df.columns[:-1], trees, depth, seed)


def scan_secrets(
    documents: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Return one row per candidate with ``doc_id``, ``start``, ``length``, ``probability`` and ``is_secret``.

    ``start`` is a zero-based character offset into ``text``. The candidate strings are not returned.

    Null text yields no candidates, and a null or missing path is treated as empty. Rows are scanned independently,
    including those with null or duplicate ids. Other columns are ignored. Empty input gives empty output.
    """
    scored_df = _score_candidates(documents, forest, path_column).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    lengths = {
        name: F.transform(name, lambda part: F.length(part).cast("bigint"))
        for name in ("candidates", "gaps")
    }
    lengths_df = scored_df.withColumns(lengths).withColumn(
        "route", F.xxhash64("row.doc_id", "gaps")
    )
    exploded_df = lengths_df.select(
        "row.doc_id",
        "route",
        "serial",
        F.posexplode(F.arrays_zip("candidates", "gaps", "probabilities")),
    )
    length = F.col("col.candidates")
    probability = F.col("col.probabilities")
    # A retried task may generate different ``serial`` values, so they must not be part of the shuffle key.
    candidates_df = exploded_df.filter(length.isNotNull()).repartition("route")
    end = F.sum(F.col("col.gaps") + length).over(
        Window.partitionBy("route", "serial").orderBy("pos")
    )
    return candidates_df.select(
        "doc_id",
        (end - length).alias("start"),
        length.alias("length"),
        probability.alias("probability"),
        (probability >= threshold).alias("is_secret"),
    )


def redact_secrets(
    documents: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    path_column: str = "source",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the secrets that :func:`scan_secrets` detects in ``text`` with :data:`REDACTED`, without a shuffle.

    If given, ``length_column`` is updated to the new character count for redacted rows. All rows and other
    columns are preserved, and null text stays null.
    """
    replacements = F.zip_with(
        "candidates",
        "probabilities",
        lambda candidate, prob: F.when(prob < threshold, candidate).otherwise(REDACTED),
    )
    redacted = F.array_join(
        F.zip_with(
            "gaps", replacements, lambda gap, value: F.concat_ws("", gap, value)
        ),
        "",
    )
    row = F.col("row").withField("text", F.coalesce("mended", "row.text"))
    if length_column:
        length = F.when(F.col("mended") != F.col("row.text"), F.length("mended"))
        row = row.withField(
            length_column, length.otherwise(F.col("row")[length_column])
        )
    return unwrap_row(
        _score_candidates(documents, forest, path_column)
        .withColumn("mended", redacted)
        .withColumn("row", row)
    )


def _score_candidates(
    documents: DataFrame, forest: Forest, path_column: str
) -> DataFrame:
    """Return each ``row`` with its ``candidates``, ``probabilities`` and surrounding text (``gaps``).

    ``gaps`` is null for rows with no candidates.
    """
    path = text_of(path_column) if path_column in documents.columns else F.lit("")
    matches = F.when(
        text_of().rlike(PREFILTER_PATTERN),
        F.regexp_extract_all(text_of(), F.lit(CANDIDATE_PATTERN), 0),
    )
    matches_df = wrap_row(documents, matches=matches.otherwise(F.array()), path=path)
    has_match = F.size("matches") > 0
    assignments = F.when(
        has_match, F.regexp_extract_all("row.text", F.lit(CANDIDATE_PATTERN), 1)
    ).otherwise(F.array())
    candidates = F.zip_with(
        "matches",
        "assignments",
        lambda match, prefix: F.substr(match, F.length(prefix) + 1),
    )
    contexts = F.zip_with(
        F.split("row.text", CANDIDATE_PATTERN),
        "assignments",
        lambda gap, prefix: F.concat_ws("", gap, prefix),
    )
    gaps = F.col("gaps")
    features = F.transform(
        "candidates",
        lambda value, i: extract_features(value, gaps[i], gaps[i + 1], F.col("path")),
    )
    return (
        matches_df.withColumn("assignments", assignments)
        .withColumns({"candidates": candidates, "gaps": F.when(has_match, contexts)})
        .withColumn("features", features)
        .withColumn(
            "probabilities",
            F.expr(f"transform(features, seen -> {forest.probability_sql('seen')})"),
        )
    )


def _normalize_words(text: Column) -> Column:
    """Normalize text to lowercase words separated by single spaces, splitting camelCase identifiers."""
    return F.trim(
        F.lower(F.regexp_replace(text, r"[^\p{L}\d]+|(?<=[a-z])(?=[A-Z])", " "))
    )
