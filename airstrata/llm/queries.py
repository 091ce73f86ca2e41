"""Queries that run the text operators with production settings on the full tables in a dataset directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import corpus, language_model, quality
from airstrata.llm.decontamination import find_contamination
from airstrata.llm.frames import to_utf8_bytes
from airstrata.llm.license_scan import scan_licenses
from airstrata.llm.packing import pack_pieces
from airstrata.llm.secret_examples import generate_synthetic_findings
from airstrata.llm.secret_scan import scan_secrets, train_classifier
from airstrata.llm.sharding import shard_rows
from airstrata.llm.simhash import cluster_near_duplicates
from airstrata.llm.site_style import extract_main_text
from airstrata.llm.substring_dedup import remove_duplicate_substrings
from airstrata.llm.tokens import tokenize_in_pieces

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return tokenize_in_pieces(documents, tokenizer_file, SEQUENCE_TOKENS, by_word=True)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards with equal row counts."""
    return shard_rows(
        corpus.documents(spark, data_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (F.length(to_utf8_bytes()).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and report removal statistics per document."""
    n_bytes = F.length(to_utf8_bytes()).cast("bigint")
    return remove_duplicate_substrings(
        corpus.documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics for each document and flag whether it passes the quality rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    is_repetitive = 100 * F.col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < quality.MIN_WORDS) | is_repetitive
    evaluated_df = quality.evaluate_quality(
        corpus.documents(spark, data_dir), measures=measures
    )
    return evaluated_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate credentials and classify each as a secret or a false positive."""
    return scan_secrets(
        corpus.documents(spark, data_dir),
        train_classifier(generate_synthetic_findings(spark)),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices and report how they differ from the canonical text."""
    diffs = F.transform(
        "differences", lambda diff: F.concat_ws(" -> ", diff["expected"], diff["found"])
    )
    notices_df = scan_licenses(corpus.documents(spark, data_dir))
    return notices_df.withColumn("differences", F.array_join(diffs, "; "))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into as few sequences of 2048 tokens as possible."""
    pieces = training_pieces(corpus.documents(spark, data_dir))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on a 6/7 split of the documents, then score all documents."""
    documents = corpus.documents(spark, data_dir)
    model = language_model.train(documents.filter(~_is_held_out()))
    return language_model.score(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(corpus.documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(corpus.pages(spark, data_dir))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items leaked by each document."""
    return find_contamination(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
