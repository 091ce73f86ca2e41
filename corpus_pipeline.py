"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared directory
and read back, so losing an executor only recomputes the current stage. All stages but the last
preserve their input schema, including extra columns, and all accept empty input.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from airstrata.llm import corpus
from airstrata.llm.decontamination import drop_contaminated
from airstrata.llm.frames import stash
from airstrata.llm.packing import assemble_sequences, pack_pieces
from airstrata.llm.quality import drop_low_quality
from airstrata.llm.queries import SEQUENCE_TOKENS, training_pieces
from airstrata.llm.secret_examples import generate_synthetic_findings
from airstrata.llm.secret_scan import redact_secrets, train_classifier
from airstrata.llm.simhash import drop_near_duplicates
from airstrata.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null or empty text. Duplicates are kept or dropped together."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least 80% of a benchmark item's five-word shingles. Rows with null text are kept."""
    return drop_contaminated(
        docs, corpus.benchmark(spark, sf_dir), shingle_words=5, threshold=0.8
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars`` where the text changed. All rows are kept, and nulls stay null."""
    return redact_secrets(
        docs,
        train_classifier(generate_synthetic_findings(spark)),
        length_column="n_chars",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a sequence position. Null text yields one end token."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a dataset directory and return the packed chunks."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus-pipeline"), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
