"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm.corpus import DOCUMENTS_SCHEMA
from tests.builders import frame

SYLLABLES = "ba ko ri tu ne sa lé mo ßi du pa ge wo fi".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key doc origin bytes result repeats serial place lane lot ends first salt group fingerprint "
    "verdict data path gaps candidates features probabilities mended layout site minima odd.name"
).split()


def random_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
        for doc_id, text in rows
    ]
    return frame(spark, records, DOCUMENTS_SCHEMA).repartition(num_partitions, "doc_id")


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, duplicate texts and rows, and an ID shared by two texts."""
    return [
        (1, random_text(1)),
        (2, random_text(1)),
        (3, None),
        (4, ""),
        (5, " \t\n\x0b\x0c\r"),
        (6, random_text(6, 40_000)),
        (7, random_text(7)),
        (7, random_text(7)),
        (8, random_text(8)),
        (8, random_text(9)),
        (None, random_text(10)),
        (None, None),
        (-(2**63), "Zwei WÖRTER \x00 𝄞\x1f"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, edge_case_rows()))


def assert_input_columns_preserved(result_df: DataFrame) -> None:
    assert {
        row[name] for row in result_df.collect() for name in CONFLICTING_COLUMNS
    } == {"mine"}


def sorted_rows(rows: Iterable) -> list:
    return sorted(map(tuple, rows), key=repr)
