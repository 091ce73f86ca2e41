"""Readers for the text tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstrata.sources import storage
from airstrata.sources.dataset import location

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def _read_table(
    spark: SparkSession, data_dir: str, table: str, partition_key: str
) -> DataFrame:
    """Read a table, repartitioning by ``partition_key`` if it is too small to give every core an input split."""
    path = location(data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    needs_repartition = (
        storage.size_in_bytes(spark, path) < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism, partition_key) if needs_repartition else df


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return _read_table(spark, data_dir, "documents", "doc_id")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return _read_table(spark, data_dir, "pages", "page_id")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return spark.read.parquet(location(data_dir, "benchmark"))
