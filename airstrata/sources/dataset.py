"""Readers for the input dataset, which has one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstrata import schemas
from airstrata.operators.decoding import repartition_polls


def location(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(location(data_dir, table_name))


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses from the position source."""
    return _read(spark, data_dir, "polls", schemas.POLLS)


def repartitioned_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read :func:`polls`, repartitioned to use all available cores."""
    return repartition_polls(polls(spark, data_dir))


def bronze_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded, uncleaned reports with their poll timestamps."""
    return _read(
        spark, data_dir, "bronze_reports", f"{schemas.REPORT}, polled_at TIMESTAMP"
    )


def silver_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned reports."""
    return _read(spark, data_dir, "silver_reports", schemas.SILVER)


def airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airfield reference table."""
    return _read(spark, data_dir, "airfields", schemas.AIRFIELDS)


def airspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reference table of monitored airspaces."""
    return _read(spark, data_dir, "airspaces", schemas.AIRSPACES)
