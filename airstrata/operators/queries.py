"""Individual bronze, silver and gold transformations, run on a dataset directory without writing output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions import validity
from airstrata.operators import cleaning, decoding, rollup
from airstrata.schemas import REPORT_KEY
from airstrata.sources import dataset


def poll_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each poll as ok, empty, rate-limited or failed, and count its states."""
    return decoding.classify_polls(dataset.polls(spark, data_dir)).drop("polled_at")


def snapshot_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode poll responses into state vectors and count the values in each."""
    vectors = decoding.explode_states(dataset.polls(spark, data_dir))
    values = F.col("vector").cast("array<variant>")
    return vectors.select("poll_id", "state_index", F.size(values).alias("value_count"))


def state_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each state vector into a typed report with the ID of its source poll."""
    return decoding.decode_polls(dataset.polls(spark, data_dir))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the bronze rows that have an address, a position and a position timestamp."""
    return dataset.bronze_reports(spark, data_dir).filter(
        validity.has_required_fields()
    )


def valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the bronze rows whose latitude and longitude are within the valid range."""
    return dataset.bronze_reports(spark, data_dir).filter(validity.valid_coordinates())


def valid_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the bronze rows whose altitude is not negative."""
    return dataset.bronze_reports(spark, data_dir).filter(validity.valid_altitude())


def valid_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the bronze rows whose address is six hex digits."""
    return dataset.bronze_reports(spark, data_dir).filter(validity.valid_address())


def dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze reports, keeping the earliest valid record of each and its poll timestamp."""
    return cleaning.keep_first_deliveries(dataset.bronze_reports(spark, data_dir))


def enriched_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each silver report with horizontal speed, UTC time fields, flight phase and flags."""
    reports = dataset.silver_reports(spark, data_dir)
    enriched = rollup.enrich_reports(reports)
    derived_columns = [name for name in enriched.columns if name not in reports.columns]
    return enriched.select(*REPORT_KEY, "origin_country", *derived_columns)


def hourly_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic volume, altitude and speed by country and hour."""
    return rollup.hourly_country_stats(dataset.silver_reports(spark, data_dir))
