"""Entry points that run the data quality checks on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstrata.quality import accounting, feeds, lateness, profiles
from airstrata.sources import dataset
from airstrata.sources.files import load_schema


def state_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, nulls and cast failures for each report column."""
    return feeds.count_cast_outcomes(
        dataset.repartitioned_polls(spark, data_dir), load_schema()
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a feed delivered no aircraft."""
    return feeds.find_outages(dataset.polls(spark, data_dir))


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each non-empty snapshot with the previous one from the same feed."""
    return feeds.compute_churn(dataset.polls(spark, data_dir), load_schema())


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed overlap to identify redundant feeds that only consume the rate limit."""
    return feeds.compute_overlap(
        dataset.repartitioned_polls(spark, data_dir), load_schema()
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows rejected by each rule, dropped as duplicates, and kept."""
    return accounting.compute_cleaning_funnel(dataset.bronze_reports(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports with conflicting values."""
    return accounting.find_conflicting_duplicates(
        dataset.bronze_reports(spark, data_dir)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with silver by hour."""
    bronze_df = dataset.bronze_reports(spark, data_dir)
    return accounting.reconcile(bronze_df, dataset.silver_reports(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column per day to detect drift in completeness or value ranges."""
    return profiles.profile_columns(dataset.bronze_reports(spark, data_dir))


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure silver ingestion latency per hour."""
    return lateness.compute_ingestion_latency(dataset.silver_reports(spark, data_dir))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much and for how long late reports changed each gold hour after it closed."""
    return lateness.restatements(dataset.silver_reports(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many reports the cleaning stream would drop at several watermark delays."""
    return lateness.estimate_late_drops(dataset.bronze_reports(spark, data_dir))
