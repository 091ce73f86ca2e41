"""Entry points that run the batch jobs on a dataset directory.

Each function writes its tables to a new run directory, leaves the dataset unchanged, and returns
the result as read back from storage.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.operators.cleaning import find_missing_reports
from airstrata.operators.rollup import GOLD_INPUTS
from airstrata.plans import aircraft_state, bronze, gold, silver
from airstrata.plans.lake import load_lake, rebuild_lake
from airstrata.schemas import REPORT_COLUMNS
from airstrata.sources import dataset
from airstrata.sources.layers import (
    Lake,
    bronze_table,
    partitioned_silver_table,
    gold_table,
    silver_table,
)
from airstrata.workspace import materialize, new_run_dir

RETENTION_CUTOFF = datetime(2025, 12, 29, 12, 30, tzinfo=UTC)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw poll responses into typed reports and append them to an empty bronze table."""
    bronze_path = new_run_dir(spark, "bronze")
    bronze.ingest_polls(spark, dataset.location(data_dir, "polls"), bronze_path)
    return bronze_table(bronze_path).read_or_empty(spark).select(*REPORT_COLUMNS)


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows with their rejection reason for inspection and replay."""
    path = new_run_dir(spark, "quarantine")
    silver.quarantine_rejects(spark, dataset.location(data_dir, "bronze_reports"), path)
    return (
        silver.quarantine_table(path)
        .read(spark)
        .select(*REPORT_COLUMNS, "polled_at", "reason")
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver, replay repairable quarantined rows, and return the recovered reports."""
    bronze_path = dataset.location(data_dir, "bronze_reports")
    run_dir = new_run_dir(spark, "repair")
    silver_path = f"{run_dir}/silver"
    quarantine_path = f"{run_dir}/quarantine"
    silver.backfill_silver(spark, bronze_path, silver_path)
    silver.quarantine_rejects(spark, bronze_path, quarantine_path)
    now = datetime.now(UTC)
    silver.replay_quarantine(spark, quarantine_path, silver_path, now)
    recovered_df = (
        silver_table(silver_path)
        .read(spark)
        .filter(F.col("ingestion_timestamp") == now)
    )
    return recovered_df.select(*REPORT_COLUMNS)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all of bronze, keeping the first delivery of each report."""
    silver_path = new_run_dir(spark, "silver")
    silver.backfill_silver(
        spark, dataset.location(data_dir, "bronze_reports"), silver_path
    )
    return silver_table(silver_path).read(spark)


def silver_merge_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into a copy of silver; ``inserted`` flags the new reports."""
    table = silver_table(new_run_dir(spark, "silver"))
    now = datetime.now(UTC)
    table.write(dataset.silver_reports(spark, data_dir))
    silver.merge_into_silver(
        spark, dataset.location(data_dir, "bronze_reports"), table.path, now
    )
    return table.read(spark).withColumn(
        "inserted", F.col("ingestion_timestamp") == F.lit(now)
    )


def silver_partition_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver into a few files per day and return statistics for each date partition."""
    path = new_run_dir(spark, "silver-by-date")
    silver.compact_by_date(spark, dataset.location(data_dir, "silver_reports"), path)
    compacted_df = partitioned_silver_table(path).read(spark)
    return (
        compacted_df.groupBy(
            "date", "icao24", F.col("_metadata.file_name").alias("file")
        )
        .agg(
            F.count("*").alias("reports"),
            F.min("last_contact").alias("first_contact"),
            F.max("last_contact").alias("final_contact"),
        )
        .groupBy("date")
        .agg(
            F.sum("reports").alias("reports"),
            F.count_distinct("icao24").alias("aircraft"),
            F.min("first_contact").alias("first_contact"),
            F.max("final_contact").alias("final_contact"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the gold table with hourly country statistics for all silver reports."""
    gold_path = new_run_dir(spark, "gold")
    gold.refresh_gold(spark, dataset.location(data_dir, "silver_reports"), gold_path)
    return gold_table(gold_path).read(spark)


def gold_refresh_after_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Build gold, expire reports older than ``cutoff``, and refresh gold to drop the expired hours."""
    lake = Lake.under(new_run_dir(spark, "retention"))
    history_path = dataset.location(data_dir, "silver_reports")
    gold.refresh_gold(spark, history_path, lake.gold)
    silver.expire_reports(spark, history_path, lake.silver, cutoff)
    gold.refresh_gold(spark, lake.silver, lake.gold)
    return gold_table(lake.gold).read(spark)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and refresh it incrementally from bronze; ``rewritten`` flags the affected hours."""
    table = gold_table(new_run_dir(spark, "gold"))
    existing_df = dataset.silver_reports(spark, data_dir)
    gold.refresh_gold(spark, dataset.location(data_dir, "silver_reports"), table.path)
    new_df = find_missing_reports(dataset.bronze_reports(spark, data_dir), existing_df)
    affected_partitions = gold.recompute_hour_partitions(
        existing_df, materialize(new_df.select(*GOLD_INPUTS)), table.path
    )
    return table.read(spark).withColumn(
        "rewritten", table.in_partitions(affected_partitions)
    )


def polls_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw poll responses through all layers and return the hourly country statistics."""
    lake = Lake.under(new_run_dir(spark, "lake"))
    load_lake(spark, dataset.location(data_dir, "polls"), lake)
    return gold_table(lake.gold).read(spark)


def bronze_to_gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from bronze."""
    lake = Lake.under(new_run_dir(spark, "rebuild"))
    rebuild_lake(
        spark, replace(lake, bronze=dataset.location(data_dir, "bronze_reports"))
    )
    return gold_table(lake.gold).read(spark)


def aircraft_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state table from silver and upsert bronze; ``outcome`` is each row's upsert result."""
    path = new_run_dir(spark, "aircraft-state")
    aircraft_state.build_state(
        spark, dataset.location(data_dir, "silver_reports"), path
    )
    changes_df = aircraft_state.upsert_state(
        spark, dataset.location(data_dir, "bronze_reports"), path
    )
    states_df = (
        aircraft_state.state_table(path)
        .read(spark)
        .select(*aircraft_state.STATE_COLUMNS)
    )
    return states_df.join(changes_df, "icao24", "left").fillna({"outcome": "unchanged"})
