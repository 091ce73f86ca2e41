"""Backfill, merge, quarantine, retention and compaction jobs for the silver table."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata import schemas
from airstrata.operators import cleaning
from airstrata.session import temporary_defaults
from airstrata.sources.layers import (
    SharedSilver,
    bronze_table,
    partitioned_silver_table,
    silver_table,
    with_date,
)
from airstrata.sources.tables import Table

# Each merge task sorts its input. Reports are ten times larger in memory than on disk, so larger splits spill.
MERGE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

# Maximum number of files (one per day) that a merge task writes. Above this, a second shuffle is cheaper.
_DAYS_PER_TASK = 16


def quarantine_table(path: str) -> Table:
    """Return the table of invalid bronze rows and their rejection reasons."""
    return Table(path, f"{schemas.BRONZE}, reason STRING")


def backfill_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> int:
    """Overwrite silver with the first delivery of each valid bronze report and return the row count."""
    reports_df = cleaning.add_ingestion_timestamp(
        cleaning.keep_first_deliveries(bronze_table(bronze_path).read(spark))
    )
    return (
        partitioned_silver_table(silver_path)
        .write(with_date(reports_df), "overwrite")
        .rows
    )


def merge_into_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, now: datetime | None = None
) -> int:
    """Append valid bronze reports missing from silver and return the inserted row count.

    The merge is insert-only and idempotent, so it is safe to rerun after a replay or a lost
    checkpoint. New rows use ``now`` as their ingestion timestamp, defaulting to the processing time.
    """
    return insert_missing_reports(
        bronze_table(bronze_path).read(spark), silver_path, now
    )


def insert_missing_reports(
    bronze_df: DataFrame, silver_path: str, now: datetime | None = None
) -> int:
    """Merge a bronze DataFrame, such as a micro-batch, into silver. See :func:`merge_into_silver`.

    The missing reports are written without an extra shuffle unless the input spans many days.
    """
    spark = bronze_df.sparkSession
    silver = SharedSilver.at(spark, silver_path)
    with temporary_defaults(spark, MERGE_SETTINGS):
        days = silver.days_of(cleaning.filter_valid_reports(bronze_df))
        new_df = cleaning.find_missing_reports(bronze_df, silver.on_days(spark, days))
        return silver.append(
            cleaning.add_ingestion_timestamp(new_df, now),
            gather=len(days) > _DAYS_PER_TASK,
        )


def quarantine_rejects(
    spark: SparkSession, bronze_path: str, quarantine_path: str
) -> int:
    """Overwrite the quarantine table with all invalid bronze rows and return the row count."""
    rejected_df = cleaning.get_rejected_reports(bronze_table(bronze_path).read(spark))
    return quarantine_table(quarantine_path).write(rejected_df, "overwrite").rows


def replay_quarantine(
    spark: SparkSession,
    quarantine_path: str,
    silver_path: str,
    now: datetime | None = None,
) -> int:
    """Append repairable quarantined reports missing from silver and return the inserted row count."""
    repaired_df = cleaning.repair_reports(quarantine_table(quarantine_path).read(spark))
    return insert_missing_reports(repaired_df, silver_path, now)


def expire_reports(
    spark: SparkSession, silver_path: str, retained_path: str, cutoff: datetime
) -> int:
    """Copy silver without positions older than ``cutoff`` and return the retained row count.

    The result is written to a separate path, so the full history stays intact until its owner drops it.
    """
    if cutoff.tzinfo is None:
        raise ValueError("The cutoff needs a time zone.")
    reports_df = silver_table(silver_path).read(spark)
    retained_df = reports_df.filter(
        F.col("time_position") >= math.ceil(cutoff.timestamp())
    )
    return (
        partitioned_silver_table(retained_path)
        .write(with_date(retained_df), "overwrite")
        .rows
    )


def compact_by_date(
    spark: SparkSession, silver_path: str, compacted_path: str | None = None
) -> int:
    """Compact silver's small files into a few per date partition and return the row count.

    Compacts in place by default. Batch and streaming merges can keep using the table, even if the
    stateful cleaning stream wrote it, and will then read only the affected date partitions.
    """
    reports_df = with_date(silver_table(silver_path).read(spark))
    if compacted_path is None:
        return partitioned_silver_table(silver_path).rewrite(reports_df)
    return partitioned_silver_table(compacted_path).write(reports_df, "overwrite").rows
