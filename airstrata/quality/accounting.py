"""Row count audits, duplicate conflict detection and bronze-to-silver reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import date_and_hour, poll_date
from airstrata.functions.validity import RULES, rejection_reason
from airstrata.operators.cleaning import keep_first_deliveries, filter_valid_reports
from airstrata.operators.lookups import Lookup
from airstrata.schemas import REPORT_COLUMNS, REPORT_KEY, REPORT_VALUES


def compute_cleaning_funnel(bronze_df: DataFrame) -> DataFrame:
    """Count rows rejected by each rule, dropped as duplicates, and kept, per country and poll date."""
    group_cols = ["origin_country", poll_date().alias("poll_date")]
    outcome = F.col("fate")
    classified_df = bronze_df.select(
        *group_cols, F.coalesce(rejection_reason(), F.lit("valid")).alias("fate")
    )
    deduplicated_df = keep_first_deliveries(bronze_df).select(
        *group_cols, F.lit("kept").alias("fate")
    )
    return (
        classified_df.union(deduplicated_df)
        .groupBy("origin_country", "poll_date")
        .agg(
            F.count_if(outcome != "kept").alias("raw_rows"),
            *[F.count_if(outcome == reason).alias(reason) for reason in RULES],
            (F.count_if(outcome == "valid") - F.count_if(outcome == "kept")).alias(
                "duplicates"
            ),
            F.count_if(outcome == "kept").alias("kept"),
        )
    )


def find_conflicting_duplicates(bronze_df: DataFrame) -> DataFrame:
    """Find duplicate reports with conflicting values, for which deduplication loses data.

    A first pass compares only 64-bit hashes to find the few candidate keys. Only rows with those
    keys are then compared column by column.
    """
    valid_df = filter_valid_reports(bronze_df).withColumn("key", F.struct(*REPORT_KEY))
    # Spark's hash skips nulls, including inside arrays, so null positions are hashed separately.
    row_hash = F.xxhash64(
        *REPORT_VALUES, *map(F.isnull, REPORT_VALUES), F.col("sensors").cast("string")
    )
    candidate_keys_df = (
        valid_df.groupBy(*REPORT_KEY)
        .agg((F.min(row_hash) != F.max(row_hash)).alias("varies"))
        .filter("varies")
        .select(F.struct(*REPORT_KEY).alias("key"))
    )
    versions_df = (
        Lookup.of(candidate_keys_df)
        .join(valid_df, ["key"], "semi")
        .groupBy(*REPORT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
    )
    differing_cols = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in REPORT_VALUES
    ]
    return (
        versions_df.groupBy(*REPORT_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
            F.min("first_polled_at").alias("first_polled_at"),
            F.max("last_polled_at").alias("last_polled_at"),
        )
        .filter(F.col("versions") > 1)
    )


def reconcile(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Count bronze-only, silver-only, matching and mismatched reports per hour."""
    values = F.struct(*REPORT_VALUES)
    source_df = filter_valid_reports(bronze_df).select(
        *REPORT_KEY, values.alias("in_bronze"), "polled_at"
    )
    target_df = silver_df.select(*REPORT_KEY, values.alias("in_silver"))
    bronze_values = F.col("in_bronze")
    silver_values = F.col("in_silver")
    # A single aggregation selects the first delivery and matches it to the silver report.
    return (
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy(*REPORT_KEY)
        .agg(
            F.min_by(bronze_values, "polled_at").alias("in_bronze"),
            F.first(silver_values, ignorenulls=True).alias("in_silver"),
        )
        .groupBy(*date_and_hour("time_position"))
        .agg(
            F.count_if(silver_values.isNull()).alias("only_bronze"),
            F.count_if(bronze_values.isNull()).alias("only_silver"),
            F.count_if(bronze_values == silver_values).alias("agreeing"),
            F.count_if(bronze_values != silver_values).alias("differing"),
        )
    )
