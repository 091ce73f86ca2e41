"""Late-arriving data metrics: ingestion latency, gold restatements and watermark drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    date_and_hour,
    epoch_seconds,
    period_start,
)
from airstrata.operators.cleaning import keep_first_deliveries, filter_valid_reports
from airstrata.operators.quantiles import cumulative_histogram, exact_quantile
from airstrata.operators.watermarks import max_allowed_event_time
from airstrata.workspace import materialize

GOLD_REFRESH_SECONDS = 300
TRIGGER_SECONDS = 10

LATENESS_THRESHOLDS = (MINUTE, 5 * MINUTE, 15 * MINUTE, HOUR, 6 * HOUR, DAY)


def compute_ingestion_latency(
    silver_df: DataFrame, late_threshold_seconds: int = GOLD_REFRESH_SECONDS
) -> DataFrame:
    """Compute exact latency percentiles per ingestion hour, in seconds from last contact to silver.

    By default, a report is late if its latency exceeds the gold refresh interval.
    """
    ingested_at = epoch_seconds("ingestion_timestamp")
    group_cols = ["date", "hour"]
    latency_df = silver_df.filter(F.isnotnull("last_contact")).select(
        *date_and_hour(ingested_at), (ingested_at - F.col("last_contact")).alias("lag")
    )
    late_count = F.when(
        F.col("lag") > late_threshold_seconds, F.col("occurrences")
    ).otherwise(0)
    return (
        cumulative_histogram(latency_df, group_cols, "lag")
        .groupBy(*group_cols)
        .agg(
            F.sum("occurrences").alias("reports"),
            *[
                exact_quantile("lag", percentile).alias(f"p{percentile}_lag")
                for percentile in (50, 95, 99)
            ],
            F.max("lag").alias("max_lag"),
            F.sum(late_count).alias("late_reports"),
        )
    )


def restatements(
    silver_df: DataFrame, refresh_seconds: int = GOLD_REFRESH_SECONDS
) -> DataFrame:
    """Measure how much and for how long late reports changed each gold hour after it closed.

    An hour closes at the first refresh after it ends, and ``reports_at_close`` is its report count at
    that point. ``restatements`` counts later refreshes that changed it. ``settled_after`` is the seconds
    from the end of the hour to the last refresh that changed it, which tells consumers how long to wait.
    """
    hour_start = F.col("hour_start")
    delay = F.col("delay")
    next_refresh = (
        period_start(epoch_seconds("ingestion_timestamp"), refresh_seconds)
        + refresh_seconds
    )
    return (
        silver_df.filter(F.isnotnull("last_contact"))
        .withColumn("hour_start", period_start("last_contact", HOUR))
        .groupBy(hour_start, (next_refresh - hour_start - HOUR).alias("delay"))
        .agg(F.count("*").alias("reports"))
        .groupBy(*date_and_hour(hour_start))
        .agg(
            F.sum("reports").alias("reports"),
            _sum_reports_if(delay <= refresh_seconds).alias("reports_at_close"),
            F.count_if(delay > refresh_seconds).alias("restatements"),
            F.greatest(F.max(delay), F.lit(0)).alias("settled_after"),
        )
    )


def estimate_late_drops(
    bronze_df: DataFrame,
    thresholds: Sequence[int] = LATENESS_THRESHOLDS,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Compute an upper bound on the reports the cleaning stream would drop at each lateness threshold.

    A report may be dropped if, on first delivery, its event time is at least the threshold behind
    the maximum plausible event time of all earlier micro-batches.
    """
    trigger = period_start(epoch_seconds("polled_at"), trigger_seconds).alias("trigger")
    arrivals_df = (
        keep_first_deliveries(bronze_df)
        .groupBy(trigger, "time_position")
        .agg(F.count("*").alias("reports"))
    )
    plausible_event_time = F.when(
        F.col("time_position") <= max_allowed_event_time("polled_at"),
        F.col("time_position"),
    )
    max_event_times_df = materialize(
        filter_valid_reports(bronze_df)
        .groupBy(trigger)
        .agg(F.max(plausible_event_time).alias("newest"))
    )
    lateness = F.col("newest_before") - F.col("time_position")
    drop_counts = [
        F.struct(
            F.lit(seconds).alias("lateness_seconds"),
            _sum_reports_if(lateness >= seconds).alias("lost_reports"),
        )
        for seconds in thresholds
    ]
    return (
        arrivals_df.join(_max_event_time_before_trigger(max_event_times_df), "trigger")
        .agg(
            F.array(*drop_counts).alias("losses"),
            F.zeroifnull(F.sum("reports")).alias("reports"),
        )
        .select(F.inline("losses"), "reports")
        .withColumn("lost_share", F.try_divide("lost_reports", "reports"))
    )


def _max_event_time_before_trigger(max_event_times_df: DataFrame) -> DataFrame:
    """Return the maximum event time across all earlier triggers for each ``trigger``.

    The running maximum is computed within each day, then across a table with one row per day.
    """
    triggers_df = max_event_times_df.withColumn("day", period_start("trigger", DAY))
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    days_df = (
        triggers_df.groupBy("day")
        .agg(F.max("newest").alias("newest"))
        .select(
            "day",
            F.max("newest")
            .over(preceding_window.orderBy("day"))
            .alias("on_earlier_days"),
        )
    )
    same_day_max = F.max("newest").over(
        preceding_window.partitionBy("day").orderBy("trigger")
    )
    running_max = F.greatest(same_day_max, "on_earlier_days")
    return triggers_df.join(days_df, "day").select(
        "trigger", running_max.alias("newest_before")
    )


def _sum_reports_if(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("reports"))))
