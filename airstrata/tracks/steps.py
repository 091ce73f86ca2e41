"""Analyses of the steps between consecutive reports: position jumps, coverage gaps and daily usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import DAY, HOUR, utc_date
from airstrata.functions.flight import is_airborne
from airstrata.functions.geo import grid_cell
from airstrata.schemas import REPORT_KEY
from airstrata.tracks import track
from airstrata.tracks.track import MAX_GAP_SECONDS, TRACK


def detect_position_jumps(silver_df: DataFrame) -> DataFrame:
    """Return reports whose position is unreachable from the previous report, regardless of the time gap."""
    position_cols = [*REPORT_KEY, "latitude", "longitude"]
    steps_df = TRACK.chain(silver_df.select(*position_cols)).select(
        *position_cols,
        track.step_seconds().alias("elapsed_seconds"),
        track.step_km().alias("distance_km"),
    )
    speed = F.try_divide(F.col("distance_km") * 1000, F.col("elapsed_seconds"))
    jumps_df = steps_df.filter(~track.is_reachable("distance_km", "elapsed_seconds"))
    return jumps_df.withColumn("implied_speed", speed)


def aggregate_coverage_gaps(
    silver_df: DataFrame, gap_threshold_seconds: int = 120, max_gap_seconds: int = HOUR
) -> DataFrame:
    """Return the count and duration of airborne coverage gaps per one-degree grid cell.

    Gaps longer than ``max_gap_seconds`` are treated as unobserved stops rather than coverage gaps.
    """
    steps_df = TRACK.steps(
        silver_df.select(*REPORT_KEY, "latitude", "longitude", "on_ground"),
        max_gap_seconds,
    )
    gap_seconds = track.step_seconds()
    return (
        steps_df.filter(
            is_airborne()
            & is_airborne("previous.on_ground")
            & (gap_seconds > gap_threshold_seconds)
        )
        .groupBy(*grid_cell(1, "previous.latitude", "previous.longitude"))
        .agg(
            F.count("*").alias("gaps"),
            F.count_distinct("icao24").alias("aircraft"),
            F.sum(gap_seconds).alias("total_seconds"),
            F.max(gap_seconds).alias("longest_seconds"),
        )
    )


def aggregate_daily_usage(silver_df: DataFrame) -> DataFrame:
    """Return the tracked airborne and ground seconds per aircraft and UTC day.

    A step counts only if both reports have the same ``on_ground`` value. Steps are split at midnight.
    """
    event_time = F.col("time_position")
    elapsed_seconds = track.step_seconds()
    seconds_before_midnight = F.greatest(
        elapsed_seconds - F.pmod(event_time, DAY), F.lit(0)
    )
    daily_splits = F.stack(
        F.lit(2),
        *(utc_date(event_time), event_time, elapsed_seconds - seconds_before_midnight),
        *(utc_date("previous.time_position"), F.lit(None), seconds_before_midnight),
    )
    on_ground = F.when(
        F.col("on_ground") == F.col("previous.on_ground"), F.col("on_ground")
    )
    return (
        TRACK.steps(silver_df.select(*REPORT_KEY, "on_ground"), MAX_GAP_SECONDS)
        .select(
            "icao24",
            on_ground.alias("on_ground"),
            daily_splits.alias("date", "report_time", "seconds"),
        )
        .filter(F.isnotnull("report_time") | (F.col("seconds") > 0))
        .groupBy("icao24", "date")
        .agg(
            F.count("report_time").alias("reports"),
            F.min("report_time").alias("first_time"),
            F.max("report_time").alias("last_time"),
            F.sum(F.when(is_airborne(), F.col("seconds")).otherwise(0)).alias(
                "airborne_seconds"
            ),
            F.sum(F.when(F.col("on_ground"), F.col("seconds")).otherwise(0)).alias(
                "ground_seconds"
            ),
        )
    )
