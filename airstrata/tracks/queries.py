"""Entry points that run the track analyses on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstrata.sources.dataset import silver_reports
from airstrata.tracks import (
    encounters,
    episodes,
    legs,
    resampling,
    simplification,
    steps,
)


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's reports into legs, with duration, distance and maximum altitude."""
    return legs.summarize_legs(silver_reports(spark, data_dir))


def phase_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive reports into climb, level flight and descent segments."""
    return episodes.segment_flight_phases(silver_reports(spark, data_dir))


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each period in which an aircraft sent an emergency squawk."""
    return episodes.detect_emergency_episodes(silver_reports(spark, data_dir))


def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each aircraft's callsign history with validity periods."""
    return episodes.build_callsign_history(silver_reports(spark, data_dir))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect aircraft that fly full circles, a sign of congestion before landing."""
    return episodes.detect_holding_patterns(silver_reports(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag positions that the aircraft cannot have reached from its previous report."""
    return steps.detect_position_jumps(silver_reports(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the location and duration of coverage gaps for airborne aircraft."""
    return steps.aggregate_coverage_gaps(silver_reports(spark, data_dir))


def aircraft_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each aircraft was tracked in the air and on the ground each day."""
    return steps.aggregate_daily_usage(silver_reports(spark, data_dir))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track to one-minute intervals by interpolating between reports."""
    return resampling.resample(silver_reports(spark, data_dir))


def traffic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time traffic snapshots at five-minute intervals."""
    return resampling.build_point_in_time_snapshots(silver_reports(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for maps and storage with a tolerance of 500 metres."""
    return simplification.simplify(silver_reports(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airborne aircraft that came within five nautical miles horizontally and 300 metres vertically."""
    return encounters.aggregate_daily_encounters(silver_reports(spark, data_dir))
