"""Resample tracks to fixed intervals, by interpolation or as point-in-time snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import MINUTE, period_start
from airstrata.functions.values import finite_or_null
from airstrata.operators.selection import first_per_key
from airstrata.schemas import REPORT_KEY
from airstrata.tracks import track
from airstrata.tracks.track import MAX_GAP_SECONDS, TRACK


def resample(
    silver_df: DataFrame, interval_seconds: int = MINUTE, max_gap_seconds: int = 300
) -> DataFrame:
    """Return each aircraft's position at every multiple of ``interval_seconds`` while it was tracked.

    Positions are linearly interpolated between reports at most ``max_gap_seconds`` apart, taking the
    shorter path across the antimeridian. If reports share a position time, the last one is used.
    """
    points_df = silver_df.select(
        *REPORT_KEY,
        "latitude",
        "longitude",
        finite_or_null("baro_altitude").alias("baro_altitude"),
    )
    event_time = F.col("time_position")
    previous = F.col("previous")
    is_interpolated = F.col("grid_time") < event_time
    fraction = (F.col("grid_time") - previous["time_position"]) / track.step_seconds()

    def interpolate(col_name: str) -> Column:
        return previous[col_name] + (F.col(col_name) - previous[col_name]) * fraction

    longitude_delta = _wrap_degrees(F.col("longitude") - previous["longitude"])
    estimates = {
        "latitude": interpolate("latitude"),
        "longitude": _wrap_degrees(previous["longitude"] + longitude_delta * fraction),
        "baro_altitude": interpolate("baro_altitude"),
    }
    grid_times = _explode_time_grid(
        F.coalesce(previous["time_position"] + 1, event_time),
        event_time,
        interval_seconds,
    )
    return (
        TRACK.steps(points_df, max_gap_seconds, last_per_second=True)
        .withColumn("grid_time", grid_times)
        .select(
            "icao24",
            "grid_time",
            *[
                F.when(is_interpolated, estimates[name])
                .otherwise(F.col(name))
                .alias(name)
                for name in estimates
            ],
            is_interpolated.alias("interpolated"),
        )
    )


def build_point_in_time_snapshots(
    silver_df: DataFrame,
    interval_seconds: int = 300,
    ttl_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Return each aircraft's latest report among those ingested by each multiple of ``interval_seconds``.

    A report expires ``ttl_seconds`` after its position time, so it is exploded directly into
    the few snapshots in which it is visible, avoiding a range join.
    """
    event_time = F.col("time_position")
    ingestion_time = F.ceil(F.unix_micros("ingestion_timestamp") / 1_000_000)
    candidates_df = silver_df.select(
        _explode_time_grid(
            F.greatest(event_time, ingestion_time),
            event_time + ttl_seconds - 1,
            interval_seconds,
        ).alias("snapshot_time"),
        *REPORT_KEY,
        "callsign",
        "latitude",
        "longitude",
        "baro_altitude",
        "on_ground",
    )
    latest_first = [event_time.desc(), F.desc_nulls_last("last_contact")]
    return first_per_key(candidates_df, ["snapshot_time", "icao24"], latest_first)


def _explode_time_grid(start: Column, end: Column, interval_seconds: int) -> Column:
    """Generate one row per multiple of ``interval_seconds`` in [``start``, ``end``], or no rows if there are none."""
    grid_start = period_start(start + (interval_seconds - 1), interval_seconds)
    return F.explode(
        F.when(grid_start <= end, F.sequence(grid_start, end, F.lit(interval_seconds)))
    )


def _wrap_degrees(degrees: Column) -> Column:
    """Wrap an angle to [-180, 180], leaving values already in that range exactly as they are."""
    return (
        F.when(degrees > 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )
