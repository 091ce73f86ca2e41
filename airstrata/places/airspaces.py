"""Traffic inside monitored airspaces."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import HOUR, MINUTE, date_and_hour, minute_bitmask
from airstrata.functions.flight import is_airborne
from airstrata.functions.values import is_finite
from airstrata.operators.polygons import PolygonIndex
from airstrata.schemas import REPORT_KEY
from airstrata.tracks import track
from airstrata.tracks.track import MAX_GAP_SECONDS, TRACK

_POSITION_COLUMNS = ("latitude", "longitude", "baro_altitude")


def join_airspaces(
    reports: DataFrame, airspaces: DataFrame, *attributes: str
) -> DataFrame:
    """Join each report to every airspace that contains it, adding ``airspace_id`` and ``attributes``.

    The lower altitude limit is inclusive and the upper is exclusive. A null or NaN limit is unbounded,
    and a report without a finite altitude matches no airspace. ``reports`` may be a streaming DataFrame.
    """
    limits = {"lower_altitude": float("-inf"), "upper_altitude": float("inf")}
    volumes = airspaces.select("airspace_id", *attributes, *limits, "boundary").fillna(
        limits
    )
    altitude = F.col("baro_altitude")
    within_limits = (altitude >= F.col("lower_altitude")) & (
        altitude < F.col("upper_altitude")
    )
    return (
        PolygonIndex.of(volumes)
        .join(reports.filter(is_finite(altitude)), within_limits)
        .drop(*limits)
    )


def compute_occupancy(silver_df: DataFrame, airspaces: DataFrame) -> DataFrame:
    """Count reports, distinct aircraft and peak-minute aircraft per airspace and hour.

    Reports are first aggregated to one row per airspace, aircraft and hour with a bitmask of minutes,
    so the same two aggregations produce both distinct counts.
    """
    aircraft_hours = (
        join_airspaces(
            silver_df.select("icao24", "time_position", *_POSITION_COLUMNS),
            airspaces,
            "kind",
        )
        .groupBy("airspace_id", *date_and_hour("time_position"), "kind", "icao24")
        .agg(
            F.count("*").alias("reports"),
            minute_bitmask("time_position").alias("minutes"),
        )
    )
    minute_counts_sql = ", ".join(
        f"sum(getbit(minutes, {minute}))" for minute in range(HOUR // MINUTE)
    )
    return aircraft_hours.groupBy("airspace_id", "date", "hour", "kind").agg(
        F.sum("reports").alias("reports"),
        F.count("*").alias("aircraft"),
        F.expr(f"greatest({minute_counts_sql})").alias("peak_minute_aircraft"),
    )


def visits(silver_df: DataFrame, airspaces: DataFrame) -> DataFrame:
    """Sessionize reports into continuous visits per aircraft and airspace, with entry and exit times.

    A report continues a visit if its predecessor in the track is also its predecessor in the
    airspace. Reports without a finite altitude neither continue nor end a visit.
    """
    positions = silver_df.filter(is_finite("baro_altitude")).select(
        *REPORT_KEY, *_POSITION_COLUMNS
    )
    previous_key = F.when(F.isnotnull("previous"), track.report_sort_key("previous."))
    steps = TRACK.steps(positions, MAX_GAP_SECONDS).select(
        *positions.columns, previous_key.alias("after")
    )
    matched_df = join_airspaces(steps, airspaces).drop(*_POSITION_COLUMNS)
    sessionized_df = replace(TRACK, keys=("airspace_id", "icao24")).chain(
        matched_df,
        breaks=lambda report, previous: ~report["after"].eqNullSafe(
            previous.dropFields("after")
        ),
    )
    return (
        sessionized_df.groupBy("airspace_id", "icao24", track.run_number("visit_no"))
        .agg(*track.run_aggregates())
        .withColumnsRenamed({"start_time": "entry_time", "end_time": "exit_time"})
    )


def find_restricted_entries(reports: DataFrame, airspaces: DataFrame) -> DataFrame:
    """Join airborne reports (batch or streaming) to every restricted airspace that contains them."""
    airborne_df = reports.filter(is_airborne()).select(
        *REPORT_KEY, "callsign", *_POSITION_COLUMNS
    )
    matched_df = join_airspaces(
        airborne_df, airspaces.filter(F.col("kind") == "restricted"), "airspace_name"
    )
    return matched_df.select(
        "airspace_id", *REPORT_KEY, "airspace_name", "callsign", *_POSITION_COLUMNS
    )
