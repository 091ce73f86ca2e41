"""Segment tracks into runs of reports: flight phases, emergencies, callsigns and holding patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions import flight
from airstrata.functions.geo import wrap_degrees
from airstrata.functions.values import finite_or_null, floor_div
from airstrata.operators.lookups import Lookup
from airstrata.operators.timelines import SLICE_COLUMNS, RunBreak, Timeline
from airstrata.schemas import REPORT_KEY
from airstrata.tracks import track
from airstrata.tracks.track import MAX_GAP_SECONDS, TRACK

FULL_CIRCLE_DEGREES = 360


def _break_on_change_or_gap(col_name: str) -> RunBreak:
    return lambda report, previous: (
        report[col_name] != previous[col_name]
    ) | track.follows_gap(report, previous)


def segment_flight_phases(silver_df: DataFrame) -> DataFrame:
    """Return one row per climb, level flight or descent segment, with its altitude change."""
    reports_df = silver_df.select(
        *REPORT_KEY,
        flight.flight_phase().alias("flight_phase"),
        finite_or_null("baro_altitude").alias("altitude"),
    )
    altitude_change = track.last_non_null("altitude") - track.first_non_null("altitude")
    return (
        TRACK.chain(reports_df, _break_on_change_or_gap("flight_phase"))
        .groupBy("icao24", track.run_number("segment_no"), "flight_phase")
        .agg(*track.run_aggregates(), altitude_change.alias("altitude_change"))
    )


def detect_emergency_episodes(silver_df: DataFrame) -> DataFrame:
    """Return each period in which an aircraft sent the same emergency squawk, with its start position.

    Reports with a null squawk are ignored; any different squawk ends the episode.
    """
    origin_cols = ("origin_country", "latitude", "longitude")
    time_bucket = floor_div("time_position", MAX_GAP_SECONDS).alias("slot")
    reports_df = silver_df.filter(F.isnotnull("squawk")).select(
        *REPORT_KEY, "squawk", *origin_cols, time_bucket
    )
    # A report that interrupts an episode shares a time bucket with one of the two emergency reports around it.
    # Filtering out buckets with no emergency therefore avoids sorting the vast majority of reports.
    emergency_buckets = Lookup.of(
        reports_df.filter(flight.is_emergency()).select("icao24", "slot").distinct()
    )
    candidates_df = emergency_buckets.join(reports_df, ["icao24", "slot"], "semi").drop(
        "slot"
    )
    emergencies_df = (
        TRACK.steps(candidates_df, MAX_GAP_SECONDS)
        .filter(flight.is_emergency())
        .withColumn("continues", F.col("previous.squawk").eqNullSafe(F.col("squawk")))
        .drop("previous", *SLICE_COLUMNS)
    )
    return (
        TRACK.chain(emergencies_df, breaks=lambda report, _: ~report["continues"])
        .groupBy("icao24", track.run_number("episode_no"), "squawk")
        .agg(
            *track.run_aggregates(),
            *[track.first_value(name).alias(name) for name in origin_cols],
        )
    )


def build_callsign_history(silver_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each aircraft's callsigns; ``valid_to`` is null for the current version."""
    reports_df = silver_df.select(
        *REPORT_KEY, flight.canonical_callsign().alias("callsign")
    )
    with_callsign_df = reports_df.filter(F.isnotnull("callsign"))
    return (
        TRACK.chain(
            with_callsign_df,
            lambda report, previous: report["callsign"] != previous["callsign"],
        )
        .groupBy("icao24", track.run_number("version_no"), "callsign")
        .agg(
            F.min("time_position").alias("valid_from"),
            F.max_by("following.time_position", "row_no").alias("valid_to"),
            F.count("*").alias("reports"),
        )
    )


def detect_holding_patterns(
    silver_df: DataFrame, min_turn_degrees: int = 10, max_step_seconds: int = 120
) -> DataFrame:
    """Return each continuous turn in one direction that totals at least 360 degrees.

    A step between two airborne reports counts as a turn if the heading, rounded to whole degrees,
    changes by at least ``min_turn_degrees`` within ``max_step_seconds``.
    """
    headings_df = silver_df.filter(
        flight.is_airborne() & F.col("true_track").between(0, FULL_CIRCLE_DEGREES)
    ).select(
        *REPORT_KEY,
        "latitude",
        "longitude",
        F.round("true_track").cast("int").alias("heading"),
    )
    turns_df = (
        TRACK.steps(headings_df, max_step_seconds)
        .select(
            *REPORT_KEY,
            wrap_degrees(F.col("heading") - F.col("previous.heading")).alias("turn"),
            track.report_sort_key("previous.").alias("start"),
            track.report_sort_key().alias("end"),
            "previous.latitude",
            "previous.longitude",
        )
        .filter(F.abs("turn") >= min_turn_degrees)
    )

    def starts_new_turn(step: Column, previous: Column) -> Column:
        return (step["start"] != previous["end"]) | (
            step["turn"] * previous["turn"] < 0
        )

    measures = {
        "direction": F.when(F.sum("turn") > 0, "right").otherwise("left"),
        "turned_degrees": F.abs(F.sum("turn")),
        "start_time": F.min("start.time_position"),
        "end_time": F.max("time_position"),
        "latitude": track.first_value("latitude"),
        "longitude": track.first_value("longitude"),
    }
    holds_df = (
        TRACK.chain(turns_df, starts_new_turn)
        .groupBy("icao24", F.col("run_no").alias("turn_no"))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .filter(F.col("turned_degrees") >= FULL_CIRCLE_DEGREES)
    )
    numbered_df = Timeline(("icao24",), "start_time", ("turn_no",)).chain(holds_df)
    return numbered_df.select(
        "icao24", F.col("row_no").cast("int").alias("hold_no"), *measures
    )
