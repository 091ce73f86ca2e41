"""Sessionize tracks into legs: periods in which an aircraft was continuously tracked."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.flight import is_airborne, stripped_callsign
from airstrata.functions.values import finite_or_null, floor_div
from airstrata.operators.timelines import SLICE_COLUMNS, number_spans
from airstrata.schemas import REPORT_KEY
from airstrata.tracks import track
from airstrata.tracks.track import MAX_GAP_SECONDS, TRACK

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Measure = tuple[Callable[[Column], Column], Column]


def summarize_legs(silver_df: DataFrame) -> DataFrame:
    """Return one row per leg with its time range, callsign, distance and maximum altitude.

    Physically impossible steps are excluded from the distance.
    """
    reports_df = silver_df.select(
        *REPORT_KEY,
        "latitude",
        "longitude",
        "on_ground",
        stripped_callsign().alias("callsign"),
        finite_or_null("baro_altitude").alias("altitude"),
    )
    steps_df = TRACK.steps(reports_df, MAX_GAP_SECONDS).withColumn(
        "km", track.step_km()
    )
    valid_km = F.when(
        track.is_reachable("km", track.step_seconds()), F.col("km")
    ).otherwise(0.0)
    timestamped_callsign = F.when(
        F.isnotnull("callsign"), F.struct("time_position", "last_contact", "callsign")
    )
    legs_df = aggregate_legs(
        steps_df,
        reports=(F.sum, F.lit(1)),
        airborne_reports=(F.sum, F.when(is_airborne(), 1).otherwise(0)),
        callsign=(F.min, timestamped_callsign),
        distance_km=(F.sum, valid_km),
        max_altitude=(F.max, F.col("altitude")),
    )
    return legs_df.withColumn("callsign", F.col("callsign.callsign"))


def aggregate_legs(rows: DataFrame, /, **measures: Measure) -> DataFrame:
    """Aggregate reports or steps into one row per leg with ``leg_no``, ``start_time``, ``end_time`` and measures.

    Rows are pre-aggregated into time buckets so that only the buckets need sorting. Each bucket is
    as wide as the maximum allowed gap, so a leg boundary cannot fall between two of its rows.
    """
    event_time = F.col("time_position")
    measures = {
        "start_time": (F.min, event_time),
        "end_time": (F.max, event_time),
        **measures,
    }
    partition_cols = [
        name for name in ("icao24", *SLICE_COLUMNS) if name in rows.columns
    ]
    buckets_df = rows.groupBy(
        *partition_cols, floor_div(event_time, MAX_GAP_SECONDS)
    ).agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in measures.items()]
    )
    return (
        number_spans(buckets_df, ["icao24"], MAX_GAP_SECONDS)
        .groupBy("icao24", F.col("span_no").cast("int").alias("leg_no"))
        .agg(
            *[
                agg_func(F.col(name)).alias(name)
                for name, (agg_func, _) in measures.items()
            ]
        )
    )
