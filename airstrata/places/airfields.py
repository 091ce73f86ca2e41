"""Take-offs, landings and turnarounds at airfields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import HOUR
from airstrata.functions.flight import is_airborne, is_emergency
from airstrata.operators.nearest import join_k_nearest, join_nearest_within
from airstrata.operators.quantiles import cumulative_histogram, exact_quantile
from airstrata.schemas import REPORT_KEY
from airstrata.tracks.track import TRACK

# Maximum distance from an airfield's listed position for an aircraft to be matched to it.
AIRFIELD_RADIUS_KM = 5.0

# With a longer gap between reports, the time and position of a take-off or landing are unknown.
MAX_MOVEMENT_SECONDS = 300


def find_movements_with_previous(
    silver_df: DataFrame, airfields: DataFrame
) -> DataFrame:
    """Return each ``takeoff`` and ``landing`` with its ``row_no`` and the aircraft's ``previous`` movement.

    A movement is a change of ``on_ground`` between consecutive reports. Its time and position
    come from the on-ground report; ``airfield_id`` is null if no airfield is within range.
    """
    reports = silver_df.filter(F.isnotnull("on_ground")).select(
        *REPORT_KEY, "latitude", "longitude", "on_ground"
    )
    has_landed = F.col("on_ground")
    source_columns = {
        "movement_time": "time_position",
        "latitude": "latitude",
        "longitude": "longitude",
    }
    movements = (
        TRACK.steps(reports, MAX_MOVEMENT_SECONDS)
        .filter(has_landed != F.col("previous.on_ground"))
        .select(
            *REPORT_KEY,
            F.when(has_landed, "landing").otherwise("takeoff").alias("movement"),
            *[
                F.when(has_landed, F.col(source))
                .otherwise(F.col("previous")[source])
                .alias(name)
                for name, source in source_columns.items()
            ],
        )
    )
    return TRACK.chain(
        join_nearest_within(movements, airfields, "airfield_id", AIRFIELD_RADIUS_KM)
    )


def find_movements(silver_df: DataFrame, airfields: DataFrame) -> DataFrame:
    """Return each aircraft's take-offs and landings, numbered in order, with the nearest airfield."""
    return find_movements_with_previous(silver_df, airfields).select(
        "icao24",
        F.col("row_no").cast("int").alias("movement_no"),
        "movement",
        "movement_time",
        "latitude",
        "longitude",
        "airfield_id",
    )


def turnarounds(
    silver_df: DataFrame, airfields: DataFrame, max_seconds: int = 6 * HOUR
) -> DataFrame:
    """Summarize turnaround times, from landing to the next take-off, per airfield.

    Durations above ``max_seconds`` are counted as ``long_stays`` and excluded from the percentiles.
    """
    duration = F.col("movement_time") - F.col("previous.movement_time")
    ground_times = (
        find_movements_with_previous(silver_df, airfields)
        .filter(
            (F.col("previous.movement") == "landing") & (F.col("movement") == "takeoff")
        )
        .filter(F.col("previous.airfield_id") == F.col("airfield_id"))
        .select(
            "airfield_id", F.when(duration <= max_seconds, duration).alias("seconds")
        )
    )
    return (
        cumulative_histogram(ground_times, ["airfield_id"], "seconds")
        .groupBy("airfield_id")
        .agg(
            F.max("total").alias("turnarounds"),
            (F.sum("occurrences") - F.max("total")).alias("long_stays"),
            exact_quantile("seconds", 50).alias("median_seconds"),
            exact_quantile("seconds", 90).alias("p90_seconds"),
        )
    )


def find_diversion_options(
    silver_df: DataFrame, airfields: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` nearest airfields for each airborne report with an emergency squawk."""
    emergency_reports = silver_df.filter(is_airborne() & is_emergency()).select(
        *REPORT_KEY, "squawk", "latitude", "longitude"
    )
    nearest_df = join_k_nearest(emergency_reports, airfields, "airfield_id", k)
    return nearest_df.select(
        *REPORT_KEY, "place", "squawk", "airfield_id", "distance_km"
    )
