"""Silver-to-gold transformations: enrich each report, then aggregate by country and hour."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions import clock, flight
from airstrata.schemas import GOLD_KEY

# All silver columns that the gold layer depends on.
GOLD_INPUTS = (
    "origin_country",
    "last_contact",
    "baro_altitude",
    "velocity",
    "vertical_rate",
)


def enrich_reports(
    reports: DataFrame, impossible_speed_as_null: bool = False
) -> DataFrame:
    """Add horizontal speed, the UTC time of last contact, flight phase, and altitude and speed flags."""
    return reports.withColumns(_derived_columns(impossible_speed_as_null))


def summarize_traffic(enriched: DataFrame, keys: Sequence[str] = GOLD_KEY) -> DataFrame:
    """Aggregate the gold measures by key, for a batch or a stream. Each report counts as one "flight"."""
    return enriched.groupBy(*keys).agg(*_gold_measures())


def hourly_country_stats(
    silver: DataFrame, impossible_speed_as_null: bool = False
) -> DataFrame:
    """Return one gold row per country and UTC hour of last contact. Null keys form their own groups."""
    return summarize_traffic(enrich_reports(silver, impossible_speed_as_null))


@cache
def _derived_columns(impossible_speed_as_null: bool) -> dict[str, Column]:
    return {
        "horizontal_speed": flight.horizontal_speed(
            impossible_as_null=impossible_speed_as_null
        ),
        "timestamp_utc": clock.format_utc("last_contact"),
        "date": clock.utc_date("last_contact"),
        "hour": clock.utc_hour("last_contact"),
        "flight_phase": flight.flight_phase(),
        "is_high_altitude": flight.is_high_altitude(),
        "is_fast": flight.is_fast(),
    }


@cache
def _gold_measures() -> tuple[Column, ...]:
    phase_counts = {
        phase: F.count_if(F.col("flight_phase") == phase)
        for phase in flight.FLIGHT_PHASES
    }
    # A distinct count of the phases would cost a second shuffle, and streams do not support it.
    distinct_phase_count = sum(
        (count > 0).cast("bigint") for count in phase_counts.values()
    )
    return (
        F.count("*").alias("total_flights"),
        F.count_if("is_high_altitude").alias("high_altitude_flights"),
        F.count_if("is_fast").alias("fast_flights"),
        F.avg("horizontal_speed").alias("avg_horizontal_speed"),
        F.avg("velocity").alias("avg_velocity"),
        F.avg("baro_altitude").alias("avg_altitude"),
        F.avg("vertical_rate").alias("avg_vertical_rate"),
        F.max("baro_altitude").alias("max_altitude"),
        F.min("baro_altitude").alias("min_altitude"),
        distinct_phase_count.alias("flight_phases_detected"),
        *[count.alias(f"{phase}_flights") for phase, count in phase_counts.items()],
    )
