"""Shared track definitions. A track is one ICAO address's silver reports ordered by position time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.functions.geo import distance_km
from airstrata.functions.values import ColumnOrName, to_column
from airstrata.operators.timelines import Timeline

TRACK = Timeline(
    keys=("icao24",),
    time="time_position",
    ties=("last_contact",),
    contact="last_contact",
)

# A longer gap between reports ends a leg, a session or any other period of continuous tracking.
MAX_GAP_SECONDS = 900

# Maximum plausible aircraft speed, and the tolerance allowed for position error.
MAX_KM_PER_SECOND = 0.4
POSITION_ERROR_KM = 1.0


def follows_gap(report: Column, previous: Column) -> Column:
    """Return whether the gap between two consecutive reports exceeds ``MAX_GAP_SECONDS``."""
    return report["time_position"] - previous["time_position"] > MAX_GAP_SECONDS


def report_sort_key(prefix: str = "") -> Column:
    """Return a report's sort key within its track; ``prefix`` selects the fields from a nested struct."""
    return F.struct(f"{prefix}time_position", f"{prefix}last_contact")


def step_seconds() -> Column:
    """Return the seconds elapsed since the ``previous`` report."""
    return F.col("time_position") - F.col("previous.time_position")


def step_km() -> Column:
    """Return the distance in kilometres from the ``previous`` report."""
    return distance_km(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )


def is_reachable(km: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return whether an aircraft could plausibly travel ``km`` in ``seconds``."""
    return to_column(km) <= POSITION_ERROR_KM + MAX_KM_PER_SECOND * to_column(seconds)


def first_value(column: ColumnOrName) -> Column:
    """Return the first value in a group by ``row_no``, even if it is null."""
    return F.min_by(column, "row_no")


def first_non_null(column: ColumnOrName) -> Column:
    """Return the first non-null value in a group by ``row_no``."""
    return F.min_by(column, F.when(F.isnotnull(column), F.col("row_no")))


def last_non_null(column: ColumnOrName) -> Column:
    """Return the last non-null value in a group by ``row_no``."""
    return F.max_by(column, F.when(F.isnotnull(column), F.col("row_no")))


def run_number(name: str) -> Column:
    """Return ``run_no`` cast to an integer and aliased as ``name``."""
    return F.col("run_no").cast("int").alias(name)


def run_aggregates() -> list[Column]:
    """Return the aggregate expressions for a run's ``start_time``, ``end_time`` and ``reports`` count."""
    return [
        F.min("time_position").alias("start_time"),
        F.max("time_position").alias("end_time"),
        F.count("*").alias("reports"),
    ]
