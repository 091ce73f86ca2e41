"""Estimate each aircraft's true path and speed from noisy reports.

Spark partitions the tracks into overlapping time slices, rejects position outliers by majority
vote and inserts points into gaps. Only the Kalman smoother's recursion runs in numpy. The overlap
margins are long enough for the filter to warm up before it reaches the slice's own points.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.clock import MINUTE, period_start
from airstrata.functions.geo import EARTH_RADIUS_KM, arc_km, position_of, unit_vector
from airstrata.functions.values import finite_or_null, floor_div
from airstrata.models.kalman import NoiseParams, smooth_robustly
from airstrata.operators.batches import map_sorted_groups, register_pickle_by_value
from airstrata.operators.selection import first_per_key
from airstrata.operators.timelines import Timeline
from airstrata.schemas import REPORT_KEY
from airstrata.tracks.track import MAX_GAP_SECONDS, TRACK, is_reachable

register_pickle_by_value(__name__)

HORIZONTAL_NOISE = NoiseParams(
    measurement=60.0, steady_drift=0.1, manoeuvre_drift=10.0, initial_rate=300.0
)
VERTICAL_NOISE = NoiseParams(
    measurement=20.0, steady_drift=0.03, manoeuvre_drift=1.5, initial_rate=20.0
)

_EARTH_RADIUS_METRES = EARTH_RADIUS_KM * 1000
_MARGIN_SECONDS = MAX_GAP_SECONDS + 300
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)

_STATE_COLUMNS = (
    *("x", "y", "z", "vx", "vy", "vz", "position_error", "speed_error"),
    *("altitude", "vertical_rate", "altitude_error", "vertical_rate_error"),
)


def smooth_tracks(silver_df: DataFrame, slice_seconds: int | None = None) -> DataFrame:
    """Estimate each aircraft's state at every reported second and every full minute of a longer gap.

    ``source`` is ``observed``, ``rejected`` (the reported position was an outlier and was not used)
    or ``bridged``. Errors are standard deviations per axis, in metres and metres per second.
    Values that cannot be estimated, such as the speed of an isolated point, are null.
    """
    slice_seconds = slice_seconds or TRACK.slice_length(
        silver_df, margins=2 * _MARGIN_SECONDS
    )
    timeline = replace(TRACK, slice_seconds=slice_seconds)
    points_df = _insert_gap_points(
        _split_into_segments(_reject_position_outliers(silver_df, timeline), timeline)
    )
    state_ddl = ", ".join(f"{name} DOUBLE" for name in _STATE_COLUMNS)
    schema = f"icao24 STRING, slice BIGINT, time BIGINT, is_reported BOOLEAN, is_used BOOLEAN, {state_ddl}"
    smoothed_df = map_sorted_groups(
        points_df, ["icao24", "slice", "segment"], ["time"], _smooth_segments, schema
    )
    return _to_geographic_states(
        smoothed_df.where(F.col("slice") == floor_div("time", slice_seconds))
    )


def _is_reachable(other_fix: Column) -> Column:
    """Check whether the row's ``fix`` and ``other_fix`` can belong to the same flight."""
    fix = F.col("fix")
    distance_km = arc_km(*[fix[axis] - other_fix[axis] for axis in "xyz"])
    return is_reachable(
        distance_km, F.abs(fix["time_position"] - other_fix["time_position"])
    )


def _reject_position_outliers(silver_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one row per aircraft, slice and second, nulling ``fix`` if most neighbours cannot reach it."""
    time = F.col("time_position")
    window = timeline.in_order()
    direction = [axis.alias(name) for name, axis in zip("xyz", unit_vector())]
    reports_df = silver_df.select(
        *REPORT_KEY,
        "latitude",
        "longitude",
        finite_or_null("baro_altitude").alias("altitude"),
    )
    # Keep the first report per second: later ones pair the same position with a newer altitude.
    reports_df = first_per_key(
        reports_df, ["icao24", "time_position"], ["last_contact"]
    )
    points_df = (
        timeline.with_margins(reports_df, _MARGIN_SECONDS, _MARGIN_SECONDS)
        .withColumn("previous_time", F.lag(time).over(window))
        .withColumn("fix", F.struct(time, *direction))
    )
    neighbours = {
        f"voter_{i}": F.lag("fix", offset).over(window)
        for i, offset in enumerate(_NEIGHBOUR_OFFSETS)
    }

    def vote(neighbour: Column) -> Column:
        within_max_gap = F.abs(neighbour["time_position"] - time) <= MAX_GAP_SECONDS
        return F.when(
            within_max_gap, F.when(_is_reachable(neighbour), 1).otherwise(-1)
        ).otherwise(0)

    # Count the fix's own vote, so a fix with only one neighbour is never rejected.
    net_votes = 1 + sum(vote(F.col(name)) for name in neighbours)
    return (
        points_df.withColumns(neighbours)
        .withColumn("fix", F.when(net_votes >= 0, F.col("fix")))
        .drop(*neighbours)
    )


def _split_into_segments(points_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add a ``segment`` ID that increments after a long gap or a persistent position jump."""
    window = timeline.in_order()
    last_fix = F.last("fix", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_max_gap = F.col("time_position") - F.col("previous_time") <= MAX_GAP_SECONDS
    reachable = F.coalesce(_is_reachable(F.col("last_fix")), F.lit(True))
    return (
        points_df.withColumn("last_fix", last_fix)
        .withColumn("continues", F.coalesce(within_max_gap & reachable, F.lit(False)))
        .withColumn("segment", F.count_if(~F.col("continues")).over(window))
    )


def _insert_gap_points(points_df: DataFrame) -> DataFrame:
    """Insert a row with null measurements at each full minute of a gap longer than a minute."""
    time = F.col("time_position")
    previous_time = F.col("previous_time")
    minutes = F.sequence(
        period_start(previous_time, MINUTE) + MINUTE, time - 1, F.lit(MINUTE)
    )
    times = F.when(
        F.col("continues") & (time - previous_time > MINUTE),
        F.array_append(minutes, time),
    )
    is_reported = F.col("time") == time
    return points_df.withColumn(
        "time", F.explode(times.otherwise(F.array(time)))
    ).select(
        "icao24",
        "slice",
        "segment",
        "time",
        is_reported.alias("is_reported"),
        *[
            F.when(is_reported, F.col("fix")[axis] * _EARTH_RADIUS_METRES).alias(axis)
            for axis in "xyz"
        ],
        F.when(is_reported, F.col("altitude")).alias("altitude"),
    )


def _smooth_segments(segments: pa.Table, starts: np.ndarray) -> pa.Table:
    times = segments["time"].to_numpy()
    positions = np.column_stack([segments[axis].to_numpy() for axis in "xyz"])
    horizontal = smooth_robustly(times, positions, starts, HORIZONTAL_NOISE)
    vertical = smooth_robustly(
        times, segments["altitude"].to_numpy()[:, None], starts, VERTICAL_NOISE
    )
    states = [
        *(
            *horizontal.value.T,
            *horizontal.rate.T,
            horizontal.value_error,
            horizontal.rate_error,
        ),
        *(
            *vertical.value.T,
            *vertical.rate.T,
            vertical.value_error,
            vertical.rate_error,
        ),
    ]
    passthrough_columns = {
        name: segments[name] for name in ("icao24", "slice", "time", "is_reported")
    }
    estimates = {
        name: pa.array(state, from_pandas=True)
        for name, state in zip(_STATE_COLUMNS, states)
    }
    return pa.table({**passthrough_columns, "is_used": horizontal.is_used, **estimates})


def _to_geographic_states(states_df: DataFrame) -> DataFrame:
    """Convert Earth-centred states to geographic position, ground speed and track angle."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    vx, vy, vz = F.col("vx"), F.col("vy"), F.col("vz")
    east = vy * F.cos(lon) - vx * F.sin(lon)
    north = vz * F.cos(lat) - (vx * F.cos(lon) + vy * F.sin(lon)) * F.sin(lat)
    source = (
        F.when(F.col("is_used"), "observed")
        .when(F.col("is_reported"), "rejected")
        .otherwise("bridged")
    )
    return states_df.select("*", *position_of("x", "y", "z")).select(
        "icao24",
        "time",
        source.alias("source"),
        "latitude",
        "longitude",
        "altitude",
        F.hypot(east, north).alias("ground_speed"),
        F.pmod(F.degrees(F.atan2(east, north)), 360).alias("true_track"),
        "vertical_rate",
        "position_error",
        "speed_error",
        "altitude_error",
    )
