"""Cluster flights into corridors, the distinct paths flown from one airfield to another.

A flight's shape is its cross-track offset from the route's great circle at evenly spaced waypoints.
It is reduced to two sine coefficients: ``bow`` (one-sided curve) and ``bend`` (S-curve). Flights are
binned on a grid of these coefficients, each cell is linked to its densest neighbour, and cells that
lead to the same density peak form a corridor. This avoids pairwise comparisons and does not require
the number of clusters in advance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.geo import EARTH_RADIUS_KM, Vector, position_of, unit_vector
from airstrata.functions.values import clamp, finite_or_null
from airstrata.operators.components import connected_components
from airstrata.operators.lookups import Lookup
from airstrata.places.airfields import AIRFIELD_RADIUS_KM
from airstrata.places.routes import ROUTE_KEY, find_trips, join_reports_to_trips
from airstrata.tracks.track import is_reachable
from airstrata.workspace import materialize

NUM_WAYPOINTS = 12

# Cell size of the shape grid, as a fraction of the route length with a lower bound in km.
_CELL_SIZE_FRACTION = 0.015
_MIN_CELL_KM = 2.0

_FLIGHT_KEY = (*ROUTE_KEY, "icao24", "takeoff_time")
_SHAPE_CELL_KEY = ("bow", "bend")


def assign_corridors(silver: DataFrame, airfields: DataFrame) -> DataFrame:
    """Return one row per trip between two different airfields, with its ``corridor_no``.

    Corridors are numbered within each route by descending flight count. ``offsets_km`` (positive to the
    left) and ``altitudes`` describe the flight at each waypoint. ``frame`` is the route's coordinate frame.
    """
    trips = materialize(_with_route_frame(find_trips(silver, airfields), airfields))
    flights = materialize(_with_shape_cell(_compute_flight_shapes(silver, trips)))
    return (
        Lookup.of(_cluster_shape_cells(flights))
        .join(flights, ["node"])
        .drop("node", *_SHAPE_CELL_KEY)
    )


def compute_mean_paths(flights: DataFrame) -> DataFrame:
    """Average the flight paths from :func:`assign_corridors` into one row per corridor and waypoint.

    ``spread_km`` is the standard deviation of the cross-track offsets at the waypoint.
    """
    waypoints = (
        flights.select("*", F.posexplode("offsets_km").alias("station", "offset_km"))
        .groupBy(*ROUTE_KEY, "corridor_no", "route_share", "frame", "station")
        .agg(
            F.count("*").alias("flights"),
            F.avg("offset_km").alias("offset_km"),
            F.stddev_pop("offset_km").alias("spread_km"),
            F.avg(F.get("altitudes", F.col("station"))).alias("altitude"),
        )
    )
    along_track = (F.col("station") + 0.5) / NUM_WAYPOINTS * F.col("frame.angle")
    cross_track = F.col("offset_km") / EARTH_RADIUS_KM
    position = [
        F.cos(cross_track)
        * (F.cos(along_track) * origin + F.sin(along_track) * forward)
        + F.sin(cross_track) * left
        for origin, forward, left in zip(*_frame_axes())
    ]
    return waypoints.select(
        *ROUTE_KEY,
        "corridor_no",
        (F.col("station") + 1).alias("waypoint_no"),
        "flights",
        "route_share",
        *position_of(*position),
        "altitude",
        "offset_km",
        "spread_km",
    )


def _vector(name: str) -> Vector:
    return tuple(F.col(name)[axis] for axis in range(3))


def _dot(a: Vector, b: Vector) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _cross(a: Vector, b: Vector) -> Column:
    return F.array(*[a[i] * b[j] - a[j] * b[i] for i, j in ((1, 2), (2, 0), (0, 1))])


def _frame_axes() -> list[Vector]:
    return [_vector(f"frame.{name}") for name in ("origin", "ahead", "left")]


def _with_route_frame(trips: DataFrame, airfields: DataFrame) -> DataFrame:
    """Add ``frame``: the route's central angle and its ``origin``, ``ahead`` and ``left`` unit vectors."""
    position_lookup = Lookup.of(
        airfields.select("airfield_id", F.array(*unit_vector()).alias("place"))
    )
    enriched_trips = trips
    for endpoint in ("origin", "destination"):
        joined = position_lookup.join(
            enriched_trips.withColumn("airfield_id", F.col(f"{endpoint}_id")),
            ["airfield_id"],
        )
        enriched_trips = joined.withColumnRenamed("place", endpoint)
    origin = _vector("origin")
    destination = _vector("destination")
    normal = _vector("normal")
    sin_angle = F.sqrt(_dot(normal, normal))
    return (
        enriched_trips.withColumn("normal", _cross(origin, destination))
        .filter(sin_angle > 0)
        .withColumn("left", F.array(*[axis / sin_angle for axis in normal]))
        .withColumn("ahead", _cross(_vector("left"), origin))
        .withColumn("angle", F.atan2(sin_angle, _dot(origin, destination)))
        .select(
            *trips.columns, F.struct("angle", "origin", "ahead", "left").alias("frame")
        )
    )


def _compute_flight_shapes(silver: DataFrame, trips: DataFrame) -> DataFrame:
    origin, forward, left = _frame_axes()
    position = _vector("place")
    from_origin_km = F.acos(clamp(_dot(position, origin), -1, 1)) * EARTH_RADIUS_KM
    elapsed_seconds = F.col("time_position") - F.col("takeoff_time")
    progress = F.atan2(_dot(position, forward), _dot(position, origin)) / F.col(
        "frame.angle"
    )
    waypoint_idx = F.floor(clamp(progress * NUM_WAYPOINTS, 0, NUM_WAYPOINTS - 1)).cast(
        "double"
    )
    offset_km = F.asin(clamp(_dot(position, left), -1, 1)) * EARTH_RADIUS_KM
    # Use medians so that position outliers that pass the reachability filter do not distort the shape.
    waypoints = (
        join_reports_to_trips(
            silver.select(
                "icao24", "time_position", "latitude", "longitude", "baro_altitude"
            ),
            trips,
        )
        .withColumn("place", F.array(*unit_vector()))
        .filter(is_reachable(from_origin_km - AIRFIELD_RADIUS_KM, elapsed_seconds))
        .groupBy(*_FLIGHT_KEY, "frame", waypoint_idx.alias("station"))
        .agg(
            F.percentile_approx(offset_km, 0.5, 100).alias("offset_km"),
            F.percentile_approx(finite_or_null("baro_altitude"), 0.5, 100).alias(
                "altitude"
            ),
        )
    )
    observed_offsets = F.sort_array(F.collect_list(F.struct("station", "offset_km")))
    altitudes = F.map_from_entries(F.collect_list(F.struct("station", "altitude")))
    waypoint_indices = F.sequence(F.lit(0), F.lit(NUM_WAYPOINTS - 1))
    return waypoints.groupBy(*_FLIGHT_KEY, "frame").agg(
        F.transform(
            waypoint_indices, lambda idx: _interpolate_offset(observed_offsets, idx)
        ).alias("offsets_km"),
        F.transform(waypoint_indices, lambda idx: altitudes[idx.cast("double")]).alias(
            "altitudes"
        ),
    )


def _interpolate_offset(observed_offsets: Column, waypoint_idx: Column) -> Column:
    """Linearly interpolate a waypoint's offset from the observed offsets, using zero at both airfields."""

    def make_endpoint(idx: float) -> Column:
        return F.struct(F.lit(idx).alias("station"), F.lit(0.0).alias("offset_km"))

    origin = make_endpoint(-0.5)
    destination = make_endpoint(NUM_WAYPOINTS - 0.5)
    prev_point = F.coalesce(
        F.array_max(
            F.filter(observed_offsets, lambda point: point["station"] <= waypoint_idx)
        ),
        origin,
    )
    next_point = F.coalesce(
        F.array_min(
            F.filter(observed_offsets, lambda point: point["station"] > waypoint_idx)
        ),
        destination,
    )
    fraction = (waypoint_idx - prev_point["station"]) / (
        next_point["station"] - prev_point["station"]
    )
    return prev_point["offset_km"] + fraction * (
        next_point["offset_km"] - prev_point["offset_km"]
    )


def _with_shape_cell(shapes: DataFrame) -> DataFrame:
    """Quantize the first two sine coefficients of the offsets to a grid cell and add its id as ``node``."""
    cell_km = F.greatest(
        F.col("frame.angle") * (EARTH_RADIUS_KM * _CELL_SIZE_FRACTION),
        F.lit(_MIN_CELL_KM),
    )

    def quantize_coefficient(harmonic: int) -> Column:
        angles = [
            harmonic * math.pi * (i + 0.5) / NUM_WAYPOINTS for i in range(NUM_WAYPOINTS)
        ]
        weights = [2 / NUM_WAYPOINTS * math.sin(angle) for angle in angles]
        amplitude = F.expr(
            " + ".join(
                f"offsets_km[{i}] * {weight}D" for i, weight in enumerate(weights)
            )
        )
        return F.rint(amplitude / cell_km).cast("int")

    binned_shapes = shapes.withColumns(
        {"bow": quantize_coefficient(1), "bend": quantize_coefficient(2)}
    )
    return binned_shapes.withColumn("node", F.xxhash64(*ROUTE_KEY, *_SHAPE_CELL_KEY))


def _cluster_shape_cells(flights: DataFrame) -> DataFrame:
    """Return the ``corridor_no`` and that corridor's ``route_share`` for each ``node`` of the shape grid."""
    cells = materialize(
        flights.groupBy(*ROUTE_KEY, *_SHAPE_CELL_KEY, "node").agg(
            F.count("*").alias("flights")
        )
    )
    neighbours = cells.select(*ROUTE_KEY, *_SHAPE_CELL_KEY, F.col("node").alias("src"))
    for name in _SHAPE_CELL_KEY:
        neighbours = neighbours.withColumn(
            name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1))
        )
    edges = (
        neighbours.join(cells, [*ROUTE_KEY, *_SHAPE_CELL_KEY])
        .groupBy("src")
        .agg(F.max_by("node", F.struct("flights", "node")).alias("dst"))
    )
    labelled_cells = connected_components(cells, edges)
    route_window = Window.partitionBy(*ROUTE_KEY)
    corridors = (
        labelled_cells.groupBy(*ROUTE_KEY, "component")
        .agg(F.sum("flights").alias("flights"))
        .select(
            "component",
            F.row_number()
            .over(route_window.orderBy(F.desc("flights"), "component"))
            .alias("corridor_no"),
            (F.col("flights") / F.sum("flights").over(route_window)).alias(
                "route_share"
            ),
        )
    )
    return labelled_cells.join(corridors, "component").select(
        "node", "corridor_no", "route_share"
    )
