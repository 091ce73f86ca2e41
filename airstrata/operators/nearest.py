"""Exact nearest-neighbour joins on the sphere.

Both joins build a grid index with a short list of candidate places per cell. Each point is joined
to its cell, and distances are computed for those candidates only. ``points`` and ``places`` have
``latitude`` and ``longitude`` columns; places without valid coordinates are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from airstrata.functions.validity import valid_coordinates
from airstrata.functions.values import floor_div
from airstrata.operators.lookups import Lookup
from airstrata.workspace import materialize

_CUBE_COLUMNS = ("_cube_x", "_cube_y", "_cube_z")
_CELL_COLUMNS = ("_cell_row", "_cell_column")

# Search grid for ``join_k_nearest``: the coarsest cell size, subdivision factor and number of levels.
_MAX_CELL_DEGREES = 45.0
_SUBDIVISION_FACTOR = 8
_SUBDIVISION_LEVELS = 2

# Keeps rounding errors from excluding a place that lies exactly on a bound.
_TOLERANCE_KM = 0.001


def join_nearest_within(
    points: DataFrame, places: DataFrame, id_column: str, km: float
) -> DataFrame:
    """Add ``id_column`` with the nearest place at most ``km`` away, or null. Ties go to the lowest ID.

    Uses a 3D grid in which each place is indexed under every cube that its search radius may overlap.
    """
    radius = (km + _TOLERANCE_KM) / EARTH_RADIUS_KM
    cube_size = 4 * radius
    candidates = _select_valid_places(places, id_column)
    axes = unit_vector()
    for name, axis in zip(_CUBE_COLUMNS, axes):
        cube_indices = F.sequence(
            floor_div(axis - radius, cube_size), floor_div(axis + radius, cube_size)
        )
        candidates = candidates.withColumn(name, F.explode(cube_indices))
    binned = points.withColumns(
        {name: floor_div(axis, cube_size) for name, axis in zip(_CUBE_COLUMNS, axes)}
    )
    within_radius = F.filter(
        _candidate_distances(), lambda candidate: candidate["distance_km"] <= km
    )
    return (
        _build_candidate_lookup(candidates, _CUBE_COLUMNS)
        .join(binned, _CUBE_COLUMNS, "left")
        .select(*points.columns, F.array_min(within_radius)["id"].alias(id_column))
    )


def join_k_nearest(
    points: DataFrame, places: DataFrame, id_column: str, k: int
) -> DataFrame:
    """Join each point to its ``k`` nearest places, one row per pair, with no distance limit.

    Adds ``place`` (the 1-based rank), ``id_column`` and ``distance_km``. Ties go to the lowest ID.
    """
    cell_degrees = _MAX_CELL_DEGREES / _SUBDIVISION_FACTOR**_SUBDIVISION_LEVELS
    binned = points.withColumns(
        {
            "_cell_row": floor_div("latitude", cell_degrees),
            "_cell_column": floor_div("longitude", cell_degrees),
        }
    )
    occupied_cells = materialize(binned.select(*_CELL_COLUMNS).distinct())
    candidates = _find_cell_candidates(
        _select_valid_places(places, id_column), occupied_cells, k
    )
    nearest = F.slice(F.sort_array(_candidate_distances()), 1, k)
    return (
        _build_candidate_lookup(candidates, _CELL_COLUMNS)
        .join(binned, _CELL_COLUMNS)
        .select(*points.columns, F.posexplode(nearest).alias("_index", "_nearest"))
        .select(
            *points.columns,
            (F.col("_index") + 1).alias("place"),
            F.col("_nearest.id").alias(id_column),
            "_nearest.distance_km",
        )
    )


def _select_valid_places(places: DataFrame, id_column: str) -> DataFrame:
    return places.filter(valid_coordinates()).select(
        F.col(id_column).alias("id"), "latitude", "longitude"
    )


def _build_candidate_lookup(
    candidates: DataFrame, cell_columns: tuple[str, ...]
) -> Lookup:
    places = F.collect_list(F.struct("id", "latitude", "longitude"))
    return Lookup.of(candidates.groupBy(*cell_columns).agg(places.alias("_candidates")))


def _candidate_distances() -> Column:
    """Return the row's candidates as (distance, id) structs, which sort by distance and then by ID."""

    def to_distance_struct(place: Column) -> Column:
        distance = distance_km(
            "latitude", "longitude", place["latitude"], place["longitude"]
        )
        return F.struct(distance.alias("distance_km"), place["id"].alias("id"))

    return F.transform("_candidates", to_distance_struct)


def _find_cell_candidates(
    places: DataFrame, occupied_cells: DataFrame, k: int
) -> DataFrame:
    """For each occupied cell, find the places that can be among the ``k`` nearest to a point in it.

    The 45 top-level cells start with every place, and occupied child cells inherit their parent's
    candidates after pruning. The cost is bounded by the grid size, regardless of the number of points.
    """
    candidates = places
    for name, limit in zip(_CELL_COLUMNS, (90, 180)):
        max_index = int(limit // _MAX_CELL_DEGREES)
        candidates = candidates.withColumn(
            name, F.explode(F.sequence(F.lit(-max_index), F.lit(max_index)))
        )
    candidates = _prune_candidates(candidates, _MAX_CELL_DEGREES, k)
    for level in range(1, _SUBDIVISION_LEVELS + 1):
        scale = _SUBDIVISION_FACTOR ** (_SUBDIVISION_LEVELS - level)
        child = F.struct(
            *[floor_div(name, scale).alias(name) for name in _CELL_COLUMNS]
        )
        parent_keys = [
            floor_div(name, scale * _SUBDIVISION_FACTOR).alias(name)
            for name in _CELL_COLUMNS
        ]
        children = occupied_cells.select(child.alias("part"), *parent_keys).distinct()
        inherited = candidates.join(children, list(_CELL_COLUMNS)).select(
            *places.columns, "part.*"
        )
        candidates = _prune_candidates(
            inherited, _MAX_CELL_DEGREES / _SUBDIVISION_FACTOR**level, k
        )
    return candidates


def _prune_candidates(candidates: DataFrame, cell_degrees: float, k: int) -> DataFrame:
    """Drop places that cannot be among the ``k`` nearest to any point in the cell.

    By the triangle inequality, a place can be dropped if its distance from the cell's centre exceeds
    that of the k-th nearest place by more than the cell's diagonal.
    """
    diagonal = (
        math.radians(cell_degrees) * math.sqrt(2) * EARTH_RADIUS_KM + _TOLERANCE_KM
    )
    centre_lat = F.least((F.col("_cell_row") + 0.5) * cell_degrees, F.lit(90.0))
    centre_lon = (F.col("_cell_column") + 0.5) * cell_degrees
    distance = F.col("_distance")
    kth_distance = F.nth_value(distance, k).over(
        Window.partitionBy(*_CELL_COLUMNS).orderBy(distance)
    )
    return (
        candidates.withColumn(
            "_distance", distance_km(centre_lat, centre_lon, "latitude", "longitude")
        )
        .withColumn("_excess", distance - F.coalesce(kth_distance, distance))
        .filter(F.col("_excess") <= diagonal)
        .drop("_distance", "_excess")
    )
