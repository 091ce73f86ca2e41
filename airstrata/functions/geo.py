"""Geometry on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.functions.values import ColumnOrName, to_column, floor_div

EARTH_RADIUS_KM = 6371.0

# The x, y and z components of an Earth-centred direction vector.
Vector = tuple[Column, Column, Column]


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute great-circle distance with the haversine formula, which stays accurate for nearby points."""
    sin_half_dlat = F.sin(F.radians(to_column(lat_b) - to_column(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(to_column(lon_b) - to_column(lon_a)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * F.pow(sin_half_dlon, 2)
    return _half_chord_to_km(F.sqrt(haversine))


def _half_chord_to_km(half_chord: Column) -> Column:
    # For antipodal points, rounding error can push the half chord just above 1, where asin is NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(half_chord), F.pi() / 2)


def bearing_degrees(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the initial great-circle bearing from point A to point B, in degrees clockwise from north."""
    start_lat = F.radians(lat_a)
    end_lat = F.radians(lat_b)
    dlon = F.radians(to_column(lon_b) - to_column(lon_a))
    northward = F.cos(start_lat) * F.sin(end_lat) - F.sin(start_lat) * F.cos(
        end_lat
    ) * F.cos(dlon)
    return F.degrees(F.atan2(F.sin(dlon) * F.cos(end_lat), northward))


def wrap_degrees(angle: ColumnOrName) -> Column:
    """Normalize an angle to [-180, 180)."""
    return F.pmod(to_column(angle) + 180, 360) - 180


def grid_cell(
    size: float = 1,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon`` indices on a grid of ``size`` degrees, without wraparound."""
    return [
        floor_div(latitude, size).cast("int").alias("cell_lat"),
        floor_div(longitude, size).cast("int").alias("cell_lon"),
    ]


def unit_vector(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Vector:
    """Convert a position to a unit vector, which avoids edge cases at the poles and antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def arc_km(dx: ColumnOrName, dy: ColumnOrName, dz: ColumnOrName) -> Column:
    """Compute the great-circle distance between two unit vectors from their difference."""
    chord = F.sqrt(F.pow(dx, 2) + F.pow(dy, 2) + F.pow(dz, 2))
    return _half_chord_to_km(chord / 2)


def position_of(x: ColumnOrName, y: ColumnOrName, z: ColumnOrName) -> list[Column]:
    """Convert a vector of any length to ``latitude`` and ``longitude`` columns."""
    return [
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("latitude"),
        F.degrees(F.atan2(y, x)).alias("longitude"),
    ]
