"""Pure-Python spherical geometry on (latitude, longitude) pairs, for brute-force reference results."""

import math

RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(RADIUS_KM)


def distance_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * RADIUS_KM
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def bearing(a, b):
    """Return the initial bearing from ``a`` to ``b``, in radians clockwise from north."""
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    north = math.cos(lat_a) * math.sin(lat_b) - math.sin(lat_a) * math.cos(
        lat_b
    ) * math.cos(lon_b - lon_a)
    return math.atan2(math.sin(lon_b - lon_a) * math.cos(lat_b), north)


def km_to_arc(point, start, end):
    """Return the distance in km from ``point`` to the shorter great-circle arc, using the cross-track formula."""
    central_angle = distance_km(start, point) / RADIUS_KM
    bearing_diff = bearing(start, point) - bearing(start, end)
    along_track_km = (
        math.atan2(
            math.sin(central_angle) * math.cos(bearing_diff), math.cos(central_angle)
        )
        * RADIUS_KM
    )
    if 0 < along_track_km < distance_km(start, end):
        return (
            abs(math.asin(math.sin(central_angle) * math.sin(bearing_diff))) * RADIUS_KM
        )
    return min(distance_km(point, start), distance_km(point, end))
