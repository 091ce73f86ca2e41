"""Tests that compare the grid-based spatial joins with brute-force results."""

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from airstrata import schemas
from airstrata.operators.nearest import join_k_nearest, join_nearest_within
from airstrata.operators.polygons import PolygonIndex
from airstrata.operators.proximity import Separation, find_close_pairs
from tests.builders import NAN, airfield, airfields, airspace, frame, report, silver
from tests.compare import normalize_rows
from tests.geometry import distance_km


def points_frame(spark, positions):
    rows = [
        {"point": i, "latitude": lat, "longitude": lon}
        for i, (lat, lon) in enumerate(positions)
    ]
    return frame(spark, rows, "point INT, latitude DOUBLE, longitude DOUBLE")


def random_boundary_positions(rng, count, spread_degrees):
    """Yield random positions near the poles, the antimeridian and (0, 0)."""
    for _ in range(count):
        offset = rng.uniform(-spread_degrees, spread_degrees)
        yield rng.choice(
            [
                (math.copysign(90, offset) - offset, rng.uniform(-180, 180)),
                (
                    60 + rng.uniform(-spread_degrees, spread_degrees),
                    math.copysign(180, offset) - offset,
                ),
                (offset, rng.uniform(-spread_degrees, spread_degrees)),
            ]
        )


def point_in_polygon(vertices, x, y):
    """Check containment using the even-odd rule and exact arithmetic. Boundary points count as inside."""
    x, y, inside = Fraction(x), Fraction(y), False
    ring = [(Fraction(a), Fraction(b)) for a, b in vertices]
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if not min(y1, y2) <= y <= max(y1, y2):
            continue
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(
            x1, x2
        ):
            return True
        inside ^= (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return inside


def test_polygon_join_handles_self_intersections_and_boundary_points(spark):
    rng = random.Random(5)
    sizes = (3, 3, 4, 5, 7, 12, 40)
    shapes = [
        [(rng.randint(-6, 6), rng.randint(-4, 4) / 4) for _ in range(size)]
        for size in sizes
    ]
    positions = [(y / 8, x / 2) for x in range(-13, 14) for y in range(-9, 10)]
    polygons = frame(
        spark, [airspace(i, shape) for i, shape in enumerate(shapes)], schemas.AIRSPACES
    )
    actual = PolygonIndex.of(polygons.select("airspace_id", "boundary")).join(
        points_frame(spark, positions)
    )
    assert sorted(normalize_rows(actual.select("point", "airspace_id"))) == [
        (point_id, i)
        for point_id, (y, x) in enumerate(positions)
        for i, shape in enumerate(shapes)
        if point_in_polygon(shape, x, y)
    ]


def test_nearest_within_radius(spark):
    rng = random.Random(6)
    places = list(random_boundary_positions(rng, 40, 0.15)) * 2
    positions = list(random_boundary_positions(rng, 400, 0.2))
    invalid_places = [(NAN, 0), (None, None)]
    airfields_df = airfields(
        spark, [airfield(i, *place) for i, place in enumerate(places + invalid_places)]
    )
    actual = join_nearest_within(
        points_frame(spark, positions), airfields_df, "airfield_id", km=5
    )
    nearest = [
        min((distance_km(p, place), i) for i, place in enumerate(places))
        for p in positions
    ]
    expected = [
        (point_id, i if km <= 5 else None) for point_id, (km, i) in enumerate(nearest)
    ]
    assert sorted(normalize_rows(actual.select("point", "airfield_id"))) == expected
    assert 50 < sum(i is None for _, i in expected) < 350


@pytest.mark.parametrize("place_count", [0, 2, 300])
def test_k_nearest_at_any_distance(spark, place_count):
    rng = random.Random(7)
    global_positions = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(400)
    ]
    places = [*global_positions[:100], *random_boundary_positions(rng, 200, 3)][
        :place_count
    ]
    positions = [
        *global_positions[100:],
        *random_boundary_positions(rng, 200, 4),
        (90, 180),
        (-90, -180),
        (0, 180),
    ]
    airfields_df = airfields(
        spark, [airfield(i, *place) for i, place in enumerate([*places, (95, 0)])]
    )
    actual = join_k_nearest(
        points_frame(spark, positions), airfields_df, "airfield_id", k=3
    )

    def rank_by_distance(position):
        return sorted(
            range(place_count), key=lambda i: distance_km(position, places[i])
        )

    assert sorted(normalize_rows(actual.select("point", "place", "airfield_id"))) == [
        (point_id, rank, i)
        for point_id, position in enumerate(positions)
        for rank, i in enumerate(rank_by_distance(position)[:3], 1)
    ]


@pytest.mark.parametrize(
    ("separation", "crowd"),
    [(Separation(), 2_000), (Separation(), 3), (Separation(40, 100, 25), 2_000)],
)
def test_finds_each_close_pair_exactly_once(spark, separation, crowd):
    rng = random.Random(8)
    rows = [
        report(
            rng.randint(-70, 70),
            icao24=f"{rng.choice('aA')}0000{rng.randint(0, 9)}",
            latitude=latitude,
            longitude=longitude,
            baro_altitude=rng.randrange(900, 1600, 50),
        )
        for latitude, longitude in random_boundary_positions(rng, 700, 0.12)
    ]
    sorted_rows = sorted(rows, key=lambda row: row["icao24"].lower())
    expected = [
        (
            a["icao24"].lower(),
            a["time_position"],
            b["icao24"].lower(),
            b["time_position"],
        )
        for a, b in itertools.combinations(sorted_rows, 2)
        if a["icao24"].lower() != b["icao24"].lower()
        and abs(a["time_position"] - b["time_position"]) <= separation.seconds
        and abs(a["baro_altitude"] - b["baro_altitude"]) < separation.metres_vertical
        and distance_km(*[(row["latitude"], row["longitude"]) for row in (a, b)])
        < separation.km_horizontal
    ]
    actual = find_close_pairs(silver(spark, rows), separation, crowd).drop(
        "distance_km"
    )
    assert len(expected) > 1_000
    assert sorted(normalize_rows(actual)) == sorted(expected)


def test_stuck_transmitter_is_not_compared_with_itself(spark):
    # A naive self-join of these reports would need 9e10 comparisons in each grid cell they map to.
    num_repeats = 300_000
    contact_times = F.explode(F.sequence(F.lit(1), F.lit(num_repeats)))
    stuck_df = silver(spark, [report()]).withColumn("last_contact", contact_times)
    nearby_df = silver(
        spark, [report(5, icao24="000001"), report(-15, icao24="ffffff")]
    )
    actual = (
        find_close_pairs(stuck_df.union(nearby_df))
        .groupBy("icao24_a", "icao24_b")
        .count()
    )
    assert sorted(normalize_rows(actual)) == [
        ("000001", "abc001", num_repeats),
        ("abc001", "ffffff", num_repeats),
    ]
