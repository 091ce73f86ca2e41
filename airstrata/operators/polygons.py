"""Point-in-polygon joins by ray casting in planar longitude-latitude coordinates.

Polygons are split into grid cells, and each piece keeps only the edges that an eastward ray from
that cell can intersect. A point is then tested against only a few edges of nearby polygons,
regardless of the total number of polygons or vertices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.values import clamp, floor_div, is_finite
from airstrata.operators.lookups import Lookup

# Cells are short and wide: height determines the edges per piece, width only the number of pieces.
_CELL_HEIGHT = 0.25
_CELL_WIDTH = 4.0

_MAX_UNROLLED_EDGES = 6


@dataclass(frozen=True)
class PolygonIndex:
    """A grid index of polygons that can be reused across joins."""

    pieces: Lookup

    @classmethod
    def of(cls, polygons: DataFrame) -> PolygonIndex:
        """Index polygons by their ``boundary`` vertices; other columns pass through to join results.

        A boundary that is null, has fewer than three vertices or has a null or non-finite coordinate
        matches no points. Either winding order is accepted, and the first vertex may be repeated.
        """
        return cls(Lookup.of(_explode_into_cells(_with_edges(polygons))))

    def join(self, points: DataFrame, condition: Column | None = None) -> DataFrame:
        """Join each point to every polygon that contains it, boundary included (even-odd rule).

        ``points`` has ``latitude`` and ``longitude`` and may be a stream. ``condition`` is an
        additional join predicate, evaluated before the point-in-polygon test.
        """
        binned = points.withColumns(
            {
                "_cell_row": floor_div("latitude", _CELL_HEIGHT),
                "_cell_column": floor_div("longitude", _CELL_WIDTH),
            }
        )
        is_candidate = F.col("longitude").between(F.col("_west"), F.col("_east"))
        if condition is not None:
            is_candidate = is_candidate & condition
        return (
            self.pieces.join(binned, ["_cell_row", "_cell_column"])
            .filter(is_candidate & _is_point_in_polygon())
            .drop("_cell_row", "_cell_column", "_west", "_east", "_edges")
        )


def _with_edges(polygons: DataFrame) -> DataFrame:
    """Replace ``boundary`` with ``_edges``, each directed from its southern end (x1, y1) to (x2, y2)."""
    vertices = F.col("boundary")
    is_valid = (F.size(vertices) >= 3) & F.forall(
        vertices,
        lambda vertex: is_finite(vertex["longitude"]) & is_finite(vertex["latitude"]),
    )
    next_vertices = F.concat(
        F.slice(vertices, 2, F.size(vertices)), F.slice(vertices, 1, 1)
    )

    def orient_northward(a: Column, b: Column) -> Column:
        def build_edge(start: Column, end: Column) -> Column:
            return F.struct(
                start["longitude"].alias("x1"),
                start["latitude"].alias("y1"),
                end["longitude"].alias("x2"),
                end["latitude"].alias("y2"),
            )

        return F.when(a["latitude"] <= b["latitude"], build_edge(a, b)).otherwise(
            build_edge(b, a)
        )

    edges = F.zip_with(vertices, next_vertices, orient_northward)
    return polygons.filter(is_valid).withColumn("_edges", edges).drop("boundary")


def _explode_into_cells(polygons: DataFrame) -> DataFrame:
    edges = F.col("_edges")
    south = F.col("_cell_row") * _CELL_HEIGHT
    west = F.col("_cell_column") * _CELL_WIDTH

    def intersects_row(edge: Column) -> Column:
        return (edge["y2"] >= south) & (edge["y1"] <= south + _CELL_HEIGHT)

    longitudes = F.concat(edges["x1"], edges["x2"])
    cell_rows = _explode_cell_range(
        F.array_min(edges["y1"]), F.array_max(edges["y2"]), _CELL_HEIGHT, 90
    )
    return (
        polygons.withColumn("_cell_row", cell_rows)
        .withColumn("_edges", F.filter(edges, intersects_row))
        .withColumns(
            {"_west": F.array_min(longitudes), "_east": F.array_max(longitudes)}
        )
        .withColumn(
            "_cell_column",
            _explode_cell_range(F.col("_west"), F.col("_east"), _CELL_WIDTH, 180),
        )
        .withColumn(
            "_edges",
            F.filter(edges, lambda edge: F.greatest(edge["x1"], edge["x2"]) >= west),
        )
    )


def _explode_cell_range(
    low: Column, high: Column, cell_size: float, limit: int
) -> Column:
    """Generate one row per cell index covering ``low`` to ``high``, both clamped to +/- ``limit``."""
    first, last = (
        floor_div(clamp(bound, -limit, limit), cell_size) for bound in (low, high)
    )
    return F.explode(F.sequence(first, last))


def _ray_crossing_sql(edge: str) -> str:
    """Build SQL: 1 if a ray east from the point crosses the edge, 0 if not, null if the point is on it."""
    x1, y1, x2, y2 = (f"{edge}.{name}" for name in ("x1", "y1", "x2", "y2"))
    point_east = f"({y2} - {y1}) * (longitude - {x1})"
    edge_east = f"({x2} - {x1}) * (latitude - {y1})"
    return f"""CASE
        WHEN {y1} IS NULL OR latitude < {y1} OR latitude > {y2} THEN 0
        WHEN {point_east} < {edge_east} THEN int(latitude < {y2})
        WHEN {point_east} > {edge_east} THEN 0
        WHEN longitude < least({x1}, {x2}) OR longitude > greatest({x1}, {x2}) THEN 0
    END"""


def _is_point_in_polygon() -> Column:
    # Higher-order functions are interpreted, so unroll the common case of few edges to benefit from codegen.
    unrolled = " + ".join(
        _ray_crossing_sql(f"get(_edges, {index})")
        for index in range(_MAX_UNROLLED_EDGES)
    )
    fallback = (
        f"aggregate(_edges, 0, (total, edge) -> total + {_ray_crossing_sql('edge')})"
    )
    return F.expr(
        f"coalesce(if(size(_edges) <= {_MAX_UNROLLED_EDGES}, {unrolled}, {fallback}) % 2 = 1, true)"
    )
