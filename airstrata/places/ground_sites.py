"""Ground site discovery by clustering on-ground position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.geo import grid_cell
from airstrata.operators.components import connected_components
from airstrata.operators.lookups import Lookup
from airstrata.operators.nearest import join_nearest_within
from airstrata.places.airfields import AIRFIELD_RADIUS_KM
from airstrata.workspace import materialize


def discover_sites(
    silver_df: DataFrame,
    airfields: DataFrame,
    cells_per_degree: int = 128,
    min_reports: int = 3,
) -> DataFrame:
    """Return one row per cluster of adjacent grid cells with at least ``min_reports`` on-ground reports each.

    A site is identified by its lowest-numbered cell. ``listed`` is true if a known airfield is near its centroid.
    """
    # Cells are numbered in row-major order. A padding column keeps opposite map edges from being adjacent.
    row_length = 360 * cells_per_degree + 2
    cell_columns = grid_cell(1 / cells_per_degree)
    aircraft_cells = materialize(
        silver_df.filter("on_ground")
        .groupBy(*cell_columns, "icao24")
        .agg(
            F.count("*").alias("reports"),
            F.sum("latitude").alias("latitude_sum"),
            F.sum("longitude").alias("longitude_sum"),
        )
        .withColumn(
            "node", F.col("cell_lat").cast("bigint") * row_length + F.col("cell_lon")
        )
    )
    dense_cells = aircraft_cells.groupBy("node").agg(F.sum("reports").alias("reports"))
    dense_cells = dense_cells.filter(F.col("reports") >= min_reports).select("node")

    forward_neighbours = [
        F.col("node") + offset
        for offset in (1, row_length - 1, row_length, row_length + 1)
    ]
    candidate_edges = dense_cells.select(
        F.col("node").alias("src"), F.explode(F.array(*forward_neighbours)).alias("dst")
    )
    edges = candidate_edges.join(dense_cells.withColumnRenamed("node", "dst"), "dst")

    report_count = F.sum("reports")
    sites = (
        Lookup.of(connected_components(dense_cells, edges))
        .join(aircraft_cells, ["node"])
        .groupBy("component")
        .agg(
            F.min_by("cell_lat", "node").alias("cell_lat"),
            F.min_by("cell_lon", "node").alias("cell_lon"),
            F.count_distinct("node").alias("cells"),
            report_count.alias("reports"),
            F.count_distinct("icao24").alias("aircraft"),
            (F.sum("latitude_sum") / report_count).alias("latitude"),
            (F.sum("longitude_sum") / report_count).alias("longitude"),
        )
        .drop("component")
    )
    joined_df = join_nearest_within(sites, airfields, "airfield_id", AIRFIELD_RADIUS_KM)
    return joined_df.withColumn("listed", F.isnotnull("airfield_id")).drop(
        "airfield_id"
    )
