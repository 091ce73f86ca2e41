"""Track simplification using the Douglas-Peucker algorithm on the sphere."""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.geo import EARTH_RADIUS_KM
from airstrata.operators.batches import map_sorted_groups, register_pickle_by_value
from airstrata.operators.lookups import Lookup
from airstrata.schemas import REPORT_KEY
from airstrata.tracks.track import TRACK, follows_gap, run_number
from airstrata.tracks.vectors import angle_between, dot, unit_vectors
from airstrata.workspace import materialize

register_pickle_by_value(__name__)

_CHUNK_KEYS = ["icao24", "leg_no", "piece"]


def simplify(
    silver_df: DataFrame, tolerance_km: float = 0.5, piece_rows: int = 16_384
) -> DataFrame:
    """Return the reports needed to approximate each leg to within ``tolerance_km`` of all its positions.

    A task holds at most ``piece_rows`` reports of a leg. Longer legs are split into chunks by running the
    first iterations as Spark aggregations, which select points by the same criterion as later iterations.
    """
    output_cols = [*REPORT_KEY, "leg_no", "latitude", "longitude"]
    tolerance_rad = tolerance_km / EARTH_RADIUS_KM
    legs_df = (
        TRACK.chain(silver_df.select(*REPORT_KEY, "latitude", "longitude"), follows_gap)
        .select("*", run_number("leg_no"))
        .selectExpr(*output_cols, "row_no", "0L AS piece")
    )

    def simplify_chunks(chunks: pa.Table, start_mask: np.ndarray) -> pa.Table:
        vectors = unit_vectors(
            chunks["latitude"].to_numpy(), chunks["longitude"].to_numpy()
        )
        # A chunk's ID is the row number of its split point. Skip that row, as the previous chunk emits it.
        non_overlap_mask = chunks["row_no"].to_numpy() != chunks["piece"].to_numpy()
        return chunks.select(output_cols).filter(
            _douglas_peucker(vectors, start_mask, tolerance_rad) & non_overlap_mask
        )

    chunks_df = _split_long_chunks(legs_df, tolerance_rad, max(piece_rows, 2))
    return map_sorted_groups(
        chunks_df,
        _CHUNK_KEYS,
        ["row_no"],
        simplify_chunks,
        legs_df.select(*output_cols).schema,
    )


def _split_long_chunks(
    points_df: DataFrame, tolerance_rad: float, piece_rows: int
) -> DataFrame:
    """Split each oversized chunk at its farthest point, or reduce it to its endpoints, until all fit ``piece_rows``."""

    @F.arrow_udf("double")
    def angle_to_arc_udf(*coordinates: pa.Array) -> pa.Array:
        point, start, end = (
            unit_vectors(*map(np.asarray, pair))
            for pair in itertools.batched(coordinates, 2)
        )
        return pa.array(_angle_to_arc(point, np.arange(len(point)), start, end))

    row_no = F.col("row_no")
    position = F.struct("row_no", "latitude", "longitude")
    completed_dfs = []
    while True:
        points_df = materialize(points_df)
        arcs_df = points_df.groupBy(*_CHUNK_KEYS).agg(
            F.min(position).alias("start"),
            F.max(position).alias("end"),
            F.count("*").alias("rows"),
        )
        oversized_chunks = _lookup_without_stats(
            arcs_df.filter(F.col("rows") > piece_rows)
        )
        if not oversized_chunks.size:
            return reduce(DataFrame.unionByName, completed_dfs, points_df)
        completed_dfs.append(oversized_chunks.join(points_df, _CHUNK_KEYS, "anti"))

        arc_points_df = oversized_chunks.join(points_df, _CHUNK_KEYS)
        error = angle_to_arc_udf(
            *[
                f"{prefix}{axis}"
                for prefix in ("", "start.", "end.")
                for axis in ("latitude", "longitude")
            ]
        )
        middle_row_no = F.expr("(start.row_no + end.row_no) DIV 2")
        rank = F.struct(
            error.alias("error"), -F.abs(row_no - middle_row_no), row_no.alias("cut")
        )
        farthest_df = (
            arc_points_df.withColumn("rank", rank)
            .groupBy(*_CHUNK_KEYS)
            .agg(F.max("rank").alias("worst"))
        )

        chunk_id = F.col("piece")
        split_row_no = F.col("worst.cut")
        is_endpoint = row_no.isin(F.col("start.row_no"), F.col("end.row_no"))
        split_ids = F.array_compact(
            F.array(
                F.when(row_no <= split_row_no, chunk_id),
                F.when(row_no >= split_row_no, split_row_no),
            )
        )
        new_chunk_ids = F.when(F.col("worst.error") > tolerance_rad, split_ids).when(
            is_endpoint, F.array(chunk_id)
        )
        with_farthest_df = _lookup_without_stats(farthest_df).join(
            arc_points_df, _CHUNK_KEYS
        )
        points_df = with_farthest_df.withColumn(
            "piece", F.explode(new_chunk_ids)
        ).select(points_df.columns)


def _lookup_without_stats(df: DataFrame) -> Lookup:
    """Build a lookup with Spark's size estimate discarded.

    Estimates survive checkpoints and joins multiply them, so their digit count would quadruple with every split.
    """
    return Lookup.of(df.sparkSession.createDataFrame(df.rdd, df.schema))


def _douglas_peucker(
    points: np.ndarray, start_mask: np.ndarray, tolerance_rad: float
) -> np.ndarray:
    """Return the Douglas-Peucker keep mask for many polylines at once, processing one recursion level per pass."""
    keep_mask = start_mask | np.roll(start_mask, -1)
    candidate_idx = np.flatnonzero(~keep_mask)
    while len(candidate_idx):
        vertex_idx = np.flatnonzero(keep_mask)
        next_vertex = np.searchsorted(vertex_idx, candidate_idx)
        is_arc_start = np.diff(next_vertex, prepend=0) > 0
        arc_idx = np.cumsum(is_arc_start) - 1
        arc_offsets = np.flatnonzero(is_arc_start)
        end_vertices = next_vertex[arc_offsets]
        error = _angle_to_arc(
            points[candidate_idx],
            arc_idx,
            points[vertex_idx[end_vertices - 1]],
            points[vertex_idx[end_vertices]],
        )

        max_error = np.maximum.reduceat(error, arc_offsets)
        # Break ties by choosing the middle point; otherwise each repeated position would need its own pass.
        tie_idx = np.flatnonzero(error == max_error[arc_idx])
        tie_counts = np.bincount(arc_idx[tie_idx])
        farthest_idx = candidate_idx[
            tie_idx[np.cumsum(tie_counts) - tie_counts // 2 - 1]
        ]
        keep_mask[farthest_idx[max_error > tolerance_rad]] = True
        candidate_idx = candidate_idx[
            (max_error > tolerance_rad)[arc_idx] & ~keep_mask[candidate_idx]
        ]
    return keep_mask


def _angle_to_arc(
    points: np.ndarray, arc_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the minimum angular distance from each point to its arc; ``arc_idx`` indexes ``start`` and ``end``."""
    normal = np.cross(start, end)
    length = np.linalg.norm(normal, axis=1, keepdims=True)
    # A zero-length arc gets a zero normal, so its points fall back to the endpoint distance.
    normal /= np.where(length > 1e-12, length, np.inf)
    start_tangent = np.cross(normal, start)
    end_tangent = np.cross(end, normal)
    angle = np.arcsin(np.minimum(np.abs(dot(points, normal[arc_idx])), 1))
    outside_idx = np.flatnonzero(
        (dot(points, start_tangent[arc_idx]) <= 0)
        | (dot(points, end_tangent[arc_idx]) <= 0)
    )
    angle[outside_idx] = np.minimum(
        *[
            angle_between(points[outside_idx], endpoint[arc_idx[outside_idx]])
            for endpoint in (start, end)
        ]
    )
    return angle
