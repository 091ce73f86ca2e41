"""Predict the destination and remaining flight time of airborne aircraft.

Every airfield is a candidate for every report, regardless of distance. Naive Bayes scores each candidate on a few
binned features, with odds estimated from historical trips. Remaining time is distance divided by current speed,
times a correction factor learned from actual flight times. The model is a few small tables of counts and medians.

The cross join of reports and airfields is never materialized as rows. Each task evaluates small batches of reports
against all airfields with vectorized operations and emits only counts or the top-scoring candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.flight import FLIGHT_PHASES, flight_phase, is_airborne
from airstrata.functions.geo import EARTH_RADIUS_KM, arc_km, unit_vector
from airstrata.functions.validity import valid_coordinates
from airstrata.functions.values import clamp, finite_or_null
from airstrata.operators.batches import register_pickle_by_value
from airstrata.operators.lookups import Lookup
from airstrata.places.routes import ROUTE_KEY, find_trips, join_reports_to_trips
from airstrata.schemas import REPORT_KEY
from airstrata.session import get_shuffle_partitions
from airstrata.workspace import materialize

register_pickle_by_value(__name__)

_INPUT_COLUMNS = (
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
)
_TYPICAL_SPEED = 200.0

# Each feature value is a bin index in one of these histograms. The last bin of each is for missing values.
_HEADING, _COURSE, _USE, _DISTANCE, _GLIDE = range(5)
_NUM_HISTOGRAMS = _GLIDE + len(FLIGHT_PHASES)
_NUM_BINS = 64

# Small distance penalty that breaks ties in favour of the nearest airfield.
_LOG_ODDS_PER_KM = 1e-10

_FEATURE_INPUT_COLUMNS = (
    "origin_id",
    "origin_compass",
    "course",
    "position",
    "compass",
    "heading",
    "height_km",
    "phase",
)
# Small enough for the arrays of report-airfield pairs to fit in the CPU cache.
_PAIRS_PER_BATCH = 50_000


def predict_arrivals(silver: DataFrame, airfields: DataFrame, cutoff: int) -> DataFrame:
    """Return the actual and predicted arrival for each airborne report of trips departing at or after ``cutoff``.

    The model is trained on trips that landed before ``cutoff`` (epoch seconds). From the trip being
    predicted, it uses only the current report and the origin airfield.
    """
    landing_time = F.col("takeoff_time") + F.col("seconds")
    is_train = landing_time < cutoff
    is_test = F.col("takeoff_time") >= cutoff
    trips = materialize(find_trips(silver, airfields).filter(is_train | is_test))
    reports = (
        join_reports_to_trips(
            silver.filter(is_airborne()).select(*REPORT_KEY, *_INPUT_COLUMNS), trips
        )
        .withColumn("remaining_seconds", landing_time - F.col("time_position"))
        .filter("time_position > takeoff_time AND remaining_seconds > 0")
        # Reports are small but CPU-intensive to process, so prevent Spark from coalescing small partitions.
        .repartition(get_shuffle_partitions(silver.sparkSession), *REPORT_KEY)
    )
    examples = materialize(_build_examples(reports, airfields))
    destinations = _build_candidate_destinations(airfields, trips.filter(is_train))
    train_examples = examples.filter(is_train)

    phase_distance_bin = _NUM_BINS * F.col("phase") + _log2_bin(F.col("distance_km"), 1)
    direct_seconds = 1000 * F.col("distance_km") / F.col("speed")
    correction_factors = (
        train_examples.join(
            F.broadcast(destinations), F.col("airfield_id") == F.col("destination_id")
        )
        .withColumn("distance_km", _distance_km())
        .groupBy(phase_distance_bin.alias("stretch"))
        .agg(
            F.percentile_approx(
                F.try_divide("remaining_seconds", direct_seconds), 0.5, 100
            ).alias("delay")
        )
    )
    key_and_label_cols = (*REPORT_KEY, "destination_id", "remaining_seconds")
    candidates = destinations.toArrow().sort_by("airfield_id")
    test_examples = examples.filter(is_test).select(
        *key_and_label_cols, "speed", *_FEATURE_INPUT_COLUMNS
    )
    predictions = (
        _predict_destinations(
            test_examples, candidates, _fit_log_odds(train_examples, candidates)
        )
        .withColumn("distance_km", _distance_km())
        .groupBy(*key_and_label_cols, "phase", "speed")
        .agg(
            *[
                F.max_by(name, "score").alias(name)
                for name in ("airfield_id", "distance_km")
            ]
        )
    )
    return (
        Lookup.of(correction_factors)
        .join(
            predictions.withColumn("stretch", phase_distance_bin), ["stretch"], "left"
        )
        .select(
            *key_and_label_cols,
            F.col("airfield_id").alias("predicted_id"),
            (direct_seconds * F.coalesce("delay", F.lit(1))).alias("predicted_seconds"),
        )
    )


def _build_examples(reports: DataFrame, airfields: DataFrame) -> DataFrame:
    """Enrich reports with the feature inputs that do not depend on the candidate airfield."""
    origin_lookup = Lookup.of(
        airfields.select(
            F.col("airfield_id").alias("origin_id"),
            _tangent_basis().alias("origin_compass"),
        )
    )
    derived_cols = {
        "position": _vector_struct(*unit_vector()),
        "compass": _tangent_basis(),
        "height_km": clamp(F.zeroifnull(finite_or_null("baro_altitude")), 0, 15_000)
        / 1000,
        "speed": clamp(
            F.coalesce(finite_or_null("velocity"), F.lit(_TYPICAL_SPEED)), 30, 400
        ),
        "heading": finite_or_null("true_track"),
        "phase": F.array_position(F.lit(list(FLIGHT_PHASES)), flight_phase()) - 1,
    }
    enriched_reports = (
        origin_lookup.join(reports, ["origin_id"])
        .withColumns(derived_cols)
        .drop(*_INPUT_COLUMNS)
    )
    return enriched_reports.withColumn("course", _bearing("origin_compass", "position"))


def _build_candidate_destinations(
    airfields: DataFrame, train_trips: DataFrame
) -> DataFrame:
    """Return each candidate destination with its position (``target``) and its ``visits`` count.

    Airfields with identical coordinates are deduplicated to the lowest id, as they are in trips.
    """
    endpoints = train_trips.selectExpr(
        "explode(array(origin_id, destination_id)) AS airfield_id"
    )
    by_location = airfields.filter(valid_coordinates()).groupBy("latitude", "longitude")
    return materialize(
        by_location.agg(F.min("airfield_id").alias("airfield_id"))
        .join(endpoints.groupBy("airfield_id").count(), "airfield_id", "left")
        .select(
            "airfield_id",
            _vector_struct(*unit_vector()).alias("target"),
            F.zeroifnull("count").alias("visits"),
        )
    )


def _fit_log_odds(train_examples: DataFrame, candidates: pa.Table) -> np.ndarray:
    """Estimate each feature bin's log-likelihood ratio for the true destination versus any candidate."""

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positive_counts, total_counts = np.zeros(
            (2, _NUM_HISTOGRAMS * _NUM_BINS), np.int64
        )
        visits = candidates["visits"].to_numpy()
        for batch in batches:
            origin_idx, dest_idx = (
                pc.index_in(batch[name], candidates["airfield_id"]).to_numpy()
                for name in ROUTE_KEY
            )
            for rows, _, feature_bins in _iter_feature_batches(batch, candidates):
                for feature_idx, bins in feature_bins.items():
                    _update_histogram(total_counts, feature_idx, bins)
                    _update_histogram(
                        positive_counts,
                        feature_idx,
                        bins[np.arange(len(bins)), dest_idx[rows]],
                    )
            # Exclude each trip's own visits from the counts (leave-one-out) to avoid target leakage.
            origin_visits = visits[origin_idx[origin_idx != dest_idx]]
            dest_visits = visits[dest_idx]
            other_dest_visits = dest_visits - 1 - (origin_idx == dest_idx)
            _update_histogram(
                total_counts, _USE, _log2_bin_array(visits, 1), len(batch)
            )
            _update_histogram(
                total_counts,
                _USE,
                _log2_bin_array(np.append(origin_visits, dest_visits), 1),
                -1,
            )
            _update_histogram(
                total_counts,
                _USE,
                _log2_bin_array(np.append(origin_visits - 1, other_dest_visits), 1),
            )
            _update_histogram(
                positive_counts, _USE, _log2_bin_array(other_dest_visits, 1)
            )
        yield pa.record_batch(
            {
                "clue": np.arange(len(total_counts)),
                "right": positive_counts,
                "seen": total_counts,
            }
        ).filter(total_counts > 0)

    log_odds_by_bin = (
        train_examples.select("destination_id", *_FEATURE_INPUT_COLUMNS)
        .sortWithinPartitions("origin_id")
        .mapInArrow(count_bins, "clue BIGINT, right BIGINT, seen BIGINT")
        .groupBy("clue")
        .agg(F.log((F.sum("right") + 1) / (F.sum("seen") / len(candidates) + 1)))
    )
    log_odds = np.zeros(_NUM_HISTOGRAMS * _NUM_BINS)
    for bin_idx, value in log_odds_by_bin.collect():
        log_odds[bin_idx] = value
    return log_odds


def _predict_destinations(
    examples: DataFrame, candidates: pa.Table, log_odds: np.ndarray
) -> DataFrame:
    """Add the ``airfield_id``, ``target`` and ``score`` of the highest-scoring candidate."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visit_log_odds = log_odds[
            _NUM_BINS * _USE + _log2_bin_array(candidates["visits"].to_numpy(), 1)
        ]
        for batch in batches:
            best_indices, best_scores = np.empty(len(batch), np.int64), np.empty(
                len(batch)
            )
            for rows, distance_km, feature_bins in _iter_feature_batches(
                batch, candidates
            ):
                scores = visit_log_odds - _LOG_ODDS_PER_KM * distance_km
                for feature_idx, bins in feature_bins.items():
                    scores += log_odds[_NUM_BINS * feature_idx :].take(bins)
                best_indices[rows], best_scores[rows] = scores.argmax(
                    axis=1
                ), scores.max(axis=1)
            prediction_cols = {
                name: candidates[name].take(best_indices).combine_chunks()
                for name in ("airfield_id", "target")
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns))
                | prediction_cols
                | {"score": best_scores}
            )

    prediction_schema = "airfield_id BIGINT, target STRUCT<x: DOUBLE, y: DOUBLE, z: DOUBLE>, score DOUBLE"
    return examples.sortWithinPartitions("origin_id").mapInArrow(
        predict_batches, f"{examples.schema.toDDL()}, {prediction_schema}"
    )


def _iter_feature_batches(
    examples: pa.RecordBatch, candidates: pa.Table
) -> Iterator[tuple[slice, np.ndarray, dict[int, np.ndarray]]]:
    """Bin the heading error, course error since take-off, distance and glide ratio of each report-candidate pair.

    Yields a small slice of rows sharing an origin, their distances in km to every candidate, and their bins by feature.
    Differences are computed in double precision, after which single precision is sufficient for binning.
    """
    targets = _vectors_to_numpy(candidates["target"].combine_chunks())
    position = _vectors_to_numpy(examples["position"]).T
    east, north = (
        _vectors_to_numpy(direction).T for direction in examples["compass"].flatten()
    )
    origin_basis = [
        _vectors_to_numpy(direction).T
        for direction in examples["origin_compass"].flatten()
    ]
    heading, course, height_km, phase = (
        examples[name].to_numpy(zero_copy_only=False)[:, None]
        for name in ("heading", "course", "height_km", "phase")
    )
    sin_heading = np.sin(np.radians(heading % 360))
    cos_heading = np.cos(np.radians(heading % 360))
    forward = sin_heading * east + cos_heading * north
    lateral = cos_heading * east - sin_heading * north

    origin_ids = examples["origin_id"].to_numpy()
    batch_size = max(_PAIRS_PER_BATCH // len(candidates), 1)
    for group_start, group_end in pairwise(
        [0, *np.flatnonzero(origin_ids[1:] != origin_ids[:-1]) + 1, len(origin_ids)]
    ):
        bearings = np.degrees(
            np.arctan2(
                *[
                    (direction[group_start, :, None] * targets).sum(axis=0)
                    for direction in origin_basis
                ]
            )
        )
        for start in range(group_start, group_end, batch_size):
            rows = slice(start, min(start + batch_size, group_end))
            heading_error = np.arctan2(
                np.abs(np.float32(lateral[rows] @ targets)),
                np.float32(forward[rows] @ targets),
            )
            course_error = np.abs(np.float32(bearings - course[rows]))
            distance_km = (
                2
                * EARTH_RADIUS_KM
                * np.arcsin(
                    np.sqrt(np.float32(1 - position[rows] @ targets).clip(0, 2) / 2)
                )
            )
            feature_bins = {
                _HEADING: _log2_bin_array(360 / np.pi * heading_error, 1.5),
                _COURSE: _log2_bin_array(
                    2 * np.minimum(course_error, 360 - course_error), 1.5
                ),
                _DISTANCE: _log2_bin_array(distance_km, 1),
                _GLIDE: np.int16(_NUM_BINS * phase[rows])
                + _log2_bin_array(distance_km / np.float32(height_km[rows] + 0.5), 3),
            }
            yield rows, distance_km, feature_bins


def _vectors_to_numpy(vectors: pa.StructArray) -> np.ndarray:
    return np.stack([axis.to_numpy(zero_copy_only=False) for axis in vectors.flatten()])


def _update_histogram(
    counts: np.ndarray, feature_idx: int, bins: np.ndarray, weight: int = 1
) -> None:
    bin_counts = np.bincount(bins.ravel())
    counts[_NUM_BINS * feature_idx :][: len(bin_counts)] += weight * bin_counts


def _log2_bin_array(values: np.ndarray, bins_per_doubling: float) -> np.ndarray:
    """NumPy version of :func:`_log2_bin` for non-negative values. NaN maps to the missing-value bin."""
    bins = np.log2(1 + values)
    bins *= bins_per_doubling
    bins[np.isnan(bins)] = _NUM_BINS - 1
    return bins.astype(np.int16)


def _log2_bin(value: Column, bins_per_doubling: float) -> Column:
    return F.least(
        F.floor(bins_per_doubling * F.log2(1 + F.abs(value))), F.lit(_NUM_BINS - 1)
    )


def _vector_struct(x: Column, y: Column, z: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"), z.alias("z"))


def _tangent_basis() -> Column:
    """Return the ``east`` and ``north`` unit vectors at the row's position, to avoid recomputing sines per bearing."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    east = _vector_struct(-F.sin(lon), F.cos(lon), F.lit(0.0))
    north = _vector_struct(
        -F.sin(lat) * F.cos(lon), -F.sin(lat) * F.sin(lon), F.cos(lat)
    )
    return F.struct(east.alias("east"), north.alias("north"))


def _bearing(basis_col: str, target_col: str) -> Column:
    components = [
        sum(
            F.col(basis_col)[direction][axis] * F.col(target_col)[axis]
            for axis in "xyz"
        )
        for direction in ("east", "north")
    ]
    return F.degrees(F.atan2(*components))


def _distance_km() -> Column:
    return arc_km(*[F.col("target")[axis] - F.col("position")[axis] for axis in "xyz"])
