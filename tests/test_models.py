"""Tests that check the models against reference computations, held-out data and synthetic ground truth."""

import math
import random

import numpy as np
import pytest

from airstrata.models import (
    altitude,
    anomalies,
    arrivals,
    corridors,
    forecast,
    landing,
    queries,
    regimes,
    sql,
)
from airstrata.sources import dataset
from tests.builders import MIDNIGHT, NAN, airfield, airfields, report, silver
from tests.compare import assert_same_rows, normalize_rows, run_sql
from tests.geometry import KM_PER_DEGREE

TRAINING_CUTOFF = int(queries.TRAINING_CUT.timestamp())


def test_regimes_are_a_converged_k_means_solution(spark, data_dir):
    airborne = dataset.silver_reports(spark, data_dir).where("NOT on_ground")
    points = airborne.select(*regimes.FEATURES).toPandas().to_numpy()
    points = points[np.isfinite(points).all(axis=1)]
    clusters = (
        queries.flight_regime_clusters(spark, data_dir).orderBy("cluster_no").toPandas()
    )
    assert list(clusters.cluster_no) == [1, 2, 3, 4, 5, 6]
    assert clusters.baro_altitude.is_monotonic_increasing

    scale = points.std(axis=0)
    points = points / scale
    centroids = clusters[list(regimes.FEATURES)].to_numpy() / scale
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert list(clusters.reports) == list(np.bincount(labels))
    for index, centroid in enumerate(centroids):
        assert np.linalg.norm(points[labels == index].mean(axis=0) - centroid) <= 0.05
    assert squared_distances.min(axis=1).mean() <= 0.35 * points.var(axis=0).sum()


@pytest.mark.parametrize(
    ("speeds", "counts"),
    [
        ([7, 7, 7], [3]),
        ([1, 1, 2, 3], [1, 1, 2]),
        ([1, 1.001, 1.002, 1.003, 1.004, 900], [1] * 6),
        ([1, 1, 1e200], [1, 2]),
        ([1, 2, 3, 1e200], [1, 3]),
    ],
)
def test_regime_count_drops_only_with_too_few_distinct_points(spark, speeds, counts):
    reports = silver(
        spark, [report(i, velocity=speed) for i, speed in enumerate(speeds)]
    )
    assert (
        sorted(row.reports for row in regimes.fit_regimes(reports).collect()) == counts
    )


def test_imputation_matches_least_squares_fit(spark, data_dir):
    reports = dataset.silver_reports(spark, data_dir).toArrow().to_pandas()
    key_cols = ["icao24", "time_position", "last_contact"]

    def build_design_matrix(pdf):
        baro = pdf.baro_altitude
        latitude = pdf.latitude.abs()
        return np.column_stack([np.ones(len(pdf)), baro, latitude, baro * latitude])

    training = reports[(reports.geo_altitude - reports.baro_altitude).abs() <= 1000]
    weights = np.linalg.lstsq(build_design_matrix(training), training.geo_altitude)[0]
    is_missing = np.isfinite(reports.baro_altitude) & ~np.isfinite(reports.geo_altitude)
    missing = reports[is_missing].sort_values(key_cols)
    actual = (
        queries.geo_altitude_imputation(spark, data_dir)
        .toPandas()
        .sort_values(key_cols)
    )
    assert list(actual.time_position) == list(missing.time_position)
    assert actual.geo_altitude_estimate.to_numpy() == pytest.approx(
        build_design_matrix(missing) @ weights, abs=1e-3
    )


@pytest.mark.parametrize(
    "latitudes", [[50.1, -50.1, 50.1, 50.1, 50.1], [10, 20, 30, 40, 50], [1, 7, 3]]
)
def test_imputation_falls_back_when_fit_is_rank_deficient(spark, latitudes):
    training = [
        report(
            i,
            latitude=value,
            baro_altitude=1000.0 * i,
            geo_altitude=1000.0 * i + 7 * i * i,
        )
        for i, value in enumerate(latitudes)
    ]
    actual = altitude.impute_geo_altitude(
        silver(spark, [*training, report(99, geo_altitude=None)])
    )
    assert normalize_rows(actual.select("baro_altitude", "geo_altitude_estimate")) == [
        (5000, 5000)
    ]


def test_forecast_outperforms_previous_day_baseline(spark, sample_dir):
    result = queries.traffic_forecast(spark, sample_dir).toArrow()
    counts = run_sql(sample_dir, sql.FORECAST_DAY_COUNTS)
    assert_same_rows(result.drop_columns("forecast"), counts.drop_columns("day_before"))
    result = result.to_pandas()
    counts = counts.to_pandas()
    assert result.forecast.min() >= 0
    assert ((result.forecast - result.actual) ** 2).sum() < (
        (counts.day_before - counts.actual) ** 2
    ).sum()
    training_filter = f"origin_country IS NOT NULL AND last_contact BETWEEN {TRAINING_CUTOFF - 172_800} AND {TRAINING_CUTOFF - 1}"
    training_count = (
        dataset.silver_reports(spark, sample_dir).where(training_filter).count()
    )
    assert 2 * result.forecast.sum() == pytest.approx(training_count)


def test_forecast_ignores_reports_after_cutoff(spark, sample_dir):
    reports = dataset.silver_reports(spark, sample_dir)
    full_forecast = forecast.forecast_day(reports, TRAINING_CUTOFF)
    history_only_forecast = forecast.forecast_day(
        reports.where(f"last_contact < {TRAINING_CUTOFF}"), TRAINING_CUTOFF
    )
    assert_same_rows(full_forecast.drop("actual"), history_only_forecast.drop("actual"))


def test_landing_prediction_has_high_auc_without_data_leakage(spark, sample_dir):
    predictions = queries.landing_soon_prediction(spark, sample_dir)
    assert_same_rows(
        predictions.drop("probability"), run_sql(sample_dir, sql.LANDING_LABELS)
    )
    scored = predictions.toPandas()
    assert scored.probability.between(0, 1).all()
    num_positives = scored.landed.sum()
    num_negatives = (~scored.landed).sum()
    auc = (
        scored.probability.rank()[scored.landed].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc > 0.95

    time_filter = f"time_position < {TRAINING_CUTOFF + 40_000}"
    as_of_filter = (
        f"time_position < {TRAINING_CUTOFF} OR ({time_filter} AND NOT on_ground)"
    )
    as_of_df = landing.predict_landings(
        dataset.silver_reports(spark, sample_dir).where(as_of_filter), TRAINING_CUTOFF
    )
    assert_same_rows(
        as_of_df.drop("landed"), predictions.where(time_filter).drop("landed")
    )


def test_landing_probability_is_near_zero_without_positive_labels(spark):
    reports = silver(spark, [report(second) for second in (-2_000, -1_000, 0)])
    [prediction] = landing.predict_landings(reports, MIDNIGHT).collect()
    assert not prediction.landed and 0 <= prediction.probability < 0.01


def flight(
    rng,
    icao24,
    speed=220.0,
    height=10_000.0,
    radius_km=None,
    claimed_speed=None,
    wobble=0.0,
):
    """Yield reports for a 20-minute flight near the equator, due east or in a circle of ``radius_km``."""
    for step in range(40):
        distance_km = speed * 30 * step / 1000
        angle = distance_km / radius_km if radius_km else 0.0
        east_km = radius_km * math.sin(angle) if radius_km else distance_km
        south_km = radius_km * (1 - math.cos(angle)) if radius_km else 0
        yield report(
            30 * step,
            icao24=icao24,
            longitude=(east_km + rng.gauss(0, 0.03)) / KM_PER_DEGREE,
            latitude=-south_km / KM_PER_DEGREE,
            velocity=claimed_speed or speed,
            true_track=(90 + math.degrees(angle) + rng.gauss(0, 0.3)) % 360,
            baro_altitude=height + wobble * (step % 2),
        )


def test_injected_anomalies_are_flagged_with_correct_aspect(spark):
    rng, rows = random.Random(12), []
    for i in range(150):
        height = rng.uniform(1_000, 12_000)
        rows += flight(
            rng, f"{i:06x}", speed=60 + height / 60 + rng.gauss(0, 8), height=height
        )
    rows += flight(rng, "aaaaa1", radius_km=8)
    rows += flight(rng, "aaaaa2", claimed_speed=900.0)
    rows += flight(rng, "aaaaa3", wobble=2_000.0)
    rows += [report(30 * step, icao24="bbbbbb", on_ground=True) for step in range(9)]

    scored = anomalies.score_legs(silver(spark, rows)).collect()
    assert len(scored) == 153
    flagged = {row.icao24: row.main_aspect for row in scored if row.is_unusual}
    assert flagged == {"aaaaa1": "path", "aaaaa2": "speed", "aaaaa3": "altitude"}


def test_all_legs_are_scored_and_anomaly_rate_is_low(spark, data_dir):
    scored = queries.track_anomaly_scores(spark, data_dir).toPandas()
    assert np.isfinite(scored.filter(like="_score")).all(axis=None)
    assert not scored.duplicated(["icao24", "leg_no"]).any()
    assert scored.is_unusual.mean() < 0.15


def trip(rng, icao24, offset_km, blackout=range(0)):
    """Yield reports for an eastbound trip across the antimeridian, curving ``offset_km`` north of the equator."""
    for step in range(101):
        is_airborne = 0 < step < 100
        north_km = offset_km * math.sin(math.pi * step / 100) + rng.gauss(0, 0.2)
        if step not in blackout:
            yield report(
                3_000 + 30 * step,
                icao24=icao24,
                on_ground=not is_airborne,
                latitude=40.0 if step == 70 else north_km / KM_PER_DEGREE,
                longitude=(177 + 6 * step / 100 + 180) % 360 - 180,
            )


def test_synthetic_corridors_are_recovered_despite_jumps_and_gaps(spark):
    rng = random.Random(13)
    rows = [row for i in range(8) for row in trip(rng, f"a0000{i}", rng.gauss(45, 2))]
    rows += [row for i in range(3) for row in trip(rng, f"b0000{i}", rng.gauss(-30, 2))]
    rows += trip(rng, "b00009", -30, blackout=range(15, 36))
    airfields_df = airfields(spark, [airfield(1, 0, 177), airfield(2, 0, -177)])

    flights = corridors.assign_corridors(silver(spark, rows), airfields_df)
    assignments = sorted((row.icao24[0], row.corridor_no) for row in flights.collect())
    assert assignments == [("a", 1)] * 8 + [("b", 2)] * 4
    waypoints = corridors.compute_mean_paths(flights).collect()
    assert len(waypoints) == 2 * corridors.NUM_WAYPOINTS
    for point in waypoints:
        offset_km, count = {1: (45, 8), 2: (-30, 4)}[point.corridor_no]
        progress = (point.waypoint_no - 0.5) / corridors.NUM_WAYPOINTS
        assert (point.origin_id, point.destination_id, point.flights) == (1, 2, count)
        assert point.route_share == pytest.approx(count / 12)
        assert point.longitude % 360 == pytest.approx(177 + 6 * progress)
        assert point.latitude * KM_PER_DEGREE == pytest.approx(
            offset_km * math.sin(math.pi * progress), abs=3
        )


def test_each_trip_between_airfields_is_assigned_to_one_corridor(spark, data_dir):
    waypoints = queries.route_corridors(spark, data_dir)
    assert np.isfinite(
        waypoints.select("latitude", "longitude", "spread_km").toPandas()
    ).all(axis=None)
    flights = (
        waypoints.where("waypoint_no = 1")
        .groupBy("origin_id", "destination_id")
        .sum("flights")
    )
    assert sorted(normalize_rows(flights)) == sorted(
        normalize_rows(run_sql(data_dir, sql.TRIPS_BETWEEN_AIRFIELDS))
    )


def test_arrival_predictions_cover_exactly_the_held_out_trips_and_are_accurate(
    spark, data_dir
):
    actual = queries.arrival_prediction(spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql.ARRIVAL_LABELS)
    assert_same_rows(actual.select(expected.column_names), expected)
    pdf = actual.to_pandas()
    assert (
        pdf.predicted_id.notna().all() and pdf.predicted_seconds.between(0, 1e9).all()
    )
    if len(pdf) >= 2_000:
        assert (pdf.predicted_id == pdf.destination_id).mean() >= 0.8
        assert (
            pdf.predicted_seconds - pdf.remaining_seconds
        ).abs().median() <= pdf.remaining_seconds.median() / 8


def test_predicts_distant_unseen_destination_despite_many_nearer_airfields(spark):
    airfield_rows, reports = [], []
    for trip_id in range(6):
        longitude, start = 50.0 * trip_id - 120, TRAINING_CUTOFF - MIDNIGHT + (
            0 if trip_id == 5 else -20_000
        )
        airfield_rows += [
            airfield(trip_id, 0.0, longitude),
            airfield(10 + trip_id, 20.0, longitude),
        ]
        airfield_rows += [
            airfield(100 * (trip_id + 1) + i, i / 5, longitude + 2) for i in range(60)
        ]
        overrides = {
            "icao24": f"abc00{trip_id}",
            "longitude": longitude,
            "true_track": 0.0,
        }
        reports += [
            report(start + 240 * i, latitude=i / 2, on_ground=i in (0, 40), **overrides)
            for i in range(41)
        ]
    airfield_rows += [airfield(16, 20.0, longitude), airfield(17, None, None)]
    actual = arrivals.predict_arrivals(
        silver(spark, reports), airfields(spark, airfield_rows), TRAINING_CUTOFF
    ).collect()
    assert [row.predicted_id for row in actual] == 39 * [15]
    assert all(
        row.predicted_seconds == pytest.approx(row.remaining_seconds) for row in actual
    )


def test_airfield_scoring_avoids_cross_join_and_is_independent_of_batch_size(
    spark, setting, capsys
):
    airfield_rows = [
        airfield(100 + i, i % 80 - 40.0, i / 20 - 100.5) for i in range(4_000)
    ]
    reports = []
    for trip_id in range(6):
        longitude = 50.0 * trip_id - 120
        start = TRAINING_CUTOFF - MIDNIGHT + (0 if trip_id >= 4 else -20_000)
        airfield_rows += [
            airfield(trip_id, 50.0, longitude),
            airfield(10 + trip_id, 70.0, longitude),
        ]
        for i, track in zip(range(41), [0.0, 360.0, -720.0, None, NAN] * 9):
            overrides = {
                "icao24": f"abc00{trip_id}",
                "longitude": longitude,
                "true_track": track,
            }
            reports.append(
                report(
                    start + 240 * i,
                    latitude=50 + i / 2,
                    on_ground=i in (0, 40),
                    **overrides,
                )
            )
    predictions = arrivals.predict_arrivals(
        silver(spark, reports), airfields(spark, airfield_rows), TRAINING_CUTOFF
    )
    predictions.explain()
    assert "NestedLoop" not in capsys.readouterr().out
    actual = sorted(predictions.collect())
    assert [row.destination_id for row in actual] == 39 * [14] + 39 * [15]
    for row, i in zip(actual, 2 * [*range(1, 40)]):
        # When the heading is missing, the origin can score higher than the destination.
        assert row.predicted_id == row.destination_id or (
            i % 5 >= 3 and row.predicted_id == row.destination_id - 10
        )
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert sorted(predictions.select("*").collect()) == actual
