"""Tests for track smoothing, using a synthetic flight with known ground truth and held-out reports."""

import random

import numpy as np
import pytest

from airstrata.models.smoothing import smooth_tracks
from airstrata.sources import dataset
from tests.builders import MIDNIGHT, report, silver
from tests.geometry import KM_PER_DEGREE, distance_km

SPEED = 230.0
JUMPS = {0: 3_000.0, 1_500: 200.0, 1_530: -900.0, 4_200: 9.0}
GAP = range(3_300, 3_900)


def true_position(second):
    return 0.0, (175 + SPEED * second / 1000 / KM_PER_DEGREE + 180) % 360 - 180


@pytest.fixture(scope="module")
def noisy_flight(spark):
    rng, rows = random.Random(14), []
    for second in range(0, 9_000, 30):
        latitude, longitude = (
            value + rng.gauss(0, 0.06) / KM_PER_DEGREE
            for value in true_position(second)
        )
        latitude += JUMPS.get(second, 0) / KM_PER_DEGREE
        altitude = 37_000 if second == 6_000 else 2_000 + second + rng.gauss(0, 10)
        if second not in GAP:
            rows.append(
                report(
                    second,
                    latitude=latitude,
                    longitude=longitude,
                    baro_altitude=altitude,
                )
            )
    return silver(spark, rows)


@pytest.fixture(scope="module")
def smoothed(noisy_flight):
    points = smooth_tracks(noisy_flight).orderBy("time").toPandas()
    points["second"] = points.time - MIDNIGHT
    points["miss"] = [
        1000
        * distance_km((point.latitude, point.longitude), true_position(point.second))
        for point in points.itertuples()
    ]
    return points


def test_rejects_jumps_and_interpolates_gaps(smoothed):
    assert list(smoothed.second[smoothed.source == "rejected"]) == list(JUMPS)
    assert list(smoothed.second[smoothed.source == "bridged"]) == list(GAP[::60])
    assert smoothed.miss.max() < 500


def test_estimates_are_more_accurate_than_raw_reports(smoothed):
    observed = smoothed[smoothed.source == "observed"]
    assert np.sqrt((observed.miss**2).mean()) < 0.9 * 60 * np.sqrt(2)
    assert (observed.ground_speed - SPEED).abs().mean() < 1.5
    assert (observed.true_track - 90).abs().mean() < 0.5
    assert (smoothed.altitude - 2_000 - smoothed.second).abs().max() < 100


def test_uncertainty_covers_error_and_grows_within_gaps(smoothed):
    assert (smoothed.miss < 3 * smoothed.position_error).mean() > 0.95
    uncertainty_by_source = smoothed.groupby("source").position_error.median()
    assert uncertainty_by_source["bridged"] > 3 * uncertainty_by_source["observed"]


def test_slice_boundaries_do_not_affect_estimates(noisy_flight, smoothed):
    short_slice_points = (
        smooth_tracks(noisy_flight, slice_seconds=500).orderBy("time").toPandas()
    )
    assert list(short_slice_points.source) == list(smoothed.source)
    assert short_slice_points.latitude.to_numpy() == pytest.approx(
        smoothed.latitude.to_numpy(), abs=1e-6
    )


def test_isolated_report_has_position_but_null_speed(spark):
    reports = silver(spark, [report(0, baro_altitude=None), report(901)])
    points = smooth_tracks(reports).orderBy("time").collect()
    assert [(point.ground_speed, point.speed_error) for point in points] == [
        (None, None)
    ] * 2
    assert (points[0].latitude, points[0].longitude) == pytest.approx((50, 10))
    assert [point.altitude for point in points] == [None, pytest.approx(5_000)]


def test_returns_one_estimate_per_aircraft_and_timestamp(spark, data_dir):
    reports = dataset.silver_reports(spark, data_dir)
    points = smooth_tracks(reports).toPandas()
    assert not points.duplicated(["icao24", "time"]).any()
    assert (points.source != "bridged").sum() == reports.select(
        "icao24", "time_position"
    ).distinct().count()
    assert (points.position_error[points.source == "observed"] > 0).all()


def test_interpolated_points_are_close_to_held_out_reports(spark, sample_dir):
    reports = dataset.silver_reports(spark, sample_dir)
    # Gaps are interpolated on minute boundaries, so shift timestamps to align as many reports as possible.
    [modal_offset] = reports.selectExpr("mode(time_position % 60)").first()
    reports = reports.withColumn("time_position", reports.time_position - modal_offset)
    held_out_filter = "time_position % 1200 < 150"
    points = smooth_tracks(reports.where(f"NOT {held_out_filter}"))
    assert points.where("source = 'rejected'").count() < 0.01 * reports.count()
    held_out = reports.where(held_out_filter).selectExpr(
        "icao24", "time_position AS time", "latitude AS y", "longitude AS x"
    )
    pairs = points.join(held_out, ["icao24", "time"]).collect()
    errors_m = np.array(
        [1000 * distance_km((p.latitude, p.longitude), (p.y, p.x)) for p in pairs]
    )
    assert len(pairs) > 20
    assert np.median(errors_m) < 200
    assert np.mean(errors_m < 3 * np.array([p.position_error for p in pairs])) > 0.85
