"""Compute anomaly scores for flight legs.

Normal flights are modelled as a multivariate Gaussian over a few features per leg. The model is
refitted with outliers excluded so that they do not inflate the covariance. Scores are Mahalanobis
distances, so they also detect unusual feature combinations, such as high altitude at low speed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import MINUTE
from airstrata.functions.flight import is_airborne
from airstrata.functions.geo import arc_km, unit_vector, wrap_degrees
from airstrata.functions.values import finite_or_null
from airstrata.models.moments import Moments
from airstrata.schemas import REPORT_KEY
from airstrata.tracks import track
from airstrata.tracks.legs import aggregate_legs
from airstrata.tracks.track import MAX_GAP_SECONDS, TRACK
from airstrata.workspace import materialize

_MEASUREMENTS = ("baro_altitude", "velocity", "true_track", "vertical_rate")

# Features by group, each with its scale: the magnitude below which a value is negligible.
FEATURE_GROUPS = {
    "path": {"detour": 0.1, "turn_rate": 5.0, "jump_share": 0.05},
    "speed": {"mean_speed": 20.0, "speed_mismatch": 10.0},
    "altitude": {
        "mean_altitude": 1_000.0,
        "climb_activity": 2.0,
        "climb_mismatch": 2.0,
    },
}
_FEATURE_SCALES = {
    name: scale
    for features in FEATURE_GROUPS.values()
    for name, scale in features.items()
}

# 99.9th percentile of the Mahalanobis distance under the Gaussian model (chi-square, eight degrees of freedom).
ANOMALY_THRESHOLD = 26.12**0.5

# Added to every variance so that small deviations in a near-constant feature do not produce extreme scores.
_VARIANCE_FLOOR = 0.2**2


def compute_leg_features(silver: DataFrame) -> DataFrame:
    """Compute the features in :data:`FEATURE_GROUPS` for each leg with at least one airborne step.

    ``detour`` is the fraction of the distance flown in excess of the net displacement, ``turn_rate``
    is in degrees per minute, and ``jump_share`` is the fraction of implausible steps. The two
    mismatch features compare a reported rate with the rate derived from consecutive reports.
    """
    measurement_cols = [finite_or_null(name).alias(name) for name in _MEASUREMENTS]
    position_cols = [axis.alias(name) for name, axis in zip("xyz", unit_vector())]
    reports = silver.select(*REPORT_KEY, "on_ground", *position_cols, *measurement_cols)
    km = F.col("km")
    seconds = F.col("seconds")
    is_plausible = F.col("is_plausible")

    def delta(name: str) -> Column:
        return F.col(name) - F.col("previous")[name]

    def when_plausible(value: Column) -> Column:
        return F.when(is_plausible, value)

    is_airborne_step = is_airborne() & is_airborne("previous.on_ground") & (seconds > 0)
    steps = (
        TRACK.steps(reports, MAX_GAP_SECONDS)
        .withColumns(
            {"km": arc_km(*map(delta, "xyz")), "seconds": track.step_seconds()}
        )
        .withColumn(
            "is_plausible", F.when(is_airborne_step, track.is_reachable(km, seconds))
        )
    )
    cols_to_average = {
        "turn_rate": when_plausible(
            F.abs(wrap_degrees(delta("true_track"))) * MINUTE / seconds
        ),
        "jump_share": (~is_plausible).cast("double"),
        "mean_speed": when_plausible(F.col("velocity")),
        "speed_mismatch": when_plausible(
            F.abs(F.col("velocity") - km * 1000 / seconds)
        ),
        "mean_altitude": when_plausible(F.col("baro_altitude")),
        "climb_activity": when_plausible(F.abs("vertical_rate")),
        "climb_mismatch": when_plausible(
            F.abs(F.col("vertical_rate") - delta("baro_altitude") / seconds)
        ),
    }
    cols_to_sum = {
        "reports": F.lit(1),
        "km": when_plausible(km),
        **{axis: when_plausible(delta(axis)) for axis in "xyz"},
        **cols_to_average,
        **{
            f"{name}_steps": value.isNotNull().cast("int")
            for name, value in cols_to_average.items()
        },
    }
    legs = aggregate_legs(
        steps, **{name: (F.sum, value) for name, value in cols_to_sum.items()}
    )
    return legs.filter(F.col("jump_share_steps") > 0).select(
        "icao24",
        "leg_no",
        "start_time",
        "end_time",
        "reports",
        F.greatest(1 - F.try_divide(arc_km(*"xyz"), km), F.lit(0.0)).alias("detour"),
        *[F.try_divide(name, f"{name}_steps").alias(name) for name in cols_to_average],
    )


def score_legs(silver: DataFrame, num_refits: int = 2) -> DataFrame:
    """Return :func:`compute_leg_features` output with a score per feature group and an overall ``anomaly_score``.

    ``main_aspect`` is the highest-scoring group, and ``is_unusual`` flags legs whose overall score
    exceeds :data:`ANOMALY_THRESHOLD`. Missing features are scored as if equal to the fitted mean.
    """
    legs = compute_leg_features(silver)
    # asinh is roughly logarithmic above the feature's scale, which makes these skewed features nearly symmetric.
    scaled_legs = materialize(
        legs.withColumns(
            {
                f"scaled_{name}": F.asinh(finite_or_null(name) / scale)
                for name, scale in _FEATURE_SCALES.items()
            }
        )
    )
    scaled_cols = [f"scaled_{name}" for name in _FEATURE_SCALES]
    baseline = Moments.of(scaled_legs, scaled_cols)
    for _ in range(num_refits):
        baseline = Moments.of(
            scaled_legs.filter(
                _distance(baseline, list(_FEATURE_SCALES)) <= ANOMALY_THRESHOLD
            ),
            scaled_cols,
        )

    group_scores = {
        f"{group}_score": _distance(baseline, list(names))
        for group, names in FEATURE_GROUPS.items()
    }
    score_structs = [
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("name"))
        for name in FEATURE_GROUPS
    ]
    return (
        scaled_legs.withColumns(
            {
                **group_scores,
                "anomaly_score": _distance(baseline, list(_FEATURE_SCALES)),
            }
        )
        .withColumn("main_aspect", F.greatest(*score_structs)["name"])
        .withColumn("is_unusual", F.col("anomaly_score") > ANOMALY_THRESHOLD)
        .drop(*scaled_cols)
    )


def _distance(baseline: Moments, features: Sequence[str]) -> Column:
    """Return the Mahalanobis distance from ``baseline`` over the given features."""
    indices = [list(_FEATURE_SCALES).index(name) for name in features]
    covariance = baseline.covariance[
        np.ix_(indices, indices)
    ] + _VARIANCE_FLOOR * np.eye(len(indices))
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    centered_exprs = [
        f"coalesce(scaled_{name} - {baseline.mean[i]}D, 0)"
        for name, i in zip(features, indices)
    ]
    whitened_exprs = [
        " + ".join(
            f"{weight}D * {expr}"
            for weight, expr in zip(weights[: i + 1], centered_exprs)
        )
        for i, weights in enumerate(whitening)
    ]
    return F.sqrt(F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)))
