"""Impute missing geometric altitudes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.values import finite_or_null, is_finite
from airstrata.models.moments import Moments
from airstrata.schemas import REPORT_KEY

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this value.
_COLLINEARITY_TOLERANCE = 1e-12


def impute_geo_altitude(silver: DataFrame, max_difference: float = 1_000) -> DataFrame:
    """Estimate the geometric altitude for each report that has only a barometric altitude.

    The difference between the two grows with height and depends on air temperature, for which
    latitude is a proxy. The model is a least-squares regression on barometric altitude, absolute
    latitude and their interaction, trained on all reports whose two altitudes differ by at most
    ``max_difference``. Falls back to the barometric altitude if there is no unique fit.
    """
    baro = F.col("baro_altitude")
    geo = F.col("geo_altitude")
    abs_latitude = F.abs("latitude")
    train_reports = silver.filter(F.abs(geo - baro) <= max_difference)
    estimate = fit_least_squares(
        train_reports, geo, [baro, abs_latitude, baro * abs_latitude]
    )
    return silver.filter(is_finite(baro) & finite_or_null(geo).isNull()).select(
        *REPORT_KEY,
        baro,
        (baro if estimate is None else estimate).alias("geo_altitude_estimate"),
    )


def fit_least_squares(
    df: DataFrame, target: Column, predictors: list[Column]
) -> Column | None:
    """Fit OLS with an intercept and return the prediction column, or ``None`` if there is no unique solution."""
    variables = df.select(*predictors, target).toDF(
        *[f"v{i}" for i in range(len(predictors) + 1)]
    )
    moments = Moments.of(variables, variables.columns)
    stddev = moments.deviation[:-1]
    if not stddev.all():
        return None
    correlation = moments.covariance[:-1, :-1] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    coefficients = (
        np.linalg.solve(correlation, moments.covariance[:-1, -1] / stddev) / stddev
    )
    intercept = moments.mean[-1] - coefficients @ moments.mean[:-1]
    return float(intercept) + sum(
        float(coef) * predictor for coef, predictor in zip(coefficients, predictors)
    )
