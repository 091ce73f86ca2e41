"""Queries that train and apply the models on a dataset directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airstrata.models import (
    altitude,
    anomalies,
    arrivals,
    corridors,
    forecast,
    landing,
    regimes,
    smoothing,
)
from airstrata.sources.dataset import airfields, silver_reports

# Train/test cutoff: predictive models are trained on earlier data and evaluated on later data.
TRAINING_CUT = datetime(2025, 12, 30, tzinfo=UTC)


def flight_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports into six flight regimes by altitude, speed and vertical rate."""
    return regimes.fit_regimes(silver_reports(spark, data_dir))


def geo_altitude_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing geometric altitudes from their fitted relationship to barometric altitude."""
    return altitude.impute_geo_altitude(silver_reports(spark, data_dir))


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUT
) -> DataFrame:
    """Return each country's forecast and actual hourly traffic for the day after ``cutoff``."""
    return forecast.forecast_day(
        silver_reports(spark, data_dir), int(cutoff.timestamp())
    )


def landing_soon_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUT
) -> DataFrame:
    """Predict whether an airborne aircraft will land within ten minutes, from ``cutoff`` onward."""
    return landing.predict_landings(
        silver_reports(spark, data_dir), int(cutoff.timestamp())
    )


def arrival_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUT
) -> DataFrame:
    """Predict each airborne aircraft's destination and arrival time, from ``cutoff`` onward."""
    silver_df = silver_reports(spark, data_dir)
    return arrivals.predict_arrivals(
        silver_df, airfields(spark, data_dir), int(cutoff.timestamp())
    )


def track_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each flight leg from its path, speed and altitude."""
    return anomalies.score_legs(silver_reports(spark, data_dir))


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each route's flights by path shape and return the mean path of each cluster."""
    flights_df = corridors.assign_corridors(
        silver_reports(spark, data_dir), airfields(spark, data_dir)
    )
    return corridors.compute_mean_paths(flights_df)


def track_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each aircraft's true path and speed, with an uncertainty for each point."""
    return smoothing.smooth_tracks(silver_reports(spark, data_dir))
