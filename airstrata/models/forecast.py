"""Forecast each country's hourly traffic for the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.clock import DAY, HOUR, date_and_hour
from airstrata.traffic.countries import count_hourly_reports
from airstrata.workspace import materialize_with_metrics


def forecast_day(silver: DataFrame, cutoff: int) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` report counts per known country for the 24 hours from ``cutoff``.

    ``cutoff`` is in epoch seconds and must fall on an hour boundary. The forecast uses only earlier reports.

    A country's level is its mean over the last two days. Each hour's deviation from that level is
    part daily seasonality and part noise. The correlation of the deviations between the two days,
    pooled over all countries, estimates the seasonal fraction, which is carried into the forecast.
    """
    if cutoff % HOUR:
        raise ValueError("The cut must be a full hour.")
    country_window = Window.partitionBy("origin_country")
    deviation_cols = {
        f"{day}_deviation": F.col(day) - F.avg(day).over(country_window)
        for day in ("last", "earlier")
    }
    lag1_dev, lag2_dev = (F.col(name) for name in deviation_cols)
    hourly_counts, metrics = materialize_with_metrics(
        _build_lagged_counts(silver, cutoff).withColumns(deviation_cols),
        correlation=F.try_divide(
            2 * F.sum(lag1_dev * lag2_dev),
            F.sum(lag1_dev * lag1_dev + lag2_dev * lag2_dev),
        ),
    )
    correlation = min(max(metrics["correlation"] or 0.0, 0.0), 1.0)
    # Apply the Spearman-Brown formula, since the mean of two days is more reliable than either day alone.
    seasonal_weight = 2 * correlation / (1 + correlation)
    forecast = (
        F.col("last") + F.col("earlier") - (1 - seasonal_weight) * (lag1_dev + lag2_dev)
    ) / 2
    return hourly_counts.select(
        "origin_country",
        *date_and_hour("hour_start"),
        "actual",
        forecast.alias("forecast"),
    )


def _build_lagged_counts(silver: DataFrame, cutoff: int) -> DataFrame:
    """Return each forecast hour's report count and its one- and two-day lags, per country seen before ``cutoff``."""
    hour = F.col("hour_start")
    counts = count_hourly_reports(
        silver.filter(
            F.isnotnull("origin_country") & (F.col("last_contact") < cutoff + DAY)
        )
    )
    recent_counts = F.collect_list(
        F.when(hour >= cutoff - 2 * DAY, F.struct(hour, "reports"))
    )
    forecast_hours = F.sequence(
        F.lit(cutoff).cast("bigint"), F.lit(cutoff + DAY - HOUR), F.lit(HOUR)
    )
    return (
        counts.groupBy("origin_country")
        .agg(
            F.min(hour).alias("first_hour"),
            F.map_from_entries(recent_counts).alias("reports"),
        )
        .filter(F.col("first_hour") < cutoff)
        .withColumn("hour_start", F.explode(forecast_hours))
        .select(
            "origin_country",
            hour,
            *[
                F.zeroifnull(F.col("reports")[hour - lag_days * DAY]).alias(name)
                for lag_days, name in enumerate(("actual", "last", "earlier"))
            ],
        )
    )
