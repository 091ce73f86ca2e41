"""Traffic distribution by altitude, location and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.clock import HOUR, date_and_hour, period_start, utc_date
from airstrata.functions.flight import flight_phase, is_airborne
from airstrata.functions.geo import grid_cell
from airstrata.functions.values import finite_or_null, floor_div, is_finite
from airstrata.operators.quantiles import cumulative_histogram, exact_quantile
from airstrata.tracks.legs import aggregate_legs


def aggregate_by_altitude_band(
    silver_df: DataFrame, band_metres: int = 1_000, top_band: int = 15_000
) -> DataFrame:
    """Aggregate airborne traffic and speed by altitude band and flight phase. The top band is open-ended."""
    group_cols = ["band", "flight_phase"]
    band = (
        floor_div(F.least("baro_altitude", F.lit(top_band)), band_metres) * band_metres
    )
    reports = silver_df.filter(is_airborne() & is_finite("baro_altitude")).select(
        band.cast("int").alias("band"),
        flight_phase().alias("flight_phase"),
        "icao24",
        finite_or_null("velocity").alias("velocity"),
    )
    counts = reports.groupBy(*group_cols).agg(
        F.count("*").alias("reports"),
        F.count_distinct("icao24").alias("aircraft"),
        F.avg("velocity").alias("avg_velocity"),
    )
    medians = (
        cumulative_histogram(reports, group_cols, "velocity", bin_width=0.5)
        .groupBy(*group_cols)
        .agg(exact_quantile("velocity", 50).alias("median_velocity"))
    )
    band_share = F.col("reports") / F.sum("reports").over(Window.partitionBy("band"))
    return counts.join(medians, group_cols).select(
        *group_cols,
        "reports",
        "aircraft",
        band_share.alias("band_share"),
        "avg_velocity",
        "median_velocity",
    )


def build_density_grid(
    silver_df: DataFrame, cell_sizes: Sequence[float] = (0.25, 1.0, 4.0)
) -> DataFrame:
    """Compute daily report and aircraft counts and mean altitude per grid cell, for each cell size in degrees."""
    cells = [
        F.struct(F.lit(float(size)).alias("cell_size"), *grid_cell(size))
        for size in cell_sizes
    ]
    return (
        silver_df.withColumn("date", utc_date("time_position"))
        .select("*", F.inline(F.array(*cells)))
        .groupBy("date", "cell_size", "cell_lat", "cell_lon")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(is_airborne()).alias("airborne_reports"),
            F.count_distinct("icao24").alias("aircraft"),
            F.avg(finite_or_null("baro_altitude")).alias("avg_altitude"),
        )
    )


def compute_peak_concurrency(silver_df: DataFrame) -> DataFrame:
    """Return each hour's peak number of concurrently tracked aircraft and the first second it occurred.

    Legs are clipped to each hour they overlap, so the sweep line runs independently per hour over
    at most 3,601 count deltas.
    """
    hour_start = F.col("hour_start")
    hours = F.sequence(period_start("start_time", HOUR), F.col("end_time"), F.lit(HOUR))
    entry_time = F.greatest("start_time", hour_start)
    exit_time = F.least(F.col("end_time") + 1, hour_start + HOUR)
    deltas = (
        aggregate_legs(silver_df)
        .withColumn("hour_start", F.explode(hours))
        .select(
            hour_start,
            F.stack(F.lit(2), entry_time, F.lit(1), exit_time, F.lit(-1)).alias(
                "second", "step"
            ),
        )
        .groupBy(hour_start, "second")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("entries"),
        )
    )
    running_count = F.sum("change").over(
        Window.partitionBy(hour_start).orderBy("second")
    )
    return (
        deltas.withColumn("tracked", running_count)
        .groupBy(hour_start)
        .agg(
            F.sum("entries").alias("legs"),
            F.max("tracked").alias("peak_aircraft"),
            F.max_by("second", F.struct("tracked", -F.col("second"))).alias(
                "peak_time"
            ),
        )
        .select(*date_and_hour(hour_start), "legs", "peak_aircraft", "peak_time")
    )
