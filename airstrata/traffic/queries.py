"""Entry points that run the traffic queries on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstrata.sources.dataset import silver_reports
from airstrata.traffic import callsigns, countries, distribution, summaries
from airstrata.workspace import new_run_dir


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, per-country and global totals in one table, with report-weighted means."""
    return countries.compute_traffic_totals(silver_reports(spark, data_dir))


def airborne_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly country statistics that count distinct airborne aircraft instead of reports."""
    return countries.compute_airborne_stats(silver_reports(spark, data_dir))


def top_countries_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five countries with the most aircraft in each hour."""
    return countries.rank_top_countries(silver_reports(spark, data_dir))


def traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's hourly traffic with the previous hour and the same hour a day earlier."""
    return countries.compute_traffic_trend(silver_reports(spark, data_dir))


def operator_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily traffic per operator, identified by callsign prefix."""
    return callsigns.aggregate_by_operator(silver_reports(spark, data_dir))


def callsign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callsigns used by multiple aircraft in the same minute."""
    return callsigns.detect_callsign_conflicts(silver_reports(spark, data_dir))


def altitude_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise traffic and speed by altitude band and flight phase."""
    return distribution.aggregate_by_altitude_band(silver_reports(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily worldwide traffic heat map at three zoom levels."""
    return distribution.build_density_grid(silver_reports(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrently tracked aircraft in each hour."""
    return distribution.compute_peak_concurrency(silver_reports(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly HyperLogLog sketches and estimate distinct aircraft counts from the stored sketches."""
    table = summaries.aircraft_sketch_table(new_run_dir(spark, "aircraft-sketches"))
    table.write(summaries.aircraft_sketches(silver_reports(spark, data_dir)))
    return summaries.estimate_distinct_aircraft(table.read(spark))


def approx_flight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's daily altitude and speed percentiles."""
    return summaries.estimate_flight_quantiles(silver_reports(spark, data_dir))


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest grid cells across the full history using a bounded-size summary."""
    return summaries.find_busiest_cells(silver_reports(spark, data_dir))
