"""Entry points that run the location-based analyses on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstrata.places import airfields, airspaces, ground_sites, receivers, routes
from airstrata.sources import dataset


def airfield_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect take-offs and landings and assign each to the nearest airfield."""
    return airfields.find_movements(*_load_reports_and_airfields(spark, data_dir))


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize turnaround times, from landing to the next take-off, per airfield."""
    return airfields.turnarounds(*_load_reports_and_airfields(spark, data_dir))


def emergency_nearest_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest airfields for every airborne report with an emergency squawk."""
    return airfields.find_diversion_options(
        *_load_reports_and_airfields(spark, data_dir)
    )


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and flight times for each origin-destination pair."""
    reports, known_airfields = _load_reports_and_airfields(spark, data_dir)
    return routes.summarize_routes(
        routes.find_trips(reports, known_airfields), known_airfields
    )


def airfield_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airfields by their PageRank in the route graph."""
    return routes.rank_airfields(
        routes.find_trips(*_load_reports_and_airfields(spark, data_dir))
    )


def airfield_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum hop count and minimum flight time from the busiest airfield to the others."""
    return routes.shortest_paths_from_hub(
        routes.find_trips(*_load_reports_and_airfields(spark, data_dir))
    )


def ground_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on-ground reports into sites and flag whether each is near a known airfield."""
    return ground_sites.discover_sites(*_load_reports_and_airfields(spark, data_dir))


def airspace_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly and peak-minute traffic for each airspace."""
    reports = dataset.silver_reports(spark, data_dir)
    return airspaces.compute_occupancy(reports, dataset.airspaces(spark, data_dir))


def airspace_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each aircraft's airspace visits with entry and exit times."""
    reports = dataset.silver_reports(spark, data_dir)
    return airspaces.visits(reports, dataset.airspaces(spark, data_dir))


def receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each receiver's coverage and count the reports that only it received."""
    return receivers.coverage(dataset.silver_reports(spark, data_dir))


def receiver_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group receivers into networks of overlapping coverage, to find isolated ones."""
    return receivers.find_networks(dataset.silver_reports(spark, data_dir))


def _load_reports_and_airfields(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return dataset.silver_reports(spark, data_dir), dataset.airfields(spark, data_dir)
