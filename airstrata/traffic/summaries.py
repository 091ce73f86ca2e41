"""Traffic statistics from sketches and summaries whose size is bounded regardless of report count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import date_and_hour, utc_date
from airstrata.functions.flight import is_airborne
from airstrata.functions.geo import grid_cell
from airstrata.functions.values import finite_or_null
from airstrata.sources.tables import Table
from airstrata.traffic.countries import aggregate_all_grains

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_REGISTER_BITS = 14

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def aircraft_sketch_table(path: str) -> Table:
    """Return the table that stores the output of :func:`aircraft_sketches`."""
    schema = "origin_country STRING, date DATE, hour INT, reports BIGINT, aircraft_sketch BINARY"
    return Table(path, schema, partition_by=("date",))


def aircraft_sketches(silver_df: DataFrame) -> DataFrame:
    """Compute the report count and a mergeable HyperLogLog sketch of aircraft per country and hour."""
    return silver_df.groupBy("origin_country", *date_and_hour("last_contact")).agg(
        F.count("*").alias("reports"),
        F.hll_sketch_agg("icao24", _REGISTER_BITS).alias("aircraft_sketch"),
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft at every grain. Filter the sketches first to query a custom period."""
    return aggregate_all_grains(
        sketches,
        reports=F.sum("reports"),
        aircraft_estimate=F.hll_sketch_estimate(F.hll_union_agg("aircraft_sketch")),
    )


def estimate_flight_quantiles(
    silver_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of airborne altitude and speed per country and day.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the count.
    """
    probabilities = list(_QUANTILES.values())
    accuracy = round(1 / rank_error)
    measures = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count(finite_or_null(name)).alias("value_count"),
            F.percentile_approx(finite_or_null(name), probabilities, accuracy).alias(
                "quantiles"
            ),
        )
        for name in ("baro_altitude", "velocity")
    ]
    return (
        silver_df.filter(is_airborne())
        .groupBy("origin_country", utc_date("last_contact").alias("date"))
        .agg(F.array(*measures).alias("measures"))
        .select("origin_country", "date", F.inline("measures"))
        .filter(F.col("value_count") > 0)
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )


def find_busiest_cells(silver_df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the one-degree grid cells that contain at least ``min_share`` of all reports.

    Uses one counter per cell. With at most 181 x 361 cells, the state is bounded like a
    frequent-items sketch and merges in parallel, but the counts are exact.
    """
    cell_counts = silver_df.groupBy(*grid_cell()).agg(
        F.count("*").alias("reports_estimate")
    )
    total_reports = silver_df.agg(F.count("*")).scalar()
    counts_with_total = cell_counts.withColumn("total_reports", total_reports)
    return counts_with_total.filter(
        F.col("reports_estimate") >= min_share * F.col("total_reports")
    )
