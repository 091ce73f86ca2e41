"""Traffic statistics derived from callsigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.clock import (
    HOUR,
    MINUTE,
    minute_bitmask,
    period_start,
    utc_date,
)
from airstrata.functions.flight import canonical_callsign, operator_code


def aggregate_by_operator(silver_df: DataFrame) -> DataFrame:
    """Return daily report, aircraft and callsign counts per operator, with its most frequent country.

    Grouping sets count reports by aircraft, callsign and country in a single pass, so the final
    aggregation sees one row per distinct value for each operator and day.
    """
    group_cols = ["operator_code", "date"]
    dimension_cols = ["icao24", "callsign", "origin_country"]
    report_counts = (
        silver_df.groupBy(utc_date("time_position").alias("date"), *dimension_cols)
        .agg(F.count("*").alias("reports"))
        .withColumn("callsign", canonical_callsign())
        # Drop nulls via explode: a filter would be pushed below the aggregation and parse every report's callsign.
        .withColumn(
            "operator_code",
            F.explode(F.array_compact(F.array(operator_code("callsign")))),
        )
    )
    dimension_counts = report_counts.groupingSets(
        [[*group_cols, c] for c in dimension_cols], *group_cols, *dimension_cols
    ).agg(F.sum("reports").alias("reports"))
    country = F.col("origin_country")
    reports = F.col("reports")
    return dimension_counts.groupBy(*group_cols).agg(
        F.sum(F.when(F.isnotnull("callsign"), reports)).alias("reports"),
        F.count("icao24").alias("aircraft"),
        F.count("callsign").alias("callsigns"),
        F.min_by(
            country, F.when(country.isNotNull(), F.struct(-reports, country))
        ).alias("main_country"),
    )


def detect_callsign_conflicts(silver_df: DataFrame) -> DataFrame:
    """Find callsigns used by multiple aircraft in the same minute, aggregated per callsign and day.

    Reports are pre-aggregated into a minute bitmask per callsign, aircraft and hour. Only
    callsign-hours with multiple rows are exploded back into minutes. No intermediate address set
    is larger than the address list in the result.
    """
    hour_start = period_start("time_position", HOUR).alias("hour_start")
    candidate_hours = (
        silver_df.groupBy("callsign", hour_start, "icao24")
        .agg(minute_bitmask("time_position").alias("minutes"))
        .withColumns({"callsign": canonical_callsign(), "address": F.lower("icao24")})
        .filter(F.isnotnull("callsign"))
        .withColumn(
            "users", F.count("*").over(Window.partitionBy("callsign", "hour_start"))
        )
        .filter(F.col("users") > 1)
    )
    conflict_minutes = (
        candidate_hours.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(HOUR // MINUTE - 1)))
        )
        .filter(F.getbit("minutes", "bit") == 1)
        .withColumn("minute", F.col("hour_start") + F.col("bit") * MINUTE)
        .groupBy("callsign", "minute")
        .agg(F.collect_set("address").alias("addresses"))
        .filter(F.size("addresses") > 1)
    )
    return (
        conflict_minutes.select(
            "callsign", "minute", F.posexplode("addresses").alias("index", "address")
        )
        .groupBy("callsign", utc_date("minute").alias("date"))
        .agg(
            F.count_if(F.col("index") == 0).alias("conflict_minutes"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.array_join(F.sort_array(F.collect_set("address")), ",").alias(
                "addresses"
            ),
        )
    )
