"""Traffic statistics by country of registration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions import flight
from airstrata.functions.clock import DAY, HOUR, date_and_hour, period_start, utc_date
from airstrata.functions.values import finite_or_null
from airstrata.schemas import GOLD_KEY

# Grain labels for a cube over (origin_country, date), indexed by grouping ID.
_GRAINS = ["country_day", "country", "day", "all"]


def aggregate_all_grains(summary_df: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate per country and day, per country, per day and overall.

    The ``grain`` column distinguishes totals from groups whose country or date is null.
    """
    grain = F.get(F.lit(_GRAINS), F.grouping_id().cast("int"))
    return (
        summary_df.cube("origin_country", "date")
        .agg(
            grain.alias("grain"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("grain", "origin_country", "date", *measures)
    )


def compute_traffic_totals(silver_df: DataFrame) -> DataFrame:
    """Compute the main gold measures at every grain, averaging over reports rather than hourly means.

    Reports are pre-aggregated per country and day, so the cube only expands those partial aggregates.
    """
    altitude = finite_or_null("baro_altitude")
    velocity = finite_or_null("velocity")
    daily_totals = silver_df.groupBy(
        "origin_country", utc_date("last_contact").alias("date")
    ).agg(
        F.count("*").alias("reports"),
        F.count_if(flight.is_high_altitude(altitude)).alias("high"),
        F.count_if(flight.is_fast(velocity)).alias("fast"),
        F.sum(velocity).alias("velocity_sum"),
        F.count(velocity).alias("velocities"),
        F.sum(altitude).alias("altitude_sum"),
        F.count(altitude).alias("altitudes"),
        F.max(altitude).alias("highest"),
    )
    return aggregate_all_grains(
        daily_totals,
        total_flights=F.sum("reports"),
        high_altitude_flights=F.sum("high"),
        fast_flights=F.sum("fast"),
        avg_velocity=F.try_divide(F.sum("velocity_sum"), F.sum("velocities")),
        avg_altitude=F.try_divide(F.sum("altitude_sum"), F.sum("altitudes")),
        max_altitude=F.max("highest"),
    )


def compute_airborne_stats(silver_df: DataFrame) -> DataFrame:
    """Compute hourly airborne aircraft statistics per country, excluding invalid speeds from the mean."""
    velocity = finite_or_null("velocity")
    speed = flight.horizontal_speed(
        velocity, finite_or_null("vertical_rate"), impossible_as_null=True
    )
    aircraft_stats = (
        silver_df.filter(flight.is_airborne())
        .groupBy("origin_country", *date_and_hour("last_contact"), "icao24")
        .agg(
            F.count("*").alias("reports"),
            F.bool_or(flight.is_high_altitude(finite_or_null("baro_altitude"))).alias(
                "was_high"
            ),
            F.bool_or(flight.is_fast(velocity)).alias("was_fast"),
            F.sum(speed).alias("speed_sum"),
            F.count(speed).alias("speeds"),
        )
    )
    return aircraft_stats.groupBy(*GOLD_KEY).agg(
        F.sum("reports").alias("reports"),
        F.count("*").alias("aircraft"),
        F.count_if("was_high").alias("high_aircraft"),
        F.count_if("was_fast").alias("fast_aircraft"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_horizontal_speed"),
        (F.sum("reports") - F.sum("speeds")).alias("unusable_speeds"),
    )


def rank_top_countries(silver_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hour's ``top_n`` countries by aircraft count, with their share of that hour's reports."""
    hourly_counts = (
        silver_df.dropna(subset=["last_contact", "origin_country"])
        .groupBy(*date_and_hour("last_contact"), "origin_country")
        .agg(
            F.count_distinct("icao24").alias("aircraft"), F.count("*").alias("reports")
        )
    )
    hour_window = Window.partitionBy("date", "hour")
    rank_window = hour_window.orderBy(
        F.desc("aircraft"), F.desc("reports"), "origin_country"
    )
    return hourly_counts.select(
        "date",
        "hour",
        F.row_number().over(rank_window).alias("place"),
        "origin_country",
        "aircraft",
        "reports",
        (F.col("reports") / F.sum("reports").over(hour_window)).alias("report_share"),
    ).filter(F.col("place") <= top_n)


def count_hourly_reports(silver_df: DataFrame) -> DataFrame:
    """Count reports per country and ``hour_start`` of last contact. Hours without reports are omitted."""
    return (
        silver_df.filter(F.isnotnull("last_contact"))
        .groupBy(
            "origin_country", period_start("last_contact", HOUR).alias("hour_start")
        )
        .agg(F.count("*").alias("reports"))
    )


def compute_traffic_trend(silver_df: DataFrame) -> DataFrame:
    """Return hourly report counts per country with one-hour and one-day lags and a 24-hour rolling mean.

    The windows use time-based range frames, so an hour without reports counts as zero.
    """
    country_window = Window.partitionBy("origin_country").orderBy("hour_start")

    def sum_reports_between(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("reports").over(country_window.rangeBetween(start, end)), F.lit(0)
        )

    return count_hourly_reports(silver_df).select(
        "origin_country",
        *date_and_hour("hour_start"),
        F.col("reports").alias("total_flights"),
        sum_reports_between(-HOUR, -HOUR).alias("previous_hour"),
        sum_reports_between(-DAY, -DAY).alias("previous_day"),
        (sum_reports_between(HOUR - DAY, 0) / 24).alias("mean_24h"),
    )
