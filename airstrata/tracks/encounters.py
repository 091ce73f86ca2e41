"""Loss-of-separation events between aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import utc_date
from airstrata.operators.proximity import Separation, find_close_pairs


def aggregate_daily_encounters(
    silver_df: DataFrame, separation: Separation = Separation()
) -> DataFrame:
    """Return the close report pair count, time range and minimum distance per aircraft pair and UTC day."""
    encounter_time = F.least("time_a", "time_b")
    return (
        find_close_pairs(silver_df, separation)
        .groupBy("icao24_a", "icao24_b", utc_date(encounter_time).alias("date"))
        .agg(
            F.count("*").alias("report_pairs"),
            F.min(encounter_time).alias("first_time"),
            F.max(encounter_time).alias("last_time"),
            F.min("distance_km").alias("min_distance_km"),
        )
    )
