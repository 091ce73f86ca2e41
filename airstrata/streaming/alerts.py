"""Streaming alerts for emergencies and restricted airspace entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata import schemas
from airstrata.functions.clock import HOUR, date_and_hour, event_time
from airstrata.functions.flight import is_emergency
from airstrata.operators.cleaning import filter_valid_reports
from airstrata.places.airspaces import find_restricted_entries
from airstrata.sources.layers import bronze_table, silver_table
from airstrata.sources.tables import Table
from airstrata.streaming.settings import LIVE_TRIGGER, TriggerConfig
from airstrata.streaming.sinks import start_append, start_upsert
from airstrata.streaming.source import StreamSource
from airstrata.streaming.windows import assign_windows, window_start


def emergency_alert_table(path: str) -> Table:
    """Return the emergency alert table, with one row per aircraft, emergency code and hour."""
    schema = (
        "icao24 STRING, squawk STRING, date DATE, hour INT, positions BIGINT, first_time BIGINT, "
        "confirmed_time BIGINT, last_time BIGINT"
    )
    return Table(path, schema, partition_by=("date",))


def find_confirmed_emergencies(
    bronze_df: DataFrame, lateness_seconds: int | None = None
) -> DataFrame:
    """Find the hours in which an aircraft sent the same emergency code at two or more position times.

    State per alert is bounded: an hour has at most 3,600 distinct position times.
    """
    emergencies = (
        filter_valid_reports(bronze_df)
        .filter(is_emergency())
        .select("icao24", "squawk", "time_position", "polled_at")
    )
    times = F.col("times")
    return (
        assign_windows(
            emergencies,
            event_time("time_position"),
            "polled_at",
            HOUR,
            HOUR,
            lateness_seconds,
        )
        .groupBy("icao24", "squawk", "window")
        .agg(F.sort_array(F.collect_set("time_position")).alias("times"))
        .filter(F.size(times) >= 2)
        .select(
            "icao24",
            "squawk",
            *date_and_hour(window_start()),
            F.size(times).cast("bigint").alias("positions"),
            times[0].alias("first_time"),
            times[1].alias("confirmed_time"),
            F.array_max(times).alias("last_time"),
        )
    )


def start_emergency_alerts(
    spark: SparkSession,
    bronze_path: str,
    alerts_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
    lateness_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert an alert once a second position confirms an emergency code, updating it as more arrive."""
    source = StreamSource(spark, bronze_table(bronze_path), checkpoint, pace)
    alerts = find_confirmed_emergencies(source.rows(), lateness_seconds)
    keys = ("icao24", "squawk", "date", "hour")
    return start_upsert(source, alerts, emergency_alert_table(alerts_path), keys)


def restricted_alert_table(path: str) -> Table:
    """Return the alert table with one row per airborne report and restricted airspace containing it."""
    schema = (
        "airspace_id BIGINT, icao24 STRING, time_position BIGINT, last_contact BIGINT, "
        "airspace_name STRING, callsign STRING, latitude DOUBLE, longitude DOUBLE, "
        "baro_altitude DOUBLE"
    )
    return Table(path, schema)


def start_restricted_alerts(
    spark: SparkSession,
    silver_path: str,
    alerts_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
    *,
    airspaces_path: str,
) -> StreamingQuery:
    """Append an alert for every airborne report inside a restricted airspace.

    The airspaces are read and indexed once; restart the stream to pick up changes.
    """
    source = StreamSource(spark, silver_table(silver_path), checkpoint, pace)
    alerts = find_restricted_entries(
        source.rows(), Table(airspaces_path, schemas.AIRSPACES).read(spark)
    )
    return start_append(source, alerts, restricted_alert_table(alerts_path))
