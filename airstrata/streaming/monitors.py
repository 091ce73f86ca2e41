"""Streaming jobs that monitor aircraft state, recent traffic and feed health."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.functions import clock
from airstrata.functions.flight import is_airborne
from airstrata.functions.replies import POLL_OUTCOMES
from airstrata.operators.decoding import classify_polls
from airstrata.operators.selection import any_per_key
from airstrata.plans import aircraft_state
from airstrata.sources.layers import bronze_table, polls_table, silver_table
from airstrata.sources.tables import Table
from airstrata.streaming.settings import LIVE_TRIGGER, TriggerConfig
from airstrata.streaming.sinks import start_upsert
from airstrata.streaming.source import StreamSource
from airstrata.streaming.windows import assign_windows, window_start

TRAFFIC_WINDOW_SECONDS = 900
REFRESH_SECONDS = 300

# Silver columns required by the sliding window aggregation.
TRAFFIC_INPUTS = ("time_position", "origin_country", "icao24", "on_ground")


def start_latest_state(
    spark: SparkSession,
    bronze_path: str,
    state_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
    shards: int = aircraft_state.DEFAULT_SHARDS,
) -> StreamingQuery:
    """Upsert each aircraft's latest position and flight phase from the bronze stream.

    The target table serves as the state: a late or duplicate row never overwrites a newer one.
    ``shards`` only applies when the table is created.
    """
    bronze = StreamSource(spark, bronze_table(bronze_path), checkpoint, pace)
    table = aircraft_state.state_table(state_path)
    key = aircraft_state.STATE_KEY
    get_latest = partial(
        aircraft_state.latest_states,
        shards=aircraft_state.get_shard_count(spark, state_path, shards),
    )
    return start_upsert(
        bronze,
        bronze.rows(),
        table,
        key,
        get_latest,
        aircraft_state.latest_first_order(),
    )


def traffic_window_table(path: str) -> Table:
    """Return the table of traffic counts per country and sliding window."""
    schema = (
        "window_start BIGINT, origin_country STRING, reports BIGINT, airborne_reports BIGINT, "
        "aircraft BIGINT, date DATE, hour INT"
    )
    return Table(path, schema, partition_by=("date", "hour"), small_partitions=True)


def aggregate_sliding_traffic(
    reports: DataFrame, lateness_seconds: int | None = None
) -> DataFrame:
    """Count reports and distinct aircraft per country in 15-minute windows that slide every five minutes.

    Streaming aggregations do not support exact distinct counts, so aircraft are deduplicated
    within each window and then counted alongside the reports.
    """
    windowed = assign_windows(
        reports.select(*TRAFFIC_INPUTS, "ingestion_timestamp"),
        clock.event_time("time_position"),
        "ingestion_timestamp",
        TRAFFIC_WINDOW_SECONDS,
        REFRESH_SECONDS,
        lateness_seconds,
    )
    group_cols = ["window", "origin_country"]
    distinct_aircraft = any_per_key(
        windowed.select(*group_cols, "icao24"), [*group_cols, "icao24"]
    )
    combined = windowed.select(
        *group_cols, "on_ground", F.lit(True).alias("is_report")
    ).unionByName(
        distinct_aircraft.select(*group_cols, F.lit(False).alias("is_report")),
        allowMissingColumns=True,
    )
    measures = {
        "reports": F.count_if("is_report"),
        "airborne_reports": F.count_if(is_airborne()),
        "aircraft": F.count_if(~F.col("is_report")),
    }
    return (
        combined.groupBy(*group_cols)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(window_start().alias("window_start"), "origin_country", *measures)
    )


def start_sliding_traffic(
    spark: SparkSession,
    silver_path: str,
    windows_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
    lateness_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert traffic counts per country and 15-minute sliding window from the silver stream.

    Late reports are always counted unless ``lateness_seconds`` is set to bound the state.
    """
    silver = StreamSource(spark, silver_table(silver_path), checkpoint, pace)
    stats = aggregate_sliding_traffic(silver.rows(), lateness_seconds).select(
        "*", *clock.date_and_hour("window_start")
    )
    return start_upsert(
        silver,
        stats,
        traffic_window_table(windows_path),
        ("window_start", "origin_country"),
    )


def feed_health_table(path: str) -> Table:
    """Return the table of poll outcome counts per feed and five-minute window."""
    count_fields = ", ".join(f"{outcome}_polls BIGINT" for outcome in POLL_OUTCOMES)
    schema = f"feed_id BIGINT, window_start BIGINT, {count_fields}, state_count BIGINT, date DATE, hour INT"
    return Table(path, schema, partition_by=("date", "hour"))


def aggregate_feed_health(
    polls: DataFrame, lateness_seconds: int | None = None
) -> DataFrame:
    """Count polls by outcome and sum their state counts per feed and five-minute tumbling window."""
    windowed = assign_windows(
        classify_polls(polls),
        F.col("polled_at"),
        "polled_at",
        REFRESH_SECONDS,
        REFRESH_SECONDS,
        lateness_seconds,
    )
    measures = {
        f"{name}_polls": F.count_if(F.col("outcome") == name) for name in POLL_OUTCOMES
    }
    measures["state_count"] = F.sum("state_count")
    return (
        windowed.groupBy("feed_id", "window")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select("feed_id", window_start().alias("window_start"), *measures)
    )


def start_feed_health(
    spark: SparkSession,
    polls_path: str,
    health_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
    lateness_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert each feed's success, rate limit and error counts as poll responses arrive.

    Late polls are always counted unless ``lateness_seconds`` is set to bound the state.
    """
    polls = StreamSource(spark, polls_table(polls_path), checkpoint, pace)
    stats = aggregate_feed_health(polls.rows(), lateness_seconds).select(
        "*", *clock.date_and_hour("window_start")
    )
    return start_upsert(
        polls, stats, feed_health_table(health_path), ("feed_id", "window_start")
    )
