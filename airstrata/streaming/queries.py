"""Run the streaming jobs over the full history in a dataset directory.

Most functions replay a table in several batches, stopping and restarting the job partway through.
Each returns the final contents of the job's output table.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.clock import HOUR, utc_date
from airstrata.functions.validity import CHECKED_COLUMNS
from airstrata.operators.rollup import GOLD_INPUTS
from airstrata.plans.aircraft_state import STATE_COLUMNS, state_table
from airstrata.plans.silver import (
    insert_missing_reports,
    compact_by_date,
    merge_into_silver,
)
from airstrata.schemas import REPORT_COLUMNS, REPORT_KEY
from airstrata.sources import dataset
from airstrata.sources.layers import Lake, bronze_table, gold_table, silver_table
from airstrata.sources.tables import Table
from airstrata.streaming import alerts, layers, monitors, proximity, sessions
from airstrata.streaming.lake import advance_lake, measure_layer_sizes
from airstrata.streaming.progress import (
    monitor_query,
    journal_table,
    with_batch_lineage,
)
from airstrata.streaming.replay import (
    Replay,
    bucket_by_equal_periods,
    bucket_by_utc_day,
)
from airstrata.streaming.settings import BACKLOG_TRIGGER
from airstrata.workspace import new_run_dir

RESTART_TIME = datetime(2026, 1, 2, tzinfo=UTC)
CATCH_UP_BYTES = 10_000_000

# Files of about 1 MB fill a size-limited micro-batch and let several tasks read it in parallel.
_BACKLOG_FILE_ROWS = 45_000

_PROXIMITY_COLUMNS = (
    *REPORT_KEY,
    "latitude",
    "longitude",
    "baro_altitude",
    "on_ground",
)


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest poll responses as they arrive, linking each report to its source poll."""
    bronze = bronze_table(
        _replay_polls(spark, data_dir).run(layers.start_bronze_stream)
    )
    return bronze.read_or_empty(spark).select(
        "poll_id", "state_index", "polled_at", *REPORT_COLUMNS
    )


def silver_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and timestamp all bronze reports into silver, streaming directly from the dataset."""
    bronze_path = dataset.location(data_dir, "bronze_reports")
    lake = Lake.under(new_run_dir(spark, "clean"))
    monitor_query(
        spark,
        layers.start_silver_stream(
            spark, bronze_path, lake.silver, lake.checkpoints, BACKLOG_TRIGGER
        ),
    )
    return silver_table(lake.silver).read_or_empty(spark)


def silver_stream_restart(
    spark: SparkSession, data_dir: str, restart_time: datetime = RESTART_TIME
) -> DataFrame:
    """Stop the silver stream at ``restart_time`` and resume it; ``run_no`` is the run that wrote each row."""
    poll_run_no = F.when(F.col("polled_at") < restart_time, 1).otherwise(2)
    replay = Replay.of(dataset.bronze_reports(spark, data_dir), poll_run_no)
    run_no = F.lit(1)
    for run in replay.deliveries():
        # Attribute each row to the last run that started before its ingestion timestamp.
        run_no = F.when(
            F.col("ingestion_timestamp") >= datetime.now(UTC), run
        ).otherwise(run_no)
        replay.resume(layers.start_silver_stream)
    return (
        silver_table(replay.table)
        .read_or_empty(spark)
        .select(*REPORT_COLUMNS, run_no.alias("run_no"))
    )


def silver_stream_rate_limited(
    spark: SparkSession, data_dir: str, max_bytes: int = CATCH_UP_BYTES
) -> DataFrame:
    """Process a backlog in size-limited micro-batches and return each report key with its batch ID."""
    bronze = dataset.bronze_reports(spark, data_dir)
    replay = Replay.of(
        bronze,
        bucket_by_utc_day("polled_at"),
        keep_journal=True,
        file_rows=_BACKLOG_FILE_ROWS,
    )
    replay.deliver_all()
    replay.resume(
        layers.start_silver_stream, replace(BACKLOG_TRIGGER, max_bytes=max_bytes)
    )
    silver = silver_table(replay.table).read_or_empty(spark)
    return with_batch_lineage(silver, replay.journal).select(*REPORT_KEY, "batch_id")


def silver_stream_bounded_state(
    spark: SparkSession, data_dir: str, lateness_seconds: int = HOUR
) -> DataFrame:
    """Clean bronze with bounded state, dropping reports that arrive too late."""
    replay = _replay_bronze(spark, data_dir, *REPORT_COLUMNS)
    path = replay.run(layers.start_silver_stream, lateness_seconds=lateness_seconds)
    return silver_table(path).read_or_empty(spark).select(*REPORT_COLUMNS)


def silver_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze stream into a copy of the existing silver history, without streaming state."""
    replay = _replay_bronze(spark, data_dir, *REPORT_COLUMNS)
    silver = silver_table(replay.table)
    silver.write(dataset.silver_reports(spark, data_dir))
    replay.run(layers.start_silver_merge_stream)
    return silver.read(spark).select(*REPORT_COLUMNS)


def silver_shared_table(
    spark: SparkSession, data_dir: str, restart_time: datetime = RESTART_TIME
) -> DataFrame:
    """Run a stream, two merges and a compaction on one silver table; ``step`` is the step that wrote each row.

    The stream stops at ``restart_time`` (1). A merge loads the next day (2), the table is compacted
    (3) and the older history is backfilled (4). The stream then resumes from its checkpoint (5).
    """
    lake = Lake.under(new_run_dir(spark, "shared"))
    bronze = dataset.bronze_reports(spark, data_dir)
    polled_at = F.col("polled_at")

    def run_stream(incoming: DataFrame) -> None:
        bronze_table(lake.bronze).write(incoming)
        monitor_query(
            spark,
            layers.start_silver_merge_stream(
                spark, lake.bronze, lake.silver, lake.checkpoints, BACKLOG_TRIGGER
            ),
        )

    steps = [
        lambda: run_stream(bronze.filter(polled_at < restart_time)),
        lambda: insert_missing_reports(
            bronze.filter(polled_at < restart_time + timedelta(days=1)), lake.silver
        ),
        lambda: compact_by_date(spark, lake.silver),
        lambda: merge_into_silver(
            spark, dataset.location(data_dir, "silver_reports"), lake.silver
        ),
        lambda: run_stream(bronze.filter(polled_at >= restart_time)),
    ]
    step = F.lit(1)
    for step_no, run_step in enumerate(steps, 1):
        step = F.when(
            F.col("ingestion_timestamp") >= datetime.now(UTC), step_no
        ).otherwise(step)
        run_step()
    return (
        silver_table(lake.silver)
        .read(spark)
        .select(*REPORT_COLUMNS, step.alias("step"))
    )


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean one day of bronze per micro-batch and return each batch's row counts and throughput."""
    replay = Replay.of(
        dataset.bronze_reports(spark, data_dir),
        bucket_by_utc_day("polled_at"),
        keep_journal=True,
    )
    replay.run(layers.start_silver_stream)
    batches = (
        journal_table(replay.journal)
        .read_or_empty(spark)
        .filter(F.col("event") == "batch")
    )
    return batches.select(
        utc_date("first_polled").alias("poll_date"),
        "query_id",
        "batch_id",
        "input_rows",
        "written_rows",
        "rows_per_second",
    )


def polls_to_gold_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all three layers after each day of poll responses, recording the table sizes each time."""
    replay = Replay.of(
        dataset.repartitioned_polls(spark, data_dir), bucket_by_utc_day("polled_at")
    )
    lake = Lake.under(new_run_dir(spark, "live"))
    count_fields = (
        "bronze_rows BIGINT, silver_rows BIGINT, gold_flights BIGINT, gold_hours BIGINT"
    )
    sizes_table = Table(replay.table, f"poll_date DATE, {count_fields}")
    for day in replay.deliveries():
        advance_lake(spark, replay.landing, lake)
        sizes_table.write(
            measure_layer_sizes(spark, lake).withColumn(
                "poll_date", F.date_from_unix_date(F.lit(day))
            )
        )
    return sizes_table.read_or_empty(spark)


def gold_stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly country statistics incrementally from a stream of silver reports."""
    path = _replay_silver(spark, data_dir, *GOLD_INPUTS).run(layers.start_gold_stream)
    return gold_table(path).read_or_empty(spark)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest position and flight phase of each aircraft."""
    output_cols = (*STATE_COLUMNS, "true_track")
    path = _replay_bronze(spark, data_dir, *output_cols, "vertical_rate").run(
        monitors.start_latest_state
    )
    return state_table(path).read_or_empty(spark).select(*output_cols, "flight_phase")


def stream_sliding_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per country in 15-minute windows that slide every five minutes."""
    path = _replay_silver(spark, data_dir, *monitors.TRAFFIC_INPUTS).run(
        monitors.start_sliding_traffic
    )
    return monitors.traffic_window_table(path).read_or_empty(spark).drop("date", "hour")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's successes, rate limits and errors in five-minute windows."""
    path = _replay_polls(spark, data_dir).run(monitors.start_feed_health)
    return monitors.feed_health_table(path).read_or_empty(spark).drop("date", "hour")


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's reports and flag contact sessions that ended while airborne."""
    path = _replay_bronze(spark, data_dir, "on_ground").run(
        sessions.start_contact_sessions
    )
    return sessions.read_sessions(spark, path)


def stream_emergency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per aircraft, emergency code and hour, once a second position confirms it."""
    path = _replay_bronze(spark, data_dir, "squawk").run(alerts.start_emergency_alerts)
    return alerts.emergency_alert_table(path).read_or_empty(spark)


def stream_restricted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on every airborne report inside a restricted airspace."""
    replay = _replay_silver(spark, data_dir, *_PROXIMITY_COLUMNS, "callsign")
    path = replay.run(
        alerts.start_restricted_alerts,
        airspaces_path=dataset.location(data_dir, "airspaces"),
    )
    return alerts.restricted_alert_table(path).read_or_empty(spark)


def stream_proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on airborne aircraft that are too close to each other, using bounded state."""
    path = _replay_silver(spark, data_dir, *_PROXIMITY_COLUMNS).run(
        proximity.start_proximity_alerts
    )
    return (
        proximity.proximity_alert_table(path).read_or_empty(spark).drop("date", "hour")
    )


def _replay_polls(spark: SparkSession, data_dir: str) -> Replay:
    time_bucket = bucket_by_equal_periods(dataset.polls(spark, data_dir), "polled_at")
    return Replay.of(dataset.repartitioned_polls(spark, data_dir), time_bucket)


def _replay_bronze(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    """Build a bronze replay in poll order, selecting ``columns`` plus those required for validation."""
    required_cols = dict.fromkeys([*columns, *CHECKED_COLUMNS, "polled_at"])
    bronze = dataset.bronze_reports(spark, data_dir).select(*required_cols)
    return Replay.of(bronze, bucket_by_equal_periods(bronze, "polled_at"))


def _replay_silver(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    """Build a silver replay in ingestion order, selecting ``columns`` plus the ingestion timestamp."""
    silver = dataset.silver_reports(spark, data_dir).select(
        *columns, "ingestion_timestamp"
    )
    return Replay.of(silver, bucket_by_equal_periods(silver, "ingestion_timestamp"))
