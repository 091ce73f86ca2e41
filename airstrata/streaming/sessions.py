"""Incremental sessionization of the bronze stream into contact sessions per aircraft.

Spark's session windows only emit closed sessions and drop late rows. This module also stores open
sessions, and an arbitrarily late row can extend a session or merge two.

The stream is stateless. To deduplicate positions, a table in the checkpoint directory tracks the seconds
at which each aircraft was seen, as one bitmap per 15-minute slot. A micro-batch reads only the affected
hourly partitions of both tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.functions.clock import date_and_hour, period_start
from airstrata.operators.cleaning import filter_valid_reports
from airstrata.operators.timelines import number_spans
from airstrata.sources.layers import bronze_table
from airstrata.sources.tables import Table
from airstrata.sources.upserts import TOMBSTONE_COLUMN, merge_affected_partitions
from airstrata.streaming import sinks
from airstrata.streaming.settings import LIVE_TRIGGER, TriggerConfig
from airstrata.streaming.source import StreamSource
from airstrata.tracks.track import MAX_GAP_SECONDS
from airstrata.workspace import materialize

_SESSION_KEY = ("icao24", "start_time", "end_time")
_SESSION_COLUMNS = (*_SESSION_KEY, "positions", "ends_on_ground")
_SESSION_BOUNDS_SCHEMA = (
    "icao24 STRING, start_time BIGINT, end_time BIGINT, ends_on_ground BOOLEAN"
)


def session_table(path: str) -> Table:
    """Return the session table, partitioned by the UTC date and hour of each session's end time."""
    return Table(
        path,
        f"{_SESSION_BOUNDS_SCHEMA}, positions BIGINT, date DATE, hour INT",
        partition_by=("date", "hour"),
    )


def start_contact_sessions(
    spark: SparkSession,
    bronze_path: str,
    sessions_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain a table of contact sessions per aircraft; see :func:`read_sessions`."""
    bronze = StreamSource(spark, bronze_table(bronze_path), checkpoint, pace)
    table = session_table(sessions_path)
    slot_table = Table(
        f"{checkpoint}/seen",
        f"{_SESSION_BOUNDS_SCHEMA}, seconds BINARY, date DATE, hour INT",
        ("date", "hour"),
    )
    sinks.validate_checkpoint(bronze, table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots = materialize(_compute_updated_slots(batch_df, slot_table))

        def merge_sessions() -> DataFrame:
            changes = materialize(
                _compute_session_changes(
                    slots.filter("is_touched"), table.read_or_empty(spark)
                )
            )
            return merge_affected_partitions(
                table, changes, _SESSION_KEY, [F.asc_nulls_last(TOMBSTONE_COLUMN)]
            )

        # Write sessions before bitmaps: until sessions are saved, a retried batch must treat its positions as new.
        sinks.overwrite_partitions_idempotently(bronze, batch_id, table, merge_sessions)
        sinks.overwrite_partitions_idempotently(
            bronze,
            batch_id,
            slot_table,
            lambda: slots.drop("positions", "is_touched"),
            "pending-seen",
        )

    return sinks.start_batches(
        bronze, filter_valid_reports(bronze.rows()), process_batch
    )


def read_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    """Read sessions with their ``ending`` status: ``active``, ``grounded`` or ``lost`` while airborne.

    A session is active while the latest position across all aircraft is within the maximum gap of its end.
    The status can change without the session receiving new rows, so it is computed at read time.
    """
    sessions = session_table(sessions_path).read_or_empty(spark)
    max_end_time = sessions.agg(F.max("end_time")).scalar()
    status = (
        F.when(F.col("end_time") >= max_end_time - MAX_GAP_SECONDS, "active")
        .when(F.col("ends_on_ground"), "grounded")
        .otherwise("lost")
    )
    return sessions.select(
        "icao24", "start_time", "end_time", "positions", status.alias("ending")
    )


def _session_bounds_aggregates() -> list[Column]:
    """Return aggregates that merge session segments. The result ends on the ground if any final segment does."""
    last_on_ground = F.max(F.when(F.col("ends_on_ground"), F.col("end_time")))
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        last_on_ground.eqNullSafe(F.max("end_time")).alias("ends_on_ground"),
    ]


def _compute_updated_slots(reports: DataFrame, slot_table: Table) -> DataFrame:
    """Return all slots in the hours affected by ``reports``, with each slot's count of new ``positions``.

    The slot length equals the maximum session gap, so a slot never spans two sessions.
    """
    time = F.col("time_position")
    slot = period_start("start_time", MAX_GAP_SECONDS).alias("slot")
    incoming = materialize(
        reports.withColumns(
            {"start_time": time, "end_time": time, "ends_on_ground": F.col("on_ground")}
        )
        .groupBy("icao24", slot, *date_and_hour(time))
        .agg(
            *_session_bounds_aggregates(),
            F.bitmap_construct_agg(F.pmod(time, MAX_GAP_SECONDS)).alias("seconds"),
        )
        .drop("slot")
    )
    existing = slot_table.read_or_empty(reports.sparkSession).filter(
        slot_table.in_partitions(slot_table.partitions_of(incoming))
    )
    existing_count = F.bitmap_count(
        F.bitmap_or_agg(F.when(F.isnull("is_touched"), F.col("seconds")))
    )
    return (
        incoming.withColumn("is_touched", F.lit(True))
        .unionByName(existing, allowMissingColumns=True)
        .groupBy("icao24", slot, "date", "hour")
        .agg(
            *_session_bounds_aggregates(),
            F.bitmap_or_agg("seconds").alias("seconds"),
            (F.bitmap_count(F.bitmap_or_agg("seconds")) - existing_count).alias(
                "positions"
            ),
            F.max("is_touched").alias("is_touched"),
        )
        .drop("slot")
    )


def _compute_session_changes(
    changed_slots: DataFrame, existing_sessions: DataFrame
) -> DataFrame:
    """Return the sessions recomputed from ``changed_slots``, plus tombstones for those they supersede."""
    new_segments = changed_slots.select(*_SESSION_COLUMNS)
    affected_ranges = new_segments.groupBy("icao24").agg(
        (F.min("start_time") - MAX_GAP_SECONDS).alias("since"),
        (F.max("end_time") + MAX_GAP_SECONDS).alias("until"),
    )
    [min_start_time] = new_segments.agg(F.min("start_time")).first()
    min_date, min_hour = date_and_hour(
        F.lit(min_start_time).cast("bigint") - MAX_GAP_SECONDS
    )
    partition_filter = (F.col("date") > min_date) | (
        (F.col("date") == min_date) & (F.col("hour") >= min_hour)
    )
    superseded = (
        existing_sessions.filter(F.coalesce(partition_filter, F.lit(True)))
        .join(affected_ranges, "icao24")
        .filter("end_time >= since AND start_time <= until")
        .select(*_SESSION_COLUMNS)
    )
    segments = number_spans(superseded.union(new_segments), ["icao24"], MAX_GAP_SECONDS)
    merged = segments.groupBy("icao24", "span_no").agg(
        *_session_bounds_aggregates(), F.sum("positions").alias("positions")
    )
    changes = merged.select(
        *_SESSION_COLUMNS, F.lit(False).alias(TOMBSTONE_COLUMN)
    ).union(superseded.withColumn(TOMBSTONE_COLUMN, F.lit(True)))
    return changes.select("*", *date_and_hour("end_time"))
