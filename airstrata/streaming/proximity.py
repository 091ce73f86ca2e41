"""Streaming aircraft proximity alerts with bounded state.

A stream-stream join would duplicate each report in its state, once per join side and grid cell, and
could not split a skewed cell. Instead, each micro-batch goes through the batch join together with
buffered reports from the same time slots. The buffer is stored in the checkpoint directory as a ring
buffer of time partitions, so a batch only reads and rewrites the slots it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.functions.clock import HOUR, date_and_hour
from airstrata.functions.values import floor_div
from airstrata.operators.proximity import (
    STANDARD_SEPARATION,
    to_airborne_points,
    pair_points,
)
from airstrata.operators.watermarks import max_allowed_event_time
from airstrata.sources.layers import silver_table
from airstrata.sources.tables import Table
from airstrata.streaming.settings import LIVE_TRIGGER, TriggerConfig
from airstrata.streaming.sinks import cached, validate_checkpoint, start_batches
from airstrata.streaming.source import StreamSource
from airstrata.workspace import materialize

_ALERT = ["icao24_a", "time_a", "icao24_b", "time_b"]
_SLOT_SECONDS = 300


def proximity_alert_table(path: str) -> Table:
    """Return the proximity alert table, with one row per aircraft pair and their position times."""
    schema = "icao24_a STRING, time_a BIGINT, icao24_b STRING, time_b BIGINT, date DATE, hour INT"
    return Table(path, schema, partition_by=("date", "hour"))


def start_proximity_alerts(
    spark: SparkSession,
    silver_path: str,
    alerts_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
    lateness_seconds: int = HOUR,
) -> StreamingQuery:
    """Append an alert whenever two airborne aircraft are too close, using bounded state.

    Reports expire after ``lateness_seconds``, so pairs with a report that arrives later may be missed.
    Future-dated reports do not advance the watermark.
    """
    silver = StreamSource(spark, silver_table(silver_path), checkpoint, pace)
    table = proximity_alert_table(alerts_path)
    validate_checkpoint(silver, table)
    time = F.col("time")
    tolerance = STANDARD_SEPARATION.seconds

    def to_slot(event_time: Column) -> Column:
        return F.pmod(
            floor_div(event_time, _SLOT_SECONDS),
            (lateness_seconds + tolerance) // _SLOT_SECONDS + 2,
        )

    reports = silver.rows().withColumn(
        "credible_until", max_allowed_event_time("ingestion_timestamp")
    )
    points = to_airborne_points(reports, carry=["credible_until"]).withColumn(
        "slot", to_slot(time)
    )
    ring_buffer = Table(f"{checkpoint}/recent", points.schema, partition_by=("slot",))

    def get_max_event_time(df: DataFrame) -> Column:
        [max_time] = df.filter(time <= F.col("credible_until")).agg(F.max(time)).first()
        return F.lit(-(2**62) if max_time is None else max_time)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        buffered = ring_buffer.read_or_empty(batch_df.sparkSession)
        prev_max_time = get_max_event_time(buffered)
        with cached(
            batch_df.filter(time > prev_max_time - lateness_seconds)
        ) as incoming:
            slots = F.explode(
                F.array(to_slot(time - tolerance), to_slot(time + tolerance))
            ).alias("slot")
            candidates = buffered.filter(
                ring_buffer.in_partitions(
                    ring_buffer.partitions_of(incoming.select(slots))
                )
            ).union(incoming)
            _append_new_alerts(table, pair_points(candidates, STANDARD_SEPARATION))
            eviction_cutoff = (
                F.greatest(prev_max_time, get_max_event_time(incoming))
                - lateness_seconds
                - tolerance
            )
            ring_buffer.replace_partitions(
                candidates.filter(
                    F.least(time, "credible_until") > eviction_cutoff
                ).distinct()
            )

    return start_batches(silver, points, process_batch)


def _append_new_alerts(table: Table, pairs: DataFrame) -> None:
    """Append only alerts not already written by an earlier batch or a previous attempt at this one."""
    alerts = materialize(pairs.select(*_ALERT, *date_and_hour("time_a")).distinct())
    if partitions := table.partitions_of(alerts):
        existing_alerts = table.read_or_empty(pairs.sparkSession).filter(
            table.in_partitions(partitions)
        )
        table.write(alerts.join(existing_alerts, _ALERT, "anti"), "append")
