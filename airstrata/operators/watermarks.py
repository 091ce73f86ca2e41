"""Watermarks that ignore future-dated event times.

A watermark tracks the maximum event time seen by a stream and never decreases. A single report
timestamped in milliseconds would therefore cause all subsequent reports to be treated as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import epoch_seconds
from airstrata.functions.values import ColumnOrName, to_column

# Clock skew tolerance: how far a row's event time may be ahead of its arrival time.
MAX_LEAD_SECONDS = 300


def max_allowed_event_time(
    arrival_time: ColumnOrName, lead_seconds: int = MAX_LEAD_SECONDS
) -> Column:
    """Return the latest allowed event time in epoch seconds. A null arrival time defaults to the current time."""
    return epoch_seconds(F.coalesce(arrival_time, F.current_timestamp())) + lead_seconds


def is_future_dated(
    arrival_time: ColumnOrName = "polled_at", lead_seconds: int = MAX_LEAD_SECONDS
) -> Column:
    """Check whether either timestamp of a valid report exceeds the latest allowed event time."""
    return F.greatest("time_position", "last_contact") > max_allowed_event_time(
        arrival_time, lead_seconds
    )


def with_event_time(
    df: DataFrame,
    event_time: ColumnOrName,
    arrival_time: ColumnOrName,
    lateness_seconds: int,
) -> DataFrame:
    """Add ``event_time`` as the watermarked timestamp ``_event_time``, used to expire state and detect late rows.

    Rows that are future-dated relative to ``arrival_time`` are kept but do not advance the watermark.
    """
    valid_time = F.when(
        epoch_seconds(event_time) <= max_allowed_event_time(arrival_time),
        to_column(event_time),
    )
    watermarked_df = df.withColumn(
        "_event_time", F.coalesce(valid_time, F.timestamp_seconds(F.lit(0)))
    )
    watermarked_df = watermarked_df.withWatermark(
        "_event_time", f"{lateness_seconds} seconds"
    )
    # Spark identifies the watermark column by its metadata, so copy that onto the original event time.
    return watermarked_df.select(
        *df.columns,
        to_column(event_time).alias(
            "_event_time", metadata=watermarked_df.schema[-1].metadata
        ),
    )
