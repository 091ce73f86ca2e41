"""Event-time windows with an optional watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import epoch_seconds
from airstrata.operators.watermarks import with_event_time


def assign_windows(
    df: DataFrame,
    event_time: Column,
    arrival_col: str,
    window_seconds: int,
    slide_seconds: int,
    lateness_seconds: int | None,
) -> DataFrame:
    """Expand each row into one row per event-time ``window`` that contains it.

    With ``lateness_seconds``, a stream closes a window and evicts its state once event time is
    that far past the window end. An event time later than the row's ``arrival_col`` cannot close windows early.
    """
    if lateness_seconds is None:
        events_df = df.withColumn("_event_time", event_time)
    else:
        events_df = with_event_time(df, event_time, arrival_col, lateness_seconds)
    window = F.window(
        "_event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    return events_df.select(*df.columns, window)


def window_start() -> Column:
    """Return the start of a row's ``window`` in epoch seconds."""
    return epoch_seconds("window.start")
