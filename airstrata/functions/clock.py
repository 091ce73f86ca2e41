"""Derive UTC calendar fields from epoch seconds.

All functions use epoch arithmetic, so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.functions.values import ColumnOrName, clamp, to_column, floor_div

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Slightly below the largest epoch offset, positive or negative, that a timestamp can represent.
_MAX_EPOCH_SECONDS = 9_000_000_000_000


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return F.unix_seconds(timestamp)


def event_time(epoch: ColumnOrName) -> Column:
    """Convert non-null epoch seconds to a timestamp, clamping so that overflow cannot fail a stream."""
    return F.timestamp_seconds(clamp(epoch, -_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS))


def period_start(epoch: ColumnOrName, seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``seconds``."""
    return to_column(epoch) - F.pmod(epoch, seconds)


def utc_date(epoch: ColumnOrName) -> Column:
    """Return the UTC date, or null if it is out of range."""
    return F.date_from_unix_date(floor_div(epoch, DAY).try_cast("int"))


def utc_hour(epoch: ColumnOrName) -> Column:
    """Return the UTC hour, 0 to 23."""
    return (F.pmod(epoch, DAY) / HOUR).cast("int")


def date_and_hour(epoch: ColumnOrName) -> list[Column]:
    """Return the ``date`` and ``hour`` key columns for hourly tables."""
    return [utc_date(epoch).alias("date"), utc_hour(epoch).alias("hour")]


def format_utc(epoch: ColumnOrName) -> Column:
    """Format epoch seconds as a UTC string, such as ``2026-01-02 03:04:05``."""
    parts = [
        utc_hour(epoch),
        floor_div(F.pmod(epoch, HOUR), MINUTE),
        F.pmod(epoch, MINUTE),
    ]
    time_of_day = F.concat_ws(
        ":", *[F.lpad(part.cast("string"), 2, "0") for part in parts]
    )
    return F.concat(utc_date(epoch).cast("string"), F.lit(" "), time_of_day)


def minute_bitmask(epoch: ColumnOrName) -> Column:
    """Aggregate one hour of rows into a bitmask with bit n set if any row falls in minute n."""
    minute = floor_div(F.pmod(epoch, HOUR), MINUTE).cast("int")
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), minute))


def poll_date() -> Column:
    """Return the UTC date on which a row was polled."""
    return utc_date(epoch_seconds("polled_at"))
