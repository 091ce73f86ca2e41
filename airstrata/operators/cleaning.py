"""Bronze-to-silver cleaning: validate, deduplicate and add the ingestion timestamp.

Validation runs first, so deduplication never keeps an invalid copy of a report over a valid one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import event_time
from airstrata.functions.validity import (
    is_valid_report,
    rejection_reason,
    valid_altitude,
)
from airstrata.operators.selection import any_per_key, first_per_key
from airstrata.operators.watermarks import with_event_time
from airstrata.schemas import DELIVERY_COLUMNS, REPORT_COLUMNS, REPORT_KEY


def filter_valid_reports(bronze_df: DataFrame) -> DataFrame:
    """Return the rows that pass every validation rule."""
    return bronze_df.filter(is_valid_report())


def get_rejected_reports(bronze_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with its first rejection ``reason``."""
    return bronze_df.withColumn("reason", rejection_reason()).filter(
        F.isnotnull("reason")
    )


def repair_reports(rejected_df: DataFrame) -> DataFrame:
    """Fix errors that leave the aircraft and its position unambiguous. Other rows stay invalid.

    Trims whitespace from the address and converts its full-width digits to ASCII. Negative
    altitudes, which high air pressure causes at low-elevation airfields, are set to null.
    """
    address = F.translate(
        F.btrim("icao24", F.lit(" \t\r\n")), "０１２３４５６７８９", "0123456789"
    )
    altitude = F.when(valid_altitude(), F.col("baro_altitude"))
    return rejected_df.withColumns({"icao24": address, "baro_altitude": altitude})


def get_delivery_order_columns(bronze_df: DataFrame) -> list[str]:
    """Return the columns of ``bronze_df`` that determine delivery order."""
    return [name for name in DELIVERY_COLUMNS if name in bronze_df.columns]


def keep_first_deliveries(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the first valid delivery of each. Batch only."""
    return first_per_key(
        filter_valid_reports(bronze_df),
        REPORT_KEY,
        get_delivery_order_columns(bronze_df),
    )


def find_missing_reports(
    bronze_df: DataFrame, silver_df: DataFrame, broadcast_keys: int = 1_000_000
) -> DataFrame:
    """Return the :func:`keep_first_deliveries` rows of ``bronze_df`` whose key is not in ``silver_df``.

    Existing keys are included in the deduplication as the earliest deliveries, which takes one
    shuffle instead of the three needed to deduplicate and anti-join. Only keys within the time
    range of ``bronze_df`` are read. One late row can extend that range by days, so when there are
    at most ``broadcast_keys`` incoming rows, their keys (about 40 bytes each) are broadcast to
    filter the existing keys before the shuffle.
    """
    incoming_df = filter_valid_reports(bronze_df)
    time = F.col("time_position")
    count, min_time, max_time = incoming_df.agg(
        F.count("*"), F.min(time), F.max(time)
    ).first()
    in_range = time.between(F.lit(min_time), F.lit(max_time))
    existing_keys_df = silver_df.filter(in_range).select(
        *REPORT_KEY, F.lit(False).alias("_is_new")
    )
    if count <= broadcast_keys:
        join_keys = ["icao24", "time_position"]
        existing_keys_df = existing_keys_df.join(
            F.broadcast(incoming_df.select(*join_keys)), join_keys, "semi"
        )
    combined_df = incoming_df.withColumn("_is_new", F.lit(True)).unionByName(
        existing_keys_df, allowMissingColumns=True
    )
    deduplicated_df = first_per_key(
        combined_df, REPORT_KEY, ["_is_new", *get_delivery_order_columns(bronze_df)]
    )
    return deduplicated_df.filter("_is_new").drop("_is_new")


def deduplicate_reports(
    reports_df: DataFrame, lateness_seconds: int | None = None
) -> DataFrame:
    """Keep one arbitrary row per report key in a batch or stream; see :func:`any_per_key`.

    By default a stream keeps every key in state indefinitely. With ``lateness_seconds``, a watermark
    evicts keys and drops rows whose position time is at least that far behind the latest plausible one.
    """
    if lateness_seconds is None:
        return any_per_key(reports_df, REPORT_KEY)
    # The watermark starts at the Unix epoch, so any earlier time would immediately count as late.
    time = event_time(F.greatest("time_position", F.lit(1)))
    watermarked_df = with_event_time(reports_df, time, "polled_at", lateness_seconds)
    return any_per_key(watermarked_df, [*REPORT_KEY, "_event_time"]).drop("_event_time")


def add_ingestion_timestamp(
    reports_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Select the report columns and add ``ingestion_timestamp``: the processing time, or ``now`` if given."""
    timestamp = F.current_timestamp() if now is None else F.lit(now)
    return reports_df.select(*REPORT_COLUMNS, timestamp.alias("ingestion_timestamp"))


def clean_reports(
    bronze_df: DataFrame, lateness_seconds: int | None = None
) -> DataFrame:
    """Validate, deduplicate and timestamp a batch or stream of bronze reports."""
    return add_ingestion_timestamp(
        deduplicate_reports(filter_valid_reports(bronze_df), lateness_seconds)
    )
