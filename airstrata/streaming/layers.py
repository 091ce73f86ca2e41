"""Streaming jobs for the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airstrata import schemas
from airstrata.operators.cleaning import clean_reports, filter_valid_reports
from airstrata.operators.decoding import decode_polls
from airstrata.operators.rollup import hourly_country_stats
from airstrata.operators.watermarks import MAX_LEAD_SECONDS, is_future_dated
from airstrata.plans.gold import refresh_gold
from airstrata.plans.silver import MERGE_SETTINGS, insert_missing_reports
from airstrata.session import temporary_defaults
from airstrata.sources.files import load_schema
from airstrata.sources.layers import (
    SharedSilver,
    bronze_table,
    gold_table,
    polls_table,
    silver_table,
)
from airstrata.streaming import sinks
from airstrata.streaming.progress import observe_input, observe_output
from airstrata.streaming.settings import LIVE_TRIGGER, TriggerConfig
from airstrata.streaming.source import StreamSource


def start_bronze_stream(
    spark: SparkSession,
    polls_path: str,
    bronze_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
    schema_path: str | None = None,
) -> StreamingQuery:
    """Decode incoming poll responses and append their reports to bronze.

    Each report references its source poll. A failed or malformed poll never terminates the stream.
    """
    polls = StreamSource(spark, polls_table(polls_path), checkpoint, pace)
    reports = decode_polls(polls.rows(), load_schema(schema_path))
    return sinks.start_append(polls, reports, bronze_table(bronze_path))


def start_silver_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
    lateness_seconds: int | None = None,
    max_lead_seconds: int | None = None,
) -> StreamingQuery:
    """Validate and deduplicate bronze reports, add an ingestion timestamp and append them to silver.

    By default late reports are never dropped, and the checkpointed state retains every key.
    ``lateness_seconds`` bounds the state, at the cost of dropping reports that are at least that late.
    Setting ``max_lead_seconds`` excludes the rows that :func:`start_clock_quarantine` captures.
    """
    bronze = StreamSource(spark, bronze_table(bronze_path), checkpoint, pace)
    input_df = observe_input(bronze.rows())
    if max_lead_seconds is not None:
        input_df = input_df.filter(~is_future_dated(lead_seconds=max_lead_seconds))
    reports = observe_output(clean_reports(input_df, lateness_seconds))
    return sinks.start_append(bronze, reports, silver_table(silver_path))


def start_clock_quarantine(
    spark: SparkSession,
    bronze_path: str,
    quarantine_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
    max_lead_seconds: int = MAX_LEAD_SECONDS,
) -> StreamingQuery:
    """Append valid bronze rows with millisecond or future timestamps to a quarantine table, unchanged."""
    bronze = StreamSource(spark, bronze_table(bronze_path), checkpoint, pace)
    future_dated = filter_valid_reports(bronze.rows()).filter(
        is_future_dated(lead_seconds=max_lead_seconds)
    )
    return sinks.start_append(bronze, future_dated, bronze_table(quarantine_path))


def start_silver_merge_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
) -> StreamingQuery:
    """Clean bronze reports and merge them into a silver table shared with batch merges and compaction.

    Each micro-batch goes through the batch merge, so there is no streaming state to grow or lose. The
    trade-off is reading the existing keys of the affected dates, which is slower than a state store lookup.
    """
    SharedSilver.at(spark, silver_path).table.check_appendable(spark)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with sinks.cached(batch_df):
            insert_missing_reports(batch_df, silver_path)

    bronze = StreamSource(spark, bronze_table(bronze_path), checkpoint, pace)
    with temporary_defaults(spark, MERGE_SETTINGS):
        return sinks.start_batches(bronze, bronze.rows(), merge_batch)


def start_gold_stream(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
) -> StreamingQuery:
    """Update gold incrementally from new silver reports, avoiding a full recompute.

    The state is one row per country and hour, so arbitrarily late reports can be counted. The stream
    cannot continue after silver has been rewritten; see :func:`restart_gold_stream`.
    """
    silver = StreamSource(spark, silver_table(silver_path), checkpoint, pace)
    return sinks.start_upsert(
        silver,
        hourly_country_stats(silver.rows()),
        gold_table(gold_path),
        schemas.GOLD_KEY,
    )


def restart_gold_stream(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    pace: TriggerConfig = LIVE_TRIGGER,
) -> StreamingQuery:
    """Rebuild gold, reset the checkpoint and restart the stream to reprocess all of silver."""
    refresh_gold(spark, silver_path, gold_path)
    StreamSource(spark, silver_table(silver_path), checkpoint, pace).start_over()
    return start_gold_stream(spark, silver_path, gold_path, checkpoint, pace)
