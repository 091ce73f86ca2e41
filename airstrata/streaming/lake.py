"""Orchestration of the bronze, silver and gold layers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.plans.gold import refresh_gold
from airstrata.sources.layers import Lake, bronze_table, gold_table, silver_table
from airstrata.streaming.layers import start_bronze_stream, start_silver_stream
from airstrata.streaming.progress import monitor_query
from airstrata.streaming.settings import BACKLOG_TRIGGER, TriggerConfig


def advance_lake(
    spark: SparkSession,
    polls_path: str,
    lake: Lake,
    pace: TriggerConfig = BACKLOG_TRIGGER,
) -> None:
    """Process new poll responses through the bronze and silver streams, then refresh gold.

    Each stream resumes from its own checkpoint and stops once it has caught up, ignoring
    ``pace.interval``, so this can be scheduled at any frequency.
    """
    trigger = replace(pace, interval=None)
    monitor_query(
        spark,
        start_bronze_stream(
            spark, polls_path, lake.bronze, f"{lake.checkpoints}/bronze", trigger
        ),
    )
    monitor_query(
        spark,
        start_silver_stream(
            spark, lake.bronze, lake.silver, f"{lake.checkpoints}/silver", trigger
        ),
    )
    refresh_gold(spark, lake.silver, lake.gold)


def measure_layer_sizes(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return a single row of counts for the three layers; ``gold_flights`` should equal ``silver_rows``."""
    bronze_df = bronze_table(lake.bronze).read(spark)
    silver_df = silver_table(lake.silver).read(spark)
    gold_df = gold_table(lake.gold).read(spark)
    return gold_df.agg(
        F.zeroifnull(F.sum("total_flights")).alias("gold_flights"),
        F.count_distinct(F.struct("date", "hour")).alias("gold_hours"),
    ).select(
        bronze_df.agg(F.count("*")).scalar().alias("bronze_rows"),
        silver_df.agg(F.count("*")).scalar().alias("silver_rows"),
        "gold_flights",
        "gold_hours",
    )
