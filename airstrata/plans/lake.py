"""End-to-end jobs that load or rebuild multiple layers."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from airstrata.plans.bronze import ingest_polls
from airstrata.plans.gold import refresh_gold
from airstrata.plans.silver import insert_missing_reports, backfill_silver
from airstrata.sources.layers import Lake, bronze_table, polls_table


def load_lake(
    spark: SparkSession, polls_path: str, lake: Lake, schema_path: str | None = None
) -> dict[str, int]:
    """Load poll responses through bronze, silver and gold and return the rows written per layer.

    Reloading the same responses appends them to bronze again but leaves silver and gold unchanged.
    """
    bronze_count = ingest_polls(spark, polls_path, lake.bronze, schema_path)
    # Poll IDs increase monotonically, so file statistics let Spark skip files from earlier loads.
    min_poll_id, max_poll_id = (
        polls_table(polls_path)
        .read(spark)
        .agg(F.min("poll_id"), F.max("poll_id"))
        .first()
    )
    batch_df = (
        bronze_table(lake.bronze)
        .read_or_empty(spark)
        .filter(F.col("poll_id").between(min_poll_id, max_poll_id))
    )
    silver_count = insert_missing_reports(batch_df, lake.silver)
    return {
        "bronze": bronze_count,
        "silver": silver_count,
        "gold": refresh_gold(spark, lake.silver, lake.gold),
    }


def rebuild_lake(spark: SparkSession, lake: Lake) -> dict[str, int]:
    """Rebuild silver and gold from bronze and return the rows written per layer."""
    return {
        "silver": backfill_silver(spark, lake.bronze, lake.silver),
        "gold": refresh_gold(spark, lake.silver, lake.gold),
    }
