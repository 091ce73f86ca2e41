"""Full and incremental refreshes of the gold table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.clock import date_and_hour
from airstrata.functions.values import all_of
from airstrata.operators import cleaning
from airstrata.operators.lookups import Lookup
from airstrata.operators.rollup import GOLD_INPUTS, hourly_country_stats
from airstrata.schemas import GOLD_KEY
from airstrata.sources.layers import (
    SharedSilver,
    bronze_table,
    gold_table,
    silver_table,
)
from airstrata.sources.tables import Partition, WriteRejectedError
from airstrata.workspace import materialize

# Absolute and relative tolerance for comparing means, which vary slightly with summation order.
_FLOAT_TOLERANCE = 1e-10


def refresh_gold(spark: SparkSession, silver_path: str, gold_path: str) -> int:
    """Overwrite gold with hourly country statistics for all of silver and return the row count.

    Readers see the old partitions until the new ones are written. Hours no longer in silver are removed.
    """
    stats_df = hourly_country_stats(silver_table(silver_path).read(spark))
    return gold_table(gold_path).write(stats_df, "overwrite").rows


def repair_gold(
    spark: SparkSession, silver_path: str, gold_path: str
) -> set[Partition]:
    """Rewrite and return the gold partitions in which any country's metrics are inconsistent with silver.

    Reads as much data as :func:`refresh_gold` and gives the same rows, but leaves correct partitions untouched.
    """
    gold = gold_table(gold_path)
    expected_df = materialize(
        hourly_country_stats(silver_table(silver_path).read(spark))
    )
    keyed_dfs = [
        df.select(
            F.struct(*GOLD_KEY).alias("key"), F.struct(*expected_df.columns).alias(side)
        )
        for side, df in {
            "due": expected_df,
            "stored": gold.read_or_empty(spark),
        }.items()
    ]
    rows_match = all_of(
        _values_match(F.col("due")[name], F.col("stored")[name], dtype)
        for name, dtype in expected_df.dtypes
    )
    stale_df = materialize(
        keyed_dfs[0]
        .join(keyed_dfs[1], "key", "full")
        .groupBy("key.date", "key.hour")
        .agg(F.bool_and(rows_match).alias("agrees"), F.count("due").alias("rows_due"))
        .filter("NOT agrees")
    )
    if stale_partitions := gold.partitions_of(stale_df):
        gold.replace_partitions(
            _filter_by_hours(expected_df, stale_df),
            emptied=gold.partitions_of(stale_df.filter("rows_due = 0")),
        )
    return stale_partitions


def apply_increment(
    spark: SparkSession, bronze_path: str, silver_path: str, gold_path: str
) -> set[Partition]:
    """Append new and late-arriving reports to silver and rewrite only the affected gold partitions.

    Returns those partitions as (date, hour). Gold is written first: if the job fails between the two
    writes, the reports are still missing from silver and the next run reprocesses them.
    """
    silver = SharedSilver.at(spark, silver_path)
    bronze_df = bronze_table(bronze_path).read(spark)
    silver.table.check_appendable(spark)
    if not silver.table.exists(spark) and gold_table(gold_path).exists(spark):
        raise WriteRejectedError(
            f"There is no silver table at {silver_path} from which gold could have been made."
        )
    existing_df = silver.on_days_of(cleaning.filter_valid_reports(bronze_df))
    new_df = materialize(
        cleaning.add_ingestion_timestamp(
            cleaning.find_missing_reports(bronze_df, existing_df)
        )
    )
    affected_partitions = recompute_hour_partitions(existing_df, new_df, gold_path)
    if affected_partitions:
        silver.append(new_df)
    return affected_partitions


def recompute_hour_partitions(
    existing_df: DataFrame, new_df: DataFrame, gold_path: str
) -> set[Partition]:
    """Recompute the gold partitions affected by ``new_df`` from the new and existing reports.

    Returns those partitions. ``new_df`` is read multiple times, and no other gold partition is accessed.
    """
    gold = gold_table(gold_path)
    affected_partitions = gold.partitions_of(
        new_df.select(*date_and_hour("last_contact"))
    )
    if affected_partitions:
        reports_df = (
            filter_to_affected_hours(existing_df, new_df)
            .select(*GOLD_INPUTS)
            .union(new_df.select(*GOLD_INPUTS))
        )
        gold.replace_partitions(hourly_country_stats(reports_df))
    return affected_partitions


def filter_to_affected_hours(reports_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the reports in the same gold partitions as ``changes_df``, with ``date`` and ``hour`` added."""
    partition_cols = date_and_hour("last_contact")
    return _filter_by_hours(
        reports_df.select("*", *partition_cols), changes_df.select(*partition_cols)
    )


def _filter_by_hours(df: DataFrame, hours_df: DataFrame) -> DataFrame:
    join_key = F.struct("date", "hour").alias("_hour")
    return (
        Lookup.of(hours_df.select(join_key).distinct())
        .join(df.select("*", join_key), ["_hour"], "semi")
        .drop("_hour")
    )


def _values_match(expected: Column, actual: Column, dtype: str) -> Column:
    if dtype != "double":
        return expected.eqNullSafe(actual)
    is_close = (
        F.abs(expected - actual) / F.greatest(F.abs(expected), F.lit(1))
        <= _FLOAT_TOLERANCE
    )
    return expected.eqNullSafe(actual) | F.coalesce(is_close, F.lit(False))
