"""Erase blocked aircraft from every layer so that a rebuild cannot restore them."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.clock import date_and_hour
from airstrata.functions.values import ascii_upper
from airstrata.operators.lookups import Lookup
from airstrata.operators.rollup import hourly_country_stats
from airstrata.plans.gold import filter_to_affected_hours
from airstrata.sources.layers import SharedSilver, gold_table
from airstrata.sources.tables import Table
from airstrata.workspace import materialize, new_run_dir

log = logging.getLogger(__name__)


def block_list_table(path: str) -> Table:
    """Return the table of ICAO24 addresses whose reports must not be stored."""
    return Table(path, "icao24 STRING")


def erase_aircraft(
    spark: SparkSession,
    blocklist_path: str,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
) -> dict[str, int]:
    """Delete blocked aircraft from bronze and silver, update gold, and return the deleted row counts.

    Address matching ignores case and surrounding whitespace, and covers both valid and invalid rows.
    Gold is updated first, while silver still identifies the affected hours, so a failed run can be
    retried. Old data files are purged, and streams reading bronze or silver must restart from scratch.
    """
    block_list = Lookup.of(
        block_list_table(blocklist_path).read(spark).select(_address()).distinct()
    )
    silver = SharedSilver.at(spark, silver_path)
    gold = gold_table(gold_path)

    blocked_df = materialize(
        _join_block_list(silver.table.read(spark), block_list).select("last_contact")
    )
    if affected_partitions := gold.partitions_of(
        blocked_df.select(*date_and_hour("last_contact"))
    ):
        retained_df = _join_block_list(
            filter_to_affected_hours(silver.on_days_of(blocked_df), blocked_df),
            block_list,
            "anti",
        )
        stats_df = materialize(hourly_country_stats(retained_df))
        gold.replace_partitions(
            stats_df, emptied=affected_partitions - gold.partitions_of(stats_df)
        )
    # Bronze may use a custom schema file, so infer the schema from its data files to preserve all columns.
    return {
        "silver": _delete_blocked_rows(spark, silver.table, block_list),
        "bronze": _delete_blocked_rows(spark, Table(bronze_path), block_list),
    }


def _address() -> Column:
    return ascii_upper(F.btrim("icao24", F.lit(" \t\r\n"))).alias("_address")


def _join_block_list(df: DataFrame, block_list: Lookup, how: str = "semi") -> DataFrame:
    return block_list.join(df.select("*", _address()), ["_address"], how).drop(
        "_address"
    )


def _delete_blocked_rows(spark: SparkSession, table: Table, block_list: Lookup) -> int:
    existing_df = table.read(spark)
    blocked_df = _join_block_list(existing_df, block_list)
    retained_df = _join_block_list(existing_df, block_list, "anti")
    blocked_count = blocked_df.count()
    if blocked_count and table.partition_by and not table.keeps_previous_files(spark):
        affected_partitions = table.partitions_of(blocked_df)
        replacement_df = materialize(
            retained_df.filter(table.in_partitions(affected_partitions))
        )
        # An emptied partition would only be moved aside, not deleted, so it needs the purge below.
        if table.partitions_of(replacement_df) == affected_partitions:
            table.replace_partitions(replacement_df)
            return blocked_count
    if blocked_count or table.keeps_previous_files(spark):
        staging_table = Table(new_run_dir(spark, "erasure"), retained_df.schema)
        staging_table.write(retained_df)
        log.info(
            "Until %s is whole again, its remaining rows are safe in %s",
            table.path,
            staging_table.path,
        )
        table.purge_and_rewrite(staging_table.read(spark))
    return blocked_count
