"""Upserts into a partitioned table, implemented by rewriting the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.operators.selection import first_per_key
from airstrata.sources.tables import Table
from airstrata.workspace import materialize

# Optional boolean column in the change set. If true, the existing row with that key is deleted.
TOMBSTONE_COLUMN = "is_removed"


def merge_affected_partitions(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Return the merged rows of every partition affected by ``changes``. Evaluates ``changes`` twice.

    When an existing and an incoming row have the same key (null-safe), keep the first according to
    ``order_by``. Ties are resolved in favour of the incoming row.
    """
    is_affected = table.in_partitions(table.partitions_of(changes))
    existing_df = table.read_or_empty(changes.sparkSession).filter(is_affected)
    combined_df = changes.withColumn("_is_stored", F.lit(False)).unionByName(
        existing_df.withColumn("_is_stored", F.lit(True)), allowMissingColumns=True
    )
    return first_per_key(combined_df, keys, [*order_by, "_is_stored"]).drop(
        "_is_stored"
    )


def store_partitions(table: Table, content: DataFrame) -> None:
    """Write the materialized result of :func:`merge_affected_partitions`. The write is idempotent."""
    if TOMBSTONE_COLUMN not in content.columns:
        table.replace_partitions(content)
        return
    is_retained = ~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)
    emptied_df = (
        content.groupBy(*table.partition_by)
        .agg(F.max(is_retained).alias("kept"))
        .filter("NOT kept")
    )
    table.replace_partitions(
        content.filter(is_retained).drop(TOMBSTONE_COLUMN),
        table.partitions_of(emptied_df),
    )


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
) -> None:
    """Insert, update and delete rows by key."""
    store_partitions(
        table, materialize(merge_affected_partitions(table, changes, keys, order_by))
    )
