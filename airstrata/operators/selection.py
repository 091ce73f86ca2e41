"""Deduplication operators that keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.values import ColumnOrName
from airstrata.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order_by``, with all columns unchanged. Null keys compare equal.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each task sends
    at most one row per key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return an arbitrary row per key; on a stream, one from the earliest micro-batch with that key.

    Spark partially deduplicates a batch before the shuffle, but on a stream it sends all duplicates of
    a key to one task. Streams are therefore pre-deduplicated here within each Arrow batch. Only the
    keys pass through Python, and the selected row may change between restarts.
    """
    if df.isStreaming:
        is_first = F.arrow_udf(_first_occurrence_mask, "boolean").asNondeterministic()
        df = df.filter(is_first(F.struct(*keys)))
    return df.dropDuplicates(list(keys))


def _first_occurrence_mask(keys: pa.Array) -> pa.Array:
    key_table = pa.Table.from_struct_array(keys).flatten()
    indices = np.arange(len(keys))
    groups = key_table.append_column("_place", [indices]).group_by(
        key_table.column_names, use_threads=False
    )
    return pa.array(
        np.isin(indices, groups.aggregate([("_place", "min")])["_place_min"])
    )
