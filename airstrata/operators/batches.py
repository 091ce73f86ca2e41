"""Running numpy code inside tasks, for the few recursions that SQL cannot express."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Takes whole groups, one after the other, and a mask that is true on the first row of each.
GroupKernel = Callable[[pa.Table, np.ndarray], pa.Table]


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's functions along with the tasks, so executors need not install the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: GroupKernel,
    schema: StructType | str,
    rows_per_call: int = 100_000,
) -> DataFrame:
    """Apply ``kernel`` to sorted groups, many groups per call.

    ``applyInPandas`` makes one Python call per group, which dominates when groups are short.
    A group must fit in memory, so the keys have to bound its size.
    """
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, rows_per_call):
            starts = table["_is_first"].to_numpy()
            yield from kernel(table.drop_columns("_is_first"), starts).to_batches()

    marked = rows.withColumn("_is_first", is_first)
    return marked.sortWithinPartitions(*keys, *order).mapInArrow(apply, schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Recut Arrow batches into tables of about ``min_rows`` that no group straddles."""
    pending, size = [], 0
    for batch in batches:
        starts = np.flatnonzero(batch["_is_first"].to_numpy(zero_copy_only=False))
        if size >= min_rows and len(starts):
            yield pa.Table.from_batches([*pending, batch.slice(0, starts[0])])
            pending = []
            size = 0
            batch = batch.slice(starts[0])
        pending.append(batch)
        size += batch.num_rows
    if size:
        yield pa.Table.from_batches(pending)
