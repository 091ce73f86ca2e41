"""Lookup joins that choose a broadcast or salted join based on the lookup table's measured size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from airstrata.workspace import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.airstrata.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_WORD_BYTES = 8
_SALTS = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table (the smaller side of a join) and its estimated size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Checkpoint ``df`` and estimate its size in the same pass."""
        row_size = sum(
            _estimate_size_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        )
        materialized, metrics = materialize_with_metrics(df, size=F.sum(row_size))
        return cls(materialized, metrics["size"] or 0)

    def join(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join batch or streaming ``facts`` to the lookup with an ``inner``, ``left`` or ``semi`` join.

        A lookup within the size limit is broadcast to avoid shuffling the facts. Otherwise both
        sides are shuffled, and the join key is salted to spread each key over several tasks.
        """
        limit = facts.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        if self.size <= int(limit):
            return facts.join(F.broadcast(self.rows), list(on), how)
        # The salt is stable across task retries, and hashing the partition ID spreads out duplicate rows.
        hashable_columns = [
            name for name, data_type in facts.dtypes if "map<" not in data_type
        ]
        salted = facts.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), _SALTS)
        )
        replicated = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _fixed_size_bytes(data_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or ``None`` for a variable-width type."""
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return None
    if not isinstance(data_type, StructType):
        return _WORD_BYTES
    field_sizes = [_fixed_size_bytes(field.dataType) for field in data_type]
    return None if None in field_sizes else 2 * _WORD_BYTES + sum(field_sizes)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if fixed_size := _fixed_size_bytes(data_type):
        return F.lit(fixed_size).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = F.octet_length(value)
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        payload_size = _estimate_size_bytes(F.map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, StructType):
        payload_size = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    else:
        payload_size = F.aggregate(
            value,
            F.lit(0).cast("bigint"),
            lambda acc, element: acc
            + _estimate_size_bytes(element, data_type.elementType),
        )
    return F.zeroifnull(payload_size).cast("bigint") + 2 * _WORD_BYTES
