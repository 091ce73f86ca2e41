"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.session import temporary_defaults
from airstrata.workspace import new_run_dir

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_NUM_SALTS = 1024


def text_of(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Return the result of :func:`text_of` as UTF-8 bytes."""
    return text_of(column).cast("binary")


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text.

    The key distinguishes documents even if IDs are null or reused. Only duplicates share a key.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_of()).alias("digest"),
    )


def wrap_row(rows: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so ``helper_cols`` can be added without name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in helper_cols.items()],
    )


def unwrap_row(wrapped_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, which replace any input columns of the same name."""
    input_cols = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return wrapped_df.select(
        *[F.col("row").getField(name).alias(name) for name in input_cols], *result_cols
    )


def stash(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and clean up the upstream shuffle files.

    Unlike a checkpoint, Parquet allows column pruning in downstream reads.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, purpose)
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a size-bounded object with its class definition, so executors do not need the class installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def total_bytes(rows: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return rows.agg(F.sum(F.octet_length(column))).first()[0] or 0


def join_on_skewed_key(
    rows: DataFrame, join_key: str, build_lookup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join ``rows`` to a lookup table, salting the join key to mitigate skew.

    ``build_lookup`` receives the distinct keys and returns one row per key. Salting spreads each key's
    rows across many tasks, and each lookup row is replicated only for the salts that its key uses.
    """
    salted = rows.withColumn("salt", F.pmod(F.hash(*rows.columns), _NUM_SALTS))
    salts = (
        salted.select(join_key, "salt")
        .distinct()
        .groupBy(join_key)
        .agg(F.collect_list("salt").alias("salt"))
    )
    lookup = salts.join(
        build_lookup(rows.select(join_key).distinct()), join_key
    ).withColumn("salt", F.explode("salt"))
    return salted.join(lookup, [join_key, "salt"]).drop("salt")
