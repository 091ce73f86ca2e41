"""Decode raw poll responses into typed reports. Decoding needs no shuffle and supports streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstrata import schemas
from airstrata.functions import replies


def repartition_polls(polls_df: DataFrame) -> DataFrame:
    """Repartition a batch of polls across all cores if at least half would otherwise be idle.

    Responses compress well and are expensive to decode, so a file too small for Spark to split can
    take minutes to process. Larger inputs already have enough partitions and are returned unchanged.
    """
    cores = polls_df.sparkSession.sparkContext.defaultParallelism
    return (
        polls_df.repartition(cores, "poll_id")
        if 2 * polls_df.rdd.getNumPartitions() <= cores
        else polls_df
    )


def _parse_poll_bodies(polls_df: DataFrame) -> DataFrame:
    return polls_df.withColumn("_reply", replies.parse_response()).drop("body")


def classify_polls(polls_df: DataFrame) -> DataFrame:
    """Replace each poll's ``body`` with its ``outcome`` and ``state_count``."""
    return (
        _parse_poll_bodies(polls_df)
        .withColumns(
            {
                "outcome": replies.poll_outcome("status", "_reply"),
                "state_count": F.zeroifnull(
                    F.array_size(replies.extract_states("_reply"))
                ),
            }
        )
        .drop("_reply")
    )


def explode_states(polls_df: DataFrame) -> DataFrame:
    """Explode each poll's ``body`` into one row per state vector.

    ``state_index`` is the vector's position in the response and ``vector`` is a variant. Failed,
    empty and malformed polls produce no rows, and non-array elements are dropped.
    """
    return (
        _parse_poll_bodies(polls_df.filter(F.col("status") == replies.HTTP_OK))
        .select(
            "*",
            F.posexplode(replies.extract_states("_reply")).alias(
                "state_index", "vector"
            ),
        )
        .filter(replies.is_vector("vector"))
        .drop("_reply")
    )


def normalize_states(vectors_df: DataFrame, schema: StructType) -> DataFrame:
    """Expand ``vector`` into the columns of ``schema``, matching elements to fields by position.

    Extra elements are ignored. Missing elements and values that cannot be cast become null.
    """
    columns = [
        replies.get_typed_value("vector", position, field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
    return vectors_df.select(
        *columns, *[name for name in vectors_df.columns if name != "vector"]
    )


def decode_polls(polls_df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Return one bronze row per delivered report, with its source poll and position in the response."""
    vectors_df = explode_states(polls_df).select("vector", *schemas.DELIVERY_COLUMNS)
    return normalize_states(vectors_df, schema or StructType.fromDDL(schemas.REPORT))
