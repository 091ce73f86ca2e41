"""Source feed metrics: cast failures, outages, churn and overlap between feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstrata.functions import replies
from airstrata.functions.clock import epoch_seconds
from airstrata.operators.cleaning import filter_valid_reports
from airstrata.operators.decoding import (
    explode_states,
    normalize_states,
    classify_polls,
)
from airstrata.operators.timelines import Timeline
from airstrata.schemas import REPORT_KEY

FEED_TIMELINE = Timeline(
    keys=("feed_id",), time="second", ties=("polled_at", "poll_id")
)


def count_cast_outcomes(polls_df: DataFrame, schema: StructType) -> DataFrame:
    """Count missing values, nulls, and failed and successful casts for each column of ``schema``.

    A spike in ``failed`` or ``absent`` is the first sign of schema drift at the source.
    """

    def build_column_counts(position: int, name: str) -> Column:
        raw_value = replies.get_raw_value("vector", position)
        return F.struct(
            F.lit(position).alias("column_index"),
            F.lit(name).alias("column_name"),
            F.count_if(raw_value.isNull()).alias("absent"),
            F.count_if(F.is_variant_null(raw_value)).alias("json_null"),
            F.count(
                replies.get_typed_value("vector", position, schema[name].dataType)
            ).alias("converted"),
        )

    column_counts = F.array(
        *[
            build_column_counts(position, name)
            for position, name in enumerate(schema.names)
        ]
    )
    failed_count = (
        F.col("vectors") - F.col("absent") - F.col("json_null") - F.col("converted")
    )
    return (
        explode_states(polls_df)
        .agg(F.count("*").alias("vectors"), column_counts.alias("tallies"))
        .select("vectors", F.inline("tallies"))
        .select(
            "column_index",
            "column_name",
            "absent",
            "json_null",
            failed_count.alias("failed"),
            "converted",
        )
    )


def find_outages(polls_df: DataFrame) -> DataFrame:
    """Find each feed's runs of consecutive polls with no aircraft, with their cause and recovery time."""
    classified_df = classify_polls(polls_df).select(
        "feed_id",
        epoch_seconds("polled_at").alias("second"),
        "polled_at",
        "poll_id",
        "status",
        (F.col("outcome") == "ok").alias("is_ok"),
    )
    runs_df = FEED_TIMELINE.chain(
        classified_df, breaks=lambda poll, previous: poll["is_ok"] != previous["is_ok"]
    )
    return (
        runs_df.filter(~F.col("is_ok"))
        .groupBy("feed_id", "run_no")
        .agg(
            F.min_by("poll_id", "row_no").alias("first_poll_id"),
            F.min("polled_at").alias("started_at"),
            F.count("*").alias("failed_polls"),
            F.count_if(F.col("status") == replies.HTTP_TOO_MANY_REQUESTS).alias(
                "rate_limited_polls"
            ),
            F.count_if(F.isnull("status")).alias("unanswered_polls"),
            F.max_by("following.polled_at", "row_no").alias("recovered_at"),
        )
        .drop("run_no")
    )


def compute_churn(polls_df: DataFrame, schema: StructType) -> DataFrame:
    """Count aircraft added, removed or repeating a report between a feed's successive non-empty snapshots.

    Each response's addresses are held in a single array, bounded by the size of the response body.
    """

    def extract_report_key(vector: Column) -> Column:
        key_cols = [
            replies.get_typed_value(
                vector, schema.names.index(name), schema[name].dataType
            ).alias(name)
            for name in REPORT_KEY
        ]
        return F.struct(*key_cols)

    states = replies.extract_states("reply")
    keys = F.filter(
        F.transform(states, extract_report_key), lambda key: key["icao24"].isNotNull()
    )
    # Explode a single-element array to keep non-empty responses; a filter would parse each one twice.
    snapshots_df = polls_df.withColumn("reply", replies.parse_response()).select(
        "feed_id",
        epoch_seconds("polled_at").alias("second"),
        "polled_at",
        "poll_id",
        F.explode(F.when(F.size(states) > 0, F.array(keys))).alias("keys"),
    )

    current_keys = F.col("keys")
    previous_keys = F.coalesce("previous.keys", F.slice("keys", 1, 0))
    # Serialize the keys to get a hash-based intersection; structs would be compared pairwise.
    unchanged_keys = F.array_intersect(
        *[
            F.transform(keys, lambda key: F.to_json(key))
            for keys in (current_keys, previous_keys)
        ]
    )
    aircraft_sets = {
        "aircraft": F.array_distinct(current_keys["icao24"]),
        "appeared": F.array_except(current_keys["icao24"], previous_keys["icao24"]),
        "vanished": F.array_except(previous_keys["icao24"], current_keys["icao24"]),
        "repeated": F.array_distinct(
            F.transform(unchanged_keys, lambda key: F.get_json_object(key, "$.icao24"))
        ),
    }
    return FEED_TIMELINE.chain(snapshots_df).select(
        "poll_id",
        "feed_id",
        F.col("previous.poll_id").alias("previous_poll_id"),
        *[
            F.size(addresses).cast("bigint").alias(name)
            for name, addresses in aircraft_sets.items()
        ],
    )


def compute_overlap(polls_df: DataFrame, schema: StructType) -> DataFrame:
    """Count each feed's valid ``deliveries`` and distinct ``reports``, and measure overlap with other feeds.

    ``sole_reports`` counts reports unique to the feed; ``first_reports`` counts those no feed delivered earlier.
    """
    # Deduplicate to one row per report and feed.
    feed_reports_df = (
        filter_valid_reports(normalize_states(explode_states(polls_df), schema))
        .groupBy(*REPORT_KEY, "feed_id")
        .agg(F.count("*").alias("deliveries"), F.min("polled_at").alias("polled_at"))
    )
    report_window = Window.partitionBy(*REPORT_KEY)
    flags = {
        "is_sole": F.count("*").over(report_window) == 1,
        "is_first": F.col("polled_at") == F.min("polled_at").over(report_window),
    }
    return (
        feed_reports_df.withColumns(flags)
        .groupBy("feed_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("reports"),
            F.count_if("is_sole").alias("sole_reports"),
            F.count_if("is_first").alias("first_reports"),
        )
    )
