"""Test that time-sliced timelines match a single window partitioned by key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airstrata.operators.timelines import Timeline, number_spans
from tests.builders import frame
from tests.compare import assert_same_rows, normalize_rows


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    event_keys = {
        (rng.choice("aaaabc"), rng.randint(-400, 400), rng.choice([None, 1, 2]))
        for _ in range(600)
    }
    # Add events that share a timestamp but have different contact times.
    event_keys |= {
        ("a", time, rng.randint(-60, 60)) for time in (-1, 0, 3, 90) for _ in range(40)
    }
    rows = [
        {
            "key": key,
            "time": time,
            "tie": tiebreaker,
            "id": i,
            "kind": rng.choice("xxxy"),
        }
        for i, (key, time, tiebreaker) in enumerate(sorted(event_keys, key=str))
    ]
    return frame(spark, rows, "key STRING, time BIGINT, tie INT, id INT, kind STRING")


def reference_window():
    return Window.partitionBy("key").orderBy("time", "tie")


@pytest.mark.parametrize("slice_seconds", [1, 7, 10_000])
@pytest.mark.parametrize("contact", [None, "tie"])
def test_chain_matches_reference_window(events, slice_seconds, contact):
    timeline = Timeline(["key"], "time", ["tie"], slice_seconds, contact)
    chained_df = timeline.chain(
        events, lambda row, previous: row["kind"] != previous["kind"]
    )
    run_start_flag = F.when(
        F.col("kind") == F.lag("kind").over(reference_window()), 0
    ).otherwise(1)
    expected_df = events.withColumn("starts", run_start_flag).select(
        "id",
        F.lag("id").over(reference_window()).alias("before"),
        F.lead("id").over(reference_window()).alias("after"),
        F.count("*").over(reference_window()).alias("row_no"),
        F.sum("starts").over(reference_window()).alias("run_no"),
    )
    actual_df = chained_df.selectExpr(
        "id", "previous.id AS before", "following.id AS after", "row_no", "run_no"
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("slice_seconds", [2, 7, 10_000])
@pytest.mark.parametrize("last_per_second", [False, True])
@pytest.mark.parametrize("contact", [None, "tie"])
def test_steps_match_reference_window(events, slice_seconds, last_per_second, contact):
    steps_df = Timeline(["key"], "time", ["tie"], slice_seconds, contact).steps(
        events, 5, last_per_second
    )
    if last_per_second:
        events = events.withColumn(
            "next", F.lead("time").over(reference_window())
        ).filter("NOT next <=> time")
    is_within_max_gap = F.col("time") - F.lag("time").over(reference_window()) <= 5
    expected_df = events.select(
        "id",
        F.when(is_within_max_gap, F.lag("id").over(reference_window())).alias("before"),
    )
    assert_same_rows(steps_df.selectExpr("id", "previous.id AS before"), expected_df)


def test_number_spans_does_not_split_group_after_nested_span(spark):
    spans_df = spark.sql(
        "VALUES (1, 0, 100), (1, 10, 20), (1, 105, 106), (1, 112, 113), (2, 0, 0)"
    )
    numbered_df = number_spans(
        spans_df.toDF("key", "start_time", "end_time"), ["key"], max_gap=5
    )
    assert [row[-1] for row in sorted(normalize_rows(numbered_df))] == [1, 1, 1, 2, 1]
