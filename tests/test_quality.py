"""Tests for the lateness and feed quality checks, using hand-computed expected results."""

from datetime import date

import pytest

from airstrata.quality.feeds import compute_overlap
from airstrata.quality.lateness import estimate_late_drops, restatements
from airstrata.sources.files import load_schema
from airstrata.sources.layers import silver_table
from airstrata.streaming.layers import start_silver_stream
from airstrata.streaming.replay import Replay, bucket_by_utc_day
from tests.builders import MIDNIGHT, bronze, moment, poll, polls, report, silver, vector
from tests.compare import normalize_rows


def test_hour_is_restated_once_per_refresh_with_late_data(spark):
    ingest_offsets = [5, 3899.9, 3900, 4100, 9000]
    rows = [
        report(i, ingestion_timestamp=moment(MIDNIGHT + second))
        for i, second in enumerate(ingest_offsets)
    ]
    actual = restatements(
        silver(spark, [*rows, report(9, last_contact=None), report(3600)])
    )
    assert sorted(normalize_rows(actual)) == [
        (date(2026, 1, 1), 0, 5, 2, 2, 5700),
        (date(2026, 1, 1), 1, 1, 1, 0, 0),
    ]


@pytest.mark.parametrize(("batches_between", "lost"), [(1, 2), (0, 0)])
def test_late_drop_estimate_is_upper_bound_for_watermarked_stream(
    spark, batches_between, lost
):
    def make_report(day, second, **overrides):
        return report(
            second, polled_at=moment(MIDNIGHT + 86_400 * day + 9_000), **overrides
        )

    first_day = [
        make_report(0, 0),
        make_report(0, 1000),
        make_report(0, 9000, latitude=None),
        make_report(0, 10**9),
    ]
    third_day = [make_report(2, second) for second in (0, 500, 900, 901, 5000)]
    # Spark filters late rows using the previous batch's watermark, so drops require an intervening batch.
    bronze_df = bronze(
        spark, [*first_day, *[make_report(1, 1000)] * batches_between, *third_day]
    )
    assert normalize_rows(estimate_late_drops(bronze_df, [100, 501])) == [
        (100, 2, 7, 2 / 7),
        (501, 0, 7, 0),
    ]

    table = Replay.of(bronze_df, bucket_by_utc_day("polled_at")).run(
        start_silver_stream, lateness_seconds=100
    )
    assert silver_table(table).read(spark).count() == 7 - lost


def test_redundant_feed_contributes_no_new_reports(spark):
    shared_vector = vector(0, last_contact=None)
    responses = [
        poll(1, [shared_vector, vector(1)]),
        poll(2, [shared_vector, vector(2, icao24="?")], feed_id=2),
        poll(3, [shared_vector], feed_id=2),
        poll(4, [vector(3)], feed_id=3, status=500),
    ]
    overlap_df = compute_overlap(polls(spark, responses), load_schema())
    assert sorted(normalize_rows(overlap_df)) == [(1, 2, 2, 1, 2), (2, 2, 1, 0, 0)]
