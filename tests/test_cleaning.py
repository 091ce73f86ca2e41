from datetime import date

import pytest
from pyspark.sql.types import StructType

from airstrata import schemas
from airstrata.operators import cleaning
from airstrata.operators.rollup import hourly_country_stats
from airstrata.plans.sql import NEW_REPORTS
from airstrata.sources import dataset
from tests.builders import MIDNIGHT, NAN, bronze, append_file, moment, report, silver
from tests.compare import assert_same_rows, normalize_rows, run_sql

CASES = [
    (
        {
            "icao24": "ABC123",
            "latitude": 90.0,
            "longitude": -180.0,
            "baro_altitude": 0.0,
        },
        None,
    ),
    (
        {
            "latitude": -90.0,
            "longitude": 180.0,
            "baro_altitude": None,
            "last_contact": None,
        },
        None,
    ),
    ({"baro_altitude": NAN}, None),
    *[
        ({name: None}, "missing_field")
        for name in ("icao24", "time_position", "latitude", "longitude")
    ],
    ({"longitude": NAN, "baro_altitude": -1.0}, "missing_field"),
    ({"latitude": 90.01, "baro_altitude": -1.0}, "bad_coordinates"),
    ({"longitude": -180.01}, "bad_coordinates"),
    ({"baro_altitude": -0.01, "icao24": "x"}, "negative_altitude"),
    *[
        ({"icao24": bad}, "bad_address")
        for bad in ("", "abc12", "abc1234", "abcxyz", "abc123\n", "abc12３")
    ],
]


def test_rows_are_valid_or_rejected_by_first_failed_rule(spark):
    bronze_df = bronze(
        spark,
        [report(poll_id=i, **overrides) for i, (overrides, _) in enumerate(CASES)],
    )
    valid = [
        (row.poll_id, None)
        for row in cleaning.filter_valid_reports(bronze_df).collect()
    ]
    rejected = normalize_rows(
        cleaning.get_rejected_reports(bronze_df).select("poll_id", "reason")
    )
    assert sorted(valid + rejected) == [
        (i, reason) for i, (_, reason) in enumerate(CASES)
    ]


def test_predicate_pushdown_does_not_drop_nan_altitude(spark, tmp_path):
    path = append_file(
        tmp_path,
        [report(baro_altitude=NAN), report(baro_altitude=-5.0)],
        schemas.BRONZE,
    )
    assert normalize_rows(
        cleaning.filter_valid_reports(spark.read.parquet(path)).select("baro_altitude")
    ) == [("NaN",)]


def test_deduplication_keeps_first_valid_delivery(spark):
    def make_duplicate(velocity, poll_offset, poll_id, state_index, **overrides):
        poll_metadata = {
            "polled_at": moment(MIDNIGHT + poll_offset),
            "poll_id": poll_id,
            "state_index": state_index,
        }
        return report(
            velocity=velocity, last_contact=None, **poll_metadata, **overrides
        )

    duplicates = [
        make_duplicate(1, 9, 0, 0),
        make_duplicate(2, 5, 8, 0),
        make_duplicate(3, 5, 7, 4),
        make_duplicate(4, 5, 7, 3),
        make_duplicate(5, 1, 0, 0, latitude=99.0),
        make_duplicate(6, 9, 0, 0, icao24="ABC001"),
    ]
    deduplicated_df = cleaning.keep_first_deliveries(bronze(spark, duplicates))
    assert sorted(normalize_rows(deduplicated_df.select("icao24", "velocity"))) == [
        ("ABC001", 6),
        ("abc001", 4),
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 1_000])
def test_missing_reports_treat_null_keys_as_equal(spark, broadcast_keys):
    silver_df = silver(spark, [report(0, last_contact=None), report(60)])
    bronze_df = bronze(
        spark,
        [report(0, last_contact=None, velocity=1.0), report(0), report(0), report(60)],
    )
    missing_df = cleaning.find_missing_reports(bronze_df, silver_df, broadcast_keys)
    assert normalize_rows(missing_df.select(*schemas.REPORT_KEY)) == [
        ("abc001", MIDNIGHT, MIDNIGHT)
    ]


def test_missing_reports_match_reference_sql_above_broadcast_threshold(spark, data_dir):
    bronze_df = dataset.bronze_reports(spark, data_dir)
    silver_df = dataset.silver_reports(spark, data_dir)
    missing_df = cleaning.find_missing_reports(bronze_df, silver_df, broadcast_keys=0)
    assert_same_rows(missing_df.drop("polled_at"), run_sql(data_dir, NEW_REPORTS))


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = cleaning.keep_first_deliveries(
        spark.read.parquet(f"{awkward_dir}/bronze_reports.parquet")
    )
    assert_same_rows(
        cleaning.clean_reports(cleaned_df).drop("ingestion_timestamp"),
        cleaned_df.drop("polled_at"),
    )


def test_ingestion_timestamp_can_be_overridden(spark):
    result_df = cleaning.add_ingestion_timestamp(
        bronze(spark, [report()]), moment(MIDNIGHT + 0.25)
    )
    assert result_df.columns == StructType.fromDDL(schemas.SILVER).names
    assert normalize_rows(result_df.select("ingestion_timestamp")) == [
        (MIDNIGHT * 10**6 + 250_000,)
    ]


def test_gold_row_matches_hand_computed_values(spark):
    columns = ("icao24", "baro_altitude", "velocity", "vertical_rate")
    inputs = [
        ("abc001", 11_000, 260, 0),
        ("abc001", 11_000, 260, 0),
        ("abc002", 10_000, 5, 3),
        ("abc003", None, 13, -5),
        ("abc004", 0, 250, None),
        ("abc005", -1, 100, 0),
    ]
    bronze_df = bronze(
        spark, [report(**dict(zip(columns, values))) for values in inputs]
    )
    gold_df = hourly_country_stats(cleaning.clean_reports(bronze_df))
    assert (
        gold_df.schema.simpleString() == StructType.fromDDL(schemas.GOLD).simpleString()
    )
    [row] = normalize_rows(gold_df)
    assert row[:3] == ("Testland", date(2026, 1, 1), 0)
    assert row[3:] == pytest.approx(
        (4, 1, 1, 92, 132, 7_000, -2 / 3, 11_000, 0, 3, 1, 1, 2)
    )


def test_invalid_speed_makes_mean_nan_unless_excluded(spark):
    silver_df = silver(spark, [report(0, velocity=1.0, vertical_rate=2.0), report(1)])
    gold_dfs = [
        hourly_country_stats(silver_df, exclude_invalid)
        for exclude_invalid in (False, True)
    ]
    assert [normalize_rows(df.select("avg_horizontal_speed")) for df in gold_dfs] == [
        [("NaN",)],
        [(200.0,)],
    ]
