"""Tests that each deterministic query matches its reference SQL on realistic and edge-case data."""

import pytest

from airstrata import catalog
from airstrata.operators.lookups import BROADCAST_LIMIT_SETTING
from airstrata.operators.timelines import SLICE_SECONDS_SETTING
from tests.compare import assert_same_rows, run_sql

QUERIES = catalog.queries()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if catalog.sql_for(query)]
)
def test_query_matches_sql(spark, data_dir, name):
    expected = run_sql(data_dir, catalog.sql_for(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_conflicts",
        "airfield_movements",
        "emergency_nearest_airfields",
        "stream_restricted_alerts",
    ],
)
def test_query_matches_sql_with_broadcast_disabled(spark, awkward_dir, setting, name):
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        run_sql(awkward_dir, catalog.sql_for(QUERIES[name])),
    )


@pytest.mark.parametrize(
    "name", ["flight_legs", "holding_patterns", "airspace_visits", "feed_outages"]
)
def test_query_matches_sql_with_short_time_slices(spark, awkward_dir, setting, name):
    setting(SLICE_SECONDS_SETTING, 47)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        run_sql(awkward_dir, catalog.sql_for(QUERIES[name])),
    )


@pytest.mark.parametrize(
    "name",
    [
        "polls_to_gold",
        "gold_incremental_refresh",
        "stream_contact_sessions",
        "airfield_rank",
        "receiver_networks",
        "flight_regime_clusters",
        "geo_altitude_imputation",
        "traffic_forecast",
        "landing_soon_prediction",
        "arrival_prediction",
        "track_anomaly_scores",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
