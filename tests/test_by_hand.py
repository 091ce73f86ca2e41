"""Test each query's thresholds, ties and null handling on small inputs with hand-computed results."""

from datetime import date

import pytest

from airstrata import catalog
from tests.builders import MIDNIGHT as T
from tests.builders import (
    NAN,
    airfield,
    airspace,
    moment,
    poll,
    report,
    vector,
    write_dataset,
)
from tests.compare import normalize_rows
from tests.geometry import KM_PER_DEGREE

A, B, C = "abc001", "abc002", "abc003"
EVE, DAY = date(2025, 12, 31), date(2026, 1, 1)
AIRFIELDS = [
    airfield(2, 50.0, 10.0),
    airfield(1, 50.0, 10.0),
    airfield(3, 51.0, 10.0),
    airfield(4, None, 10.0),
]
SQUARE_AIRSPACE = [
    airspace(
        1,
        [(10, 50), (11, 50), (11, 51), (10, 51)],
        lower_altitude=5000.0,
        upper_altitude=6000.0,
    )
]


@pytest.fixture
def expect(spark, tmp_path, setting):
    """Return a helper that runs a query on the given tables and compares selected columns, ignoring row order."""
    setting("spark.sql.shuffle.partitions", 2)

    def assert_query_result(name, columns, expected, silver=(), **tables):
        result_df = catalog.queries()[name](
            spark, write_dataset(tmp_path, silver_reports=list(silver), **tables)
        )
        actual = normalize_rows(result_df.select(*columns.split()))
        assert len(actual) == len(expected) and all(
            pytest.approx(row, abs=1e-3) in actual for row in expected
        ), actual

    return assert_query_result


def report_series(column, values, step=10, **overrides):
    return [
        report(step * i, **{column: value}, **overrides)
        for i, value in enumerate(values)
    ]


def takeoff_and_landing(start, duration, origin, destination, **overrides):
    """Build reports for a takeoff at the origin latitude and a landing at the destination latitude."""
    points = [
        (0, origin, True),
        (1, origin, False),
        (duration - 1, destination, False),
        (duration, destination, True),
    ]
    return [
        report(start + dt, latitude=lat, on_ground=on_ground, **overrides)
        for dt, lat, on_ground in points
    ]


def test_rollup_uses_weighted_means_and_ignores_nan(expect):
    rows = [
        *report_series("velocity", [250.0, 251.0, NAN]),
        report(99, velocity=99.0, origin_country=None),
    ]
    expected = [("all", None, 4, 1, 200), ("day", None, 4, 1, 200)]
    expected += [
        (grain, *row)
        for grain in ("country", "country_day")
        for row in [("Testland", 3, 1, 250.5), (None, 1, 0, 99)]
    ]
    expect(
        "traffic_rollup",
        "grain origin_country total_flights fast_flights avg_velocity",
        expected,
        rows,
    )


def test_airborne_stats_exclude_non_airborne_reports_and_invalid_speeds(expect):
    rows = report_series(
        "vertical_rate", [3.0, 6.0, None], velocity=5.0, baro_altitude=10_001.0
    )
    rows += [
        report(icao24=B, on_ground=None),
        report(icao24=C, velocity=0.0, baro_altitude=10_000.0),
    ]
    expect(
        "airborne_hourly_stats",
        "reports aircraft high_aircraft avg_horizontal_speed unusable_speeds",
        [(4, 2, 1, 2, 2)],
        rows,
    )


def test_top_countries_break_ties_by_report_count_then_code_point(expect):
    rows = report_series(
        "origin_country", ["z", "z", "b", "a", "B", "", "c", "d", None]
    )
    expected = [
        (1, "z", 0.25),
        (2, "", 0.125),
        (3, "B", 0.125),
        (4, "a", 0.125),
        (5, "b", 0.125),
    ]
    expect("top_countries_hourly", "place origin_country report_share", expected, rows)


def test_trend_treats_missing_hours_as_zero(expect):
    rows = [report(second) for second in (0, 1, 2 * 3600, 23 * 3600, 24 * 3600)]
    expected = [
        (0, 2, 0, 0, 2 / 24),
        (2, 1, 0, 0, 3 / 24),
        (23, 1, 0, 0, 4 / 24),
        (0, 1, 1, 2, 3 / 24),
    ]
    expect(
        "traffic_trend",
        "hour total_flights previous_hour previous_day mean_24h",
        expected,
        rows,
    )


def test_altitude_profile_clamps_to_top_band_and_uses_lower_median(expect):
    rows = [
        *report_series("velocity", [1.0, 4.0, NAN], baro_altitude=99_000.0),
        report(99, baro_altitude=15_000.0, vertical_rate=NAN),
    ]
    expected = [(15_000, "level", 0.75, 1), (15_000, "climbing", 0.25, 200)]
    expect(
        "altitude_band_profile",
        "band flight_phase band_share median_velocity",
        expected,
        rows,
    )


def test_grid_cells_round_down_and_do_not_wrap(expect):
    expected = [(0.25, -1, 720), (1, -1, 180), (4, -1, 45)]
    expect(
        "density_grid",
        "cell_size cell_lat cell_lon",
        expected,
        [report(latitude=-0.1, longitude=180.0)],
    )


def test_operator_code_is_three_letters_before_a_digit(expect):
    rows = [
        *report_series("callsign", [" tst1", "TSTA1", "TS1", None]),
        report(99, origin_country="Aland"),
    ]
    expect(
        "operator_traffic",
        "operator_code reports callsigns main_country",
        [("TST", 2, 1, "Aland")],
        rows,
    )


def test_legs_overlapping_by_one_second_are_concurrent(expect):
    rows = [report(-100), report(800), report(800, icao24=B), report(801, icao24=C)]
    expect(
        "peak_concurrency",
        "hour legs peak_aircraft peak_time",
        [(23, 1, 1, T - 100), (0, 3, 2, T + 800)],
        rows,
    )


def test_callsign_conflict_requires_two_addresses_in_same_clock_minute(expect):
    rows = [
        report(0),
        report(59, icao24=A.upper()),
        report(60, icao24=B),
        report(120),
        report(179, icao24=C, callsign="tst1"),
    ]
    expect(
        "callsign_conflicts",
        "conflict_minutes first_minute addresses",
        [(1, T + 120, f"{A},{C}")],
        rows,
    )


def test_leg_allows_900_second_gap_and_excludes_jumps_from_distance(expect):
    rows = [
        report(0, callsign="  "),
        report(900, latitude=51.0),
        report(901, latitude=0.0),
        report(1802),
    ]
    expect(
        "flight_legs",
        "leg_no reports callsign distance_km",
        [(1, 3, "TST1", KM_PER_DEGREE), (2, 1, "TST1", 0)],
        rows,
    )


def test_phase_segments_at_level_flight_thresholds(expect):
    rows = [
        *report_series("vertical_rate", [1.0, None, -1.0, -1.1, NAN]),
        report(99, vertical_rate=2.0, baro_altitude=5100.0),
    ]
    expected = [(1, "level", 3, 0), (2, "descending", 1, 0), (3, "climbing", 2, 100)]
    expect(
        "phase_segments",
        "segment_no flight_phase reports altitude_change",
        expected,
        rows,
    )


def test_zero_duration_jump_has_null_speed_and_antimeridian_crossing_is_ignored(expect):
    rows = [
        *report_series("longitude", [180.0, -180.0]),
        report(10, longitude=180.0, latitude=50.01, last_contact=T + 11),
    ]
    expect(
        "position_jumps",
        "elapsed_seconds distance_km implied_speed",
        [(0, KM_PER_DEGREE / 100, None)],
        rows,
    )


def test_emergency_ends_only_on_different_non_null_squawk(expect):
    rows = report_series("squawk", ["7700", None, "7700", "", "7700", "7600"])
    expect(
        "emergency_episodes",
        "episode_no squawk reports",
        [(1, "7700", 2), (2, "7700", 1), (3, "7600", 1)],
        rows,
    )


def test_recurring_callsign_creates_new_version(expect):
    rows = report_series("callsign", ["x1", " ", "X1 ", "Y2", "X1"], step=5000)
    expected = [(1, "X1", T + 15_000, 2), (2, "Y2", T + 20_000, 1), (3, "X1", None, 1)]
    expect("callsign_history", "version_no callsign valid_to reports", expected, rows)


def test_resampling_interpolates_across_antimeridian_but_not_long_gaps(expect):
    rows = [report(0, longitude=179.0), report(80, longitude=-179.0), report(381)]
    expect(
        "track_resample", "longitude interpolated", [(179, False), (-179.5, True)], rows
    )


def test_replay_includes_report_only_after_ingestion(expect):
    rows = [report(0, ingestion_timestamp=moment(T + 300.000001))]
    expect("traffic_replay", "snapshot_time", [(T + 600,)], rows)


def test_holding_pattern_requires_full_circle_in_one_direction(expect):
    rows = report_series(
        "true_track", [0.0, 240.0, 120.0, 0.4], step=120
    ) + report_series("true_track", [0.0, 120.0, 240.0, 359.0], icao24=B)
    expect(
        "holding_patterns", "icao24 direction turned_degrees", [(A, "left", 360)], rows
    )


def test_usage_is_split_at_midnight(expect):
    rows = [
        report(-100),
        report(50),
        report(60, on_ground=True),
        report(960, on_ground=True),
        report(1861, on_ground=True),
    ]
    expect(
        "aircraft_daily_usage",
        "date airborne_seconds ground_seconds",
        [(EVE, 100, 0), (DAY, 50, 900)],
        rows,
    )


def test_coverage_gap_is_over_two_minutes_and_at_most_one_hour(expect):
    rows = [report(second) for second in (0, 120, 241, 3841, 7442)]
    expect(
        "coverage_gaps",
        "cell_lat gaps total_seconds longest_seconds",
        [(50, 2, 3721, 3600)],
        rows,
    )


def test_close_encounters_at_time_and_altitude_thresholds(expect):
    rows = [
        report(-1),
        report(14, icao24=B),
        report(15, icao24=B),
        report(0, icao24=C, baro_altitude=5300.0),
    ]
    expect(
        "close_encounters",
        "icao24_a icao24_b date report_pairs",
        [(A, B, EVE, 1)],
        rows,
    )


def test_movements_skip_null_states_and_break_ties_by_lowest_airfield_id(expect):
    rows = [
        *report_series("on_ground", [True, None, False], step=150),
        report(600, on_ground=True, latitude=50.05),
        report(901),
    ]
    expect(
        "airfield_movements",
        "movement airfield_id",
        [("takeoff", 1), ("landing", None)],
        rows,
        airfields=AIRFIELDS,
    )


def test_route_requires_origin_and_destination_airfields_within_one_day(expect):
    rows = (
        takeoff_and_landing(0, 100, 50.0, 51.0)
        + takeoff_and_landing(200, 100, 51.0, 0.0)
        + takeoff_and_landing(0, 86_400, 50.0, 51.0, icao24=B)
    )
    rows += takeoff_and_landing(0, 86_401, 50.0, 51.0, icao24=C)
    expect(
        "route_matrix",
        "origin_id destination_id trips median_seconds",
        [(1, 3, 2, 100)],
        rows,
        airfields=AIRFIELDS,
    )


def test_turnaround_lasts_at_most_six_hours(expect):
    rows = (
        takeoff_and_landing(0, 100, 50.0, 51.0)
        + takeoff_and_landing(21_700, 100, 51.0, 50.0)
        + takeoff_and_landing(43_401, 100, 50.0, 51.0)
    )
    expected = [(3, 1, 0, 21_600), (1, 0, 1, None)]
    expect(
        "turnaround_times",
        "airfield_id turnarounds long_stays p90_seconds",
        expected,
        rows,
        airfields=AIRFIELDS,
    )


def test_diversions_have_no_distance_limit(expect):
    rows = report_series("on_ground", [False, None, True], squawk="7500", latitude=80.0)
    expected = [
        (1, 3, 29 * KM_PER_DEGREE),
        (2, 1, 30 * KM_PER_DEGREE),
        (3, 2, 30 * KM_PER_DEGREE),
    ]
    expect(
        "emergency_nearest_airfields",
        "place airfield_id distance_km",
        expected,
        rows,
        airfields=AIRFIELDS,
    )


def test_airspace_includes_boundary_and_floor_but_excludes_ceiling(expect):
    rows = [
        *report_series("baro_altitude", [5000.0, 6000.0, None]),
        report(60, icao24=B),
    ]
    expect(
        "airspace_occupancy",
        "reports aircraft peak_minute_aircraft",
        [(2, 2, 1)],
        rows,
        airspaces=SQUARE_AIRSPACE,
    )


def test_unknown_altitude_does_not_end_airspace_visit(expect):
    rows = report_series("baro_altitude", [5000.0, NAN, 5000.0, 6000.0, 5000.0])
    expect(
        "airspace_visits",
        "visit_no reports",
        [(1, 2), (2, 1)],
        rows,
        airspaces=SQUARE_AIRSPACE,
    )


def test_receiver_coverage_deduplicates_receivers_per_report(expect):
    rows = report_series("sensors", [[1, 1, None], [2, 1], [], None])
    expect(
        "receiver_coverage",
        "receiver_id reports sole_reports",
        [(1, 2, 1), (2, 1, 0)],
        rows,
    )


def test_receivers_are_linked_transitively(expect):
    expected = [(1, 1, 3, 1), (2, 1, 3, 1), (3, 1, 3, 2), (9, 9, 1, 0)]
    expect(
        "receiver_networks",
        "receiver_id network_id network_size neighbours",
        expected,
        report_series("sensors", [[3, 1], [2, 3], [9, 9]]),
    )


def test_diagonally_adjacent_dense_cells_form_one_cluster(expect):
    cells = [0, 0, 0, 1, 1, 1, 2, 2]
    rows = [
        report(i, on_ground=True, latitude=50 + cell / 128, longitude=10 + cell / 128)
        for i, cell in enumerate(cells)
    ]
    expect(
        "ground_site_clusters",
        "cell_lat cell_lon cells reports listed",
        [(6400, 1280, 2, 6, True)],
        rows,
        airfields=AIRFIELDS,
    )


def test_cleaning_funnel_counts_rows_by_first_failed_rule(expect):
    cases = [{"latitude": NAN}, {"latitude": 90.1}, {"baro_altitude": -1.0}, {}]
    rows = [
        *[report(icao24="?", **overrides) for overrides in cases],
        report(latitude=90.0),
        report(baro_altitude=NAN),
    ]
    columns = (
        "missing_field bad_coordinates negative_altitude bad_address duplicates kept"
    )
    expect("cleaning_funnel", columns, [(1, 1, 1, 1, 1, 1)], bronze_reports=rows)


def test_duplicates_conflict_on_array_order_but_not_on_nan(expect):
    rows = [
        report(velocity=NAN, sensors=sensors) for sensors in ([1, 2], [1, 2], [2, 1])
    ] + [report(1)] * 2
    expect(
        "duplicate_conflicts",
        "copies versions differing_columns",
        [(3, 2, "sensors")],
        bronze_reports=rows,
    )


def test_reconciliation_matches_null_keys(expect):
    same = report(0, last_contact=None, velocity=NAN)
    bronze = [same, report(1), report(2), report(4, latitude=None)]
    silver = [same, report(1, squawk=None), report(3)]
    expect(
        "layer_reconciliation",
        "only_bronze only_silver agreeing differing",
        [(1, 1, 1, 1)],
        silver,
        bronze_reports=bronze,
    )


def test_profile_counts_signed_zeros_as_one_distinct_value(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        bronze_reports=report_series(
            "velocity", [0.0, -0.0, NAN, None, 7.0], callsign="  "
        ),
    )
    profile = {
        row[1]: row[2:]
        for row in normalize_rows(
            catalog.queries()["bronze_column_profile"](spark, data_dir)
        )
    }
    assert (profile["velocity"], profile["callsign"]) == (
        (5, 1, 1, 0, 3, 0, 7),
        (5, 0, 0, 5, 1, None, None),
    )


def test_latency_percentiles_are_not_interpolated(expect):
    rows = [
        report(-lag, ingestion_timestamp=moment(T + 0.9)) for lag in (-2, 5, 300, 301)
    ]
    expect("ingestion_latency", "p50_lag p95_lag late_reports", [(5, 301, 1)], rows)


def test_outage_ends_at_next_response_with_states(expect):
    responses = [
        poll(1, status=429),
        poll(2, []),
        poll(3, [None]),
        poll(4, status=None),
    ]
    columns = (
        "first_poll_id failed_polls rate_limited_polls unanswered_polls recovered_at"
    )
    expect(
        "feed_outages",
        columns,
        [(1, 2, 1, 0, (T + 90) * 10**6), (4, 1, 0, 1, None)],
        polls=responses,
    )


def test_churn_compares_with_last_successful_poll(expect):
    unchanged = vector(last_contact=None)
    responses = [
        poll(1, [unchanged, vector(icao24=B)]),
        poll(2, status=500),
        poll(3, [unchanged, vector(icao24=B.upper()), vector(icao24=None)]),
    ]
    expected = [(None, 2, 2, 0, 0), (1, 2, 1, 1, 1)]
    expect(
        "snapshot_churn",
        "previous_poll_id aircraft appeared vanished repeated",
        expected,
        polls=responses,
    )


def test_feed_health_uses_five_minute_tumbling_windows(expect):
    responses = [
        poll(0, [None, vector()]),
        poll(1),
        poll(2, status=429),
        poll(9, body="{"),
        poll(10, status=None),
    ]
    columns = "ok_polls empty_polls rate_limited_polls error_polls state_count"
    expect(
        "stream_feed_health",
        columns,
        [(1, 1, 1, 1, 2), (0, 0, 0, 1, 0)],
        polls=responses,
    )
