from datetime import date

import pytest
from pyspark.sql import functions as F

from airstrata.functions import clock, flight, geo
from tests.builders import MIDNIGHT, NAN, frame
from tests.compare import normalize_rows


def evaluate(spark, schema, inputs, *expressions):
    names = [column.split()[0] for column in schema.split(",")]
    rows = [
        dict(zip(names, row if isinstance(row, tuple) else (row,))) for row in inputs
    ]
    aliased = [expression.alias(f"c{i}") for i, expression in enumerate(expressions)]
    return [
        row if len(row) > 1 else row[0]
        for row in normalize_rows(frame(spark, rows, schema).select(*aliased))
    ]


def test_horizontal_speed(spark):
    speeds = evaluate(
        spark,
        "velocity DOUBLE, vertical_rate DOUBLE",
        [(5, 3), (3, -3), (1, 2), (NAN, 0), (5, None), (None, NAN)],
        flight.horizontal_speed(),
        flight.horizontal_speed(impossible_as_null=True),
    )
    assert speeds == [
        (4, 4),
        (0, 0),
        ("NaN", None),
        ("NaN", None),
        (None, None),
        (None, None),
    ]


def test_flight_phase_is_level_at_thresholds_and_for_null(spark):
    phases = evaluate(
        spark,
        "vertical_rate DOUBLE",
        [1.01, NAN, -1.01, 1, -1, None],
        flight.flight_phase(),
    )
    assert phases == ["climbing", "climbing", "descending", "level", "level", "level"]


def test_flag_thresholds_are_exclusive(spark):
    inputs = [(10_000, 250), (10_000.01, 250.01), (NAN, NAN), (None, None)]
    schema = "baro_altitude DOUBLE, velocity DOUBLE"
    flags = evaluate(spark, schema, inputs, flight.is_high_altitude(), flight.is_fast())
    assert flags == [(False, False), (True, True), (True, True), (None, None)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_calendar_fields_are_utc_in_any_session_time_zone(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    dst_gap_timestamp = 1_772_937_000
    fields = evaluate(
        spark,
        "t BIGINT",
        [MIDNIGHT - 1, MIDNIGHT, dst_gap_timestamp, -1, None],
        clock.format_utc("t"),
        clock.utc_date("t"),
        clock.utc_hour("t"),
    )
    assert fields == [
        ("2025-12-31 23:59:59", date(2025, 12, 31), 23),
        ("2026-01-01 00:00:00", date(2026, 1, 1), 0),
        ("2026-03-08 02:30:00", date(2026, 3, 8), 2),
        ("1969-12-31 23:59:59", date(1969, 12, 31), 23),
        (None, None, None),
    ]


def test_utc_date_is_null_for_out_of_range_timestamp(spark):
    assert evaluate(spark, "t BIGINT", [2**62], clock.utc_date("t")) == [None]


def test_canonical_callsign_only_uppercases_ascii_and_trims_spaces(spark):
    canonical = flight.canonical_callsign()
    inputs = [" abc12  ", "straße1", "ABCD1", "AB 1\n", "    ", None]
    assert evaluate(
        spark, "callsign STRING", inputs, canonical, flight.operator_code(canonical)
    ) == [
        ("ABC12", "ABC"),
        ("STRAßE1", None),
        ("ABCD1", None),
        ("AB 1\n", None),
        (None, None),
        (None, None),
    ]


def test_distance_formulas_handle_antimeridian_pole_and_antipode(spark):
    km_per_degree = 111.19492664455873
    inputs = [
        (0, 179.5, 0, -179.5),
        (89.5, 0, 89.5, 180),
        (90, 0, 90, 77),
        (30, 10, -30, -170),
    ]
    chord_vector = [
        a - b for a, b in zip(geo.unit_vector("a", "b"), geo.unit_vector("c", "d"))
    ]
    schema = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    for formula in geo.distance_km(*"abcd"), geo.arc_km(*chord_vector):
        distances = evaluate(spark, schema, [*inputs, (None, 0, 0, 0)], formula)
        assert distances[:-1] == pytest.approx(
            [km_per_degree, km_per_degree, 0, 180 * km_per_degree], abs=1e-3
        )
        assert distances[-1] is None


def test_grid_cells_round_down_and_do_not_wrap(spark):
    inputs = [(-0.01, 0.0), (90, 180), (-90, -180)]
    cells = evaluate(
        spark, "latitude DOUBLE, longitude DOUBLE", inputs, *geo.grid_cell(4)
    )
    assert cells == [(-1, 0), (22, 45), (-23, -45)]


def test_angles_wrap_into_half_open_range(spark):
    wrapped = evaluate(
        spark, "a INT", [180, -180, 350, -350], geo.wrap_degrees(F.col("a"))
    )
    assert wrapped == [-180, -180, -10, 10]
