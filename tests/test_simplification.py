import itertools

import numpy as np
import pyarrow as pa
import pytest

from airstrata.operators.batches import map_sorted_groups
from airstrata.schemas import REPORT_KEY
from airstrata.sources import dataset
from airstrata.tracks.simplification import simplify
from tests.builders import MIDNIGHT, report, silver
from tests.compare import normalize_rows
from tests.geometry import km_to_arc


def split_into_legs(reports):
    sorted_rows = normalize_rows(
        reports.select(*REPORT_KEY, "latitude", "longitude").orderBy(*REPORT_KEY)
    )
    for _, rows in itertools.groupby(sorted_rows, lambda row: row[0]):
        legs = []
        for row in rows:
            if not legs or row[1] - legs[-1][-1][1] > 900:
                legs.append([])
            legs[-1].append(row)
        yield from enumerate(legs, 1)


def douglas_peucker_size(points):
    if len(points) <= 2:
        return len(points)
    errors = [km_to_arc(point, points[0], points[-1]) for point in points[1:-1]]
    if max(errors) <= 0.5:
        return 2
    split_index = errors.index(max(errors)) + 1
    return (
        douglas_peucker_size(points[: split_index + 1])
        + douglas_peucker_size(points[split_index:])
        - 1
    )


@pytest.mark.parametrize("piece_rows", [16_384, 100])
def test_simplified_track_is_within_tolerance_and_near_reference_size(
    spark, data_dir, piece_rows
):
    reports = dataset.silver_reports(spark, data_dir)
    simplified = {
        row[:3]: row[3:]
        for row in normalize_rows(simplify(reports, piece_rows=piece_rows))
    }
    reference_size = 0
    for leg_no, leg in split_into_legs(reports):
        retained_indices = [i for i, row in enumerate(leg) if row[:3] in simplified]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(leg) - 1)
        assert all(
            simplified[leg[i][:3]] == (leg_no, *leg[i][3:]) for i in retained_indices
        )
        for start, end in zip(retained_indices, retained_indices[1:]):
            assert all(
                km_to_arc(row[3:], leg[start][3:], leg[end][3:]) <= 0.5001
                for row in leg[start:end]
            )
        reference_size += douglas_peucker_size([row[3:] for row in leg])
    assert len(simplified) <= 1.02 * reference_size


def test_round_trip_across_antimeridian_retains_turning_point(spark):
    longitudes = [179.8, 179.9, 180.0, -179.9, -179.8, -179.9, -180.0, 179.9, 179.8]
    reports = silver(
        spark,
        [
            report(i, latitude=0.0, longitude=value)
            for i, value in enumerate(longitudes)
        ],
    )
    assert sorted(
        row.time_position - MIDNIGHT for row in simplify(reports).collect()
    ) == [0, 4, 8]


def test_icao24_shared_by_three_stationary_transmitters_retains_all_vertices(spark):
    # Splitting at the first of several equidistant points would take minutes on this input instead of a second.
    reports = spark.range(200_000).selectExpr(
        "'abc001' AS icao24",
        "id AS time_position",
        "id AS last_contact",
        "double(id % 3 % 2) AS latitude",
        "double(id % 3) AS longitude",
    )
    assert simplify(reports).count() == 200_000


@pytest.mark.parametrize(
    ("latitude", "kept"),
    [("50.0D", [0, 49_999]), ("if(id = 777, 51.0D, 50)", [0, 777, 49_999])],
)
def test_long_leg_retains_only_required_points(spark, latitude, kept):
    reports = spark.range(50_000).selectExpr(
        "'abc001' AS icao24",
        "id AS time_position",
        "id AS last_contact",
        f"{latitude} AS latitude",
        "9.0D AS longitude",
    )
    assert sorted(row.time_position for row in simplify(reports).collect()) == kept


def test_leg_with_unbalanced_splits_retains_only_vertices(spark):
    vertices = np.arange(46)
    steps = np.arange(7 * vertices[-1] + 1)
    latitudes = np.interp(steps, 7 * vertices, (-0.95) ** vertices)
    reports = silver(
        spark,
        [
            report(i, latitude=value, longitude=i / 10_000)
            for i, value in enumerate(latitudes)
        ],
    )
    retained_offsets = sorted(
        row.time_position - MIDNIGHT
        for row in simplify(reports, piece_rows=16).collect()
    )
    assert retained_offsets == list(7 * vertices)


def test_groups_stay_complete_and_sorted_across_arrow_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def collect_members(batch, is_group_start):
        members = np.split(batch["id"].to_numpy(), np.flatnonzero(is_group_start)[1:])
        return pa.table({"members": members})

    df = spark.range(400).selectExpr("399 - id AS id", "int(sqrt(399 - id)) AS key")
    actual = map_sorted_groups(
        df, ["key"], ["id"], collect_members, "members ARRAY<BIGINT>", rows_per_call=10
    )
    assert sorted(normalize_rows(actual)) == [
        (tuple(range(n * n, (n + 1) ** 2)),) for n in range(20)
    ]
