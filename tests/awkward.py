"""Generate a small random dataset dominated by edge cases.

All data is synthetic, including the deliberately malformed API responses. Tracks cluster at
the poles and the antimeridian, gaps fall exactly on thresholds, any column may be null or NaN, and
the data is skewed so that one aircraft has a third of all reports.
"""

from __future__ import annotations

import json
import math
import random

from airstrata.schemas import REPORT_COLUMNS
from tests.builders import INF, MIDNIGHT, NAN, airfield, airspace, moment, poll, report

EDGE_CASE_POSITIONS = [
    (50.0, 10.0),
    (0.0, 0.0),
    (-33.0, 179.99),
    (-33.0, -179.99),
    (89.98, 40.0),
    (-90.0, 0.0),
]
GAPS = [0, 0, 1, 14, 15, 16, 29, 30, 30, 30, 30, 30, 30, 31, 60, 60, 120, 121]
LONG_GAPS = [300, 301, 899, 900, 901, 3600, 3601, 21_600]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    addresses = ["abc001", "ABC001", *[f"{rng.getrandbits(24):06x}" for _ in range(14)]]
    silver_rows = [
        row
        for i, address in enumerate(addresses)
        for row in _generate_track(rng, address, 100 if i else 750)
    ]
    later_rows = [
        row
        for address in [*addresses[:6], "0000ff"]
        for row in _generate_track(rng, address, 120, 80_000)
    ]
    bronze_rows = _generate_bronze_reports(
        rng, rng.sample(silver_rows, 300) + later_rows
    )
    return {
        "polls": _polls(rng, bronze_rows),
        "bronze_reports": bronze_rows,
        "silver_reports": rng.sample(silver_rows, len(silver_rows)),
        "airfields": _generate_airfields(rng),
        "airspaces": _generate_airspaces(),
    }


def _generate_track(
    rng: random.Random, address: str, num_steps: int, offset_seconds: int = -1_200
) -> list[dict]:
    state_options = {
        "place": EDGE_CASE_POSITIONS,
        "turn": [0, 9, 10, 45, 90, -60, 180],
        "on_ground": [False, False, True],
        "squawk": ["0101", "7700", "7700", "7500", "", "77"],
        "callsign": [
            "ABC1    ",
            "abc1",
            " XYZ22 ",
            "XYZ3",
            "        ",
            "ßcd1",
            "DEABC",
            "ABC1\n",
        ],
        "origin_country": ["Testland", "testland ", "", "Ölland", "A/B, C", None],
        "baro_altitude": [0.0, 299.0, 300.0, 1000.0, 10_000.0, 10_000.5, 40_000.0],
        "vertical_rate": [0.0, 1.0, -1.0, 1.5, -8.0, 300.0],
    }
    edge_case_values = {
        "last_contact": [None],
        "on_ground": [None],
        "squawk": [None],
        "callsign": [None],
        "true_track": [None, NAN, 360.0, -1.0],
        "baro_altitude": [None, NAN, INF],
        "geo_altitude": [None, NAN, -0.0, 0.0],
        "velocity": [None, NAN],
        "vertical_rate": [None, NAN],
    }
    state, heading, rows_by_key = {}, 0.5, {}
    for _ in range(num_steps):
        state |= {
            name: rng.choice(options)
            for name, options in state_options.items()
            if name not in state or rng.random() < 0.12
        }
        offset_seconds += rng.choice(LONG_GAPS if rng.random() < 0.04 else GAPS)
        heading = (heading + state["turn"]) % 360
        latitude, longitude = (
            degrees + rng.randint(-3, 3) / 128 for degrees in state["place"]
        )
        row = report(
            offset_seconds,
            icao24=address,
            last_contact=MIDNIGHT + offset_seconds + rng.randint(0, 3),
            latitude=max(-90.0, min(90.0, latitude)),
            longitude=max(-180.0, min(180.0, longitude)),
            true_track=heading,
            velocity=rng.choice([0.0, 250.0, rng.uniform(0, 300)]),
            sensors=rng.choice(
                [None, [], [None], [rng.randrange(400)], _generate_receiver_ids(rng)]
            ),
            ingestion_timestamp=moment(
                MIDNIGHT
                + offset_seconds
                + rng.choice([-2, 0, 0.000001, 5, 300, 302, 5000])
            ),
            **state,
        )
        row |= {
            name: rng.choice(values)
            for name, values in edge_case_values.items()
            if rng.random() < 0.04
        }
        rows_by_key[offset_seconds, row["last_contact"]] = row
    return list(rows_by_key.values())


def _generate_receiver_ids(rng: random.Random) -> list[int | None]:
    base_id = rng.randrange(-20, 200)
    return [base_id + 1, None, base_id, base_id, base_id + rng.randint(0, 2)]


def _generate_bronze_reports(rng: random.Random, reports: list[dict]) -> list[dict]:
    mutations = [
        *[
            {"icao24": invalid}
            for invalid in (
                None,
                "",
                "abc12",
                "abc001\n",
                " abc001",
                "abcxyz",
                "abc00１",
            )
        ],
        *[{"latitude": invalid} for invalid in (None, NAN, 90.01)],
        *[{"longitude": invalid} for invalid in (None, NAN, -180.01)],
        {"time_position": None},
        {"baro_altitude": -0.01},
        {"velocity": 123.0, "sensors": [2, 1]},
        {"on_ground": True},
        {"origin_country": None},
        {"squawk": "7600"},
    ]
    rows = []
    for original in reports:
        for _ in range(rng.choice([1, 1, 2, 3])):
            poll_time = (
                original["time_position"]
                + rng.choice([2, 2, 30, 4_000, 90_000])
                + len(rows) / 10_000
            )
            mutation = rng.choice(mutations) if rng.random() < 0.3 else {}
            row = original | {"polled_at": moment(poll_time)} | mutation
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rng.sample(rows, len(rows))


def _polls(rng: random.Random, reports: list[dict]) -> list[dict]:
    def generate_state_vector(row: dict) -> object:
        values = [row[name] for name in REPORT_COLUMNS]
        values = [
            None if isinstance(v, float) and not math.isfinite(v) else v for v in values
        ]
        if rng.random() < 0.3:
            values[rng.choice([5, 7, 9, 12, 13, 14, 16])] = rng.choice(
                ["12", "3.7", 3.7, "x", "", True, {}]
            )
        return rng.choice(
            [*[values] * 12, values[:8], [], [*values, 4], None, 7, "text"]
        )

    rows = []
    for poll_id in rng.sample(range(1_000), 150):
        states = [
            generate_state_vector(row)
            for row in rng.choices(reports[:40], k=rng.randint(0, 10))
        ]
        valid_body = json.dumps(
            {"note": '"states": []', "states": states}, indent=rng.choice([None, 1])
        )
        invalid_bodies = [
            None,
            "",
            "<html>",
            valid_body[:-9],
            valid_body + "]",
            f"[{valid_body}]",
            "{}",
            '{"states": 3}',
            "null",
        ]
        rows.append(
            poll(
                poll_id,
                feed_id=rng.choice([1, 1, 2, 3]),
                polled_at=moment(
                    MIDNIGHT + 150 * rng.randint(-40, 60) + rng.choice([0, 0, 0.5])
                ),
                status=rng.choice([*[200] * 9, 429, 500, None]),
                body=valid_body if rng.random() < 0.75 else rng.choice(invalid_bodies),
            )
        )
    return rows


def _generate_airfields(rng: random.Random) -> list[dict]:
    random_coords = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    invalid_coords = [(None, 10.0), (50.0, NAN), (91.0, 0.0), (0.0, 360.0)]
    fixed_coords = [
        (50.0, 10.0),
        (50.0, 10.0),
        (50.03, 10.01),
        (-33.0, 180.0),
        (89.99, -100.0),
    ]
    return [
        airfield(100 - i, *position)
        for i, position in enumerate(fixed_coords + invalid_coords + random_coords)
    ]


def _generate_airspaces() -> list[dict]:
    step = 1 / 64
    square = [
        (10 - step, 50 - step),
        (10 + step, 50 - step),
        (10 + step, 50 + step),
        (10 - step, 50 + step),
    ]
    diamond = [(0, -step), (step, 0), (0, step), (-step, 0), (0, -step)]
    concave_polygon = [(-9, -9), (-9, 9), (0, 0), (9, 9), (9, -9)]
    return [
        airspace(1, square),
        airspace(
            2,
            square[::-1],
            kind="terminal",
            lower_altitude=300.0,
            upper_altitude=10_000.0,
        ),
        airspace(3, diamond, lower_altitude=NAN, upper_altitude=NAN),
        airspace(4, concave_polygon, kind=None),
        airspace(
            5, [(170, -40), (180, -40), (180, -33), (170, -33)], kind="Restricted"
        ),
        airspace(
            6,
            [(-200, 89.98), (200, 89.98), (200, 95), (-200, 95)],
            upper_altitude=1000.0,
        ),
        airspace(7, None),
        airspace(8, []),
        airspace(9, square[:2]),
        airspace(10, [*square, (NAN, 50)]),
        airspace(11, [*square, (10, None)]),
        airspace(12, [*square, None]),
    ]
