"""Test data builders. All aircraft, locations and API responses are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata import schemas

NAN, INF = float("nan"), float("inf")

# 2026-01-01 00:00:00 UTC
MIDNIGHT = 1_767_225_600

# Invalid epoch seconds that a faulty source may send: wrong sign, milliseconds or microseconds.
OUT_OF_RANGE_TIMES = (-MIDNIGHT, MIDNIGHT * 10**3, MIDNIGHT * 10**6)

DATASET_SCHEMAS = {
    "polls": schemas.POLLS,
    "bronze_reports": f"{schemas.REPORT}, polled_at TIMESTAMP",
    "silver_reports": schemas.SILVER,
    "airfields": schemas.AIRFIELDS,
    "airspaces": schemas.AIRSPACES,
}


def moment(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


def report(offset_seconds: int = 0, **overrides) -> dict:
    """Build a valid airborne report at ``offset_seconds`` after midnight, polled and ingested shortly after."""
    event_time = MIDNIGHT + offset_seconds
    return {
        "icao24": "abc001",
        "callsign": "TST1    ",
        "origin_country": "Testland",
        "time_position": event_time,
        "last_contact": event_time,
        "longitude": 10.0,
        "latitude": 50.0,
        "baro_altitude": 5000.0,
        "on_ground": False,
        "velocity": 200.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "sensors": None,
        "geo_altitude": 5050.0,
        "squawk": "0101",
        "spi": False,
        "position_source": 0,
        "polled_at": moment(event_time + 2),
        "ingestion_timestamp": moment(event_time + 5),
    } | overrides


def vector(offset_seconds: int = 0, **overrides) -> list:
    row = report(offset_seconds, **overrides)
    return [row[name] for name in schemas.REPORT_COLUMNS]


def poll(poll_id: int, states: object = None, **overrides) -> dict:
    return {
        "poll_id": poll_id,
        "feed_id": 1,
        "polled_at": moment(MIDNIGHT + 30 * poll_id),
        "status": 200,
        "body": json.dumps({"time": MIDNIGHT, "states": states}),
    } | overrides


def airfield(airfield_id: int, latitude: float | None, longitude: float | None) -> dict:
    name = f"Field {airfield_id}"
    return {
        "airfield_id": airfield_id,
        "airfield_name": name,
        "latitude": latitude,
        "longitude": longitude,
    }


def airspace(airspace_id: int, vertices: list | None, **overrides) -> dict:
    boundary = vertices and [
        vertex and {"longitude": vertex[0], "latitude": vertex[1]}
        for vertex in vertices
    ]
    id_fields = {"airspace_id": airspace_id, "airspace_name": f"Area {airspace_id}"}
    return id_fields | {"kind": "restricted", "boundary": boundary} | overrides


def arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def polls(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, rows, schemas.POLLS)


def bronze(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, rows, schemas.BRONZE)


def silver(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, rows, schemas.SILVER)


def airfields(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, rows, schemas.AIRFIELDS)


def append_file(output_dir: Path, rows: list[dict], schema: str) -> str:
    """Write rows to a new Parquet file in ``output_dir`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table(rows, schema), output_dir / "_landing")
    (output_dir / "_landing").rename(
        output_dir / f"part-{len(list(output_dir.iterdir())):04}.parquet"
    )
    return str(output_dir)


def write_dataset(output_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset to ``output_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
