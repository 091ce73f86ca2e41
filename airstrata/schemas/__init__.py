"""Explicit DDL schemas for all stored tables, so readers never rely on schema inference.

``time_position`` and ``last_contact`` are in epoch seconds, altitudes in metres,
speeds in metres per second and angles in degrees.
"""

from importlib import resources


def _read_resource(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8").strip()


# One aircraft report. Column order matches the order of the values in a state vector.
REPORT = _read_resource("reports.ddl")
REPORT_COLUMNS = tuple(line.split()[0] for line in REPORT.splitlines())

# Deduplication key for reports. Comparison is null-safe and case-sensitive.
REPORT_KEY = ("icao24", "time_position", "last_contact")
REPORT_VALUES = tuple(name for name in REPORT_COLUMNS if name not in REPORT_KEY)

# Provenance of a bronze row. Sorting by these columns gives the delivery order.
DELIVERY = "polled_at TIMESTAMP, poll_id BIGINT, state_index INT"
DELIVERY_COLUMNS = ("polled_at", "poll_id", "state_index")

POLLS = "poll_id BIGINT, feed_id BIGINT, polled_at TIMESTAMP, status INT, body STRING"
BRONZE = f"{REPORT}, {DELIVERY}"
SILVER = f"{REPORT}, ingestion_timestamp TIMESTAMP"
GOLD = _read_resource("gold.ddl")
GOLD_KEY = ("origin_country", "date", "hour")

AIRFIELDS = (
    "airfield_id BIGINT, airfield_code STRING, airfield_name STRING, country STRING, "
    "latitude DOUBLE, longitude DOUBLE, elevation DOUBLE"
)
AIRSPACES = (
    "airspace_id BIGINT, airspace_name STRING, kind STRING, lower_altitude DOUBLE, "
    "upper_altitude DOUBLE, boundary ARRAY<STRUCT<longitude: DOUBLE, latitude: DOUBLE>>"
)
