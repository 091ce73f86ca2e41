"""DuckDB SQL reference implementations of ``queries``, used to compute expected results in tests.

The statements read views named after the dataset's tables. They are written to be easy to verify
and are not intended to scale.
"""

from airstrata import schemas

KEY = "icao24, time_position, last_contact"
REPORT_COLUMNS = ", ".join(schemas.REPORT_COLUMNS)


def date_of(epoch: str) -> str:
    """Build SQL that converts epoch seconds to a UTC date."""
    return f"make_timestamp(({epoch}) * 1000000)::DATE"


def date_and_hour_of(epoch: str) -> str:
    """Build SQL that derives the ``date`` and ``hour`` columns from epoch seconds."""
    return f"{date_of(epoch)} AS date, hour(make_timestamp(({epoch}) * 1000000))::INT AS hour"


def finite_or_null(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"if(isfinite({value}), {value}, NULL)"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Build SQL for the great-circle distance."""
    return (
        f"(2 * 6371 * asin(sqrt(if({lat_a} + {lat_b} IS NULL, NULL, least(1, "
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) "
        f"* cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))))"
    )


def converted(value: str, spark_type: str) -> str:
    """Build SQL that casts a JSON value to the given report column type."""
    json_type = f"json_type({value})"
    text = f"({value} ->> '$')"
    if spark_type == "STRING":
        return f"if({json_type} IN ('ARRAY', 'OBJECT', 'NULL'), NULL, {text})"
    if spark_type == "ARRAY<INT>":
        elements = f"list_transform(json_extract({value}, '$[*]'), lambda e: {converted('e', 'INT')})"
        return f"if({json_type} = 'ARRAY', {elements}, NULL)"
    if spark_type == "BOOLEAN":
        return f"TRY_CAST({text} AS BOOLEAN)"
    number = f"if({json_type} = 'BOOLEAN', ({text} = 'true')::INT, TRY_CAST({text} AS DOUBLE))"
    if spark_type == "DOUBLE":
        return number
    is_non_integer_string = (
        f"{json_type} = 'VARCHAR' AND NOT regexp_full_match({text}, ' *[+-]?[0-9]+ *')"
    )
    return (
        f"if({is_non_integer_string}, NULL, TRY_CAST(trunc({number}) AS {spark_type}))"
    )


POLL_DATE = "make_timestamp(epoch_us(polled_at))::DATE"

FLIGHT_PHASE = """
CASE WHEN vertical_rate > 1 THEN 'climbing' WHEN vertical_rate < -1 THEN 'descending' ELSE 'level' END
"""

_HAS_REQUIRED_FIELDS = """(
    icao24 IS NOT NULL AND time_position IS NOT NULL
    AND coalesce(NOT isnan(latitude) AND NOT isnan(longitude), false))"""
HAS_VALID_COORDINATES = (
    "(abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(latitude + longitude))"
)
_HAS_VALID_ALTITUDE = "coalesce(baro_altitude >= 0, true)"
_HAS_VALID_ADDRESS = "regexp_full_match(icao24, '[0-9a-fA-F]{6}')"

BRONZE_WITH_REJECTION_REASON = f"""
SELECT *, CASE WHEN NOT {_HAS_REQUIRED_FIELDS} THEN 'missing_field'
               WHEN NOT {HAS_VALID_COORDINATES} THEN 'bad_coordinates'
               WHEN NOT {_HAS_VALID_ALTITUDE} THEN 'negative_altitude'
               WHEN NOT {_HAS_VALID_ADDRESS} THEN 'bad_address' END AS reason
FROM bronze_reports
"""
IS_VALID = f"{_HAS_REQUIRED_FIELDS} AND {HAS_VALID_COORDINATES} AND {_HAS_VALID_ALTITUDE} AND {_HAS_VALID_ADDRESS}"
VALID_BRONZE = f"SELECT * FROM bronze_reports WHERE {IS_VALID}"

REQUIRE_FIELDS = f"SELECT * FROM bronze_reports WHERE {_HAS_REQUIRED_FIELDS}"
VALID_COORDINATES = f"SELECT * FROM bronze_reports WHERE {HAS_VALID_COORDINATES}"
VALID_ALTITUDE = f"SELECT * FROM bronze_reports WHERE {_HAS_VALID_ALTITUDE}"
VALID_ADDRESS = f"SELECT * FROM bronze_reports WHERE {_HAS_VALID_ADDRESS}"

DEDUP_REPORTS = f"""
{VALID_BRONZE} QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY polled_at) = 1
"""

CLASSIFIED_POLLS = """
SELECT *, if(outcome = 'ok', json_array_length(reply, '$.states'), 0)::INT AS state_count
FROM (
    SELECT *, CASE
        WHEN status = 429 THEN 'rate_limited'
        WHEN status IS DISTINCT FROM 200 OR json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'error'
        WHEN coalesce(json_type(reply, '$.states'), 'NULL') = 'NULL' THEN 'empty'
        WHEN json_type(reply, '$.states') <> 'ARRAY' THEN 'error'
        WHEN json_array_length(reply, '$.states') = 0 THEN 'empty'
        ELSE 'ok' END AS outcome
    FROM (SELECT *, if(json_valid(body), body, NULL) AS reply FROM polls))
"""

POLL_TRIAGE = (
    f"SELECT poll_id, feed_id, status, outcome, state_count FROM ({CLASSIFIED_POLLS})"
)

STATE_VECTORS = f"""
SELECT * FROM (
    SELECT poll_id, feed_id, polled_at, unnest(range(state_count))::INT AS state_index,
           unnest(json_extract(reply, '$.states[*]')) AS vector
    FROM ({CLASSIFIED_POLLS}) WHERE outcome = 'ok')
WHERE json_type(vector) = 'ARRAY'
"""

SNAPSHOT_EXPLODE = f"""
SELECT poll_id, state_index, json_array_length(vector)::INT AS value_count FROM ({STATE_VECTORS})
"""

# Maps each report column to the SQL expression that decodes it from ``vector``.
DECODED_COLUMNS = {
    name: converted(f"json_extract(vector, '$[{position}]')", spark_type)
    for position, (name, spark_type) in enumerate(
        map(str.split, schemas.REPORT.split(","))
    )
}

STATE_NORMALIZE = f"""
SELECT {", ".join(f"{value} AS {name}" for name, value in DECODED_COLUMNS.items())},
       polled_at, poll_id, state_index
FROM ({STATE_VECTORS})
"""


def build_enrichment_sql(reports: str) -> str:
    """Build SQL that adds the derived columns to a table or subquery of reports."""
    speed_squared = "(velocity * velocity - vertical_rate * vertical_rate)"
    return f"""
    SELECT *, CASE WHEN {speed_squared} < 0 THEN 'NaN'::DOUBLE ELSE sqrt(abs({speed_squared})) END AS horizontal_speed,
           strftime(make_timestamp(last_contact * 1000000), '%Y-%m-%d %H:%M:%S') AS timestamp_utc,
           {date_and_hour_of("last_contact")}, {FLIGHT_PHASE} AS flight_phase,
           baro_altitude > 10000 AS is_high_altitude, velocity > 250 AS is_fast
    FROM {reports}"""


def build_gold_sql(reports: str) -> str:
    """Build SQL that aggregates a table or subquery of reports into gold rows."""
    return f"""
    SELECT origin_country, date, hour, count(*) AS total_flights,
           count(*) FILTER (is_high_altitude) AS high_altitude_flights,
           count(*) FILTER (is_fast) AS fast_flights,
           avg(horizontal_speed) AS avg_horizontal_speed, avg(velocity) AS avg_velocity,
           avg(baro_altitude) AS avg_altitude, avg(vertical_rate) AS avg_vertical_rate,
           max(baro_altitude) AS max_altitude, min(baro_altitude) AS min_altitude,
           count(DISTINCT flight_phase) AS flight_phases_detected,
           count(*) FILTER (flight_phase = 'climbing') AS climbing_flights,
           count(*) FILTER (flight_phase = 'descending') AS descending_flights,
           count(*) FILTER (flight_phase = 'level') AS level_flights
    FROM ({build_enrichment_sql(reports)}) GROUP BY ALL"""


ENRICHED_REPORTS = f"""
SELECT {KEY}, origin_country, horizontal_speed, timestamp_utc, date, hour, flight_phase,
       is_high_altitude, is_fast
FROM ({build_enrichment_sql("silver_reports")})
"""

HOURLY_COUNTRY_STATS = build_gold_sql("silver_reports")
