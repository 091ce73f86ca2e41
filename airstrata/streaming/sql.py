"""DuckDB reference SQL that the tests use to verify the results of ``queries``."""

from airstrata.operators.sql import (
    DEDUP_REPORTS,
    FLIGHT_PHASE,
    KEY,
    POLL_DATE,
    REPORT_COLUMNS,
    STATE_NORMALIZE,
    CLASSIFIED_POLLS,
    VALID_BRONZE,
    date_and_hour_of,
    build_gold_sql,
)
from airstrata.places.sql import REPORTS_IN_AIRSPACES
from airstrata.plans.sql import LATEST_BRONZE, MERGED_REPORTS
from airstrata.tracks.sql import CLOSE_PAIRS, EMERGENCY_CODES, with_run_number

BRONZE_INGEST_STREAM = (
    f"SELECT poll_id, state_index, polled_at, {REPORT_COLUMNS} FROM ({STATE_NORMALIZE})"
)

SILVER_STREAM_MERGE = f"SELECT {REPORT_COLUMNS} FROM ({MERGED_REPORTS})"

# The columns of ``stream_batch_metrics`` that are deterministic across runs.
ROWS_PER_POLL_DATE = f"""
SELECT poll_date, input_rows, coalesce(written_rows, 0) AS written_rows
FROM (SELECT {POLL_DATE} AS poll_date, count(*) AS input_rows FROM bronze_reports GROUP BY ALL)
LEFT JOIN (SELECT {POLL_DATE} AS poll_date, count(*) AS written_rows FROM ({DEDUP_REPORTS}) GROUP BY ALL)
USING (poll_date)
"""

POLLS_TO_GOLD_LIVE = f"""
WITH bronze_reports AS MATERIALIZED (SELECT *, {POLL_DATE} AS day FROM ({STATE_NORMALIZE})),
silver AS MATERIALIZED ({DEDUP_REPORTS})
SELECT poll_date,
       (SELECT count(*) FROM bronze_reports WHERE day <= poll_date) AS bronze_rows,
       (SELECT count(*) FROM silver WHERE day <= poll_date) AS silver_rows,
       (SELECT count(*) FROM silver WHERE day <= poll_date) AS gold_flights,
       (SELECT count(DISTINCT [last_contact // 3600]) FROM silver WHERE day <= poll_date) AS gold_hours
FROM (SELECT DISTINCT {POLL_DATE} AS poll_date FROM polls)
"""

GOLD_STREAM_HOURLY = build_gold_sql("silver_reports")

STREAM_LATEST_STATE = f"""
SELECT {KEY}, callsign, origin_country, longitude, latitude, baro_altitude, on_ground, velocity,
       true_track, {FLIGHT_PHASE} AS flight_phase
FROM ({LATEST_BRONZE})
"""

STREAM_SLIDING_TRAFFIC = """
SELECT window_start, origin_country, count(*) AS reports,
       count(*) FILTER (NOT on_ground) AS airborne_reports, count(DISTINCT icao24) AS aircraft
FROM (SELECT *, time_position // 300 * 300 - unnest([0, 300, 600]) AS window_start FROM silver_reports)
GROUP BY ALL
"""

STREAM_FEED_HEALTH = f"""
SELECT feed_id, epoch_us(polled_at) // 300000000 * 300 AS window_start,
       count(*) FILTER (outcome = 'ok') AS ok_polls, count(*) FILTER (outcome = 'empty') AS empty_polls,
       count(*) FILTER (outcome = 'rate_limited') AS rate_limited_polls,
       count(*) FILTER (outcome = 'error') AS error_polls, sum(state_count)::BIGINT AS state_count
FROM ({CLASSIFIED_POLLS}) GROUP BY ALL
"""

_POSITIONS = f"""(
SELECT icao24, time_position, max(last_contact) AS last_contact, bool_or(on_ground) AS on_ground
FROM ({VALID_BRONZE}) GROUP BY ALL)
"""

STREAM_CONTACT_SESSIONS = f"""
SELECT icao24, min(time_position) AS start_time, max(time_position) AS end_time, count(*) AS positions,
       CASE WHEN max(time_position) >= max(max(time_position)) OVER () - 900 THEN 'active'
            WHEN last(on_ground ORDER BY time_position) THEN 'grounded' ELSE 'lost' END AS ending
FROM {with_run_number(_POSITIONS, "gap <= 900")} GROUP BY icao24, run_no
"""

STREAM_EMERGENCY_ALERTS = f"""
SELECT icao24, squawk, {date_and_hour_of("time_position")}, count(*) AS positions,
       min(time_position) AS first_time, list(time_position ORDER BY time_position)[2] AS confirmed_time,
       max(time_position) AS last_time
FROM (SELECT DISTINCT icao24, squawk, time_position FROM ({VALID_BRONZE}) WHERE squawk IN {EMERGENCY_CODES})
GROUP BY ALL HAVING count(*) >= 2
"""

STREAM_RESTRICTED_ALERTS = f"""
SELECT airspace_id, {KEY}, airspace_name, callsign, latitude, longitude, baro_altitude
FROM ({REPORTS_IN_AIRSPACES}) WHERE kind = 'restricted' AND NOT on_ground
"""

# All alerts that ``stream_proximity_alerts`` may emit. Those not involving a late report must be emitted.
POSSIBLE_PROXIMITY_ALERTS = (
    f"SELECT DISTINCT icao24_a, time_a, icao24_b, time_b FROM ({CLOSE_PAIRS})"
)
