"""DuckDB reference SQL that the tests use to verify the results of ``queries``."""

from airstrata.operators.sql import (
    FLIGHT_PHASE,
    KEY,
    date_of,
    distance_km,
    finite_or_null,
)

TRACK_ORDER_BY = "ORDER BY time_position, last_contact NULLS FIRST"
TRACK_WINDOW = f"WINDOW track AS (PARTITION BY icao24 {TRACK_ORDER_BY})"

EMERGENCY_CODES = "('7500', '7600', '7700')"

NORMALIZED_CALLSIGN = """
nullif(translate(trim(callsign, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
"""

_RUN_AGGREGATES = "min(time_position) AS start_time, max(time_position) AS end_time, count(*) AS reports"
_STEP_KM = distance_km("prior.latitude", "prior.longitude", "latitude", "longitude")


def with_prior_report(relation: str) -> str:
    """Return SQL that adds ``prior``, the previous report in the track, and the ``gap`` in seconds."""
    return f"""(
    SELECT *, lag(r) OVER track AS prior, time_position - lag(time_position) OVER track AS gap
    FROM {relation} r {TRACK_WINDOW})"""


def with_run_number(relation: str, same_run_condition: str) -> str:
    """Return SQL that adds ``prior``, ``gap`` and a ``run_no`` that increments unless ``same_run_condition`` is true."""
    return f"""(
    SELECT *, (sum(if({same_run_condition}, 0, 1)) OVER track)::INT AS run_no FROM {with_prior_report(relation)} {TRACK_WINDOW})"""


FLIGHT_LEGS = f"""
SELECT icao24, run_no AS leg_no, {_RUN_AGGREGATES}, count(*) FILTER (NOT on_ground) AS airborne_reports,
       first(trim(callsign, ' ') {TRACK_ORDER_BY}) FILTER (trim(callsign, ' ') <> '') AS callsign,
       sum(if(gap <= 900 AND {_STEP_KM} <= 1 + 0.4 * gap, {_STEP_KM}, 0)) AS distance_km,
       max({finite_or_null("baro_altitude")}) AS max_altitude
FROM {with_run_number("silver_reports", "gap <= 900")} GROUP BY icao24, run_no
"""

_REPORTS_WITH_PHASE = f"(SELECT *, {FLIGHT_PHASE} AS flight_phase FROM silver_reports)"

PHASE_SEGMENTS = f"""
SELECT icao24, run_no AS segment_no, flight_phase, {_RUN_AGGREGATES},
       last(baro_altitude {TRACK_ORDER_BY}) FILTER (isfinite(baro_altitude))
       - first(baro_altitude {TRACK_ORDER_BY}) FILTER (isfinite(baro_altitude)) AS altitude_change
FROM {with_run_number(_REPORTS_WITH_PHASE, "gap <= 900 AND flight_phase = prior.flight_phase")} GROUP BY ALL
"""

_REPORTS_WITH_SQUAWK = "(SELECT * FROM silver_reports WHERE squawk IS NOT NULL)"

EMERGENCY_EPISODES = f"""
SELECT icao24, (row_number() OVER (PARTITION BY icao24 ORDER BY run_no))::INT AS episode_no, squawk,
       {_RUN_AGGREGATES}, first(origin_country {TRACK_ORDER_BY}) AS origin_country,
       first(latitude {TRACK_ORDER_BY}) AS latitude, first(longitude {TRACK_ORDER_BY}) AS longitude
FROM {with_run_number(_REPORTS_WITH_SQUAWK, "gap <= 900 AND squawk = prior.squawk")}
WHERE squawk IN {EMERGENCY_CODES} GROUP BY icao24, run_no, squawk
"""

REPORTS_WITH_CALLSIGN = f"""(
SELECT * FROM (SELECT * REPLACE ({NORMALIZED_CALLSIGN} AS callsign) FROM silver_reports) WHERE callsign IS NOT NULL)
"""

CALLSIGN_HISTORY = f"""
SELECT icao24, run_no AS version_no, callsign, min(time_position) AS valid_from,
       lead(min(time_position)) OVER (PARTITION BY icao24 ORDER BY run_no) AS valid_to,
       count(*) AS reports
FROM {with_run_number(REPORTS_WITH_CALLSIGN, "callsign = prior.callsign")} GROUP BY icao24, run_no, callsign
"""

_HEADINGS = f"""(
SELECT {KEY}, latitude, longitude, round(true_track)::INT AS heading
FROM silver_reports WHERE NOT on_ground AND isfinite(true_track) AND true_track BETWEEN 0 AND 360)
"""
_TURNS = f"""(
SELECT {KEY}, prior AS origin, (heading - prior.heading + 540) % 360 - 180 AS turn,
       if(gap <= 120 AND abs(turn) >= 10, sign(turn), 0) AS side
FROM {with_prior_report(_HEADINGS)})
"""

HOLDING_PATTERNS = f"""
SELECT icao24, (row_number() OVER (PARTITION BY icao24 ORDER BY run_no))::INT AS hold_no,
       if(side > 0, 'right', 'left') AS direction, abs(sum(turn))::BIGINT AS turned_degrees,
       min(origin.time_position) AS start_time, max(time_position) AS end_time,
       first(origin.latitude {TRACK_ORDER_BY}) AS latitude, first(origin.longitude {TRACK_ORDER_BY}) AS longitude
FROM {with_run_number(_TURNS, "side = prior.side")}
WHERE side <> 0 GROUP BY icao24, run_no, side HAVING abs(sum(turn)) >= 360
"""

POSITION_JUMPS = f"""
SELECT {KEY}, latitude, longitude, gap AS elapsed_seconds, {_STEP_KM} AS distance_km,
       distance_km * 1000 / nullif(gap, 0) AS implied_speed
FROM {with_prior_report("silver_reports")} WHERE distance_km > 1 + 0.4 * gap
"""

COVERAGE_GAPS = f"""
SELECT floor(prior.latitude)::INT AS cell_lat, floor(prior.longitude)::INT AS cell_lon,
       count(*) AS gaps, count(DISTINCT icao24) AS aircraft,
       sum(gap)::BIGINT AS total_seconds, max(gap) AS longest_seconds
FROM {with_prior_report("silver_reports")}
WHERE NOT on_ground AND NOT prior.on_ground AND gap > 120 AND gap <= 3600 GROUP BY ALL
"""

AIRCRAFT_DAILY_USAGE = f"""
WITH days AS (
    SELECT icao24, time_position // 86400 * 86400 AS midnight, count(*) AS reports,
           min(time_position) AS first_time, max(time_position) AS last_time
    FROM silver_reports GROUP BY ALL),
shares AS (
    SELECT days.*, s.on_ground,
           greatest(0, least(time_position, midnight + 86400) - greatest(time_position - gap, midnight))
               AS seconds
    FROM days LEFT JOIN {with_prior_report("silver_reports")} s
      ON s.icao24 = days.icao24 AND gap <= 900 AND s.on_ground = prior.on_ground)
SELECT icao24, {date_of("midnight")} AS date, reports, first_time, last_time,
       sum(if(NOT on_ground, seconds, 0))::BIGINT AS airborne_seconds,
       sum(if(on_ground, seconds, 0))::BIGINT AS ground_seconds
FROM shares GROUP BY ALL
"""

_POINTS = f"""(
SELECT {KEY}, latitude, longitude, {finite_or_null("baro_altitude")} AS altitude FROM silver_reports
QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY last_contact DESC NULLS LAST) = 1)
"""

TRACK_RESAMPLE = f"""
WITH ticks AS (
    SELECT *, unnest(range((prior.time_position // 60 + 1) * 60, time_position, 60)) AS grid_time
    FROM {with_prior_report(_POINTS)} WHERE gap <= 300),
moved AS (
    SELECT *, (grid_time - prior.time_position) / gap AS share, longitude - prior.longitude AS east,
           prior.longitude + share * if(abs(east) > 180, east - 360 * sign(east), east) AS unwrapped
    FROM ticks)
SELECT icao24, time_position AS grid_time, latitude, longitude, altitude AS baro_altitude,
       false AS interpolated
FROM {_POINTS} WHERE time_position % 60 = 0
UNION ALL
SELECT icao24, grid_time, prior.latitude + share * (latitude - prior.latitude),
       if(abs(unwrapped) > 180, unwrapped - 360 * sign(unwrapped), unwrapped),
       prior.altitude + share * (altitude - prior.altitude), true
FROM moved
"""

TRAFFIC_REPLAY = f"""
SELECT snapshot_time, {KEY}, callsign, latitude, longitude, baro_altitude, on_ground
FROM (
    SELECT *, unnest(range(time_position // 300 * 300, time_position + 900, 300)) AS snapshot_time
    FROM silver_reports)
WHERE time_position <= snapshot_time AND epoch_us(ingestion_timestamp) <= snapshot_time * 1000000
QUALIFY row_number() OVER (
    PARTITION BY snapshot_time, icao24 ORDER BY time_position DESC, last_contact DESC NULLS LAST) = 1
"""

CLOSE_PAIRS = f"""
WITH flying AS (
    SELECT lower(icao24) AS address, time_position, latitude, longitude, baro_altitude
    FROM silver_reports WHERE NOT on_ground AND isfinite(baro_altitude))
SELECT a.address AS icao24_a, a.time_position AS time_a, b.address AS icao24_b, b.time_position AS time_b,
       {distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km
FROM flying a
JOIN (SELECT *, time_position + unnest(range(-15, 16)) AS near_time FROM flying) b
  ON a.time_position = b.near_time
WHERE a.address < b.address AND abs(a.baro_altitude - b.baro_altitude) < 300 AND km < 9.26
"""

CLOSE_ENCOUNTERS = f"""
SELECT icao24_a, icao24_b, {date_of("least(time_a, time_b)")} AS date, count(*) AS report_pairs,
       min(least(time_a, time_b)) AS first_time, max(least(time_a, time_b)) AS last_time,
       min(km) AS min_distance_km
FROM ({CLOSE_PAIRS}) GROUP BY ALL
"""
