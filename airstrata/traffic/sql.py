"""DuckDB reference SQL used by the tests to validate the results of ``queries``."""

from airstrata.operators.sql import (
    FLIGHT_PHASE,
    date_and_hour_of,
    date_of,
    finite_or_null,
)
from airstrata.tracks.sql import FLIGHT_LEGS, REPORTS_WITH_CALLSIGN

_REPORTS_WITH_DATE = f"""(
SELECT *, {date_of("last_contact")} AS date, {finite_or_null("baro_altitude")} AS altitude,
       {finite_or_null("velocity")} AS speed, pow(speed, 2) - pow({finite_or_null("vertical_rate")}, 2) AS square
FROM silver_reports)
"""
_GRAIN = "['country_day', 'country', 'day', 'all'][1 + grouping(origin_country, date)]"

TRAFFIC_ROLLUP = f"""
SELECT {_GRAIN} AS grain, origin_country, date, count(*) AS total_flights,
       count(*) FILTER (altitude > 10000) AS high_altitude_flights,
       count(*) FILTER (speed > 250) AS fast_flights,
       avg(speed) AS avg_velocity, avg(altitude) AS avg_altitude, max(altitude) AS max_altitude
FROM {_REPORTS_WITH_DATE} GROUP BY CUBE (origin_country, date) HAVING count(*) > 0
"""

# The exact counts that ``approx_distinct_aircraft`` estimates.
EXACT_DISTINCT_AIRCRAFT = f"""
SELECT {_GRAIN} AS grain, origin_country, date, count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM {_REPORTS_WITH_DATE} GROUP BY CUBE (origin_country, date) HAVING count(*) > 0
"""

AIRBORNE_HOURLY_STATS = f"""
SELECT origin_country, {date_and_hour_of("last_contact")}, count(*) AS reports,
       count(DISTINCT icao24) AS aircraft,
       count(DISTINCT icao24) FILTER (altitude > 10000) AS high_aircraft,
       count(DISTINCT icao24) FILTER (speed > 250) AS fast_aircraft,
       avg(sqrt(abs(square))) FILTER (square >= 0) AS avg_horizontal_speed,
       count(*) FILTER (square IS NULL OR square < 0) AS unusable_speeds
FROM {_REPORTS_WITH_DATE} WHERE NOT on_ground GROUP BY ALL
"""

TOP_COUNTRIES_HOURLY = f"""
SELECT date, hour,
       (row_number() OVER (
           PARTITION BY date, hour ORDER BY aircraft DESC, reports DESC, origin_country))::INT AS place,
       origin_country, aircraft, reports,
       reports / sum(reports) OVER (PARTITION BY date, hour) AS report_share
FROM (
    SELECT {date_and_hour_of("last_contact")}, origin_country,
           count(DISTINCT icao24) AS aircraft, count(*) AS reports
    FROM silver_reports WHERE last_contact IS NOT NULL AND origin_country IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
"""

TRAFFIC_TREND = f"""
WITH counts AS (
    SELECT origin_country, last_contact // 3600 AS h, count(*) AS n
    FROM silver_reports WHERE last_contact IS NOT NULL GROUP BY ALL)
SELECT a.origin_country, {date_and_hour_of("a.h * 3600")}, a.n AS total_flights,
       sum(if(b.h = a.h - 1, b.n, 0))::BIGINT AS previous_hour,
       sum(if(b.h = a.h - 24, b.n, 0))::BIGINT AS previous_day,
       sum(if(b.h BETWEEN a.h - 23 AND a.h, b.n, 0)) / 24 AS mean_24h
FROM counts a JOIN counts b ON a.origin_country IS NOT DISTINCT FROM b.origin_country GROUP BY ALL
"""

OPERATOR_TRAFFIC = f"""
WITH flights AS (
    SELECT *, left(callsign, 3) AS operator_code, {date_of("time_position")} AS date
    FROM {REPORTS_WITH_CALLSIGN} WHERE regexp_matches(callsign, '^[A-Z]{{3}}[0-9]'))
SELECT operator_code, date, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       count(DISTINCT callsign) AS callsigns,
       first(origin_country ORDER BY votes DESC, origin_country) AS main_country
FROM (
    SELECT *, count(origin_country) OVER (PARTITION BY operator_code, date, origin_country) AS votes
    FROM flights)
GROUP BY ALL
"""

CALLSIGN_CONFLICTS = f"""
SELECT callsign, {date_of("minute_start")} AS date, count(DISTINCT minute_start) AS conflict_minutes,
       min(minute_start) AS first_minute, max(minute_start) AS last_minute,
       string_agg(DISTINCT address, ',' ORDER BY address) AS addresses
FROM (
    SELECT * FROM (
        SELECT DISTINCT callsign, time_position // 60 * 60 AS minute_start, lower(icao24) AS address
        FROM {REPORTS_WITH_CALLSIGN})
    QUALIFY count(*) OVER (PARTITION BY callsign, minute_start) > 1)
GROUP BY ALL
"""

ALTITUDE_BAND_PROFILE = f"""
SELECT band, flight_phase, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       count(*) / sum(count(*)) OVER (PARTITION BY band) AS band_share,
       avg(speed) AS avg_velocity, quantile_disc(speed, 0.5) AS median_velocity
FROM (
    SELECT *, least(floor(altitude / 1000) * 1000, 15000)::INT AS band, {FLIGHT_PHASE} AS flight_phase
    FROM {_REPORTS_WITH_DATE} WHERE NOT on_ground AND altitude IS NOT NULL)
GROUP BY band, flight_phase
"""

DENSITY_GRID = f"""
SELECT {date_of("time_position")} AS date, cell_size,
       floor(latitude / cell_size)::INT AS cell_lat, floor(longitude / cell_size)::INT AS cell_lon,
       count(*) AS reports, count(*) FILTER (NOT on_ground) AS airborne_reports,
       count(DISTINCT icao24) AS aircraft, avg({finite_or_null("baro_altitude")}) AS avg_altitude
FROM (SELECT *, unnest([0.25, 1, 4])::DOUBLE AS cell_size FROM silver_reports) GROUP BY ALL
"""

PEAK_CONCURRENCY = f"""
SELECT {date_and_hour_of("moment")}, count(DISTINCT (icao24, leg_no)) AS legs,
       max(tracked) AS peak_aircraft, first(moment ORDER BY tracked DESC, moment) AS peak_time
FROM (
    SELECT *, count(*) OVER (PARTITION BY moment) AS tracked
    FROM (SELECT icao24, leg_no, unnest(range(start_time, end_time + 1)) AS moment FROM ({FLIGHT_LEGS})))
GROUP BY ALL
"""

APPROX_BUSIEST_CELLS = """
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
       count(*) AS reports_estimate, (sum(count(*)) OVER ())::BIGINT AS total_reports
FROM silver_reports GROUP BY cell_lat, cell_lon QUALIFY reports_estimate >= 0.0015 * total_reports
"""
