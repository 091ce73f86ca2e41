"""DuckDB reference SQL for testing the model-independent parts of the ``queries`` results.

Learned outputs cannot be expressed in SQL; the tests measure their accuracy instead.
"""

from airstrata.operators.sql import KEY, date_and_hour_of
from airstrata.places.sql import AIRFIELD_MOVEMENTS, ROUTE_MATRIX

_CUT = "epoch(DATE '2025-12-30')::BIGINT"

LANDING_LABELS = f"""
SELECT {KEY}, EXISTS (
    SELECT 1 FROM silver_reports later
    WHERE later.icao24 = r.icao24 AND later.on_ground
      AND later.time_position - r.time_position BETWEEN 1 AND 600) AS landed
FROM silver_reports r
WHERE NOT on_ground AND isfinite(baro_altitude + velocity + vertical_rate) AND time_position >= {_CUT}
"""

ARRIVAL_LABELS = f"""
WITH movements AS ({AIRFIELD_MOVEMENTS})
SELECT r.icao24, time_position, last_contact, landing.airfield_id AS destination_id,
       landing.movement_time - time_position AS remaining_seconds
FROM movements takeoff
JOIN movements landing ON landing.icao24 = takeoff.icao24 AND landing.movement_no = takeoff.movement_no + 1
JOIN silver_reports r ON r.icao24 = takeoff.icao24
WHERE takeoff.movement = 'takeoff' AND landing.movement = 'landing'
  AND takeoff.airfield_id + landing.airfield_id IS NOT NULL
  AND takeoff.movement_time >= {_CUT} AND landing.movement_time - takeoff.movement_time <= 86400
  AND NOT on_ground AND time_position > takeoff.movement_time AND time_position < landing.movement_time
"""

# Actual counts for the forecast day, with a seasonal naive baseline: the same hour a day earlier.
FORECAST_DAY_COUNTS = f"""
WITH hours AS (
    SELECT origin_country, {_CUT} + 3600 * unnest(range(24)) AS hour_start
    FROM (SELECT DISTINCT origin_country FROM silver_reports WHERE last_contact < {_CUT}))
SELECT origin_country, {date_and_hour_of("hour_start")},
       count(*) FILTER (last_contact // 3600 * 3600 = hour_start) AS actual,
       count(*) FILTER (last_contact // 3600 * 3600 = hour_start - 86400) AS day_before
FROM hours JOIN silver_reports USING (origin_country) GROUP BY ALL
"""

TRIPS_BETWEEN_AIRFIELDS = f"""
SELECT origin_id, destination_id, trips FROM ({ROUTE_MATRIX}) WHERE origin_id <> destination_id
"""
