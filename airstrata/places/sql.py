"""The results of ``queries`` in plain DuckDB SQL, with which the tests compare them."""

from airstrata.operators.sql import (
    KEY,
    HAS_VALID_COORDINATES,
    date_and_hour_of,
    distance_km,
)
from airstrata.tracks.sql import EMERGENCY_CODES, TRACK_WINDOW, with_prior_report

_VALID_AIRFIELDS = f"(SELECT * FROM airfields WHERE {HAS_VALID_COORDINATES})"
_DISTANCE_KM = distance_km("p.latitude", "p.longitude", "f.latitude", "f.longitude")

# The nearest airfield within five kilometres of the position ``p``.
_NEAREST_AIRFIELD = f"""(
SELECT first(airfield_id ORDER BY {_DISTANCE_KM}, airfield_id) FROM {_VALID_AIRFIELDS} f WHERE {_DISTANCE_KM} <= 5)
"""

AIRFIELD_MOVEMENTS = f"""
SELECT *, {_NEAREST_AIRFIELD} AS airfield_id
FROM (
    SELECT icao24, (row_number() OVER track)::INT AS movement_no,
           if(on_ground, 'landing', 'takeoff') AS movement,
           if(on_ground, time_position, prior.time_position) AS movement_time,
           if(on_ground, latitude, prior.latitude) AS latitude,
           if(on_ground, longitude, prior.longitude) AS longitude
    FROM {with_prior_report("(SELECT * FROM silver_reports WHERE on_ground IS NOT NULL)")}
    WHERE gap <= 300 AND on_ground <> prior.on_ground {TRACK_WINDOW}) p
"""

_MOVEMENT_PAIRS = f"""(
WITH movements AS MATERIALIZED ({AIRFIELD_MOVEMENTS})
SELECT a.icao24, a.movement, a.airfield_id AS origin_id, b.airfield_id AS destination_id,
       b.movement_time - a.movement_time AS seconds
FROM movements a JOIN movements b ON a.icao24 = b.icao24 AND a.movement_no + 1 = b.movement_no
WHERE a.movement <> b.movement)
"""

TURNAROUND_TIMES = f"""
SELECT origin_id AS airfield_id, count(*) FILTER (seconds <= 21600) AS turnarounds,
       count(*) FILTER (seconds > 21600) AS long_stays,
       quantile_disc(seconds, 0.5) FILTER (seconds <= 21600) AS median_seconds,
       quantile_disc(seconds, 0.9) FILTER (seconds <= 21600) AS p90_seconds
FROM {_MOVEMENT_PAIRS} WHERE movement = 'landing' AND origin_id = destination_id GROUP BY ALL
"""

ROUTE_MATRIX = f"""
SELECT origin_id, destination_id, o.airfield_name AS origin_name, d.airfield_name AS destination_name,
       count(*) AS trips, count(DISTINCT icao24) AS aircraft,
       min(seconds) AS min_seconds, quantile_disc(seconds, 0.5) AS median_seconds
FROM {_MOVEMENT_PAIRS}
JOIN airfields o ON o.airfield_id = origin_id JOIN airfields d ON d.airfield_id = destination_id
WHERE movement = 'takeoff' AND seconds <= 86400 GROUP BY ALL
"""

EMERGENCY_NEAREST_AIRFIELDS = f"""
SELECT {KEY}, (row_number() OVER (PARTITION BY {KEY} ORDER BY {_DISTANCE_KM}, airfield_id))::INT AS place,
       squawk, airfield_id, {_DISTANCE_KM} AS distance_km
FROM silver_reports p, {_VALID_AIRFIELDS} f
WHERE NOT on_ground AND squawk IN {EMERGENCY_CODES} QUALIFY place <= 3
"""

REPORTS_IN_AIRSPACES = f"""
WITH volumes AS (
    SELECT *, list_transform(boundary, lambda c: c.longitude) AS xs,
           list_transform(boundary, lambda c: c.latitude) AS ys
    FROM airspaces
    WHERE len(boundary) >= 3
      AND len(list_filter(boundary, lambda c: isfinite(c.longitude + c.latitude))) = len(boundary)),
boxes AS MATERIALIZED (
    SELECT airspace_id, kind, airspace_name, lower_altitude, upper_altitude,
           list_min(xs) AS west, list_max(xs) AS east, list_min(ys) AS south, list_max(ys) AS north
    FROM volumes),
edges AS MATERIALIZED (
    SELECT airspace_id, xs[i] AS x1, ys[i] AS y1, xs[i % len(xs) + 1] AS x2, ys[i % len(ys) + 1] AS y2
    FROM (SELECT airspace_id, xs, ys, unnest(range(1, len(xs) + 1)) AS i FROM volumes)),
located AS (
    SELECT {KEY}, callsign, latitude, longitude, baro_altitude, on_ground,
           row_number() OVER track AS row_no
    FROM silver_reports WHERE isfinite(baro_altitude) {TRACK_WINDOW}),
candidates AS MATERIALIZED (
    SELECT located.*, airspace_id, kind, airspace_name
    FROM located JOIN boxes ON longitude BETWEEN west AND east AND latitude BETWEEN south AND north
    WHERE coalesce(isnan(lower_altitude) OR baro_altitude >= lower_altitude, true)
      AND coalesce(baro_altitude < upper_altitude, true))
SELECT candidates.* FROM candidates JOIN edges USING (airspace_id)
WHERE latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
GROUP BY ALL
HAVING bool_or((x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
               AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
    OR count(*) FILTER ((y1 > latitude) <> (y2 > latitude)
               AND longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
"""

AIRSPACE_OCCUPANCY = f"""
SELECT airspace_id, {date_and_hour_of("time_position")}, kind, count(*) AS reports,
       count(DISTINCT icao24) AS aircraft, max(in_minute) AS peak_minute_aircraft
FROM (
    SELECT *, count(DISTINCT icao24) OVER (PARTITION BY airspace_id, time_position // 60) AS in_minute
    FROM ({REPORTS_IN_AIRSPACES}))
GROUP BY ALL
"""

AIRSPACE_VISITS = f"""
WITH marked AS (
    SELECT *, row_no = lag(row_no) OVER w + 1 AND time_position <= lag(time_position) OVER w + 900 AS stays
    FROM ({REPORTS_IN_AIRSPACES}) WINDOW w AS (PARTITION BY airspace_id, icao24 ORDER BY row_no))
SELECT airspace_id, icao24, visit_no, min(time_position) AS entry_time,
       max(time_position) AS exit_time, count(*) AS reports
FROM (
    SELECT *, (sum(if(stays, 0, 1)) OVER (PARTITION BY airspace_id, icao24 ORDER BY row_no))::INT AS visit_no
    FROM marked)
GROUP BY ALL
"""

RECEIVER_COVERAGE = """
SELECT receiver_id, count(*) AS reports, count(*) FILTER (len(list_distinct(sensors)) = 1) AS sole_reports,
       count(DISTINCT icao24) AS aircraft,
       count(DISTINCT (floor(latitude)::INT, floor(longitude)::INT)) AS cells,
       min(time_position) AS first_time, max(time_position) AS last_time
FROM (SELECT *, unnest(list_distinct(sensors)) AS receiver_id FROM silver_reports) GROUP BY ALL
"""

RECEIVER_NETWORKS = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a, unnest(ids) AS b
    FROM (
        SELECT ids, unnest(ids) AS a
        FROM (SELECT DISTINCT list_distinct(sensors) AS ids FROM silver_reports))),
reach(a, b) AS (
    SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS receiver_id, min(b) AS network_id, count(*) AS network_size,
       (SELECT count(*) - 1 FROM links WHERE links.a = reach.a) AS neighbours
FROM reach GROUP BY a
"""

GROUND_SITE_CLUSTERS = f"""
WITH RECURSIVE grounded AS (
    SELECT *, floor(latitude * 128)::INT AS y, floor(longitude * 128)::INT AS x
    FROM silver_reports WHERE on_ground),
dense AS MATERIALIZED (
    SELECT y, x, row_number() OVER (ORDER BY y, x) AS id FROM grounded GROUP BY y, x HAVING count(*) >= 3),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM dense a JOIN dense b
      ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1),
reach(a, b) AS (
    SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
sites AS (
    SELECT arg_min(y, id) AS cell_lat, arg_min(x, id) AS cell_lon, count(DISTINCT id) AS cells,
           count(*) AS reports, count(DISTINCT icao24) AS aircraft,
           avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM grounded JOIN dense USING (y, x)
    JOIN (SELECT a AS id, min(b) AS site FROM reach GROUP BY a) USING (id)
    GROUP BY site)
SELECT *, {_NEAREST_AIRFIELD} IS NOT NULL AS listed FROM sites p
"""
