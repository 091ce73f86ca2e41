"""DuckDB reference SQL that the tests use to verify the results of ``queries``."""

from airstrata.operators.sql import (
    DEDUP_REPORTS,
    IS_VALID,
    KEY,
    REPORT_COLUMNS,
    STATE_NORMALIZE,
    VALID_BRONZE,
    BRONZE_WITH_REJECTION_REASON,
    date_of,
    build_gold_sql,
)

BRONZE_INGEST = f"SELECT {REPORT_COLUMNS} FROM ({STATE_NORMALIZE})"

BRONZE_QUARANTINE = (
    f"SELECT * FROM ({BRONZE_WITH_REJECTION_REASON}) WHERE reason IS NOT NULL"
)

QUARANTINE_REPLAY = f"""
SELECT {REPORT_COLUMNS}
FROM (
    SELECT * REPLACE (
        translate(trim(icao24, ' \t\r\n'), '０１２３４５６７８９', '0123456789') AS icao24,
        if(baro_altitude < 0, NULL, baro_altitude) AS baro_altitude)
    FROM ({BRONZE_WITH_REJECTION_REASON}))
WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY reason IS NOT NULL, polled_at) = 1
    AND reason IS NOT NULL
"""

NEW_REPORTS = f"""
SELECT {REPORT_COLUMNS} FROM ({DEDUP_REPORTS}) b
WHERE NOT EXISTS (
    SELECT 1 FROM silver_reports s
    WHERE s.icao24 = b.icao24 AND s.time_position = b.time_position
      AND s.last_contact IS NOT DISTINCT FROM b.last_contact)
"""

# The next three queries omit the nondeterministic column (processing time or file count).
BACKFILLED_REPORTS = f"SELECT {REPORT_COLUMNS} FROM ({DEDUP_REPORTS})"
MERGED_REPORTS = f"""
SELECT {REPORT_COLUMNS}, false AS inserted FROM silver_reports
UNION ALL SELECT *, true FROM ({NEW_REPORTS})
"""
REPORTS_PER_DATE = f"""
SELECT {date_of("last_contact")} AS date, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       min(last_contact) AS first_contact, max(last_contact) AS final_contact
FROM silver_reports GROUP BY ALL
"""

GOLD_REFRESH = build_gold_sql("silver_reports")

GOLD_REFRESH_AFTER_RETENTION = build_gold_sql(
    "(SELECT * FROM silver_reports WHERE time_position >= epoch(TIMESTAMP '2025-12-29 12:30:00'))"
)

GOLD_INCREMENTAL_REFRESH = f"""
WITH touched AS (SELECT DISTINCT date, hour, true AS is_touched FROM ({build_gold_sql(f"({NEW_REPORTS})")}))
SELECT g.*, is_touched IS NOT NULL AS rewritten
FROM ({build_gold_sql(f"({MERGED_REPORTS})")}) g
LEFT JOIN touched t ON g.date IS NOT DISTINCT FROM t.date AND g.hour IS NOT DISTINCT FROM t.hour
"""

POLLS_TO_GOLD = build_gold_sql(
    f"""(
    SELECT * FROM ({STATE_NORMALIZE}) WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY polled_at, poll_id, state_index) = 1)"""
)

BRONZE_TO_GOLD_REBUILD = build_gold_sql(f"({DEDUP_REPORTS})")

LATEST_BRONZE = f"""
{VALID_BRONZE} QUALIFY row_number() OVER (
    PARTITION BY icao24 ORDER BY time_position DESC, last_contact DESC NULLS LAST, polled_at) = 1
"""

AIRCRAFT_STATE_UPSERT = f"""
SELECT {KEY}, callsign, origin_country, longitude, latitude, baro_altitude, on_ground, velocity,
       CASE WHEN NOT is_source THEN 'unchanged'
            WHEN bool_and(is_source) OVER (PARTITION BY icao24) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (
    SELECT {REPORT_COLUMNS}, false AS is_source FROM silver_reports
    UNION ALL SELECT {REPORT_COLUMNS}, true FROM ({LATEST_BRONZE}))
QUALIFY row_number() OVER (
    PARTITION BY icao24 ORDER BY time_position DESC, last_contact DESC NULLS LAST, is_source) = 1
"""
