"""DuckDB SQL equivalents of ``queries``, used as reference implementations in tests."""

from airstrata import schemas
from airstrata.operators.sql import (
    DECODED_COLUMNS,
    DEDUP_REPORTS,
    IS_VALID,
    KEY,
    POLL_DATE,
    REPORT_COLUMNS,
    STATE_NORMALIZE,
    STATE_VECTORS,
    CLASSIFIED_POLLS,
    VALID_BRONZE,
    BRONZE_WITH_REJECTION_REASON,
    date_and_hour_of,
    finite_or_null,
)


def _cast_outcomes_sql(index: int, name: str) -> str:
    json_type = f"json_type(vector, '$[{index}]')"
    return f"""
    SELECT {index} AS column_index, '{name}' AS column_name,
           count(*) FILTER (json_array_length(vector) <= {index}) AS absent,
           count(*) FILTER ({json_type} = 'NULL') AS json_null,
           count(*) FILTER ({json_type} <> 'NULL' AND {DECODED_COLUMNS[name]} IS NULL) AS failed,
           count({DECODED_COLUMNS[name]}) AS converted
    FROM vectors"""


STATE_CAST_FAILURES = (
    f"WITH vectors AS MATERIALIZED ({STATE_VECTORS})"
    + " UNION ALL ".join(
        _cast_outcomes_sql(index, name) for index, name in enumerate(DECODED_COLUMNS)
    )
)

FEED_OUTAGES = f"""
SELECT feed_id, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
       min(polled_at) AS started_at, count(*) AS failed_polls,
       count(*) FILTER (status = 429) AS rate_limited_polls,
       count(*) FILTER (status IS NULL) AS unanswered_polls,
       last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (outcome = 'ok') OVER feed AS good_polls, lead(polled_at) OVER feed AS next_at
    FROM ({CLASSIFIED_POLLS}) WINDOW feed AS (PARTITION BY feed_id ORDER BY polled_at, poll_id))
WHERE outcome <> 'ok' GROUP BY feed_id, good_polls
"""

SNAPSHOT_CHURN = f"""
WITH good AS (
    SELECT poll_id, feed_id,
           lag(poll_id) OVER (PARTITION BY feed_id ORDER BY polled_at, poll_id) AS previous_poll_id
    FROM ({CLASSIFIED_POLLS}) WHERE outcome = 'ok'),
seen AS MATERIALIZED (SELECT poll_id, {KEY} FROM ({STATE_NORMALIZE})),
counted AS (
    SELECT g.*, count(DISTINCT a.icao24) AS aircraft, count(DISTINCT b.icao24) AS stayed,
           count(DISTINCT b.icao24) FILTER (
               a.time_position IS NOT DISTINCT FROM b.time_position
               AND a.last_contact IS NOT DISTINCT FROM b.last_contact) AS repeated
    FROM good g LEFT JOIN seen a ON a.poll_id = g.poll_id
    LEFT JOIN seen b ON b.poll_id = g.previous_poll_id AND b.icao24 = a.icao24
    GROUP BY ALL)
SELECT c.poll_id, c.feed_id, c.previous_poll_id, c.aircraft, c.aircraft - c.stayed AS appeared,
       coalesce(p.aircraft, 0) - c.stayed AS vanished, c.repeated
FROM counted c LEFT JOIN counted p ON p.poll_id = c.previous_poll_id
"""

FEED_OVERLAP = f"""
SELECT feed_id, count(*) AS deliveries, count(DISTINCT ({KEY})) AS reports,
       count(DISTINCT ({KEY})) FILTER (feeds = 1) AS sole_reports,
       count(DISTINCT ({KEY})) FILTER (polled_at = earliest) AS first_reports
FROM (
    SELECT *, count(DISTINCT feed_id) OVER report AS feeds, min(polled_at) OVER report AS earliest
    FROM ({STATE_NORMALIZE}) JOIN (SELECT poll_id, feed_id FROM polls) USING (poll_id)
    WHERE {IS_VALID} WINDOW report AS (PARTITION BY {KEY}))
GROUP BY ALL
"""

CLEANING_FUNNEL = f"""
SELECT origin_country, {POLL_DATE} AS poll_date, count(*) AS raw_rows,
       count(*) FILTER (reason = 'missing_field') AS missing_field,
       count(*) FILTER (reason = 'bad_coordinates') AS bad_coordinates,
       count(*) FILTER (reason = 'negative_altitude') AS negative_altitude,
       count(*) FILTER (reason = 'bad_address') AS bad_address,
       count(*) FILTER (reason IS NULL AND copy_no > 1) AS duplicates,
       count(*) FILTER (reason IS NULL AND copy_no = 1) AS kept
FROM (
    SELECT *, row_number() OVER (PARTITION BY reason, {KEY} ORDER BY polled_at) AS copy_no
    FROM ({BRONZE_WITH_REJECTION_REASON}))
GROUP BY ALL
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in schemas.REPORT_VALUES
)

DUPLICATE_CONFLICTS = f"""
SELECT {KEY}, count(*) AS copies, count(DISTINCT struct_pack({REPORT_COLUMNS})) AS versions,
       concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM ({VALID_BRONZE}) GROUP BY {KEY} HAVING versions > 1
"""

_VALUES_MATCH = " AND ".join(
    f"b.{name} IS NOT DISTINCT FROM s.{name}" for name in schemas.REPORT_VALUES
)

LAYER_RECONCILIATION = f"""
SELECT {date_and_hour_of("coalesce(b.time_position, s.time_position)")},
       count(*) FILTER (s.icao24 IS NULL) AS only_bronze,
       count(*) FILTER (b.icao24 IS NULL) AS only_silver,
       count(*) FILTER (b.icao24 = s.icao24 AND {_VALUES_MATCH}) AS agreeing,
       count(*) FILTER (b.icao24 = s.icao24 AND NOT ({_VALUES_MATCH})) AS differing
FROM ({DEDUP_REPORTS}) b FULL JOIN silver_reports s
  ON b.icao24 = s.icao24 AND b.time_position = s.time_position
 AND b.last_contact IS NOT DISTINCT FROM s.last_contact
GROUP BY ALL
"""


def _column_profile_sql(name: str, spark_type: str) -> str:
    empty_checks = {
        "STRING": f"trim({name}, ' ') = ''",
        "ARRAY<INT>": f"len({name}) = 0",
    }
    numeric_expr = (
        finite_or_null(f"{name}::DOUBLE")
        if spark_type in ("INT", "BIGINT", "DOUBLE")
        else "NULL::DOUBLE"
    )
    return f"""
    SELECT {POLL_DATE} AS poll_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER ({f"isnan({name})" if spark_type == "DOUBLE" else "false"}) AS nan_count,
           count(*) FILTER ({empty_checks.get(spark_type, "false")}) AS empty_count,
           count(DISTINCT {name}) AS distinct_count,
           min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
    FROM bronze_reports GROUP BY poll_date"""


BRONZE_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(*column_ddl.split()) for column_ddl in schemas.REPORT.split(",")
)

INGESTION_LATENCY = f"""
SELECT {date_and_hour_of("stored_at")}, count(*) AS reports,
       quantile_disc(delay, 0.5) AS p50_lag, quantile_disc(delay, 0.95) AS p95_lag,
       quantile_disc(delay, 0.99) AS p99_lag, max(delay) AS max_lag,
       count(*) FILTER (delay > 300) AS late_reports
FROM (
    SELECT epoch_us(ingestion_timestamp) // 1000000 AS stored_at, stored_at - last_contact AS delay
    FROM silver_reports WHERE last_contact IS NOT NULL)
GROUP BY ALL
"""

GOLD_RESTATEMENTS = f"""
SELECT {date_and_hour_of("last_contact")}, count(*) AS reports,
       count(*) FILTER (stored_at < hour_end + 300) AS reports_at_close,
       count(DISTINCT stored_at // 300) FILTER (stored_at >= hour_end + 300) AS restatements,
       greatest(max(stored_at // 300 * 300 + 300 - hour_end), 0) AS settled_after
FROM (
    SELECT last_contact, epoch_us(ingestion_timestamp) // 1000000 AS stored_at,
           last_contact // 3600 * 3600 + 3600 AS hour_end
    FROM silver_reports WHERE last_contact IS NOT NULL)
GROUP BY ALL
"""

LATENESS_TRADEOFF = f"""
WITH deliveries AS (
    SELECT {KEY},
           max(time_position) FILTER (time_position <= epoch(polled_at) + 300) OVER earlier - time_position AS behind
    FROM ({VALID_BRONZE})
    WINDOW earlier AS (
        ORDER BY epoch_us(polled_at) // 10000000 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT lateness_seconds, count(*) FILTER (behind >= lateness_seconds) AS lost_reports,
       count(*) AS reports, lost_reports / reports AS lost_share
FROM (SELECT min(coalesce(behind, 0)) AS behind FROM deliveries GROUP BY {KEY}),
     (SELECT unnest([60, 300, 900, 3600, 21600, 86400]) AS lateness_seconds)
GROUP BY lateness_seconds
"""
