"""DuckDB reference SQL for the queries in :mod:`frostline.queries.downloads`."""

from frostline.queries.common_sql import (
    DOWNLOADS_CTES,
    field,
    mart,
    parse_number_sql,
    text,
    text_profile_sql,
)

REQUEST_MANIFEST = f"""
WITH {DOWNLOADS_CTES}
SELECT *, 1 AS month, concat('station_', station_id, '_', data_year) AS extract_key,
       concat('https://stations.example/bulk?format=csv&stationID=', station_id, '&Year=', data_year,
              '&Month=1&Day=1&time=LST&timeframe=1&submit=Download%2BData') AS url
FROM expected"""

FETCH_WITH_RETRY = f"""
WITH {DOWNLOADS_CTES},
log AS (
    SELECT DISTINCT run_date, station_id, data_year, attempt AS attempts, http_status, error_text FROM fetch_responses),
played AS (
    SELECT run_date, station_id, data_year, if(attempt IS NULL, 'failed', 'ok') AS status,
           coalesce(attempt, 3) AS attempts, strlen(body) AS body_bytes
    FROM (SELECT DISTINCT run_date, station_id, data_year FROM log)
    LEFT JOIN payloads USING (run_date, station_id, data_year))
SELECT run_date, station_id, data_year, status, attempts, [0, 2, 6][attempts] AS waited_seconds,
       http_status, error_text, body_bytes
FROM played LEFT JOIN log USING (run_date, station_id, data_year, attempts)"""

DECODE_PAYLOADS = f"""
WITH {DOWNLOADS_CTES}
SELECT run_date, station_id, data_year, line_no, observed_at, temperature_celsius,
       {parse_number_sql(field("Dew Point Temp (°C)"))} AS dew_point_celsius,
       {parse_number_sql(field("Rel Hum (%)"))} AS humidity_pct, {text(field("Weather"))} AS weather
FROM payload_lines"""

INGEST_EXTRACTS = f"""
WITH {DOWNLOADS_CTES},
final AS (SELECT station_id, data_year, max(run_date) AS run_date FROM landings GROUP BY ALL)
{text_profile_sql("final", "payload_lines", "station_id, data_year, run_date")}"""

TRACK_RUN_FINDINGS = f"""
WITH {DOWNLOADS_CTES},
versions AS (SELECT run_date, station_id, data_year FROM landings),
profiles AS ({text_profile_sql("versions", "payload_lines", "run_date, station_id, data_year")}),
counts AS (
    SELECT run_date, station_id, data_year, unnest(['null_values', 'missing_days', 'temperature_outliers']) AS finding,
           unnest([null_cells, missing_days, temperature_outliers]) AS occurrences
    FROM profiles)
SELECT *, lag(occurrences) OVER (PARTITION BY station_id, data_year, finding ORDER BY run_date) AS previous_occurrences,
       if(occurrences = 0, 'resolved', if(previous_occurrences > 0, 'open', 'new')) AS status
FROM counts QUALIFY occurrences > 0 OR previous_occurrences > 0"""

MART_VERSION_HISTORY = f"""
WITH RECURSIVE {DOWNLOADS_CTES},
turns AS (SELECT run_date AS day, row_number() OVER (ORDER BY run_date) AS turn FROM runs),
in_force AS (
    SELECT turn, station_id, data_year, max(run_date) AS run_date
    FROM turns JOIN landings ON run_date <= day GROUP BY turn, station_id, data_year),
{mart("in_force JOIN payload_lines USING (run_date, station_id, data_year)", "turn")},
states AS (
    SELECT station_id, date_month, turn, day, [*COLUMNS('temperature_celsius_.*')] AS figures
    FROM (SELECT DISTINCT station_id, date_month FROM monthly) CROSS JOIN turns
    LEFT JOIN monthly USING (station_id, date_month, turn)),
walk AS (
    SELECT * FROM states WHERE turn = 1
    UNION ALL
    SELECT station_id, date_month, turn, if(same, since, day), if(same, held, figures)
    FROM (SELECT states.*, walk.day AS since, walk.figures AS held,
                 list_bool_and([coalesce(abs(pair[1] - pair[2]) <= 0.000001, pair[1] IS NOT DISTINCT FROM pair[2])
                                FOR pair IN list_zip(walk.figures, states.figures)]) AS same
          FROM walk JOIN states USING (station_id, date_month) WHERE states.turn = walk.turn + 1))
SELECT station_id, date_month, day AS valid_from,
       lead(day) OVER (PARTITION BY station_id, date_month ORDER BY day) AS valid_to,
       figures[1] AS temperature_celsius_avg, figures[2] AS temperature_celsius_min,
       figures[3] AS temperature_celsius_max, figures[4] AS temperature_celsius_yoy_avg
FROM (SELECT DISTINCT * EXCLUDE (turn) FROM walk) QUALIFY figures[1] IS NOT NULL"""

RESUME_STOPPED_RUN = f"""
WITH {DOWNLOADS_CTES},
stopped AS (
    SELECT station_id, data_year, list(DISTINCT attempt) AS used, bool_or(http_status BETWEEN 200 AND 399) AS succeeded
    FROM fetch_responses WHERE attempt BETWEEN 1 AND 3 AND run_date = (SELECT max(run_date) FROM runs) GROUP BY ALL),
earlier AS (
    SELECT station_id, data_year, max(run_date) AS last_success_run
    FROM payloads WHERE run_date < (SELECT max(run_date) FROM runs) GROUP BY ALL)
SELECT station_id, data_year, len(coalesce(used, []))::INT AS attempts_used,
       [a FOR a IN [1, 2, 3] IF NOT list_contains(coalesce(used, []), a)][1] AS next_attempt, last_success_run
FROM expected LEFT JOIN stopped USING (station_id, data_year) LEFT JOIN earlier USING (station_id, data_year)
WHERE succeeded IS NOT TRUE AND attempts_used < 3"""

EXTRACT_COVERAGE = f"""
WITH {DOWNLOADS_CTES},
grid AS (SELECT unnest((SELECT list(run_date) FROM runs)) AS run_date, * FROM expected),
logged AS (SELECT DISTINCT run_date, station_id, data_year, true AS requested FROM fetch_responses),
changes AS (
    SELECT run_date, station_id, data_year,
           body IS DISTINCT FROM lag(body) OVER (PARTITION BY station_id, data_year ORDER BY run_date) AS changed
    FROM landings)
SELECT run_date, station_id, data_year,
       CASE WHEN requested IS NULL THEN 'not_requested' WHEN state IS NULL THEN 'failed'
            WHEN state = 'broken' THEN 'broken' WHEN changed IS NULL THEN 'empty' ELSE 'landed' END AS outcome,
       changed IS NOT NULL AS present,
       max(run_date) FILTER (changed IS NOT NULL)
           OVER (PARTITION BY station_id, data_year ORDER BY run_date) AS last_landed_run,
       changed
FROM grid
LEFT JOIN logged USING (run_date, station_id, data_year)
LEFT JOIN payload_texts USING (run_date, station_id, data_year)
LEFT JOIN changes USING (run_date, station_id, data_year)"""

QUALITY_GATE = f"""
WITH {DOWNLOADS_CTES}
SELECT run_date, (SELECT count(*) FROM expected) AS expected, count(station_id) AS landed,
       coalesce(sum(data_lines), 0)::BIGINT AS record_count,
       if(count(station_id) > 0, 'run_transformation', 'skip_transformation') AS decision
FROM runs LEFT JOIN landings USING (run_date) GROUP BY run_date"""
