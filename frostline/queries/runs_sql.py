"""DuckDB SQL equivalents of the queries in :mod:`frostline.queries.runs`."""

from frostline.queries import files_sql
from frostline.queries.common_sql import (
    DOWNLOADS_CTES,
    csv,
    extract_files_sql,
    mart,
    reports,
)

_LANDED_MART_CTES = (
    f"{csv('file', extract_files_sql('raw_files'), 'csv_text')}, {mart('file_lines')}"
)

_FILE_VERSIONS_CTE = """
file_versions AS (
    SELECT file_name, csv_text, '-infinity'::DATE AS since FROM raw_files
    UNION ALL
    SELECT concat('station_', station_id, '_', data_year, '.csv'), body, run_date FROM landings)"""

# Snapshots of the landing directory, the mart and the reports after each run.
_RUN_SNAPSHOTS_CTES = f"""
{_FILE_VERSIONS_CTE},
gates AS (
    SELECT run_date, count(station_id) AS landed,
           if(landed > 0, 'run_transformation', 'skip_transformation') AS decision
    FROM runs LEFT JOIN landings USING (run_date) GROUP BY run_date),
rebuilt AS (SELECT run_date FROM runs WHERE run_date >= (SELECT min(run_date) FROM landings)),
folders AS (
    SELECT run_date, file_name, csv_text FROM rebuilt JOIN file_versions ON since <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, file_name ORDER BY since DESC) = 1),
{csv("file", extract_files_sql("folders"), "csv_text")},
{mart("file_lines", "run_date")},
marts AS (
    SELECT * FROM keyed_mart
    UNION ALL BY NAME
    SELECT unnest((SELECT list(run_date) FROM runs ANTI JOIN rebuilt USING (run_date))) AS run_date, *
    FROM mart_history),
{reports("marts", "run_date")}"""

BUILD_MART = f"""
WITH {_LANDED_MART_CTES}
SELECT station_name, climate_id, latitude, longitude, date_month, feature_id, map, COLUMNS('temperature_celsius_.*')
FROM monthly JOIN ({files_sql.LOAD_PLACE_DIMENSION}) ON problem IS NULL"""

PAIRED_MART_REPORTS = (
    f"WITH paired AS ({BUILD_MART}), {reports('paired')} SELECT * FROM report_rows"
)

BUILD_MART_KEYED = f"WITH {_LANDED_MART_CTES} SELECT * FROM keyed_mart"

ANALYZE_MART = f"WITH {reports('mart_history')} SELECT * FROM report_rows"

EXTRACT_AND_TRANSFORM = f"""
WITH {DOWNLOADS_CTES}, {_FILE_VERSIONS_CTE},
folder AS (SELECT * FROM file_versions QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY since DESC) = 1),
{csv("file", extract_files_sql("folder"), "csv_text")}, {mart("file_lines")}
SELECT * FROM keyed_mart"""

GATED_DAILY_RUN = f"""
WITH latest_run AS (SELECT * FROM fetch_responses QUALIFY run_date = max(run_date) OVER ())
SELECT * FROM (
    WITH fetch_responses AS (SELECT * FROM latest_run), {DOWNLOADS_CTES}, {_RUN_SNAPSHOTS_CTES}
    SELECT decision, report, row_no, station_name, period, value FROM gates JOIN report_rows USING (run_date))"""

SUCCESSIVE_DAILY_RUNS = f"""
WITH {DOWNLOADS_CTES}, {_RUN_SNAPSHOTS_CTES},
sizes AS (
    SELECT run_date, count(*) AS n, favg(temperature_celsius_avg) FILTER (isfinite(temperature_celsius_avg)) AS mean_avg
    FROM marts GROUP BY run_date)
SELECT run_date, landed, decision, coalesce(n, 0) AS mart_rows, mean_avg,
       (SELECT count(*) FROM report_rows WHERE report_rows.run_date = gates.run_date) AS report_rows
FROM gates LEFT JOIN sizes USING (run_date)"""
