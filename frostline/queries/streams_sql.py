"""DuckDB SQL equivalents of the final output tables of :mod:`frostline.queries.streams`."""

from frostline.queries.common_sql import (
    HISTORY_CTES,
    READINGS_CTES,
    csv,
    extract_files_sql,
    mart,
)

REFRESH_MART_ON_ARRIVAL = f"""
WITH successes AS (
    SELECT DISTINCT station_id, data_year, run_date, attempt, body FROM fetch_responses
    WHERE attempt BETWEEN 1 AND 3 AND http_status BETWEEN 200 AND 399),
{csv("version", "successes", "body")},
newest AS (
    SELECT * FROM version_lines
    QUALIFY rank() OVER (PARTITION BY station_id, data_year ORDER BY run_date DESC, attempt) = 1),
{mart("newest")}
SELECT * FROM keyed_mart"""

STREAM_FILE_ROLLUP = f"""
WITH {csv("file", extract_files_sql("raw_files"), "csv_text")}
SELECT station_id, strftime(observed_at, '%Y-%m') AS date_month, count(DISTINCT file_name) AS files,
       count(*) AS readings, favg(temperature_celsius) AS temperature_celsius_avg,
       min(temperature_celsius) AS temperature_celsius_min, max(temperature_celsius) AS temperature_celsius_max
FROM file_lines WHERE observed_at IS NOT NULL AND temperature_celsius IS NOT NULL GROUP BY station_id, date_month"""

STREAM_QUALITY_PROFILE = """
SELECT station_id, data_year, count(*) AS record_count,
       count(*) FILTER (temperature_celsius IS NULL OR isnan(temperature_celsius)) AS null_temperatures,
       coalesce(max(day) - min(day) + 1 - count(DISTINCT day), 0) AS missing_days,
       favg(value) - 3 * stddev_samp(value) AS lower_bound, favg(value) + 3 * stddev_samp(value) AS upper_bound
FROM (SELECT *, observed_at::DATE AS day, if(isfinite(temperature_celsius), temperature_celsius, NULL) AS value
      FROM observations)
GROUP BY station_id, data_year"""

STREAM_DAILY_SUMMARY = f"""
WITH {READINGS_CTES}
SELECT station_id, observed_at::DATE AS observed_date, count(*) FILTER (NOT late) AS readings,
       count(*) FILTER (late) AS late_readings, favg(temperature_celsius) FILTER (NOT late) AS temperature_celsius_avg,
       min(temperature_celsius) FILTER (NOT late) AS temperature_celsius_min,
       max(temperature_celsius) FILTER (NOT late) AS temperature_celsius_max
FROM (SELECT *, received_at > observed_at + INTERVAL 48 HOURS AS late FROM usable) GROUP BY station_id, observed_date"""

STREAM_DEDUPE = f"WITH {READINGS_CTES} SELECT DISTINCT station_id, observed_at, temperature_celsius FROM usable"

STREAM_RECORD_ALERTS = f"""
WITH {READINGS_CTES}, {HISTORY_CTES},
records AS (
    SELECT climate_id, date_month[6:7] AS month,
           max(temperature_celsius_max) AS high, min(temperature_celsius_min) AS low
    FROM keyed_history WHERE isfinite(temperature_celsius_min) AND isfinite(temperature_celsius_max)
    GROUP BY climate_id, month HAVING count(DISTINCT date_month) >= 10)
SELECT station_id, climate_id, observed_at, temperature_celsius, if(temperature_celsius > high, 'high', 'low') AS kind,
       if(kind = 'high', high, low) AS record_celsius
FROM plausible JOIN station_map USING (station_id) JOIN records USING (climate_id)
WHERE month = strftime(observed_at, '%m') AND (temperature_celsius > high OR temperature_celsius < low)"""

STREAM_STATION_SESSIONS = """
WITH marked AS (
    SELECT station_id, observed_at,
           observed_at > lag(observed_at) OVER in_time + INTERVAL 36 HOURS AS starts
    FROM observations WHERE observed_at IS NOT NULL WINDOW in_time AS (PARTITION BY station_id ORDER BY observed_at))
SELECT station_id, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS readings
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_id ORDER BY observed_at) AS period FROM marked)
GROUP BY station_id, period"""
