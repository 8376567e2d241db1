"""DuckDB SQL equivalents of the queries in :mod:`frostline.queries.quality`."""

from frostline.queries.common_sql import HISTORY_CTES, READINGS_CTES

TEMPERATURE_OUTLIERS = """
SELECT station_id, data_year, observed_at, temperature_celsius,
       favg(temperature_celsius) OVER extract - 3 * stddev_samp(temperature_celsius) OVER extract AS lower_bound,
       favg(temperature_celsius) OVER extract + 3 * stddev_samp(temperature_celsius) OVER extract AS upper_bound
FROM observations WHERE isfinite(temperature_celsius)
WINDOW extract AS (PARTITION BY station_id, data_year)
QUALIFY temperature_celsius NOT BETWEEN lower_bound - 1e-11 AND upper_bound + 1e-11"""

QUALITY_PROFILE = f"""
WITH counts AS (
    SELECT station_id, data_year, count(*) AS record_count,
           sum(len([m FOR m IN [temperature_celsius, dew_point_celsius, humidity_pct, wind_dir_10deg, wind_kmh,
                                visibility_km, pressure_kpa] IF m IS NULL OR isnan(m)])
               + (observed_at IS NULL)::INT + (weather IS NULL)::INT)::BIGINT AS null_cells,
           count(*) FILTER (observed_at IS NULL) AS null_times,
           count(*) FILTER (temperature_celsius IS NULL OR isnan(temperature_celsius)) AS null_temperatures,
           min(observed_at::DATE) AS first_date, max(observed_at::DATE) AS last_date,
           coalesce(last_date - first_date + 1 - count(DISTINCT observed_at::DATE), 0) AS missing_days
    FROM observations GROUP BY station_id, data_year),
outliers AS (SELECT station_id, data_year, count(*) AS n FROM ({TEMPERATURE_OUTLIERS}) GROUP BY ALL)
SELECT station_id, data_year, concat('station_', station_id, '_', data_year) AS extract_key,
       counts.* EXCLUDE (station_id, data_year), coalesce(n, 0) AS temperature_outliers
FROM counts LEFT JOIN outliers USING (station_id, data_year)"""

QUALITY_FINDINGS = f"""
SELECT station_id, data_year, finding, occurrences, station_name
FROM (SELECT station_id, data_year, unnest(['null_values', 'missing_days', 'temperature_outliers']) AS finding,
             unnest([null_cells, missing_days, temperature_outliers]) AS occurrences
      FROM ({QUALITY_PROFILE}))
LEFT JOIN station_map USING (station_id) LEFT JOIN places USING (climate_id)
WHERE occurrences > 0"""

MISSING_DAYS = """
SELECT station_id, data_year,
       unnest(generate_series(min(observed_at::DATE), max(observed_at::DATE), INTERVAL 1 DAY))::DATE AS missing_date
FROM observations GROUP BY station_id, data_year
EXCEPT
SELECT station_id, data_year, observed_at::DATE FROM observations"""

ITERATIVE_OUTLIER_CLIPPING = """
WITH RECURSIVE passes AS (
    SELECT station_id, data_year, 0 AS rounds, count(*) AS total, list(temperature_celsius) AS kept
    FROM observations WHERE isfinite(temperature_celsius) GROUP BY station_id, data_year
    UNION ALL
    SELECT station_id, data_year, rounds + 1, total, inside
    FROM (SELECT *, [v FOR v IN kept IF abs(v - centre) <= reach] AS inside
          FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_samp(kept) + 1e-11 AS reach
                FROM passes WHERE len(kept) > 1))
    WHERE len(inside) < len(kept))
SELECT station_id, data_year, rounds, len(passes.kept) AS kept, total - len(passes.kept) AS removed,
       list_avg(passes.kept) AS kept_avg, list_min(passes.kept) AS kept_min, list_max(passes.kept) AS kept_max
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY station_id, data_year)"""

MONTHLY_COMPLETENESS = f"""
WITH {READINGS_CTES},
calendar AS (
    SELECT station_id, data_year,
           unnest(range(make_date(data_year, 1, 1), make_date(data_year + 1, 1, 1), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT station_id, data_year FROM observations WHERE data_year BETWEEN 1900 AND 2100)),
covered AS (
    SELECT station_id, data_year, observed_at::DATE AS day, count(DISTINCT hour(observed_at)) AS hours
    FROM usable GROUP BY ALL),
stretches AS (
    SELECT station_id, data_year, month, stretch, count(hours) AS days, sum(hours) AS hours,
           count(*) - count(hours) AS gap
    FROM (SELECT *, month(day)::INT AS month,
                 count(hours) OVER (PARTITION BY station_id, data_year ORDER BY day) AS stretch
          FROM calendar LEFT JOIN covered USING (station_id, data_year, day))
    GROUP BY station_id, data_year, month, stretch)
SELECT station_id, data_year, month, sum(days)::INT AS days_covered, coalesce(sum(hours), 0)::INT AS hours_covered,
       sum(gap)::INT AS days_missing, max(gap)::INT AS longest_gap_days
FROM stretches GROUP BY station_id, data_year, month"""

VALIDATE_READINGS = """
WITH judged AS (
    SELECT station_id, data_year, [
        observed_at IS NULL,
        year(observed_at) <> data_year,
        NOT isnan(temperature_celsius) AND (temperature_celsius < -90 OR temperature_celsius > 60),
        isfinite(temperature_celsius) AND isfinite(dew_point_celsius) AND dew_point_celsius > temperature_celsius,
        humidity_pct < 0 OR humidity_pct > 100,
        wind_kmh < 0 OR wind_dir_10deg < 0 OR wind_dir_10deg > 36] AS breaks
    FROM observations)
SELECT station_id, data_year, count(*) FILTER (NOT list_contains(breaks, true)) AS accepted,
       count(*) FILTER (list_contains(breaks, true)) AS rejected,
       count(*) FILTER (breaks[1]) AS no_time, count(*) FILTER (breaks[2]) AS wrong_year,
       count(*) FILTER (breaks[3]) AS bad_temperature, count(*) FILTER (breaks[4]) AS dew_above_temperature,
       count(*) FILTER (breaks[5]) AS bad_humidity, count(*) FILTER (breaks[6]) AS bad_wind
FROM judged GROUP BY station_id, data_year"""

DEDUPE_READINGS = """
SELECT station_id, observed_at, received_at, value AS temperature_celsius, count(*) OVER reading AS deliveries,
       count(DISTINCT value) OVER reading AS distinct_temperatures
FROM (SELECT *, if(isfinite(temperature_celsius), temperature_celsius, NULL) AS value FROM observations)
WHERE observed_at IS NOT NULL
WINDOW reading AS (PARTITION BY station_id, observed_at)
QUALIFY row_number() OVER (reading ORDER BY received_at DESC, value DESC NULLS LAST) = 1"""

CLEANED_MONTHLY_ROLLUP = f"""
WITH {READINGS_CTES},
raw AS (
    SELECT station_id, strftime(observed_at, '%Y-%m') AS date_month, count(*) AS raw_count,
           favg(temperature_celsius) AS raw_avg
    FROM usable GROUP BY ALL),
clean AS (
    SELECT station_id, strftime(observed_at, '%Y-%m') AS date_month, temperature_celsius AS value
    FROM ({DEDUPE_READINGS}) WHERE temperature_celsius BETWEEN -90 AND 60
    WINDOW same_month AS (PARTITION BY station_id, date_month)
    QUALIFY abs(value - avg(value) OVER same_month) <= 3 * coalesce(stddev_samp(value) OVER same_month, 0) + 1e-11)
SELECT station_id, date_month, raw_count, raw_avg, count(value) AS clean_count, favg(value) AS clean_avg,
       min(value) AS clean_min, max(value) AS clean_max
FROM raw LEFT JOIN clean USING (station_id, date_month) GROUP BY ALL"""

REPORTING_GAPS = """
WITH intervals AS (
    SELECT station_id, lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS last_before,
           observed_at AS first_after, (epoch_us(first_after) - epoch_us(last_before)) / 3.6e9 AS gap_hours
    FROM (SELECT DISTINCT station_id, observed_at FROM observations WHERE observed_at IS NOT NULL))
SELECT *, quantile_disc(gap_hours, 0.5) OVER (PARTITION BY station_id) AS cadence_hours
FROM intervals QUALIFY gap_hours > 1 AND gap_hours >= 2 * cadence_hours"""

TEMPERATURE_SPIKES = f"""
WITH {READINGS_CTES}
SELECT *, lag(temperature_celsius) OVER in_time AS previous_celsius,
       lead(temperature_celsius) OVER in_time AS next_celsius
FROM points WINDOW in_time AS (PARTITION BY station_id ORDER BY observed_at)
QUALIFY lag(observed_at) OVER in_time >= observed_at - INTERVAL 24 HOURS
    AND lead(observed_at) OVER in_time <= observed_at + INTERVAL 24 HOURS
    AND (round(temperature_celsius - greatest(previous_celsius, next_celsius), 6) > 10
         OR round(least(previous_celsius, next_celsius) - temperature_celsius, 6) > 10)"""

STUCK_SENSOR_RUNS = f"""
WITH {READINGS_CTES},
marked AS (
    SELECT *, temperature_celsius = lag(temperature_celsius) OVER in_time
              AND lag(observed_at) OVER in_time >= observed_at - INTERVAL 24 HOURS AS continues
    FROM points WINDOW in_time AS (PARTITION BY station_id ORDER BY observed_at)),
runs AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY station_id ORDER BY observed_at) AS run
    FROM marked)
SELECT station_id, min(observed_at) AS first_at, max(observed_at) AS last_at, temperature_celsius, count(*) AS points
FROM runs GROUP BY station_id, run, temperature_celsius
HAVING count(*) >= 6 AND last_at >= first_at + INTERVAL 5 HOURS"""

COPIED_MONTHS = f"""
WITH {READINGS_CTES},
sets AS (
    SELECT station_id, strftime(observed_at, '%Y-%m') AS date_month,
           list_sort(list(DISTINCT {{time: observed_at, value: temperature_celsius}})) AS members
    FROM usable GROUP BY ALL)
SELECT station_id, date_month, len(members) AS pairs, count(*) OVER alike AS stations,
       min(station_id) OVER alike AS first_station_id
FROM sets WHERE len(members) >= 20 WINDOW alike AS (PARTITION BY members) QUALIFY stations > 1"""

REVISION_DIFF = """
WITH versions AS (
    SELECT *, lag(fetched_at, 1, '-infinity') OVER (PARTITION BY station_id, data_year ORDER BY fetched_at) AS previous
    FROM (SELECT DISTINCT station_id, data_year, fetched_at FROM extract_revisions)),
times AS (
    SELECT station_id, data_year, coalesce(fetched_at, '-infinity') AS version, observed_at,
           coalesce(max(temperature_celsius) FILTER (isfinite(temperature_celsius)), 'nan') AS value
    FROM (SELECT * FROM extract_revisions UNION ALL BY NAME SELECT * FROM observations)
    WHERE observed_at IS NOT NULL GROUP BY station_id, data_year, fetched_at, observed_at),
sides AS (SELECT * FROM versions JOIN times USING (station_id, data_year)),
compared AS (
    SELECT station_id, data_year, fetched_at, n.value AS new_value, o.value AS old_value
    FROM (SELECT * FROM sides WHERE version = fetched_at) n
    FULL JOIN (SELECT * FROM sides WHERE version = previous) o USING (station_id, data_year, fetched_at, observed_at))
SELECT station_id, data_year, fetched_at,
       count(new_value) FILTER (old_value IS NULL) AS added, count(old_value) FILTER (new_value IS NULL) AS removed,
       count(*) FILTER (new_value <> old_value) AS changed, count(*) FILTER (new_value = old_value) AS unchanged,
       max(abs(new_value - old_value)) FILTER (isfinite(new_value - old_value)) AS largest_change
FROM versions LEFT JOIN compared USING (station_id, data_year, fetched_at) GROUP BY station_id, data_year, fetched_at"""

STATION_MAP_AUDIT = """
WITH activity AS (
    SELECT station_id, count(*) AS n, max(observed_at) AS last_observed_at FROM observations GROUP BY ALL),
listed AS (
    SELECT station_id, m.climate_id,
           CASE WHEN m.climate_id IS NULL THEN 'unmapped' WHEN places.climate_id IS NULL THEN 'unknown_place'
                WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN 'ok' ELSE 'bad_coordinates' END AS status,
           count(m.climate_id) OVER (PARTITION BY m.climate_id) AS tenants
    FROM station_map m LEFT JOIN places ON places.climate_id = m.climate_id)
SELECT station_id, climate_id, coalesce(status, 'unlisted') AS status, coalesce(n, 0) AS record_count,
       last_observed_at, greatest(tenants - 1, 0) AS shares_with
FROM listed FULL JOIN activity USING (station_id)"""

MART_AUDIT = f"""
WITH {HISTORY_CTES},
stale AS (
    SELECT this.climate_id, count(*) AS n
    FROM keyed_history this ASOF JOIN place_months earlier
        ON this.climate_id = earlier.climate_id AND this.date_month[6:7] = earlier.date_month[6:7]
        AND this.date_month > earlier.date_month
    WHERE isfinite(temperature_celsius_avg)
      AND (abs(temperature_celsius_yoy_avg - (temperature_celsius_avg - earlier.value)) <= 0.000001) IS NOT TRUE
    GROUP BY ALL)
SELECT climate_id, count(*) AS row_count, count(*) - count(DISTINCT date_month) AS surplus_rows,
       count(*) - count(station_name) AS unnamed_rows,
       count(*) FILTER (NOT (isfinite(temperature_celsius_min) AND isfinite(temperature_celsius_max)
           AND temperature_celsius_avg BETWEEN temperature_celsius_min AND temperature_celsius_max)) AS disordered_rows,
       if(climate_id IS NULL, NULL, coalesce(n, 0)) AS stale_deltas
FROM mart_history LEFT JOIN stale USING (climate_id) GROUP BY climate_id, n"""
