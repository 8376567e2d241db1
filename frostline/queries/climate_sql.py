"""DuckDB reference SQL for the queries in :mod:`frostline.queries.climate` that have exact results."""

from frostline.queries.common_sql import HISTORY_CTES, READINGS_CTES

MONTHLY_ANOMALIES = f"""
WITH {READINGS_CTES}, {HISTORY_CTES},
recent AS (
    SELECT station_id, strftime(observed_at, '%Y-%m') AS date_month, month(observed_at) AS month,
           favg(temperature_celsius) AS temperature_celsius_avg
    FROM plausible GROUP BY ALL),
normals AS (
    SELECT climate_id, month, count(*) AS n, if(n >= 5, avg(value), NULL) AS normal,
           if(n >= 5, stddev_samp(value), NULL) AS normal_sd
    FROM place_months GROUP BY climate_id, month)
SELECT station_id, date_month, temperature_celsius_avg, coalesce(n, 0)::INT AS baseline_years, normal,
       temperature_celsius_avg - normal AS anomaly, normal_sd
FROM recent LEFT JOIN station_map USING (station_id) LEFT JOIN normals USING (climate_id, month)"""

WARMING_TREND = f"""
WITH {HISTORY_CTES},
yearly AS (
    SELECT climate_id, year, avg(anomaly) AS value FROM anomalies GROUP BY climate_id, year HAVING count(*) >= 10),
medians AS (
    SELECT late.climate_id, median((late.value - early.value) / (late.year - early.year)) AS slope
    FROM yearly late JOIN yearly early ON early.climate_id = late.climate_id AND early.year < late.year GROUP BY ALL)
SELECT climate_id, count(*)::INT AS years, min(year) AS first_year, max(year) AS last_year,
       10 * regr_slope(value, year) AS slope_per_decade, 10 * slope AS median_slope_per_decade
FROM yearly JOIN medians USING (climate_id) GROUP BY climate_id, slope HAVING count(*) >= 5"""

GRIDDED_ANOMALIES = f"""
WITH {HISTORY_CTES},
cells AS (
    SELECT date_month, (floor(latitude / 5) * 5)::INT AS cell_lat, (floor(longitude / 5) * 5)::INT AS cell_lon,
           count(*) AS places, avg(anomaly) AS cell_anomaly
    FROM anomalies JOIN places USING (climate_id)
    WHERE baseline_years >= 5 AND latitude >= -90 AND latitude < 90 AND longitude >= -180 AND longitude < 180
    GROUP BY ALL)
SELECT *, sum(cell_anomaly * cos(radians(cell_lat + 2.5))) OVER same_month
          / sum(cos(radians(cell_lat + 2.5))) OVER same_month AS network_anomaly
FROM cells WINDOW same_month AS (PARTITION BY date_month)"""

LEVEL_SHIFTS = f"""
WITH RECURSIVE {HISTORY_CTES},
segments AS (
    SELECT DISTINCT climate_id, '0' AS low, 'z' AS high, NULL::VARCHAR AS date_month, 0 AS depth,
           NULL::DOUBLE AS shift, NULL::DOUBLE AS score
    FROM anomalies
    UNION ALL
    SELECT climate_id, unnest([low, date_month]), unnest([date_month, high]), date_month, depth + 1, shift, score
    FROM (
        SELECT *, round(shift * shift * m * n / (m + n), 6) AS score
        FROM (SELECT s.climate_id, low, high, depth, a.date_month,
                     count(*) OVER earlier AS m, count(*) OVER later AS n,
                     avg(anomaly) OVER later - avg(anomaly) OVER earlier AS shift
              FROM segments s JOIN anomalies a
                  ON a.climate_id = s.climate_id AND a.date_month >= low AND a.date_month < high
              WINDOW earlier AS (PARTITION BY s.climate_id, low ORDER BY a.date_month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     later AS (PARTITION BY s.climate_id, low ORDER BY a.date_month
                               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
        WHERE m >= 24 AND n >= 24
        QUALIFY row_number() OVER (PARTITION BY climate_id, low ORDER BY score DESC, date_month) = 1)
    WHERE score > 16)
SELECT climate_id, date_month, depth, shift, score FROM segments WHERE low = date_month"""
