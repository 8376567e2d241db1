"""DuckDB SQL equivalents of the queries in :mod:`frostline.queries.monthly`."""

from frostline.queries.common_sql import (
    HISTORY_CTES,
    READINGS_CTES,
    mart,
    rounded_mean_sql,
)

_MART_CTES = mart("observations")

_REVISED_CTE = """
revised AS (
    SELECT * FROM extract_revisions QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY station_id, data_year)
    UNION ALL BY NAME
    SELECT * FROM observations ANTI JOIN extract_revisions USING (station_id, data_year))"""

MONTHLY_ROLLUP = f"""
WITH {_MART_CTES}
SELECT station_id, date_month[1:4]::INT AS year, date_month[6:7]::INT AS month,
       temperature_celsius_avg, temperature_celsius_min, temperature_celsius_max, date_month
FROM monthly"""

YOY_DELTA = f"""
WITH months AS ({MONTHLY_ROLLUP})
SELECT this.station_id, this.year, this.month, this.temperature_celsius_avg, earlier.year AS previous_year,
       this.temperature_celsius_avg - earlier.temperature_celsius_avg AS temperature_celsius_yoy_avg
FROM months this ASOF LEFT JOIN months earlier
    ON this.station_id = earlier.station_id AND this.month = earlier.month AND this.year > earlier.year"""

PUBLISH_MONTHLY_MART = f"""
WITH {_MART_CTES}
SELECT station_id, row_number() OVER (ORDER BY station_id::VARCHAR, date_month[6:7], date_month) AS row_no,
       * EXCLUDE (station_id)
FROM keyed_mart"""

AVG_TEMP_BY_STATION_YEAR = f"""
WITH {_MART_CTES}
SELECT station_name, date_month[1:4] AS year, {rounded_mean_sql("temperature_celsius_avg")} AS avg_temperature
FROM keyed_mart GROUP BY ALL"""

MONTHLY_TEMP_VARIATIONS = f"""
WITH {_MART_CTES}
SELECT station_name, date_month[6:7] AS month,
       {rounded_mean_sql("temperature_celsius_max - temperature_celsius_min")} AS avg_daily_variation
FROM keyed_mart GROUP BY ALL"""

YOY_TEMP_CHANGE = f"""
WITH {_MART_CTES}
SELECT station_name, date_month[6:7] AS month, {rounded_mean_sql("temperature_celsius_yoy_avg")} AS avg_yoy_change
FROM keyed_mart WHERE temperature_celsius_yoy_avg IS NOT NULL GROUP BY ALL"""

EXTREME_HIGH_TEMPS = f"""
WITH {_MART_CTES}
SELECT (row_number() OVER (ORDER BY temperature_celsius_max DESC, station_name NULLS FIRST, date_month))::INT AS row_no,
       station_name, date_month, temperature_celsius_max AS max_temperature
FROM keyed_mart QUALIFY row_no <= 10"""

EXTREME_LOW_TEMPS = f"""
WITH {_MART_CTES}
SELECT (row_number() OVER (ORDER BY temperature_celsius_min, station_name NULLS FIRST, date_month))::INT AS row_no,
       station_name, date_month, temperature_celsius_min AS min_temperature
FROM keyed_mart QUALIFY row_no <= 10"""

MAP_SHEET_ROLLUP = f"""
WITH {READINGS_CTES}, {mart("plausible")}
SELECT level, area, date_month, count(*) AS stations, avg(temperature_celsius_avg) AS temperature_celsius_avg,
       min(temperature_celsius_min) AS temperature_celsius_min, max(temperature_celsius_max) AS temperature_celsius_max
FROM (SELECT *, unnest(['sheet', 'region', 'all']) AS level, unnest([map, left(map, 3), NULL]) AS area FROM keyed_mart)
GROUP BY level, area, date_month"""

REPLACE_EXTRACTS = f"""
WITH {_REVISED_CTE}
SELECT station_id, data_year, fetched_at, count(*) AS record_count,
       min(observed_at) AS first_at, max(observed_at) AS last_at,
       count(*) FILTER (isfinite(temperature_celsius)) AS temperature_count,
       favg(temperature_celsius) FILTER (isfinite(temperature_celsius)) AS temperature_avg
FROM revised GROUP BY station_id, data_year, fetched_at"""

UPDATE_MONTHLY_FACTS = f"""
WITH {_REVISED_CTE}, {mart("revised")}
SELECT *, station_id IN (SELECT station_id FROM extract_revisions) AS refreshed FROM monthly"""

MERGE_MART_HISTORY = f"""
WITH {READINGS_CTES}, {HISTORY_CTES},
both_sides AS (
    SELECT climate_id, date_month, favg(temperature_celsius_avg) AS mean, min(temperature_celsius_min) AS low,
           max(temperature_celsius_max) AS high, 'kept' AS side
    FROM keyed_history
    WHERE isfinite(temperature_celsius_avg) AND isfinite(temperature_celsius_min) AND isfinite(temperature_celsius_max)
    GROUP BY ALL
    UNION ALL
    SELECT climate_id, strftime(observed_at, '%Y-%m'), favg(temperature_celsius), min(temperature_celsius),
           max(temperature_celsius), 'inserted'
    FROM usable JOIN station_map USING (station_id) WHERE climate_id IS NOT NULL GROUP BY ALL),
merged AS (
    SELECT *, if(count(*) OVER key = 2, 'updated', side) AS action FROM both_sides
    WINDOW key AS (PARTITION BY climate_id, date_month) QUALIFY side = min(side) OVER key)
SELECT climate_id, date_month, mean AS temperature_celsius_avg, low AS temperature_celsius_min,
       high AS temperature_celsius_max,
       mean - lag(mean) OVER (PARTITION BY climate_id, date_month[6:7] ORDER BY date_month)
           AS temperature_celsius_yoy_avg,
       action
FROM merged"""
