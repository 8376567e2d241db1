"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`frostline.queries.weather`."""

from frostline.queries.common_sql import READINGS_CTES

HOURLY_RESAMPLE = f"""
WITH {READINGS_CTES},
hours AS (
    SELECT station_id, date_trunc('hour', observed_at) AS hour_start, favg(temperature_celsius) AS temperature_celsius,
           count(*) AS readings
    FROM plausible GROUP BY station_id, hour_start),
holes AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER in_time) AS span,
           lead(temperature_celsius) OVER in_time AS next_celsius
    FROM hours WINDOW in_time AS (PARTITION BY station_id ORDER BY hour_start) QUALIFY span BETWEEN 2 AND 4)
SELECT * FROM hours
UNION ALL
SELECT station_id, hour_start + to_hours(step), (temperature_celsius * (span - step) + next_celsius * step) / span, 0
FROM (SELECT *, unnest(range(1, span)) AS step FROM holes)"""

DAILY_TEMP_RANGE = f"""
WITH {READINGS_CTES},
days AS (
    SELECT station_id, observed_at::DATE AS day, max(temperature_celsius) - min(temperature_celsius) AS spread
    FROM plausible GROUP BY station_id, day HAVING count(DISTINCT hour(observed_at)) >= 4)
SELECT station_id, month(day)::INT AS month, count(*) AS days, avg(spread) AS avg_range, max(spread) AS max_range
FROM days GROUP BY ALL"""

LIKE_FOR_LIKE_YOY = f"""
WITH {READINGS_CTES}
SELECT this.station_id, strftime(this.observed_date, '%Y-%m') AS date_month, count(*)::INT AS paired_days,
       avg(this.daily_avg) AS current_avg, avg(earlier.daily_avg) AS previous_avg, current_avg - previous_avg AS delta
FROM daily this JOIN daily earlier
    ON earlier.station_id = this.station_id AND year(earlier.observed_date) = year(this.observed_date) - 1
    AND strftime(earlier.observed_date, '%m-%d') = strftime(this.observed_date, '%m-%d')
GROUP BY this.station_id, date_month"""

ROLLING_DAILY_MEANS = f"""
WITH {READINGS_CTES}
SELECT *, avg(daily_avg) OVER last_7 AS avg_7d, (count(*) OVER last_7)::INT AS days_7d,
       avg(daily_avg) OVER last_30 AS avg_30d, (count(*) OVER last_30)::INT AS days_30d
FROM daily
WINDOW last_7 AS (PARTITION BY station_id ORDER BY observed_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY station_id ORDER BY observed_date RANGE INTERVAL 29 DAYS PRECEDING)"""

TEMPERATURE_SPELLS = f"""
WITH {READINGS_CTES},
extreme_days AS (
    SELECT station_id, observed_date, 'hot' AS kind, daily_max AS value FROM daily WHERE daily_max >= 30
    UNION ALL
    SELECT station_id, observed_date, 'cold', daily_min FROM daily WHERE daily_min <= -20),
spells AS (
    SELECT *, observed_date - (row_number() OVER (PARTITION BY station_id, kind ORDER BY observed_date))::INT AS spell
    FROM extreme_days)
SELECT station_id, kind, min(observed_date) AS first_date, max(observed_date) AS last_date, count(*)::INT AS days,
       first(value ORDER BY abs(value) DESC) AS peak_celsius,
       first(observed_date ORDER BY abs(value) DESC, observed_date) AS peak_date
FROM spells GROUP BY station_id, kind, spell HAVING count(*) >= 3"""

DEGREE_DAYS = f"""
WITH {READINGS_CTES},
months AS (
    SELECT station_id, strftime(observed_date, '%Y-%m') AS date_month, count(*)::INT AS days,
           fsum(greatest(18 - (daily_min + daily_max) / 2, 0)) AS heating,
           fsum(greatest((daily_min + daily_max) / 2 - 18, 0)) AS cooling
    FROM daily GROUP BY ALL)
SELECT *, sum(heating) OVER so_far AS heating_ytd, sum(cooling) OVER so_far AS cooling_ytd
FROM months WINDOW so_far AS (PARTITION BY station_id, date_month[1:4] ORDER BY date_month)"""

FROST_SEASON = f"""
WITH {READINGS_CTES}
SELECT station_id, year(observed_date)::INT AS year, count(*)::INT AS days_observed,
       (count(*) FILTER (daily_min < 0))::INT AS frost_days,
       max(observed_date) FILTER (daily_min < 0 AND month(observed_date) <= 6) AS last_spring_frost,
       min(observed_date) FILTER (daily_min < 0 AND month(observed_date) >= 7) AS first_autumn_frost,
       (first_autumn_frost - last_spring_frost - 1)::INT AS frost_free_days
FROM daily GROUP BY station_id, year"""

WEATHER_FREQUENCIES = """
WITH described AS (
    SELECT station_id, month(observed_at)::INT AS month,
           list_distinct([lower(trim(p, ' ')) FOR p IN string_split(weather, ',') IF trim(p, ' ') <> '']) AS conditions
    FROM observations WHERE observed_at IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY station_id, month) AS total FROM described WHERE len(conditions) > 0)
SELECT station_id, month, condition, count(*) AS reports, count(*) / total AS share
FROM (SELECT *, unnest(conditions) AS condition FROM counted) GROUP BY station_id, month, condition, total"""
