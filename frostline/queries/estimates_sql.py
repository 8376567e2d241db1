"""DuckDB reference SQL for the query in :mod:`frostline.queries.estimates` that has an exact result."""

from frostline.queries.common_sql import READINGS_CTES

# Least squares via successive simple regressions: the sine term is first orthogonalized against the cosine term.
SEASONAL_CYCLE_FIT = f"""
WITH {READINGS_CTES},
waves AS (
    SELECT station_id, daily_avg AS y, 2 * pi() * dayofyear(observed_date) / 365.25 AS w, cos(w) AS c, sin(w) AS s
    FROM daily QUALIFY count(DISTINCT month(observed_date)) OVER (PARTITION BY station_id) = 12),
overlap AS (SELECT station_id, regr_slope(s, c) AS shared FROM waves GROUP BY ALL),
sines AS (SELECT station_id, regr_slope(y, s - shared * c) AS sin_term FROM waves NATURAL JOIN overlap GROUP BY ALL),
fits AS (
    SELECT station_id, regr_intercept(y - sin_term * s, c) AS level,
           regr_slope(y - sin_term * s, c) AS cos_term, sin_term
    FROM waves NATURAL JOIN sines GROUP BY station_id, sin_term)
SELECT station_id, count(*) AS days, level, cos_term, sin_term, sqrt(cos_term ** 2 + sin_term ** 2) AS amplitude,
       sqrt(avg((y - level - cos_term * c - sin_term * s) ** 2)) AS rmse
FROM waves NATURAL JOIN fits GROUP BY station_id, level, cos_term, sin_term"""
