"""DuckDB SQL equivalents of the queries in :mod:`frostline.queries.spatial`, using brute-force pairwise distances."""

from frostline.queries.common_sql import READINGS_CTES

_HAVERSINE_EXPR = """round(2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
    * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))), 6)"""

_DISTANCES_CTES = f"""
sited AS (SELECT * FROM places WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
located AS (SELECT * FROM station_map JOIN sited USING (climate_id)),
distances AS (
    SELECT a.station_id, b.station_id AS neighbour_id, {_HAVERSINE_EXPR} AS distance_km
    FROM located a JOIN located b ON a.station_id <> b.station_id),
nearest AS (
    SELECT station_id,
           (row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id))::INT AS neighbour_rank,
           neighbour_id, distance_km
    FROM distances QUALIFY neighbour_rank <= 5)"""

NEAREST_STATIONS = f"WITH {_DISTANCES_CTES} SELECT * FROM nearest"

NEIGHBOUR_CHECK = f"""
WITH {READINGS_CTES}, {_DISTANCES_CTES}
SELECT own.station_id, own.observed_date, own.daily_avg, count(*)::INT AS neighbours,
       median(other.daily_avg) AS neighbour_median
FROM daily own
JOIN nearest ON nearest.station_id = own.station_id AND distance_km <= 100
JOIN daily other ON other.station_id = neighbour_id AND other.observed_date = own.observed_date
GROUP BY own.station_id, own.observed_date, own.daily_avg
HAVING count(*) >= 2 AND round(abs(own.daily_avg - neighbour_median), 6) > 6"""

STATION_NETWORKS = f"""
WITH RECURSIVE {_DISTANCES_CTES},
linked AS (SELECT * FROM distances WHERE distance_km <= 25),
reached AS (
    SELECT station_id, station_id AS member FROM located
    UNION
    SELECT reached.station_id, neighbour_id FROM reached JOIN linked ON linked.station_id = member)
SELECT station_id, min(member) AS network_id, count(*) AS network_size,
       (SELECT count(*) FROM linked WHERE linked.station_id = reached.station_id) AS links
FROM reached GROUP BY station_id"""

ESTIMATE_PLACE_TEMPERATURES = f"""
WITH {READINGS_CTES}, {_DISTANCES_CTES},
means AS (
    SELECT station_id, strftime(observed_at, '%Y-%m') AS date_month, favg(temperature_celsius) AS mean
    FROM plausible GROUP BY ALL),
near AS (
    SELECT a.climate_id, b.station_id, {_HAVERSINE_EXPR} AS km, 1 / pow(greatest(km, 1), 2) AS weight
    FROM sited a JOIN located b ON {_HAVERSINE_EXPR} <= 50)
SELECT climate_id, date_month, count(*) AS stations, min(km) AS nearest_km,
       sum(mean * weight) / sum(weight) AS estimate_celsius
FROM near JOIN means USING (station_id) GROUP BY climate_id, date_month"""
