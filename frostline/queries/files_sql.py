"""DuckDB reference SQL for the queries in :mod:`frostline.queries.files`."""

from frostline.queries.common_sql import (
    NULL_MARKERS,
    csv,
    extract_files_sql,
    field,
    parse_number_sql,
    text,
    text_profile_sql,
)

_EXTRACTS_CTES = csv("file", extract_files_sql("raw_files"), "csv_text")

LOAD_RAW_FILES = f"""
WITH {_EXTRACTS_CTES}
SELECT file_name, station_id, data_year, observed_at, temperature_celsius,
       {parse_number_sql(field("Dew Point Temp (°C)"))} AS dew_point_celsius,
       {parse_number_sql(field("Rel Hum (%)"))} AS humidity_pct,
       {parse_number_sql(field("Wind Dir (10s deg)"))} AS wind_dir_10deg,
       {parse_number_sql(field("Wind Spd (km/h)"))} AS wind_kmh,
       {parse_number_sql(field("Visibility (km)"))} AS visibility_km,
       {parse_number_sql(field("Stn Press (kPa)"))} AS pressure_kpa,
       {text(field("Weather"))} AS weather
FROM file_lines"""

PASS_THROUGH_COLUMNS = f"""
WITH {_EXTRACTS_CTES},
cells AS (SELECT *, unnest(list_distinct(header)) AS column_name FROM file_lines)
SELECT file_name, line_no, column_name, {text("fields[list_position(header, column_name)]")} AS value,
       observed_at, temperature_celsius
FROM cells
WHERE column_name NOT IN (
    if(list_contains(header, 'Date/Time (LST)'), 'Date/Time (LST)', 'Date/Time'),
    if(list_contains(header, 'Temp (°C)'), 'Temp (°C)', 'Mean Temp (°C)'),
    'Dew Point Temp (°C)', 'Rel Hum (%)', 'Wind Dir (10s deg)', 'Wind Spd (km/h)', 'Visibility (km)',
    'Stn Press (kPa)', 'Weather')"""

LOAD_PLACE_DIMENSION = f"""
WITH {csv("list", "place_files", "csv_text")},
problems AS (
    SELECT file_name, 0 AS line_no,
           if(state = 'sound', [h FOR h IN ['id', 'name', 'feature.id', 'latitude', 'longitude', 'map']
                                IF NOT list_contains(header, h)][1], state) AS problem
    FROM list_texts)
SELECT file_name, line_no, {text(field("id"))} AS climate_id, {text(field("name"))} AS station_name,
       {text(field("feature.id"))} AS feature_id, {parse_number_sql(field("latitude"))} AS latitude,
       {parse_number_sql(field("longitude"))} AS longitude, {text(field("map"))} AS map
FROM list_lines WHERE file_name IN (SELECT file_name FROM problems WHERE problem IS NULL)
UNION ALL BY NAME
SELECT * FROM problems WHERE problem IS NOT NULL"""

SCREEN_RAW_FILES = f"""
WITH {_EXTRACTS_CTES}
SELECT file_name,
       CASE WHEN NOT starts_with(file_name, 'station_') OR NOT ends_with(file_name, '.csv') THEN 'ignored'
            WHEN state IS NULL THEN 'bad_name'
            WHEN state <> 'sound' THEN state
            WHEN file_texts.data_lines = 0 THEN 'no_rows'
            WHEN NOT list_has_any(header, ['Date/Time (LST)', 'Date/Time']) THEN 'no_time_column'
            WHEN NOT list_has_any(header, ['Temp (°C)', 'Mean Temp (°C)']) THEN 'no_temperature_column'
            ELSE 'ok' END AS verdict,
       if(state = 'sound', file_texts.data_lines, NULL) AS data_lines,
       if(state = 'sound', len([c FOR c IN cells IF len(c) < len(header)]), NULL) AS short_lines
FROM raw_files LEFT JOIN file_texts USING (file_name)"""

QUARANTINE_BAD_VALUES = f"""
WITH {_EXTRACTS_CTES}
SELECT file_name, line_no, 'time' AS field, time_text AS raw_value
FROM file_lines WHERE observed_at IS NULL AND time_text NOT IN {NULL_MARKERS}
UNION ALL
SELECT file_name, line_no, 'temperature', temperature_text
FROM file_lines WHERE temperature_celsius IS NULL AND temperature_text NOT IN {NULL_MARKERS}"""

HEADER_DRIFT = f"""
WITH {_EXTRACTS_CTES}
SELECT array_to_string(header, '|') AS layout, count(*) AS files, count(DISTINCT station_id) AS stations,
       sum(data_lines)::BIGINT AS data_lines, max(modified_at) AS last_modified,
       max([h FOR h IN ['Date/Time (LST)', 'Date/Time'] IF list_contains(header, h)][1]) AS time_column,
       max([h FOR h IN ['Temp (°C)', 'Mean Temp (°C)'] IF list_contains(header, h)][1]) AS temperature_column
FROM file_texts WHERE state = 'sound' GROUP BY layout"""

FILE_NULL_COUNTS = f"""
WITH {_EXTRACTS_CTES},
cells AS (SELECT file_name, header, fields, unnest(list_distinct(header)) AS column_name FROM file_lines)
SELECT file_name, column_name,
       count(*) FILTER (coalesce(fields[list_position(header, column_name)], '') IN {NULL_MARKERS}) AS null_count,
       count(*) AS record_count
FROM cells GROUP BY file_name, column_name HAVING null_count > 0"""

PROFILE_LANDED_FILES = f"""
WITH {_EXTRACTS_CTES}, sound AS (SELECT file_name FROM file_texts WHERE state = 'sound')
{text_profile_sql("sound", "file_lines", "file_name")}"""
