"""Common table expressions and helpers shared by the DuckDB reference queries."""

READINGS_CTES = """
usable AS (SELECT * FROM observations WHERE observed_at IS NOT NULL AND isfinite(temperature_celsius)),
plausible AS (SELECT * FROM usable WHERE temperature_celsius BETWEEN -90 AND 60),
points AS (SELECT station_id, observed_at, max(temperature_celsius) AS temperature_celsius FROM usable GROUP BY ALL),
daily AS (
    SELECT station_id, observed_at::DATE AS observed_date, favg(temperature_celsius) AS daily_avg,
           min(temperature_celsius) AS daily_min, max(temperature_celsius) AS daily_max
    FROM plausible GROUP BY ALL)"""

HISTORY_CTES = """
keyed_history AS (
    SELECT * FROM mart_history
    WHERE climate_id IS NOT NULL AND regexp_full_match(date_month, '[0-9]{4}-(0[1-9]|1[0-2])')),
place_months AS (
    SELECT climate_id, date_month, date_month[1:4]::INT AS year, date_month[6:7]::INT AS month,
           favg(temperature_celsius_avg) AS value
    FROM keyed_history WHERE isfinite(temperature_celsius_avg) GROUP BY climate_id, date_month),
anomalies AS (
    SELECT *, value - avg(value) OVER same_month AS anomaly, count(*) OVER same_month AS baseline_years
    FROM place_months WINDOW same_month AS (PARTITION BY climate_id, month))"""

NULL_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')"


def field(*names: str) -> str:
    """Return SQL for the value of the first column in ``names`` that is present in the header."""
    positions = ", ".join(f"list_position(header, '{name}')" for name in names)
    return f"fields[coalesce({positions})]"


def text(value: str) -> str:
    return f"CASE WHEN {value} NOT IN {NULL_MARKERS} THEN {value} END"


def parse_number_sql(value: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({value}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST({value} AS DOUBLE)) THEN TRY_CAST({value} AS DOUBLE) END"""


def csv(prefix: str, source: str, column: str) -> str:
    """Return CTEs that parse the CSV text in ``column``.

    ``<prefix>_texts`` has a parse ``state`` per row of ``source``; ``<prefix>_lines`` has the rows of the valid CSVs.
    """
    return rf"""
    {prefix}_split AS (
        SELECT *,
            list_filter(regexp_split_to_array(regexp_replace({column}, '^\x{{FEFF}}', ''), '\r?\n'),
                        lambda l: trim(l, ' ') <> '') AS lines,
            [[CASE WHEN trim(f, ' ') LIKE '"%"' THEN trim(replace(trim(f, ' ')[2:-2], '""', '"'), ' ')
                   ELSE trim(f, ' ') END
              FOR f IN regexp_extract_all(l || ',', '((?:[^,"]|"[^"]*")*),', 1)] FOR l IN lines] AS cells
        FROM {source}),
    {prefix}_texts AS (
        SELECT *, cells[1] AS header, len(cells) - 1 AS data_lines,
            CASE WHEN coalesce(len(lines), 0) = 0 THEN 'empty'
                 WHEN list_max([length(regexp_replace(l, '[^"]', '', 'g')) % 2 FOR l IN lines]) = 1
                   OR list_max([len(c) FOR c IN cells]) > len(cells[1]) THEN 'broken'
                 ELSE 'sound' END AS state
        FROM {prefix}_split),
    {prefix}_lines AS (
        SELECT *,
            {field("Date/Time (LST)", "Date/Time")} AS time_text,
            {field("Temp (°C)", "Mean Temp (°C)")} AS temperature_text,
            CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                  AND time_text >= '0001' THEN TRY_CAST(time_text AS TIMESTAMP) END AS observed_at,
            {parse_number_sql("temperature_text")} AS temperature_celsius
        FROM (SELECT * EXCLUDE ({column}, lines, cells), unnest(cells[2:]) AS fields,
                     unnest(range(1, len(cells)))::INT AS line_no
              FROM {prefix}_texts WHERE state = 'sound'))"""


def text_profile_sql(texts_table: str, lines_table: str, keys: str) -> str:
    """Return SQL that computes data quality metrics for each row of ``texts_table`` from ``lines_table``."""
    return f"""
    SELECT {keys}, count(line_no) AS record_count, coalesce(sum(len(holes)), 0)::BIGINT AS null_cells,
           coalesce(max(day) - min(day) + 1 - count(DISTINCT day), 0) AS missing_days,
           count(*) FILTER (distance > 3 * deviation + 1e-11) AS temperature_outliers
    FROM {texts_table} LEFT JOIN (
        SELECT *, observed_at::DATE AS day, stddev_samp(temperature_celsius) OVER same_text AS deviation,
               abs(temperature_celsius - avg(temperature_celsius) OVER same_text) AS distance,
               [h FOR h IN list_distinct(header)
                IF coalesce(fields[list_position(header, h)], '') IN {NULL_MARKERS}] AS holes
        FROM {lines_table} WINDOW same_text AS (PARTITION BY {keys})) USING ({keys})
    GROUP BY {keys}"""


def extract_files_sql(source: str) -> str:
    """Return a subquery for the extract files in ``source``, parsing the station ID (as text) and year from each name."""
    return f"""(
        SELECT * EXCLUDE (tokens), tokens[2] AS station_id,
               CASE WHEN regexp_full_match(tokens[3], '[0-9]{{4}}') THEN TRY_CAST(tokens[3] AS INT) END AS data_year
        FROM (SELECT *, string_split(replace(file_name, '.csv', ''), '_') AS tokens FROM {source})
        WHERE starts_with(file_name, 'station_') AND ends_with(file_name, '.csv') AND len(tokens) >= 3)"""


def mart(readings: str, *group_cols: str) -> str:
    """Return the ``monthly`` and ``keyed_mart`` CTEs over ``readings``, partitioned by ``group_cols``."""
    keys = ", ".join([*group_cols, "station_id"])
    return f"""
    monthly AS (
        SELECT *, temperature_celsius_avg - lag(temperature_celsius_avg)
                      OVER (PARTITION BY {keys}, date_month[6:7] ORDER BY date_month) AS temperature_celsius_yoy_avg
        FROM (SELECT {keys}, strftime(observed_at, '%Y-%m') AS date_month,
                     favg(temperature_celsius) AS temperature_celsius_avg,
                     min(temperature_celsius) AS temperature_celsius_min,
                     max(temperature_celsius) AS temperature_celsius_max
              FROM {readings} WHERE observed_at IS NOT NULL AND isfinite(temperature_celsius) GROUP BY ALL)),
    keyed_mart AS (
        SELECT {", ".join([*group_cols, "monthly.station_id"])}, station_name, station_map.climate_id, latitude, longitude,
               date_month, feature_id, map_sheet AS map, COLUMNS('temperature_celsius_.*')
        FROM monthly
        LEFT JOIN station_map ON station_map.station_id::VARCHAR = monthly.station_id::VARCHAR
        LEFT JOIN places ON places.climate_id = station_map.climate_id)"""


def rounded_mean_sql(column: str) -> str:
    return f"round(favg({column})::DECIMAL(38, 9), 2)::DOUBLE"


def reports(source: str, *group_cols: str) -> str:
    """Return CTEs defining ``report_rows``, the five reports on the mart ``source``, partitioned by ``group_cols``."""
    keys = "".join(f"{column}, " for column in group_cols)
    return f"""
    figures AS (
        SELECT {keys} station_name, unnest([
            {{report: 'avg_temp_by_station_year', period: date_month[1:4], value: temperature_celsius_avg}},
            {{report: 'monthly_temp_variations', period: date_month[6:7],
              value: temperature_celsius_max - temperature_celsius_min}},
            {{report: 'yoy_temp_change', period: date_month[6:7], value: temperature_celsius_yoy_avg}},
            {{report: 'extreme_high_temps', period: date_month, value: temperature_celsius_max}},
            {{report: 'extreme_low_temps', period: date_month, value: temperature_celsius_min}}], recursive := true)
        FROM {source}),
    report_rows AS (
        SELECT {keys} report,
               row_number() OVER (PARTITION BY {keys} report ORDER BY rank, station_name NULLS FIRST, period) AS row_no,
               station_name, period, value
        FROM (SELECT {keys} report, station_name, period, {rounded_mean_sql("value")} AS value, 0 AS rank
              FROM figures WHERE isfinite(value) AND report NOT LIKE 'extreme%' GROUP BY ALL
              UNION ALL
              SELECT {keys} report, station_name, period, value, if(report = 'extreme_high_temps', -value, value)
              FROM figures WHERE isfinite(value) AND report LIKE 'extreme%')
        QUALIFY row_no <= 10 OR report NOT LIKE 'extreme%')"""


DOWNLOADS_CTES = f"""
expected AS (SELECT station_id, unnest([2023, 2024]) AS data_year FROM station_map),
runs AS (SELECT DISTINCT run_date FROM fetch_responses),
payloads AS (
    SELECT run_date, station_id, data_year, attempt, body FROM fetch_responses
    WHERE attempt BETWEEN 1 AND 3 AND http_status BETWEEN 200 AND 399
    QUALIFY row_number() OVER (PARTITION BY run_date, station_id, data_year ORDER BY attempt) = 1),
{csv("payload", "payloads", "body")},
landings AS (
    SELECT * FROM payload_texts SEMI JOIN expected USING (station_id, data_year)
    WHERE state = 'sound' AND data_lines > 0)"""
