"""Schemas of the stored tables and column groups shared across jobs."""

# An extract holds the data for one station and year; a request fetches one extract in one run.
EXTRACT = ("station_id", "data_year")
REQUEST_KEY = ("run_date", *EXTRACT)

MEASURE_COLUMNS = (
    "temperature_celsius",
    "dew_point_celsius",
    "humidity_pct",
    "wind_dir_10deg",
    "wind_kmh",
    "visibility_km",
    "pressure_kpa",
    "weather",
)
PLACE_COLUMNS = (
    "climate_id",
    "station_name",
    "feature_id",
    "latitude",
    "longitude",
    "map",
)
MONTHLY_METRIC_COLUMNS = (
    "temperature_celsius_avg",
    "temperature_celsius_min",
    "temperature_celsius_max",
)

# The columns of the monthly mart, in export order.
MART_TYPES = {
    "station_name": "string",
    "climate_id": "string",
    "latitude": "double",
    "longitude": "double",
    "date_month": "string",
    "feature_id": "string",
    "map": "string",
    "temperature_celsius_avg": "double",
    "temperature_celsius_min": "double",
    "temperature_celsius_max": "double",
    "temperature_celsius_yoy_avg": "double",
}
MART_COLUMNS = tuple(MART_TYPES)

_READING_SCHEMA = """
    station_id bigint, data_year int, observed_at timestamp_ntz, temperature_celsius double,
    dew_point_celsius double, humidity_pct int, wind_dir_10deg int, wind_kmh int,
    visibility_km double, pressure_kpa double, weather string"""

TABLE_SCHEMAS = {
    "observations": f"{_READING_SCHEMA}, received_at timestamp_ntz",
    "extract_revisions": f"{_READING_SCHEMA}, fetched_at timestamp_ntz",
    "fetch_responses": """
        station_id bigint, data_year int, run_date date, attempt int, responded_at timestamp_ntz,
        http_status int, error_text string, body string""",
    "raw_files": "file_name string, modified_at timestamp_ntz, csv_text string",
    "place_files": "file_name string, csv_text string",
    "places": """
        climate_id string, station_name string, feature_id string,
        latitude double, longitude double, map_sheet string""",
    "station_map": "station_id bigint, climate_id string",
    "mart_history": """
        station_name string, climate_id string, latitude double, longitude double, date_month string,
        feature_id string, map_sheet string, temperature_celsius_avg double, temperature_celsius_min double,
        temperature_celsius_max double, temperature_celsius_yoy_avg double""",
    "reading_reviews": """
        review_id bigint, station_id bigint, observed_at timestamp_ntz,
        temperature_celsius double, faulty boolean""",
}
