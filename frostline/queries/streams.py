"""Streaming queries, each run until all available input in the data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from frostline.queries.inputs import unpack_files
from frostline.sources.tables import read_tables, stream_table
from frostline.storage import new_temp_path
from frostline.streaming import mart, readings


def refresh_mart_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the keyed mart as new downloads replace older versions of their extracts."""
    station_map, places = read_tables(spark, data_dir, "station_map", "places")
    responses = stream_table(spark, data_dir, "fetch_responses")
    return mart.keep_mart(
        responses, station_map, places, new_temp_path(spark, "live-mart")
    ).result()


def stream_file_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly aggregates as files arrive in the landing directory."""
    return mart.start_file_rollup_stream(
        spark,
        unpack_files(spark, data_dir, "raw_files"),
        new_temp_path(spark, "live-months"),
    ).result()


def stream_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each extract's data quality metrics as its readings arrive."""
    readings_stream = stream_table(spark, data_dir, "observations")
    return readings.keep_quality_profile(
        readings_stream, new_temp_path(spark, "live-profile")
    ).result()


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming readings by station and day; readings over two days late are only counted as late."""
    readings_stream = stream_table(spark, data_dir, "observations")
    return readings.keep_daily_summary(
        readings_stream, new_temp_path(spark, "live-days")
    ).result()


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming readings so each is stored exactly once, even if a station resends it."""
    readings_stream = stream_table(spark, data_dir, "observations")
    return readings.append_distinct(
        readings_stream, new_temp_path(spark, "distinct-readings")
    ).result()


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each reading that breaks its place's record high or low for the calendar month."""
    station_map, history = read_tables(spark, data_dir, "station_map", "mart_history")
    readings_stream = stream_table(spark, data_dir, "observations")
    return readings.append_record_alerts(
        readings_stream, station_map, history, new_temp_path(spark, "alerts")
    ).result()


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each station's readings into continuous reporting periods to expose outages as they happen."""
    readings_stream = stream_table(spark, data_dir, "observations")
    return readings.keep_reporting_periods(
        readings_stream, new_temp_path(spark, "live-periods")
    ).result()
