"""Queries that build monthly aggregates, the mart and its reports directly from stored readings."""

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import enrich, reports, rollup
from frostline.operators.readings import plausible
from frostline.operators.revisions import describe_extracts
from frostline.plans import incremental, transform
from frostline.sources.tables import read_table, read_tables
from frostline.storage import new_temp_path


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum temperature per station and month."""
    return rollup.monthly_rollup(read_table(spark, data_dir, "observations"))


def yoy_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly mean with the same month of the previous available year."""
    yoy_df = rollup.with_yoy_change(monthly_rollup(spark, data_dir))
    return yoy_df.drop(
        "temperature_celsius_min", "temperature_celsius_max", "date_month"
    )


def publish_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the keyed mart as a sorted CSV export and as the ``monthly_mart`` table."""
    return transform.publish_mart(
        _build_mart(spark, data_dir), new_temp_path(spark, "published"), "monthly_mart"
    )


def avg_temp_by_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average temperature per station name and year."""
    return reports.avg_temp_by_station_year(_build_mart(spark, data_dir)).orderBy(
        "station_name", "year"
    )


def monthly_temp_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average monthly temperature range (max - min) per station name and calendar month."""
    return reports.monthly_temp_variations(_build_mart(spark, data_dir)).orderBy(
        "station_name", "month"
    )


def yoy_temp_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average year-over-year temperature change per station name and calendar month."""
    return reports.yoy_temp_change(_build_mart(spark, data_dir)).orderBy(
        "station_name", "month"
    )


def extreme_high_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten station-months with the highest temperatures."""
    return reports.extreme_high_temps(_build_mart(spark, data_dir))


def extreme_low_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten station-months with the lowest temperatures."""
    return reports.extreme_low_temps(_build_mart(spark, data_dir))


def map_sheet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly temperatures by map sheet, by region and across all stations."""
    readings, station_map, places = read_tables(
        spark, data_dir, "observations", "station_map", "places"
    )
    return enrich.rollup_by_area(
        transform.build_mart_from_readings(plausible(readings), station_map, places)
    )


def replace_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each re-fetched station-year with its latest revision and summarise all stored extracts."""
    readings, revisions = read_tables(
        spark, data_dir, "observations", "extract_revisions"
    )
    table = incremental.open_readings_table(readings, new_temp_path(spark, "readings"))
    incremental.replace_extracts(table, 1, revisions)
    return describe_extracts(table.read())


def update_monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply revisions to the monthly fact table, recomputing only the affected stations."""
    readings, revisions = read_tables(
        spark, data_dir, "observations", "extract_revisions"
    )
    facts = incremental.MonthlyFacts.open(
        readings, new_temp_path(spark, "monthly-facts")
    )
    facts.revise(1, revisions)
    return facts.months.read()


def merge_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new monthly aggregates into the existing mart so year-over-year changes use its history."""
    history, readings, station_map = read_tables(
        spark, data_dir, "mart_history", "observations", "station_map"
    )
    table = incremental.open_history_table(history, new_temp_path(spark, "history"))
    incremental.merge_readings(table, 1, readings, station_map)
    return table.read()


def _build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.build_mart_from_readings(
        *read_tables(spark, data_dir, "observations", "station_map", "places")
    )
