"""Queries for hourly and daily time series and per-station weather indicators."""

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import conditions, series, sketches
from frostline.queries.inputs import daily_means
from frostline.sources.tables import read_table
from frostline.storage import new_temp_path, store


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's readings to hourly intervals, interpolating gaps of up to three hours."""
    return series.hourly_resample(read_table(spark, data_dir, "observations"))


def daily_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average daily temperature range per station and calendar month."""
    return series.daily_temp_range(read_table(spark, data_dir, "observations"))


def like_for_like_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with exactly one year earlier, using only days present in both to avoid bias from gaps."""
    return series.like_for_like_change(daily_means(spark, data_dir))


def rolling_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily series with trailing 7-day and 30-day means."""
    return series.with_trailing_means(daily_means(spark, data_dir))


def temperature_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat waves and cold spells lasting at least three days."""
    return series.temperature_spells(daily_means(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per station and month, with year-to-date totals."""
    return series.degree_days(daily_means(spark, data_dir))


def frost_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the last spring frost, first autumn frost and frost-free season length per station and year."""
    return series.frost_season(daily_means(spark, data_dir))


def weather_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each weather condition per station and calendar month."""
    return conditions.compute_weather_frequencies(
        read_table(spark, data_dir, "observations")
    )


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, middle and high percentiles per station and calendar month for use as seasonal thresholds."""
    return sketches.temperature_percentiles(read_table(spark, data_dir, "observations"))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and station-hours per month, per year and overall from stored monthly sketches."""
    monthly_sketches = sketches.coverage_summaries(
        read_table(spark, data_dir, "observations")
    )
    return sketches.network_coverage(
        store(monthly_sketches, new_temp_path(spark, "coverage-summaries"))
    )
