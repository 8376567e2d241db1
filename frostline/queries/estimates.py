"""Queries that train and apply models on the readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from frostline.models import faults, forecast, impute, seasonal
from frostline.queries.inputs import find_close_neighbours, daily_means
from frostline.sources.tables import read_tables
from frostline.storage import new_temp_path

# Train/test split: models are trained on data before this date and evaluated on the rest.
TEST_START_DATE = date(2024, 1, 1)


def seasonal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the annual temperature cycle of each station that has data for all twelve months."""
    curves = seasonal.fit_curves(daily_means(spark, data_dir))
    return curves.filter("bit_count(months) = 12").drop("months")


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day mean temperature forecasts and actuals for each station in the test period."""
    daily = daily_means(spark, data_dir)
    return forecast.forecast_next_day(
        daily, TEST_START_DATE, new_temp_path(spark, "forecast")
    )


def impute_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing days in each station's year, plus the 15th of every month as a holdout set."""
    daily = daily_means(spark, data_dir)
    return impute.impute_missing_days(
        daily,
        find_close_neighbours(spark, data_dir),
        new_temp_path(spark, "imputation"),
    )


def classify_faulty_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a sensor fault for each reading reviewed in the test period."""
    reviews, readings = read_tables(spark, data_dir, "reading_reviews", "observations")
    neighbours = find_close_neighbours(spark, data_dir)
    return faults.classify_faulty_readings(
        reviews,
        readings,
        neighbours,
        TEST_START_DATE,
        new_temp_path(spark, "fault-model"),
    )
