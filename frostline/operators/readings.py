"""Common filters and daily aggregation of readings, shared by other operators."""

from pyspark.sql import DataFrame

from frostline.functions import exprs, numbers
from frostline.functions.calendar import DATE_FROM_READING

HAS_TEMPERATURE = numbers.is_finite("temperature_celsius")


def filter_timestamped(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a timestamp."""
    return readings.filter("observed_at IS NOT NULL")


def usable(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a timestamp and a finite temperature, without a range check."""
    return readings.filter(f"observed_at IS NOT NULL AND {HAS_TEMPERATURE}")


def plausible(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a timestamp and a physically plausible temperature."""
    return readings.filter(
        f"observed_at IS NOT NULL AND {numbers.is_plausible_temperature('temperature_celsius')}"
    )


def aggregate_daily(readings: DataFrame) -> DataFrame:
    """Return ``daily_avg``, ``daily_min`` and ``daily_max`` of the plausible readings per station and date."""
    return (
        plausible(readings)
        .groupBy(*exprs("station_id", DATE_FROM_READING))
        .agg(
            *exprs(
                f"{numbers.mean('temperature_celsius')} AS daily_avg",
                "min(temperature_celsius) AS daily_min",
                "max(temperature_celsius) AS daily_max",
            )
        )
    )
