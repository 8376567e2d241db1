"""Monthly temperature aggregates and year-over-year change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from frostline.functions import exprs, numbers
from frostline.functions.calendar import MONTH_LABEL, YEAR_MONTH_FROM_READING
from frostline.operators.readings import usable

# Aggregate expressions for the mean, minimum and maximum temperature of a group of readings.
TEMPERATURE_AGGS = (
    f"{numbers.mean('temperature_celsius')} AS temperature_celsius_avg",
    "min(temperature_celsius) AS temperature_celsius_min",
    "max(temperature_celsius) AS temperature_celsius_max",
)

# Partial aggregates from which the same statistics can be derived after any number of merges.
PARTIAL_AGGS = (
    "count(temperature_celsius) AS readings",
    "sum(temperature_celsius) AS temperature_celsius_sum",
    *TEMPERATURE_AGGS[1:],
)
MERGE_AGGS = (
    "sum(readings) AS readings",
    "sum(temperature_celsius_sum) AS temperature_celsius_sum",
    "min(temperature_celsius_min) AS temperature_celsius_min",
    "max(temperature_celsius_max) AS temperature_celsius_max",
)
MEAN_FROM_PARTIALS = (
    numbers.clamp(
        "temperature_celsius_sum / readings",
        "temperature_celsius_min",
        "temperature_celsius_max",
    )
    + " AS temperature_celsius_avg"
)


def monthly_rollup(
    readings: DataFrame, keys: Sequence[str] = ("station_id",)
) -> DataFrame:
    """Return the mean, minimum and maximum per ``keys``, ``year`` and ``month``, with the label ``date_month``.

    All usable readings have equal weight, including duplicates and outliers. Months with none are omitted.
    """
    grouped = usable(readings).groupBy(*exprs(*keys, *YEAR_MONTH_FROM_READING))
    return grouped.agg(*exprs(*TEMPERATURE_AGGS)).selectExpr("*", MONTH_LABEL)


def compute_monthly_partials(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate usable readings per ``keys``, ``year`` and ``month`` for :func:`merge_monthly_partials`."""
    return (
        usable(readings)
        .groupBy(*exprs(*keys, *YEAR_MONTH_FROM_READING))
        .agg(*exprs(*PARTIAL_AGGS))
    )


def merge_monthly_partials(
    partials: DataFrame, keys: Sequence[str] = ("station_id",)
) -> DataFrame:
    """Merge monthly partial aggregates into the equivalent of :func:`monthly_rollup` on the source readings."""
    merged = (
        partials.filter("readings > 0")
        .groupBy(*keys, "year", "month")
        .agg(*exprs(*MERGE_AGGS))
    )
    return merged.selectExpr(
        *keys,
        "year",
        "month",
        MEAN_FROM_PARTIALS,
        "temperature_celsius_min",
        "temperature_celsius_max",
        MONTH_LABEL,
    )


def with_yoy_change(
    monthly: DataFrame, keys: Sequence[str] = ("station_id",)
) -> DataFrame:
    """Add ``temperature_celsius_yoy_avg``: the mean minus that of the same month in ``previous_year``.

    That is the latest earlier year on record, which need not be the year before. In the first year both are null.
    """
    year_window = f"OVER (PARTITION BY {', '.join(keys)}, month ORDER BY year)"
    return monthly.selectExpr(
        "*",
        f"lag(year) {year_window} AS previous_year",
        f"temperature_celsius_avg - lag(temperature_celsius_avg) {year_window} AS temperature_celsius_yoy_avg",
    )
