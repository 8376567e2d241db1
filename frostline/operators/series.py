"""Hourly and daily time series of plausible temperatures, and the indicators derived from them.

Functions that take ``daily`` expect the output of :func:`frostline.operators.readings.aggregate_daily`.
"""

from pyspark.sql import DataFrame

from frostline.functions import exprs
from frostline.functions.calendar import (
    DATE_FROM_READING,
    MONTH_LABEL,
    epoch_hour,
    hour_start,
)
from frostline.operators.readings import plausible

_YEAR_MONTH_EXPRS = ("year(observed_date) AS year", "month(observed_date) AS month")


def hourly_resample(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Resample to hourly means per station and linearly interpolate short gaps. Filled rows have ``readings`` 0."""
    hour_window = "OVER (PARTITION BY station_id ORDER BY hour)"
    return (
        plausible(readings)
        .groupBy(*exprs("station_id", f"{epoch_hour('observed_at')} AS hour"))
        .agg(*exprs("avg(temperature_celsius) AS value", "count(*) AS n"))
        .selectExpr(
            "*",
            f"lead(hour) {hour_window} - hour AS span",
            f"lead(value) {hour_window} - value AS rise",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, if(span <= {max_gap_hours + 1}, span - 1, 0))) AS step",
        )
        .selectExpr(
            "station_id",
            f"{hour_start('hour + step')} AS hour_start",
            "if(step = 0, value, value + rise * step / span) AS temperature_celsius",
            "if(step = 0, n, 0) AS readings",
        )
    )


def daily_temp_range(readings: DataFrame, min_hours: int = 4) -> DataFrame:
    """Average the daily range per station and calendar month, over dates with at least ``min_hours`` distinct hours."""
    return (
        plausible(readings)
        .groupBy(*exprs("station_id", DATE_FROM_READING))
        .agg(
            *exprs(
                "max(temperature_celsius) - min(temperature_celsius) AS spread",
                "bit_count(bit_or(shiftleft(1L, hour(observed_at)))) AS hours",
            )
        )
        .filter(f"hours >= {min_hours}")
        .groupBy(*exprs("station_id", "month(observed_date) AS month"))
        .agg(
            *exprs(
                "count(*) AS days",
                "avg(spread) AS avg_range",
                "max(spread) AS max_range",
            )
        )
    )


def like_for_like_change(daily: DataFrame) -> DataFrame:
    """Compare each station-month with the same month exactly one year earlier, using only days present in both."""
    # Ordering by day, then year, puts each date after its prior-year match and keeps a month in one partition.
    yoy_window = "OVER (PARTITION BY station_id, month ORDER BY day, year)"
    return (
        daily.selectExpr(
            "station_id", *_YEAR_MONTH_EXPRS, "day(observed_date) AS day", "daily_avg"
        )
        .selectExpr(
            "*",
            f"lag(daily_avg) {yoy_window} AS earlier",
            f"lag(day) {yoy_window} = day AND lag(year) {yoy_window} = year - 1 AS paired",
        )
        .filter("paired")
        .groupBy("station_id", "year", "month")
        .agg(
            *exprs(
                "int(count(*)) AS paired_days",
                "avg(daily_avg) AS current_avg",
                "avg(earlier) AS previous_avg",
            )
        )
        .selectExpr(
            "station_id",
            MONTH_LABEL,
            "paired_days",
            "current_avg",
            "previous_avg",
            "current_avg - previous_avg AS delta",
        )
    )


def with_trailing_means(
    daily: DataFrame, window_sizes: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Add ``avg_<n>d`` and ``days_<n>d`` over a trailing window of n calendar days. Missing days are excluded."""
    rolling_exprs = []
    for num_days in window_sizes:
        window = f"OVER (PARTITION BY station_id ORDER BY _day RANGE BETWEEN {num_days - 1} PRECEDING AND CURRENT ROW)"
        rolling_exprs += [
            f"avg(daily_avg) {window} AS avg_{num_days}d",
            f"int(count(*) {window}) AS days_{num_days}d",
        ]
    return daily.selectExpr("*", "unix_date(observed_date) AS _day").selectExpr(
        *daily.columns, *rolling_exprs
    )


def temperature_spells(
    daily: DataFrame, hot: float = 30, cold: float = -20, min_days: int = 3
) -> DataFrame:
    """Return runs of consecutive dates with a maximum of at least ``hot``, or a minimum of at most ``cold``."""
    unpivot_expr = f"stack(2, 'hot', daily_max, daily_max >= {hot}, 'cold', daily_min, daily_min <= {cold})"
    row_number_expr = (
        "row_number() OVER (PARTITION BY station_id, kind ORDER BY observed_date)"
    )
    return (
        daily.selectExpr(
            "station_id", "observed_date", f"{unpivot_expr} AS (kind, extreme, reached)"
        )
        .filter("reached")
        .selectExpr("*", f"unix_date(observed_date) - {row_number_expr} AS spell")
        .groupBy("station_id", "kind", "spell")
        .agg(
            *exprs(
                "min(observed_date) AS first_date",
                "max(observed_date) AS last_date",
                "int(count(*)) AS days",
                "min(struct(if(kind = 'hot', -extreme, extreme) AS rank, observed_date, extreme)) AS peak",
            )
        )
        .filter(f"days >= {min_days}")
        .selectExpr(
            "* EXCEPT (spell, peak)",
            "peak.extreme AS peak_celsius",
            "peak.observed_date AS peak_date",
        )
    )


def degree_days(daily: DataFrame, base_celsius: float = 18) -> DataFrame:
    """Compute heating and cooling degree days from daily min/max midpoints, per station-month and year to date."""
    ytd_window = "OVER (PARTITION BY station_id, year ORDER BY month)"
    return (
        daily.selectExpr(
            "station_id",
            *_YEAR_MONTH_EXPRS,
            f"(daily_min + daily_max) / 2 - {base_celsius} AS excess",
        )
        .groupBy("station_id", "year", "month")
        .agg(
            *exprs(
                "int(count(*)) AS days",
                "sum(greatest(-excess, 0)) AS heating",
                "sum(greatest(excess, 0)) AS cooling",
            )
        )
        .selectExpr(
            "station_id",
            MONTH_LABEL,
            "days",
            "heating",
            "cooling",
            f"sum(heating) {ytd_window} AS heating_ytd",
            f"sum(cooling) {ytd_window} AS cooling_ytd",
        )
    )


def frost_season(daily: DataFrame) -> DataFrame:
    """Return each station-year's last frost through June, first frost from July, and the frost-free days between."""
    return (
        daily.selectExpr(
            "station_id",
            *_YEAR_MONTH_EXPRS,
            "if(daily_min < 0, observed_date, NULL) AS frost",
        )
        .groupBy("station_id", "year")
        .agg(
            *exprs(
                "int(count(*)) AS days_observed",
                "int(count(frost)) AS frost_days",
                "max(if(month <= 6, frost, NULL)) AS last_spring_frost",
                "min(if(month > 6, frost, NULL)) AS first_autumn_frost",
            )
        )
        .selectExpr(
            "*",
            "datediff(first_autumn_frost, last_spring_frost) - 1 AS frost_free_days",
        )
    )
