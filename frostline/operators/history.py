"""Audit and upsert into the existing mart, and derive climate normals and record extremes from it."""

from pyspark.sql import DataFrame

from frostline.functions import exprs, numbers
from frostline.functions.calendar import YEAR_MONTH_FROM_LABEL, is_month_label
from frostline.operators.enrich import with_climate_id
from frostline.operators.joins import join_dimension
from frostline.operators.readings import plausible
from frostline.operators.rollup import (
    monthly_rollup,
    compute_monthly_partials,
    merge_monthly_partials,
    with_yoy_change,
)
from frostline.schemas import MONTHLY_METRIC_COLUMNS

# Minimum years of history for a climate normal or a record extreme to be meaningful.
MIN_NORMAL_YEARS = 5
MIN_RECORD_YEARS = 10

_HAS_VALID_KEY = f"climate_id IS NOT NULL AND {is_month_label('date_month')}"
_HAS_AVG, _HAS_MIN, _HAS_MAX = map(numbers.is_finite, MONTHLY_METRIC_COLUMNS)
_HAS_METRICS = f"{_HAS_AVG} AND {_HAS_MIN} AND {_HAS_MAX}"


def place_months(history: DataFrame) -> DataFrame:
    """Return the mean temperature per place and valid month as ``value``, with ``year`` and ``month``."""
    return (
        history.filter(f"{_HAS_VALID_KEY} AND {_HAS_AVG}")
        .groupBy("climate_id", "date_month")
        .agg(*exprs(f"{numbers.mean('temperature_celsius_avg')} AS value"))
        .selectExpr("*", *YEAR_MONTH_FROM_LABEL)
    )


def compute_place_anomalies(history: DataFrame) -> DataFrame:
    """Extend :func:`place_months` with the ``anomaly`` from the place's normal and its ``baseline_years``."""
    month_window = "OVER (PARTITION BY climate_id, month)"
    return place_months(history).selectExpr(
        "*",
        f"value - avg(value) {month_window} AS anomaly",
        f"count(*) {month_window} AS baseline_years",
    )


def compute_normals(history: DataFrame) -> DataFrame:
    """Return the ``normal``, its ``normal_sd`` and its ``baseline_years`` per place and calendar month."""
    return (
        place_months(history)
        .groupBy("climate_id", "month")
        .agg(
            *exprs(
                "int(count(*)) AS baseline_years",
                "avg(value) AS normal",
                "stddev_samp(value) AS normal_sd",
            )
        )
    )


def compute_record_extremes(
    history: DataFrame, min_years: int = MIN_RECORD_YEARS
) -> DataFrame:
    """Return the ``high_record`` and ``low_record`` per place and calendar month with at least ``min_years`` of data."""
    return (
        history.filter(f"{_HAS_VALID_KEY} AND {_HAS_MIN} AND {_HAS_MAX}")
        .selectExpr("*", *YEAR_MONTH_FROM_LABEL)
        .groupBy("climate_id", "month")
        .agg(
            *exprs(
                "max(temperature_celsius_max) AS high_record",
                "min(temperature_celsius_min) AS low_record",
                "count(DISTINCT year) AS years",
            )
        )
        .filter(f"years >= {min_years}")
        .drop("years")
    )


def compute_monthly_anomalies(
    readings: DataFrame,
    station_map: DataFrame,
    history: DataFrame,
    min_years: int = MIN_NORMAL_YEARS,
) -> DataFrame:
    """Compare each station-month with the normal of its place.

    Rows with fewer than ``min_years`` of baseline data are kept, with a null normal and anomaly.
    """
    monthly_df = with_climate_id(monthly_rollup(plausible(readings)), station_map)
    has_baseline = f"baseline_years >= {min_years}"
    return join_dimension(
        monthly_df, compute_normals(history), ["climate_id", "month"], "left"
    ).selectExpr(
        "station_id",
        "date_month",
        "temperature_celsius_avg",
        "coalesce(baseline_years, 0) AS baseline_years",
        f"if({has_baseline}, normal, NULL) AS normal",
        f"if({has_baseline}, temperature_celsius_avg - normal, NULL) AS anomaly",
        f"if({has_baseline}, normal_sd, NULL) AS normal_sd",
    )


def audit_mart(history: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Count duplicate months, null station names, invalid metrics and stale year-over-year changes per place."""
    is_avg_in_range = "temperature_celsius_avg BETWEEN temperature_celsius_min AND temperature_celsius_max"
    counts_df = history.groupBy("climate_id").agg(
        *exprs(
            "count(*) AS row_count",
            "count(*) - count(DISTINCT date_month) AS surplus_rows",
            "count_if(station_name IS NULL) AS unnamed_rows",
            f"count_if(({_HAS_METRICS} AND {is_avg_in_range}) IS NOT TRUE) AS disordered_rows",
        )
    )
    previous_df = place_months(history).selectExpr(
        "climate_id",
        "date_month",
        "lag(value) OVER (PARTITION BY climate_id, month ORDER BY year) AS earlier",
    )
    valid_df = history.filter(f"{_HAS_VALID_KEY} AND {_HAS_AVG}").select(
        "climate_id",
        "date_month",
        "temperature_celsius_avg",
        "temperature_celsius_yoy_avg",
    )
    is_yoy_consistent = f"abs(temperature_celsius_yoy_avg - (temperature_celsius_avg - earlier)) <= {tolerance}"
    stale_counts_df = (
        join_dimension(
            valid_df,
            previous_df.filter("earlier IS NOT NULL"),
            ["climate_id", "date_month"],
        )
        .filter(f"({is_yoy_consistent}) IS NOT TRUE")
        .groupBy("climate_id")
        .count()
    )
    return counts_df.join(stale_counts_df, "climate_id", "left").selectExpr(
        "* EXCEPT (count)",
        "if(climate_id IS NULL, NULL, coalesce(count, 0)) AS stale_deltas",
    )


def split_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid history aggregated to one row per place and month, and the rejected rows with a ``reason``."""
    reason_expr = f"""
        CASE WHEN climate_id IS NULL THEN 'no_place'
             WHEN {is_month_label("date_month")} IS NOT TRUE THEN 'bad_month'
             WHEN ({_HAS_METRICS}) IS NOT TRUE THEN 'bad_figures' END"""
    monthly_df = (
        history.filter(f"{_HAS_VALID_KEY} AND {_HAS_METRICS}")
        .groupBy("climate_id", "date_month")
        .agg(
            *exprs(
                f"{numbers.mean('temperature_celsius_avg')} AS temperature_celsius_avg",
                "min(temperature_celsius_min) AS temperature_celsius_min",
                "max(temperature_celsius_max) AS temperature_celsius_max",
            )
        )
    )
    return monthly_df, history.selectExpr("*", f"{reason_expr} AS reason").filter(
        "reason IS NOT NULL"
    )


def aggregate_place_months(readings: DataFrame, station_map: DataFrame) -> DataFrame:
    """Aggregate readings per place and month, combining the stations of a place and dropping unmapped stations."""
    partials_df = with_climate_id(
        compute_monthly_partials(readings, ["station_id"]), station_map
    )
    return merge_monthly_partials(
        partials_df.filter("climate_id IS NOT NULL"), ["climate_id"]
    )


def upsert_months(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by place and month, and recompute all year-over-year changes.

    ``action`` indicates whether a month was ``inserted``, ``updated`` or ``kept``.
    """
    join_keys = ["climate_id", "date_month"]
    metrics_struct = f"struct({', '.join(MONTHLY_METRIC_COLUMNS)})"
    action_expr = "CASE WHEN fresh IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS action"
    merged_df = (
        existing.selectExpr(*join_keys, f"{metrics_struct} AS old")
        .join(
            updates.selectExpr(*join_keys, f"{metrics_struct} AS fresh"),
            join_keys,
            "full",
        )
        .selectExpr(
            *join_keys,
            *YEAR_MONTH_FROM_LABEL,
            *(
                f"coalesce(fresh, old).{name} AS {name}"
                for name in MONTHLY_METRIC_COLUMNS
            ),
            action_expr,
        )
    )
    yoy_df = with_yoy_change(merged_df, ["climate_id"])
    return yoy_df.selectExpr(
        *join_keys, *MONTHLY_METRIC_COLUMNS, "temperature_celsius_yoy_avg", "action"
    )
