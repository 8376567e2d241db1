"""Approximate aggregations using mergeable sketches, and deterministic sampling."""

from pyspark.sql import DataFrame

from frostline.functions import exprs
from frostline.functions.calendar import (
    MONTH_LABEL,
    YEAR_MONTH_FROM_READING,
    epoch_hour,
)
from frostline.operators.readings import usable
from frostline.schemas import EXTRACT


def temperature_percentiles(
    readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate ``p05``, ``p50`` and ``p95`` per station and calendar month, within a relative ``rank_error``."""
    quantiles_expr = f"percentile_approx(temperature_celsius, array(0.05, 0.5, 0.95), {round(1 / rank_error)})"
    return (
        usable(readings)
        .groupBy(*exprs("station_id", "month(observed_at) AS month"))
        .agg(*exprs("count(*) AS readings", f"{quantiles_expr} AS q"))
        .selectExpr(
            "station_id",
            "month",
            "readings",
            "q[0] AS p05",
            "q[1] AS p50",
            "q[2] AS p95",
        )
    )


def coverage_summaries(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Return each month's exact ``readings`` count and HyperLogLog sketches of its stations and station-hours.

    A sketch has ``2 ** precision`` registers; the default gives a standard error of 0.8%.
    """
    station_hour_hash = f"xxhash64(station_id, {epoch_hour('observed_at')})"
    return (
        usable(readings)
        .groupBy(*exprs(*YEAR_MONTH_FROM_READING))
        .agg(
            *exprs(
                "count(*) AS readings",
                f"hll_sketch_agg(station_id, {precision}) AS stations",
                f"hll_sketch_agg({station_hour_hash}, {precision}) AS station_hours",
            )
        )
    )


def network_coverage(summaries: DataFrame) -> DataFrame:
    """Roll up :func:`coverage_summaries` by month, by year and overall (``all``), without rescanning readings."""
    period_expr = (
        "explode(array(date_month, format_string('%04d', year), 'all')) AS period"
    )
    return (
        summaries.selectExpr("*", MONTH_LABEL)
        .selectExpr("*", period_expr)
        .groupBy("period")
        .agg(
            *exprs(
                "sum(readings) AS readings",
                "hll_sketch_estimate(hll_union_agg(stations)) AS stations",
                "hll_sketch_estimate(hll_union_agg(station_hours)) AS station_hours",
            )
        )
    )


def sample_for_review(readings: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample ``size`` distinct timestamps per extract, and add the population size as ``candidates``.

    The timestamps with the smallest hashes are selected, so row order and duplicates do not affect the sample.
    Each task emits only its local top-k rows, regardless of extract size.
    """
    grouped = usable(readings).groupBy(*EXTRACT, "observed_at")
    deduplicated = grouped.agg(
        *exprs("max(temperature_celsius) AS temperature_celsius")
    )
    hash_expr = f"xxhash64({seed}, station_id, data_year, observed_at)"
    rank_expr = f"row_number() OVER (PARTITION BY station_id, data_year ORDER BY {hash_expr}, observed_at)"
    sampled = (
        deduplicated.selectExpr("*", f"{rank_expr} AS draw")
        .filter(f"draw <= {size}")
        .drop("draw")
    )
    return sampled.join(
        deduplicated.groupBy(*EXTRACT).agg(
            *exprs("count(temperature_celsius) AS candidates")
        ),
        list(EXTRACT),
    )
