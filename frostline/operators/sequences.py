"""Detect outages, spikes, stuck sensors and reporting periods in a station's consecutive readings.

A window partitioned only by station would sort all readings of the largest station in a single task. Each
check therefore runs within the time slices of :mod:`frostline.operators.slices`, and the boundary rows
are then merged per station. Results do not depend on how the data is sliced.
"""

from pyspark.sql import DataFrame

from frostline.functions import exprs, numbers
from frostline.functions.calendar import interval_to_hours
from frostline.operators.joins import estimate_num_partitions
from frostline.operators.readings import filter_timestamped, usable
from frostline.operators.slices import (
    SLICE_WINDOW,
    ROWS_PER_SLICE,
    deduplicate_readings,
)


def temperature_spikes(
    readings: DataFrame,
    jump_celsius: float = 10,
    within_hours: int = 24,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return readings more than ``jump_celsius`` above or below both adjacent readings.

    Both adjacent readings must be at most ``within_hours`` away.
    """
    neighbour_exprs = {
        "previous_at": "lag(observed_at)",
        "next_at": "lead(observed_at)",
        "previous_celsius": "lag(temperature_celsius)",
        "next_celsius": "lead(temperature_celsius)",
    }
    deltas = ", ".join(
        numbers.round_for_comparison(f"temperature_celsius - {side}_celsius")
        for side in ("previous", "next")
    )
    is_spike = f"""
        (least({deltas}) > {jump_celsius} OR greatest({deltas}) < -{jump_celsius})
        AND observed_at - previous_at <= INTERVAL {within_hours} HOURS
        AND next_at - observed_at <= INTERVAL {within_hours} HOURS"""
    # Interior rows have both neighbours and stay in their slice; a station's boundary rows share one extra partition.
    boundary_window = "OVER (PARTITION BY station_id, inner_slice ORDER BY observed_at)"
    filled_neighbour_exprs = [
        f"coalesce({name}, {expr} {boundary_window}) AS {name}"
        for name, expr in neighbour_exprs.items()
    ]
    return (
        deduplicate_readings(usable(readings), rows_per_slice=rows_per_slice)
        .selectExpr(
            "*",
            *(
                f"{expr} {SLICE_WINDOW} AS {name}"
                for name, expr in neighbour_exprs.items()
            ),
        )
        .selectExpr("*", "previous_at IS NULL OR next_at IS NULL AS at_edge")
        .filter(f"at_edge OR ({is_spike})")
        .selectExpr(
            "* EXCEPT (at_edge, slice)", "if(at_edge, NULL, slice) AS inner_slice"
        )
        .repartition(
            estimate_num_partitions(readings, readings.count()),
            "station_id",
            "inner_slice",
        )
        .selectExpr(
            "station_id", "observed_at", "temperature_celsius", *filled_neighbour_exprs
        )
        .filter(is_spike)
        .drop("previous_at", "next_at")
    )


def stuck_sensor_runs(
    readings: DataFrame,
    min_points: int = 6,
    min_hours: int = 5,
    within_hours: int = 24,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return long runs of identical temperatures whose consecutive readings are at most ``within_hours`` apart."""
    is_long_run = (
        f"points >= {min_points} AND last_at - first_at >= INTERVAL {min_hours} HOURS"
    )

    def run_boundary_expr(neighbour_celsius: str, gap: str) -> str:
        return f"(temperature_celsius = {neighbour_celsius} AND {gap} <= INTERVAL {within_hours} HOURS) IS NOT TRUE"

    def run_start_expr(start_col: str, end_col: str, window: str) -> str:
        return (
            run_boundary_expr(
                f"lag(temperature_celsius) {window}",
                f"{start_col} - lag({end_col}) {window}",
            )
            + " AS starts"
        )

    is_run_end = run_boundary_expr(
        f"lead(temperature_celsius) {SLICE_WINDOW}",
        f"lead(observed_at) {SLICE_WINDOW} - observed_at",
    )
    # A segment's first and last rows fully describe it, so tasks need no aggregation hash table of segments.
    segments = (
        deduplicate_readings(usable(readings), rows_per_slice=rows_per_slice)
        .selectExpr(
            "*",
            run_start_expr("observed_at", "observed_at", SLICE_WINDOW),
            f"{is_run_end} AS ends",
            f"row_number() {SLICE_WINDOW} AS place",
            f"lead(observed_at) {SLICE_WINDOW} IS NULL AS ends_slice",
        )
        .filter("starts != ends OR place = 1 OR ends_slice")
        .selectExpr(
            "*",
            f"if(starts, observed_at, lag(observed_at) {SLICE_WINDOW}) AS first_at",
            "observed_at AS last_at",
            f"if(starts, 1L, place - lag(place) {SLICE_WINDOW} + 1L) AS points",
        )
        .selectExpr("*", "points = place AS opens_slice")
        .filter(f"ends AND (opens_slice OR ends_slice OR ({is_long_run}))")
        .select(
            "station_id",
            "first_at",
            "last_at",
            "temperature_celsius",
            "points",
            "opens_slice",
        )
    )
    # Only the first segment of a slice can continue the previous segment.
    station_window = "OVER (PARTITION BY station_id ORDER BY first_at)"
    return (
        segments.repartition(
            estimate_num_partitions(readings, readings.count()), "station_id"
        )
        .selectExpr("*", run_start_expr("first_at", "last_at", station_window))
        .selectExpr(
            "*", f"sum(int(starts OR NOT opens_slice)) {station_window} AS whole_run"
        )
        .groupBy("station_id", "whole_run", "temperature_celsius")
        .agg(
            *exprs(
                "min(first_at) AS first_at",
                "max(last_at) AS last_at",
                "sum(points) AS points",
            )
        )
        .filter(is_long_run)
        .select("station_id", "first_at", "last_at", "temperature_celsius", "points")
    )


def reporting_gaps(
    readings: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return gaps longer than an hour and at least twice the station's cadence (its median interval).

    The median is exact. Intervals of up to an hour cannot be gaps, so they are pre-aggregated to a count per
    length before the shuffle by station. The number of longer intervals is bounded by the hours in the time range.
    """
    is_long_interval = "length > INTERVAL 1 HOUR"
    num_partitions = estimate_num_partitions(readings, readings.count())
    end_expr = f"if(length IS NULL OR {is_long_interval} OR ends_slice, observed_at, NULL) AS end"
    intervals = (
        deduplicate_readings(
            filter_timestamped(readings), rows_per_slice=rows_per_slice
        )
        .selectExpr(
            "slice",
            "station_id",
            "observed_at",
            f"observed_at - lag(observed_at) {SLICE_WINDOW} AS length",
            f"lead(observed_at) {SLICE_WINDOW} IS NULL AS ends_slice",
        )
        .groupBy(*exprs("slice", "station_id", "length", end_expr))
        .agg(*exprs("count(*) AS n"))
        .repartition(num_partitions, "station_id", "length")
        .groupBy("station_id", "length", "end")
        .agg(*exprs("sum(n) AS n"))
        .repartition(num_partitions, "station_id")
    )
    filled_length_expr = (
        "coalesce(length, end - lag(end) OVER (PARTITION BY station_id ORDER BY end))"
    )
    station_window = "OVER (PARTITION BY station_id)"
    reaches_median = f"2 * sum(n) OVER (PARTITION BY station_id ORDER BY length) >= sum(n) {station_window}"
    return (
        intervals.selectExpr(
            "station_id", "end", "n", f"{filled_length_expr} AS length"
        )
        .filter("length IS NOT NULL")
        .selectExpr("*", f"{reaches_median} AS reaches_middle")
        .selectExpr(
            "*", f"min(if(reaches_middle, length, NULL)) {station_window} AS cadence"
        )
        .filter(f"{is_long_interval} AND length >= cadence + cadence")
        .selectExpr(
            "station_id",
            "end - length AS last_before",
            "end AS first_after",
            f"{interval_to_hours('length')} AS gap_hours",
            f"{interval_to_hours('cadence')} AS cadence_hours",
        )
    )


def build_daily_periods(readings: DataFrame) -> DataFrame:
    """Aggregate timestamped readings to one period per station and date: ``first_at``, ``last_at`` and ``readings``."""
    grouped = filter_timestamped(readings).groupBy(
        *exprs("station_id", "date(observed_at) AS date")
    )
    agg_exprs = exprs(
        "min(observed_at) AS first_at",
        "max(observed_at) AS last_at",
        "count(*) AS readings",
    )
    return grouped.agg(*agg_exprs).drop("date")


def merge_periods(periods: DataFrame, within_hours: int = 36) -> DataFrame:
    """Merge each station's periods that overlap or are at most ``within_hours`` apart."""
    if within_hours < 24:
        raise ValueError(
            "Periods are built from whole days, so the silence that ends one must be a day or more"
        )
    window_spec = "PARTITION BY station_id ORDER BY first_at, last_at"
    previous_max_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        periods.selectExpr(
            "*",
            f"if(first_at - {previous_max_end} <= INTERVAL {within_hours} HOURS, 0, 1) AS starts",
        )
        .selectExpr("*", f"sum(starts) OVER ({window_spec}) AS period")
        .groupBy("station_id", "period")
        .agg(
            *exprs(
                "min(first_at) AS first_at",
                "max(last_at) AS last_at",
                "sum(readings) AS readings",
            )
        )
        .drop("period")
    )
