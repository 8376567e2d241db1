"""Deduplicate readings by station and timestamp, and partition them into time slices that each fit in a task.

A slice is one week of one station, or less if the station's largest week has more than
``rows_per_slice`` readings. A single shuffle both merges duplicate timestamps and co-locates each
slice, so windows and partial aggregates over slices need no further shuffle. The partition count
scales with the row count, so per-task memory does not grow with the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from frostline import storage
from frostline.functions import exprs
from frostline.functions.calendar import EPOCH, epoch_day
from frostline.operators.joins import join_dimension, estimate_num_partitions

ROWS_PER_SLICE = 200_000

# SQL window over the rows of a slice, ordered by timestamp.
SLICE_WINDOW = "OVER (PARTITION BY slice, station_id ORDER BY observed_at)"

_WEEK_NUMBER = f"{epoch_day('observed_at')} div 7"
_SECONDS_PER_WEEK = 7 * 24 * 3600


def deduplicate_readings(
    readings: DataFrame,
    keys: Sequence[str] = ("station_id",),
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Deduplicate timestamped readings by ``keys`` and timestamp, keeping the maximum temperature."""
    rows = readings.select(*keys, "observed_at", "temperature_celsius")
    return merge_repeats(rows, {"temperature_celsius": "max"}, rows_per_slice)


def merge_repeats(
    rows: DataFrame,
    agg_funcs: dict[str, str],
    rows_per_slice: int = ROWS_PER_SLICE,
    terms: dict[str, str] | None = None,
) -> DataFrame:
    """Merge rows that differ only in the columns of ``agg_funcs``, and add a ``slice`` column.

    ``agg_funcs`` maps each of those columns to an aggregate function that can be reapplied to its own results,
    such as ``max`` or ``sum``. Rows must have ``station_id`` and ``observed_at``.

    If ``terms`` is given, all rows of a station and timestamp are merged, and each column of ``agg_funcs`` is computed
    from its SQL expression in ``terms``. These are evaluated after the shuffle, so the columns need not be shuffled.
    """
    keys = (
        ["observed_at", "station_id"]
        if terms
        else [name for name in rows.columns if name not in agg_funcs]
    )
    identity_exprs = {name: name for name in agg_funcs}
    terms = terms or identity_exprs

    def aggregate(
        df: DataFrame, group_cols: list[str], input_exprs: dict[str, str]
    ) -> DataFrame:
        agg_exprs = (
            f"{agg_func}({input_exprs[name]}) AS {name}"
            for name, agg_func in agg_funcs.items()
        )
        return df.groupBy(*group_cols).agg(*exprs(*agg_exprs))

    metric_exprs = [
        "coalesce(sum(n_rows), 0) AS n_rows",
        f"count_if(busiest_week > {rows_per_slice}) AS busy_stations",
    ]
    station_counts, observation = storage.observe_metrics(
        _count_station_rows(rows), *metric_exprs
    )
    station_counts = storage.materialize(station_counts, "station-loads")
    num_partitions = estimate_num_partitions(rows, observation.get["n_rows"])
    if not observation.get["busy_stations"]:
        return aggregate(
            _repartition_by_slice(rows, _WEEK_NUMBER, num_partitions),
            ["slice", *keys],
            terms,
        )
    skewed_stations = storage.materialize(
        _find_skewed_stations(station_counts, rows_per_slice), "busy-stations"
    )
    unskewed_rows = _repartition_by_slice(
        join_dimension(rows, skewed_stations, ["station_id"], "left_anti"),
        _WEEK_NUMBER,
        num_partitions,
    )
    unskewed_rows = unskewed_rows.selectExpr(
        "slice", *keys, *(f"{expr} AS {name}" for name, expr in terms.items())
    )
    # Skew may come from a single hot timestamp, which slicing cannot split, so merge these duplicates first.
    skewed_rows = aggregate(
        join_dimension(rows, skewed_stations, ["station_id"]),
        [*keys, "slice_seconds"],
        terms,
    )
    sliced_skewed_rows = _repartition_by_slice(
        skewed_rows, f"bigint(observed_at - {EPOCH}) div slice_seconds", num_partitions
    ).drop("slice_seconds")
    # Both sides are co-partitioned, and the union preserves that partitioning.
    return aggregate(
        unskewed_rows.unionByName(sliced_skewed_rows), ["slice", *keys], identity_exprs
    )


def _count_station_rows(rows: DataFrame) -> DataFrame:
    weekly_counts = rows.groupBy(*exprs("station_id", _WEEK_NUMBER)).count()
    return weekly_counts.groupBy("station_id").agg(
        *exprs("sum(count) AS n_rows", "max(count) AS busiest_week")
    )


def _find_skewed_stations(station_counts: DataFrame, rows_per_slice: int) -> DataFrame:
    slice_seconds_expr = (
        f"ceil({_SECONDS_PER_WEEK * rows_per_slice}L / busiest_week) AS slice_seconds"
    )
    return station_counts.filter(f"busiest_week > {rows_per_slice}").selectExpr(
        "station_id", slice_seconds_expr
    )


def _repartition_by_slice(
    rows: DataFrame, slice_index_expr: str, num_partitions: int
) -> DataFrame:
    # Spark sorts fastest when the leading sort key distinguishes groups. The hash is collision-free within a station.
    return rows.selectExpr(
        f"xxhash64(station_id, {slice_index_expr}) AS slice", "*"
    ).repartition(num_partitions, "slice", "station_id")
