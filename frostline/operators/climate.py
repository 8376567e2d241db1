"""Long-term change in monthly records.

``anomalies`` is the output of :func:`frostline.operators.history.compute_place_anomalies`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import exprs, numbers
from frostline.operators.history import MIN_NORMAL_YEARS
from frostline.operators.joins import join_dimension


def fit_warming_trend(
    anomalies: DataFrame, min_months: int = 10, min_years: int = 5
) -> DataFrame:
    """Fit a trend to each place's yearly anomalies by least squares and by Theil-Sen, in degrees per decade.

    Theil-Sen is the median slope over all pairs of years, so it is robust to outliers. It is computed
    within each place's row, on an array whose size is bounded by the number of years.
    """
    pairwise_slopes = """
        sort_array(flatten(transform(points, (late, i) ->
            transform(slice(points, 1, i), early -> (late.anomaly - early.anomaly) / (late.year - early.year)))))"""
    return (
        anomalies.groupBy("climate_id", "year")
        .agg(*exprs("avg(anomaly) AS anomaly", "count(*) AS months"))
        .filter(f"months >= {min_months}")
        .groupBy("climate_id")
        .agg(
            *exprs(
                "int(count(*)) AS years",
                "min(year) AS first_year",
                "max(year) AS last_year",
                "10 * regr_slope(anomaly, year) AS slope_per_decade",
                "collect_list(struct(year, anomaly)) AS points",
            )
        )
        .filter(f"years >= {min_years}")
        .selectExpr("* EXCEPT (points)", f"{pairwise_slopes} AS slopes")
        .selectExpr(
            "* EXCEPT (slopes)",
            f"10 * {numbers.sorted_median('slopes')} AS median_slope_per_decade",
        )
    )


def compute_gridded_anomalies(
    anomalies: DataFrame,
    places: DataFrame,
    cell_degrees: int = 5,
    min_years: int = MIN_NORMAL_YEARS,
) -> DataFrame:
    """Average anomalies per month and grid cell, and add the area-weighted mean of the cells as ``network_anomaly``."""
    cells = places.filter(
        "latitude >= -90 AND latitude < 90 AND longitude >= -180 AND longitude < 180"
    ).selectExpr(
        "climate_id",
        f"int(floor(latitude / {cell_degrees}) * {cell_degrees}) AS cell_lat",
        f"int(floor(longitude / {cell_degrees}) * {cell_degrees}) AS cell_lon",
    )
    area_weight = f"cos(radians(cell_lat + {cell_degrees / 2}D))"
    month_window = "OVER (PARTITION BY date_month)"
    return (
        join_dimension(
            anomalies.filter(f"baseline_years >= {min_years}"), cells, ["climate_id"]
        )
        .groupBy("date_month", "cell_lat", "cell_lon")
        .agg(*exprs("count(*) AS places", "avg(anomaly) AS cell_anomaly"))
        .selectExpr(
            "*",
            f"sum(cell_anomaly * {area_weight}) {month_window} / sum({area_weight}) {month_window} AS network_anomaly",
        )
    )


class ChangePoint(NamedTuple):
    """A shift in the mean of a series. ``start`` is the index of the first value after it."""

    start: int
    depth: int
    shift: float
    score: float


def find_change_points(
    values: np.ndarray, min_length: int, min_score: float
) -> Iterator[ChangePoint]:
    """Find change points by binary segmentation: split where the most variance is explained, then recurse.

    The score of a split is the sum of squares it explains; ties go to the earliest split.
    """
    segments = [(0, len(values), 1)]
    while segments:
        low, high, depth = segments.pop()
        left_sizes = np.arange(min_length, high - low - min_length + 1)
        if not len(left_sizes):
            continue
        right_sizes = high - low - left_sizes
        prefix_sums = np.cumsum(values[low:high])
        shifts = (
            prefix_sums[-1] - prefix_sums[left_sizes - 1]
        ) / right_sizes - prefix_sums[left_sizes - 1] / left_sizes
        scores = np.round(shifts**2 * left_sizes * right_sizes / (high - low), 6)
        best = scores.argmax()
        if scores[best] > min_score:
            start = low + int(left_sizes[best])
            yield ChangePoint(start, depth, float(shifts[best]), float(scores[best]))
            segments += [(low, start, depth + 1), (start, high, depth + 1)]


def detect_level_shifts(
    anomalies: DataFrame, min_months: int = 24, min_score: float = 16
) -> DataFrame:
    """Detect each place's level shifts with :func:`find_change_points`, dated by the first month after the shift."""
    change_point_type = pa.struct(
        {
            "start": pa.int32(),
            "depth": pa.int32(),
            "shift": pa.float64(),
            "score": pa.float64(),
        }
    )

    @F.arrow_udf("array<struct<start: int, depth: int, shift: double, score: double>>")
    def change_points_udf(series: pa.Array) -> pa.Array:
        change_points = [
            list(find_change_points(record.values.to_numpy(), min_months, min_score))
            for record in series
        ]
        return pa.array(change_points, pa.list_(change_point_type))

    return (
        anomalies.groupBy("climate_id")
        .agg(*exprs("sort_array(collect_list(struct(date_month, anomaly))) AS record"))
        .select("climate_id", "record", F.inline(change_points_udf("record.anomaly")))
        .selectExpr(
            "climate_id",
            "record[start].date_month AS date_month",
            "depth",
            "shift",
            "score",
        )
    )
