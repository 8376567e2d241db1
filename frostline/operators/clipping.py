"""Iterative sigma clipping, computed on a histogram of distinct values instead of individual readings."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frostline import storage
from frostline.functions import exprs, numbers
from frostline.operators.joins import join_dimension
from frostline.operators.readings import HAS_TEMPERATURE
from frostline.schemas import EXTRACT

# An extract with up to this many distinct temperatures is clipped within a single task.
VALUES_PER_TASK = 100_000

_CLIP_STATS_SCHEMA = "rounds int, kept bigint, removed bigint, kept_avg double, kept_min double, kept_max double"


def compute_weighted_stats(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute weighted summary statistics for each group in a histogram of ``value`` and ``weight``.

    Returns ``n``, the mean as ``centre``, the sample standard ``deviation`` (null for one value),
    ``lowest`` and ``highest``.
    """
    # The weighted sum of squares about the unweighted mean can be expressed as covariances with the weights,
    # which Spark accumulates without the catastrophic cancellation of plain sums of squares.
    weighted_deviation_sum = "count(*) * covar_pop(value, weight)"
    uncorrected_sum_squares = f"count(*) * covar_pop(value, value * weight) - avg(value) * {weighted_deviation_sum}"
    sum_squares = f"greatest({uncorrected_sum_squares} - pow({weighted_deviation_sum}, 2) / sum(weight), 0)"
    return histogram.groupBy(*keys).agg(
        *exprs(
            "sum(weight) AS n",
            f"{numbers.clamp('sum(value * weight) / sum(weight)', 'min(value)', 'max(value)')} AS centre",
            f"sqrt(try_divide({sum_squares}, sum(weight) - 1)) AS deviation",
            "min(value) AS lowest",
            "max(value) AS highest",
        )
    )


def clip_outliers(
    readings: DataFrame,
    sigmas: float = numbers.DEFAULT_SIGMAS,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Iteratively remove each extract's outliers until none remain, and summarize the remaining values.

    A gross error inflates the standard deviation and masks smaller ones, which later iterations find.
    ``rounds`` counts the iterations that removed something; there is no iteration limit. Extracts with more
    distinct values than ``values_per_task`` get the same result from a loop of distributed aggregations.
    """
    if sigmas < 1:
        raise ValueError("A band of under one deviation may leave no value at all")
    grouped = readings.filter(HAS_TEMPERATURE).groupBy(
        *exprs(*EXTRACT, "temperature_celsius AS value")
    )
    histogram = storage.materialize(
        grouped.agg(*exprs("count(*) AS weight")), "extract-histogram"
    )
    large_extracts = (
        histogram.groupBy(*EXTRACT)
        .count()
        .filter(f"count > {values_per_task}")
        .select(*EXTRACT)
    )
    if large_extracts.isEmpty():
        return _clip_in_tasks(histogram, sigmas)
    large_extracts = storage.materialize(large_extracts, "wide-extracts")
    small_extract_stats = _clip_in_tasks(
        join_dimension(histogram, large_extracts, EXTRACT, "left_anti"), sigmas
    )
    return small_extract_stats.unionByName(
        _clip_distributed(
            join_dimension(histogram, large_extracts, EXTRACT, "left_semi"), sigmas
        )
    )


def _clip_in_tasks(histogram: DataFrame, sigmas: float) -> DataFrame:
    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [
                _sigma_clip(values.values.to_numpy(), weights.values.to_numpy(), sigmas)
                for values, weights in zip(batch["value"], batch["weight"])
            ]
            result = batch.select(list(EXTRACT))
            for name in stats[0]:
                result = result.append_column(
                    name, pa.array([row[name] for row in stats])
                )
            yield result

    bins = histogram.groupBy(*EXTRACT).agg(
        *exprs("sort_array(collect_list(struct(value, weight))) AS bins")
    )
    schema = f"{histogram.select(*EXTRACT).schema.toDDL()}, {_CLIP_STATS_SCHEMA}"
    return bins.selectExpr(*EXTRACT, "bins.value", "bins.weight").mapInArrow(
        clip_batches, schema
    )


def _sigma_clip(values: np.ndarray, weights: np.ndarray, sigmas: float) -> dict:
    total_count, num_rounds = weights.sum(), 0
    while True:
        kept_count = weights.sum()
        mean = np.clip((values * weights).sum() / kept_count, values[0], values[-1])
        stddev = np.sqrt(
            ((values - mean) ** 2 * weights).sum() / max(kept_count - 1, 1)
        )
        is_outlier = (
            np.abs(values - mean) > sigmas * (1 + numbers.BOUND_TOLERANCE) * stddev
        )
        if not is_outlier.any():
            return {
                "rounds": np.int32(num_rounds),
                "kept": kept_count,
                "removed": total_count - kept_count,
                "kept_avg": mean,
                "kept_min": values[0],
                "kept_max": values[-1],
            }
        values = values[~is_outlier]
        weights = weights[~is_outlier]
        num_rounds = num_rounds + 1


def _clip_distributed(histogram: DataFrame, sigmas: float) -> DataFrame:
    """Clip all extracts together. Each iteration materializes only their statistics; the values are not rewritten."""
    histogram = storage.materialize(histogram, "wide-histogram")
    has_outliers = " OR ".join(
        numbers.is_outlier(extreme, "centre", "deviation", sigmas)
        for extreme in ("lowest", "highest")
    )
    is_inlier = f"value BETWEEN lowest AND highest AND NOT {numbers.is_outlier('value', 'centre', 'deviation', sigmas)}"
    remaining, stats_by_round = histogram, []
    while True:
        stats = storage.materialize(
            compute_weighted_stats(remaining, EXTRACT), "clipping-pass"
        )
        stats_by_round.append(stats.selectExpr("*", f"{len(stats_by_round)} AS rounds"))
        if stats.filter(has_outliers).isEmpty():
            break
        remaining = join_dimension(
            histogram, stats.filter(has_outliers), EXTRACT
        ).filter(is_inlier)
    converged = reduce(DataFrame.unionByName, stats_by_round).filter(
        f"({has_outliers}) IS NOT TRUE"
    )
    return converged.join(
        stats_by_round[0].selectExpr(*EXTRACT, "n AS total"), list(EXTRACT)
    ).selectExpr(
        *EXTRACT,
        "rounds",
        "n AS kept",
        "total - n AS removed",
        "centre AS kept_avg",
        "lowest AS kept_min",
        "highest AS kept_max",
    )
