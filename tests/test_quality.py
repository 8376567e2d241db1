"""Test edge cases of the data quality rules and the output of the quality jobs."""

import random
import statistics

import pytest

from frostline.operators import sequences
from frostline.operators.clipping import clip_outliers
from frostline.queries import quality_sql
from frostline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    ts,
    make_reading,
    rows,
    run_duckdb_sql,
    table,
)


def make_extracts(spark, *series):
    readings = [
        make_reading(station, None, value)
        for station, values in enumerate(series)
        for value in values
    ]
    return table(spark, "observations", readings)


@pytest.mark.parametrize(
    "values_per_task", [1000, 3], ids=["in tasks", "in distributed passes"]
)
def test_sigma_clipping_matches_reference_implementation(spark, values_per_task):
    rng = random.Random(1)
    series = [
        [rng.gauss(1000, 1) for _ in range(300)] + [1e6, 2000.0, 1020.0],
        [round(rng.gauss(0, 2)) * 1.0 for _ in range(500)] + [-99.9] * 3,
        [0.0] * 17 + [3.0, -3.0],
        [4.0],
    ]
    expected = []
    for station, values in enumerate(series):
        retained, passes = values, 0
        while len(retained) > 1:
            mean, threshold = statistics.fmean(retained), 3 * statistics.stdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= threshold]
            if inliers == retained:
                break
            retained, passes = inliers, passes + 1
        stats = (
            len(retained),
            len(values) - len(retained),
            statistics.fmean(retained),
            min(retained),
            max(retained),
        )
        expected.append(pytest.approx((station, 2023, passes, *stats), abs=1e-9))
    assert (
        rows(
            clip_outliers(
                make_extracts(spark, *series), values_per_task=values_per_task
            )
        )
        == expected
    )


@pytest.mark.parametrize("rows_per_slice", [1, 7])
@pytest.mark.parametrize(
    "check",
    [
        sequences.reporting_gaps,
        sequences.temperature_spikes,
        sequences.stuck_sensor_runs,
    ],
)
def test_sequence_checks_are_independent_of_slice_size(
    spark, awkward_dir, check, rows_per_slice
):
    result = check(
        read_table(spark, awkward_dir, "observations"), rows_per_slice=rows_per_slice
    )
    assert_same_rows(
        result.toArrow(),
        run_duckdb_sql(getattr(quality_sql, check.__name__.upper()), awkward_dir),
    )
