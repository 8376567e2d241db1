"""Test that the number of rows each task sorts or groups stays bounded as the table grows."""

import re

import pytest

from frostline.operators import joins, sequences
from tests.support import rows


@pytest.fixture
def readings(spark, monkeypatch):
    """Return hourly readings for ten stations, sized to fill ten tasks per core."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    timestamp_expr = "TIMESTAMP_NTZ '2023-01-01 00:00:00' + (id div 10) * INTERVAL 1 HOUR AS observed_at"
    return spark.range(100 * min_expected_tasks(spark)).selectExpr(
        "id % 10 AS station_id", timestamp_expr, "id div 10 AS hour"
    )


def min_expected_tasks(spark):
    return 10 * spark.sparkContext.defaultParallelism


def get_fixed_shuffles(df, capsys):
    """Return the first key and partition count of each shuffle that AQE cannot coalesce, in execution order."""
    df.explain()
    matches = re.findall(
        r"hashpartitioning\((\w+)#.* (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    return [(key, int(n_partitions)) for key, n_partitions in reversed(matches)]


def test_stuck_run_detection_uses_bounded_partitions(spark, readings, capsys):
    runs = sequences.stuck_sensor_runs(
        readings.selectExpr("*", "double(hour div 50) AS temperature_celsius")
    )
    assert get_fixed_shuffles(runs, capsys) == [
        (key, min_expected_tasks(spark)) for key in ("slice", "station_id")
    ]
    assert rows(runs, "points") == [(50,)] * (readings.count() // 50)


def test_gap_detection_uses_bounded_partitions(spark, readings, capsys):
    delayed_timestamp_expr = (
        "observed_at + if(hour < 50, 0, 2) * INTERVAL 1 HOUR AS observed_at"
    )
    gaps = sequences.reporting_gaps(
        readings.selectExpr(
            "station_id", delayed_timestamp_expr, "0D AS temperature_celsius"
        )
    )
    assert get_fixed_shuffles(gaps, capsys) == [
        (key, min_expected_tasks(spark))
        for key in ("slice", "station_id", "station_id")
    ]
    assert rows(gaps, "gap_hours", "cadence_hours") == [(3.0, 1.0)] * 10


def test_spike_detection_uses_bounded_partitions(spark, readings, capsys):
    spikes = sequences.temperature_spikes(
        readings.selectExpr("*", "if(hour = 96, 20D, 0D) AS temperature_celsius")
    )
    assert get_fixed_shuffles(spikes, capsys) == [
        (key, min_expected_tasks(spark)) for key in ("slice", "station_id")
    ]
    assert (
        rows(spikes, "temperature_celsius", "previous_celsius", "next_celsius")
        == [(20.0, 0.0, 0.0)] * 10
    )
