"""Test that streaming jobs match the batch result regardless of arrival order, restarts and replays."""

import random
import time
from pathlib import Path

import pytest

from frostline import storage
from frostline.operators.csv_blocks import parse_csv_texts
from frostline.operators.files import validate_files
from frostline.queries import streams_sql
from frostline.sinks.files import write_files
from frostline.sources.tables import read_tables, stream_table
from frostline.streaming import mart, readings
from tests.awkward import make_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    ts,
    make_reading,
    rows,
    run_duckdb_sql,
    table,
)


def run_in_three_batches(table_name, write_batch, start_job, base_dir):
    """Stream a table in three randomly ordered batches, restarting the job for each and replaying the second."""
    records = make_edge_case_tables()[table_name]
    random.Random(5).shuffle(records)
    for batch_id in range(3):
        write_batch(records[batch_id::3])
        result = start_job().result()
        if batch_id == 1:
            # Delete the commit file so Spark replays the batch, as if it had failed after writing its output.
            for commit_file in [
                *base_dir.glob("**/progress/commits/1"),
                *base_dir.glob("**/progress/commits/.1.crc"),
            ]:
                commit_file.unlink()
    return result.toArrow()


def run_table_stream(spark, tmp_path, table_name, job, *inputs):
    return run_in_three_batches(
        table_name,
        lambda records: add_parquet_file(tmp_path, table_name, records),
        lambda: job(
            stream_table(spark, str(tmp_path), table_name),
            *inputs,
            str(tmp_path / "job"),
        ),
        tmp_path,
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            readings.keep_quality_profile,
            streams_sql.STREAM_QUALITY_PROFILE,
            id="profile",
        ),
        pytest.param(
            readings.append_distinct, streams_sql.STREAM_DEDUPE, id="distinct"
        ),
        pytest.param(
            readings.keep_reporting_periods,
            streams_sql.STREAM_STATION_SESSIONS,
            id="periods",
        ),
    ],
)
def test_readings_streams_match_batch_result(spark, awkward_dir, tmp_path, job, sql):
    assert_same_rows(
        run_table_stream(spark, tmp_path, "observations", job),
        run_duckdb_sql(sql, awkward_dir),
    )


def test_daily_summary_tracks_late_rows(spark, awkward_dir, tmp_path):
    summary = run_table_stream(
        spark, tmp_path, "observations", readings.keep_daily_summary
    )
    assert_same_rows(
        summary, run_duckdb_sql(streams_sql.STREAM_DAILY_SUMMARY, awkward_dir)
    )
    assert (
        spark.read.parquet(str(tmp_path / "job/late/table")).count()
        == sum(summary["late_readings"].to_pylist())
        > 0
    )


def test_long_running_stream_leaves_no_scratch_tables_or_state(spark, tmp_path):
    for batch_id in range(20):
        add_parquet_file(
            tmp_path,
            "observations",
            [
                make_reading(
                    batch_id % 2, f"2023-01-01 {batch_id:02}:00", float(batch_id)
                )
            ],
        )
    scratch_dir = Path(storage.get_shared_folder(spark).removeprefix("file:"))
    initial_paths = set(scratch_dir.glob("frostline/*"))
    stream_df = stream_table(spark, str(tmp_path), "observations", bytes_per_batch=1)
    summary = readings.keep_daily_summary(stream_df, str(tmp_path / "job")).result()
    assert rows(summary.drop("observed_date")) == [
        (0, 10, 0, 9.0, 0.0, 18.0),
        (1, 10, 0, 10.0, 1.0, 19.0),
    ]
    assert (tmp_path / "job/progress/commits/19").exists() and not (
        tmp_path / "job/progress/state"
    ).exists()
    assert set(scratch_dir.glob("frostline/*")) == initial_paths


def test_record_alerts(spark, awkward_dir, tmp_path):
    inputs = read_tables(spark, awkward_dir, "station_map", "mart_history")
    alerts = run_table_stream(
        spark, tmp_path, "observations", readings.append_record_alerts, *inputs
    )
    assert_same_rows(
        alerts, run_duckdb_sql(streams_sql.STREAM_RECORD_ALERTS, awkward_dir)
    )


def test_mart_refresh(spark, awkward_dir, tmp_path):
    inputs = read_tables(spark, awkward_dir, "station_map", "places")
    refreshed = run_table_stream(
        spark, tmp_path, "fetch_responses", mart.keep_mart, *inputs
    )
    assert_same_rows(
        refreshed, run_duckdb_sql(streams_sql.REFRESH_MART_ON_ARRIVAL, awkward_dir)
    )


def test_file_rollup_handles_large_files_and_reports_skipped_files(
    spark, awkward_dir, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    job_dir = str(tmp_path / "job")
    write_files(
        table(spark, "raw_files", make_edge_case_tables()["raw_files"][:1]),
        f"{landing_dir}/not_watched",
    )
    rollup = run_in_three_batches(
        "raw_files",
        lambda files: write_files(table(spark, "raw_files", files), landing_dir),
        lambda: mart.start_file_rollup_stream(
            spark, landing_dir, job_dir, whole_file_bytes=120
        ),
        tmp_path,
    )
    assert_same_rows(
        rollup, run_duckdb_sql(streams_sql.STREAM_FILE_ROLLUP, awkward_dir)
    )
    validation_results = validate_files(
        parse_csv_texts(table(spark, "raw_files", make_edge_case_tables()["raw_files"]))
    )
    expected_skipped = rows(
        validation_results.filter("verdict != 'ok'"), "file_name", "verdict"
    )
    assert rows(mart.read_skipped_files(spark, job_dir)) == expected_skipped


def test_running_job_merges_sessions_when_late_row_arrives(spark, tmp_path):
    def wait_for(expected):
        deadline = time.monotonic() + 120
        while rows(job.read()) != expected:
            assert time.monotonic() < deadline

    first, last = ts("2023-01-01"), ts("2023-01-04")
    add_parquet_file(
        tmp_path,
        "observations",
        [make_reading(1, first, 0.0), make_reading(1, last, 0.0)],
    )
    add_parquet_file(
        tmp_path / "late", "observations", [make_reading(1, "2023-01-02 12:00", None)]
    )
    stream_df = stream_table(spark, str(tmp_path), "observations")
    job = readings.keep_reporting_periods(
        stream_df, str(tmp_path / "job"), every="1 second"
    )
    try:
        wait_for([(1, first, first, 1), (1, last, last, 1)])
        (tmp_path / "observations.parquet/late.parquet").hardlink_to(
            next(tmp_path.glob("late/*/part-*"))
        )
        wait_for([(1, first, last, 3)])
    finally:
        job.stop()
