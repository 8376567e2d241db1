"""Test upserts, revisions and shared storage."""

import re
from types import SimpleNamespace

import pytest

from frostline import storage
from frostline.frames import create_small_df
from frostline.plans import incremental
from frostline.queries import monthly_sql
from frostline.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    ts,
    make_reading,
    rows,
    run_duckdb_sql,
    table,
)


def pairs(spark, *entries):
    return create_small_df(spark, entries, "key int, value string")


def get_scanned_folders(df):
    """Return the (batch folder, bucket) pairs that ``df`` reads from."""
    return {
        tuple(path.split("/")[-3:-1]) for path in df.inputFiles() if "_bucket=" in path
    }


def test_read_avoids_shuffle_and_lookup_prunes_to_one_bucket(
    spark, sample_dir, tmp_path, capsys
):
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", 100 * 1024)
    readings, revisions = read_tables(
        low_threshold_session, sample_dir, "observations", "extract_revisions"
    )
    readings_table = incremental.open_readings_table(readings, str(tmp_path))
    incremental.replace_extracts(readings_table, 1, revisions)

    readings_table.read().select("temperature_celsius").explain("formatted")
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "weather" not in plan
    scanned_columns = {
        name
        for schema in re.findall("ReadSchema: .*", plan)
        for name in re.findall(r"(\w+):\w", schema)
    }
    assert scanned_columns & set(readings.columns) == {
        "station_id",
        "data_year",
        "temperature_celsius",
    }

    (station,) = revisions.select("station_id").first()
    result = readings_table.read(
        create_small_df(low_threshold_session, [(station,)], "station_id int")
    )
    result.explain("formatted")
    assert (
        len(
            re.findall(r"PartitionFilters: .*_bucket#\d+ = \d", capsys.readouterr().out)
        )
        == 2
    )
    assert (
        result.count()
        == readings_table.read().filter(f"station_id = {station}").count()
        > 0
    )


def test_store_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        storage.store(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "order", [("2025-01-01", "2025-02-01"), ("2025-02-01", "2025-01-01", "2025-02-01")]
)
def test_keeps_latest_revision_regardless_of_arrival_order(spark, tmp_path, order):
    originals = [
        make_reading(1, "2023-01-01", 1.0),
        make_reading(2, "2023-01-01", 2.0, weather="Fog"),
    ]
    readings_table = incremental.open_readings_table(
        table(spark, "observations", originals), str(tmp_path)
    )
    for batch_id, fetch_date in enumerate(order, start=1):
        revision = [
            make_reading(
                1, "2023-06-01", 9.0, weather=fetch_date, fetched_at=ts(fetch_date)
            )
        ] * 2
        incremental.replace_extracts(
            readings_table, batch_id, table(spark, "extract_revisions", revision)
        )
    assert rows(readings_table.read(), "station_id", "weather") == [
        (1, "2025-02-01"),
        (1, "2025-02-01"),
        (2, "Fog"),
    ]


def test_monthly_facts_recover_from_failure_between_table_writes(
    spark, awkward_dir, tmp_path
):
    readings, revisions = read_tables(
        spark, awkward_dir, "observations", "extract_revisions"
    )
    facts = incremental.MonthlyFacts.open(readings, str(tmp_path))
    with pytest.raises(AttributeError):
        incremental.MonthlyFacts(facts.tallies, months=None).revise(1, revisions)
    assert facts.tallies.has(1) and not facts.months.has(1)

    reopened = incremental.MonthlyFacts.open(readings, str(tmp_path))
    for batch_id in (1, 2):
        reopened.revise(batch_id, revisions)
        assert_same_rows(
            reopened.months.read().toArrow(),
            run_duckdb_sql(monthly_sql.UPDATE_MONTHLY_FACTS, awkward_dir),
        )
    rewritten_stations = (
        spark.read.parquet(str(tmp_path / "months/1-change.keys"))
        .select("station_id")
        .distinct()
    )
    assert rows(rewritten_stations) == rows(revisions.select("station_id").distinct())


def test_merge_readings_is_idempotent(spark, awkward_dir, tmp_path):
    history, readings, station_map = read_tables(
        spark, awkward_dir, "mart_history", "observations", "station_map"
    )
    history_table = incremental.open_history_table(history, str(tmp_path))
    for batch_id in (1, 1, 2):
        incremental.merge_readings(history_table, batch_id, readings, station_map)
    expected = run_duckdb_sql(monthly_sql.MERGE_MART_HISTORY, awkward_dir).drop_columns(
        "action"
    )
    assert_same_rows(history_table.read().drop("action").toArrow(), expected)
    quarantine_reasons = (
        spark.read.parquet(str(tmp_path / "set_aside")).select("reason").distinct()
    )
    assert rows(quarantine_reasons) == [("bad_figures",), ("bad_month",), ("no_place",)]


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    materialized = storage.materialize(spark.range(3), "numbers")
    assert (
        storage.get_shared_folder(spark).removeprefix("file:")
        in materialized.inputFiles()[0]
    )


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=sc
    )
    assert storage.get_shared_folder(configured_session) == "hdfs:///shared"


def test_run_once_reruns_step_with_truncated_marker(spark, tmp_path):
    marker_path = tmp_path / "step.json"
    # Simulate a partially written completion marker.
    marker_path.write_text('{"rows"')
    assert storage.run_once(spark, str(marker_path), lambda: {"rows": 1}) == {"rows": 1}
    assert storage.run_once(spark, str(marker_path), lambda: {"rows": 2}) == {"rows": 1}
