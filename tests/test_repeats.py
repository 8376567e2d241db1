"""Test deduplication jobs: results on edge-case rows, and the scans and shuffles in their plans."""

import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from frostline import storage
from frostline.operators import cleaning, joins, slices
from frostline.queries import quality, quality_sql
from frostline.sources.tables import read_table, stream_table
from frostline.streaming import readings as streams
from tests.support import (
    INF,
    NAN,
    add_parquet_file,
    assert_same_rows,
    ts,
    make_reading,
    rows,
    run_duckdb_sql,
    table,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def deliveries(*temperatures):
    """Build readings with the same timestamp from one list of temperatures per station, numbered from 0."""
    return [
        make_reading(station, "2023-01-01", value)
        for station, values in enumerate(temperatures)
        for value in values
    ]


def test_latest_reading_restores_temperature_omitted_from_shuffle(spark, plan_of):
    records = deliveries(
        [1.5, 2.5], [-0.0], [None, INF, NAN], [None, -INF], [None], [INF, 999.9]
    )
    readings = table(spark, "observations", records).repartition(3)
    latest = cleaning.get_latest_readings(readings)
    assert "if (isnull(_value" in plan_of(latest)
    assert latest.columns == [*readings.columns, "deliveries", "disputed"]
    temperatures = [
        str(value) for _, value in rows(latest, "station_id", "temperature_celsius")
    ]
    assert temperatures == ["2.5", "-0.0", "nan", "-inf", "None", "999.9"]


def test_conflict_between_two_duplicates_needs_only_one_scan(spark, tmp_path, plan_of):
    add_parquet_file(
        tmp_path,
        "observations",
        deliveries([1.0, 2.0], [1.0, 1.0, 1.0], [None, NAN], [0.0, -0.0], [1.0, INF]),
    )
    result = quality.dedupe_readings(spark, str(tmp_path))
    assert [distinct_count for *_, distinct_count in rows(result)] == [2, 1, 0, 1, 1]
    assert plan_of(result).partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize(("n_keys", "filtered"), [(3, True), (2, False)])
def test_larger_conflicts_push_down_station_filter_within_key_limit(
    large, tmp_path, plan_of, monkeypatch, n_keys, filtered
):
    monkeypatch.setattr(joins, "KEYS_PER_FILTER", n_keys)
    records = deliveries(
        [1.0, 2.0, 3.0], [1.0, 2.0, NAN], [0.0, -0.0, 5.0, 5.0, None], [1.0, 2.0], [4.0]
    )
    add_parquet_file(
        tmp_path,
        "observations",
        [*records, make_reading(0, None, 7.0), make_reading(0, "2023-01-02", 7.0)],
    )
    result = quality.dedupe_readings(large, str(tmp_path))
    assert ("In(station_id, [0,1,2])" in plan_of(result, "formatted")) == filtered
    assert_same_rows(
        result.toArrow(), run_duckdb_sql(quality_sql.DEDUPE_READINGS, tmp_path)
    )


def test_cleaning_shuffles_readings_without_aggregate_columns(
    large, sample_dir, plan_of, monkeypatch
):
    plans = []

    def explain_and_materialize(df, label):
        plans.append(plan_of(df))
        return storage.materialize(df, label)

    monkeypatch.setattr(cleaning, "materialize", explain_and_materialize)
    quality.cleaned_monthly_rollup(large, sample_dir)
    assert not re.search("winner|raw_", plans[0].rpartition("Exchange")[2])


@pytest.mark.parametrize("rows_per_slice", [3, slices.ROWS_PER_SLICE])
def test_cleaned_rollup_is_independent_of_slice_size(
    large, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(
        cleaning,
        "merge_repeats",
        partial(slices.merge_repeats, rows_per_slice=rows_per_slice),
    )
    january = {
        f"2023-01-{1 + 3 * index:02}": value
        for index, value in enumerate([0.0, -0.0] * 5 + [11.0])
    }
    records = [
        make_reading(station, day, value)
        for station in (None, 1)
        for day, value in january.items()
    ]
    records += [
        make_reading(1, "2023-02-01", 5.0),
        make_reading(1, "2023-02-01", NAN, received_at=ts("2023-02-02")),
    ]
    records += [
        make_reading(1, "2024-01-31", 3.0),
        make_reading(1, "2024-01-31", 9.0, received_at=None),
    ]
    records += [
        make_reading(1, None, 1.0),
        make_reading(2, "2023-01-01", None),
        make_reading(2, "2023-01-02", INF),
    ]
    assert rows(
        cleaning.cleaned_monthly_rollup(table(large, "observations", records * 2))
    ) == [
        (None, "2023-01", 22, 1.0, 11, 1.0, 0.0, 11.0),
        (1, "2023-01", 22, 1.0, 10, 0.0, 0.0, 0.0),
        (1, "2023-02", 2, 5.0, 0, None, None, None),
        (1, "2024-01", 4, 6.0, 1, 3.0, 3.0, 3.0),
    ]


@pytest.mark.parametrize(("n_values", "salts"), [(500, 1), (25_000, 3), (200_000, 16)])
def test_salt_count_scales_with_values_per_month(large, plan_of, n_values, salts):
    readings = large.range(n_values).selectExpr(
        "1L AS station_id",
        "TIMESTAMP_NTZ '2023-01-01 00:00:00' + id * INTERVAL 1 SECOND AS observed_at",
        "observed_at AS received_at",
        f"id / {n_values} AS temperature_celsius",
    )
    rollup = cleaning.cleaned_monthly_rollup(readings)
    assert re.search(
        rf"pmod\(xxhash64\(.*\), {salts}\) as int\) AS _salt", plan_of(rollup)
    )
    assert rows(rollup, "raw_count", "clean_count") == [(n_values, n_values)]


def test_cleaned_rollup_is_empty_without_timestamped_readings(large):
    for records in ([], [make_reading(1, None, 1.0)]):
        assert (
            rows(cleaning.cleaned_monthly_rollup(table(large, "observations", records)))
            == []
        )


def test_slice_window_adds_no_shuffle_for_skewed_station(spark, sample_dir, plan_of):
    deduplicated = slices.deduplicate_readings(
        read_table(spark, sample_dir, "observations"), rows_per_slice=100
    )
    after_union, union, _ = plan_of(
        deduplicated.selectExpr(f"lag(observed_at) {slices.SLICE_WINDOW}")
    ).partition("Union")
    assert union and "Exchange" not in after_union


def run_append_distinct(spark, data_dir, records):
    add_parquet_file(data_dir, "observations", records)
    return streams.append_distinct(
        stream_table(spark, str(data_dir), "observations"), str(data_dir / "job")
    ).result()


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def test_batch_is_deduplicated_and_partitioned_in_one_shuffle(
    large, tmp_path, written_plans
):
    assert (
        run_append_distinct(large, tmp_path, deliveries([1.0, 1.0, 2.0])).count() == 2
    )
    assert [plan.count("- Exchange") for plan in written_plans] == [1]
    assert (
        run_append_distinct(large, tmp_path, deliveries([2.0, 3.0, 3.0])).count() == 3
    )
    assert "Exchange" not in written_plans[1]


def test_heavily_duplicated_reading_is_pre_aggregated_before_shuffle(
    spark, tmp_path, written_plans, monkeypatch
):
    monkeypatch.setattr(streams, "ROWS_PER_SLICE", 100)
    assert rows(
        run_append_distinct(spark, tmp_path, deliveries([1.0] * 101, [2.0] * 2)),
        "station_id",
    ) == [(0,), (1,)]
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate", written_plans[0])


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "12k")
    run_append_distinct(
        session, tmp_path, deliveries([value / 100 for value in range(2000)])
    )
    row_counts = [
        pq.read_metadata(part).num_rows
        for part in tmp_path.glob("job/table/year=2023/bucket=*/part-*")
    ]
    assert len(row_counts) == 4 and sum(row_counts) == 2000 and max(row_counts) < 600


def test_append_distinct_handles_nulls_non_finite_values_and_signed_zeros(
    large, tmp_path
):
    assert (
        rows(
            run_append_distinct(
                large,
                tmp_path,
                [*deliveries([None, NAN, INF]), make_reading(1, None, 1.0)],
            )
        )
        == []
    )
    run_append_distinct(
        large,
        tmp_path,
        deliveries([-0.0], [0.0, -0.0, 1.0])
        + [make_reading(None, "2023-01-01", 5.0)] * 2,
    )
    result = run_append_distinct(
        large, tmp_path, deliveries([0.0, -0.0], [1.0, 2.0, 2.0])
    )
    assert result.columns == ["station_id", "observed_at", "temperature_celsius"]
    actual = rows(result, "station_id", "string(temperature_celsius)")
    assert actual == [(None, "5.0"), (0, "0.0"), (1, "0.0"), (1, "1.0"), (1, "2.0")]
