"""Test the query plan properties that determine whether a job scales on a cluster."""

import re

import pytest

from frostline import storage
from frostline.frames import create_small_df
from frostline.operators.joins import join_dimension, cross_join, salted_join
from frostline.operators.slices import SLICE_WINDOW, deduplicate_readings
from frostline.plans.transform import aggregate_landing_folder
from frostline.queries import downloads, files, monthly, quality, spatial, weather
from frostline.sources.tables import read_table
from tests.support import rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(plan_of, monkeypatch):
    """Return a function that explains a query's result and every intermediate DataFrame it materialized."""
    intermediates = []
    original_store = storage._store_scratch
    monkeypatch.setattr(
        storage,
        "_store_scratch",
        lambda df, path: intermediates.append(df) or original_store(df, path),
    )
    return lambda result: "".join(plan_of(df) for df in [*intermediates, result])


@pytest.mark.parametrize(
    "query",
    [
        downloads.extract_coverage,
        downloads.decode_payloads,
        files.file_null_counts,
        monthly.yoy_temp_change,
        monthly.map_sheet_rollup,
        quality.temperature_outliers,
        quality.reporting_gaps,
        quality.stuck_sensor_runs,
        quality.mart_audit,
        quality.revision_diff,
        spatial.neighbour_check,
        spatial.estimate_place_temperatures,
        weather.hourly_resample,
        weather.weather_frequencies,
    ],
)
def test_plans_avoid_broadcast_cartesian_product_single_partition_and_python_udfs(
    large, sample_dir, all_plans_of, query
):
    plan = all_plans_of(query(large, sample_dir))
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)
    # Place estimates multiply matrices in Arrow batches, and coverage collects its few run dates in one partition.
    assert "InArrow" not in plan or query is spatial.estimate_place_temperatures
    assert "SinglePartition" not in plan or query is downloads.extract_coverage


def test_rollup_prunes_columns_and_pre_aggregates_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(monthly.monthly_rollup(spark, sample_dir), "formatted")
    assert (
        "ReadSchema: struct<station_id:bigint,observed_at:timestamp_ntz,temperature_celsius:double>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*IsNotNull\(observed_at\).*LessThan\(temperature_celsius",
        plan,
    )
    assert "partial_avg" in plan and plan.count("hashpartitioning") == 1


def test_only_conflicting_readings_are_reshuffled(spark, sample_dir, plan_of):
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", 100 * 1024)
    plan = plan_of(quality.dedupe_readings(low_threshold_session, sample_dir))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_filter_on_decoded_readings_does_not_repeat_parsing(spark, sample_dir, plan_of):
    plan = plan_of(
        downloads.decode_payloads(spark, sample_dir).filter("temperature_celsius > 0"),
        "formatted",
    )
    assert plan.count("split(replace(") == plan.count("split(line#") == 1


def test_review_sample_applies_partial_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(quality.review_sample(spark, sample_dir)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_dimension_join_matches_plain_join(large, plan_of, how):
    facts = large.range(300).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 7 > 0 THEN id % 7 END AS key", "id"
    )
    dimension = create_small_df(
        large, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key bigint, name string"
    )
    joined = join_dimension(facts, dimension, ["key"], how)
    assert "_salt" in plan_of(joined)
    assert rows(joined) == rows(facts.join(dimension, "key", how))


def test_salting_spreads_hot_key_across_partitions(large):
    facts = large.range(8000).selectExpr("id % 1 AS key", "id")
    dimension = large.range(5).toDF("key")
    partition_ids = salted_join(facts, dimension, ["key"], 64).selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        max(size for _, size in partition_ids.groupBy("task").count().collect())
        < 8000 / 3
    )


def test_cross_join_is_broadcast_below_threshold_and_tiled_above(spark, large, plan_of):
    for session, join_strategy in (
        (spark, "BroadcastNestedLoopJoin"),
        (large, "SortMergeJoin"),
    ):
        pairs = cross_join(
            session.range(300),
            create_small_df(session, [("a",), ("a",), (None,)], "name string"),
        )
        assert join_strategy in plan_of(pairs)
        assert rows(pairs) == [
            (number, name) for number in range(300) for name in (None, "a", "a")
        ]


def test_skewed_week_is_split_into_bounded_slices(large):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2023-01-05 00:00:00' + id * INTERVAL 1 MINUTE AS observed_at"
    )
    readings = large.range(10_000).selectExpr(
        "if(id % 100 = 0, 2L, 1L) AS station_id",
        timestamp_expr,
        "0D temperature_celsius",
    )
    slice_sizes = (
        deduplicate_readings(readings, rows_per_slice=500)
        .groupBy("station_id", "slice")
        .count()
    )
    assert max(size for *_, size in slice_sizes.collect()) <= 510
    assert slice_sizes.filter("station_id = 2").count() == 1


def test_deduplication_and_slice_window_share_one_shuffle(spark, sample_dir, plan_of):
    deduplicated = deduplicate_readings(read_table(spark, sample_dir, "observations"))
    assert (
        plan_of(deduplicated.selectExpr(f"lag(observed_at) {SLICE_WINDOW}")).count(
            "Exchange"
        )
        == 1
    )


def test_small_files_are_aggregated_in_few_tasks(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    n_files = 320 * spark.sparkContext.defaultParallelism
    session.conf.unset("spark.sql.files.openCostInBytes")
    (tmp_path / "landing").mkdir()
    for station in range(n_files):
        (tmp_path / f"landing/station_{station}_2023.csv").write_bytes(
            "Date/Time,Temp (°C)\n2023-01-01,1".encode()
        )
    sc.setLocalProperty("spark.jobGroup.id", "small-files")
    try:
        assert (
            aggregate_landing_folder(session, str(tmp_path / "landing"), str(tmp_path))[
                1
            ]
            == n_files
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("small-files")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert max(tracker.getStageInfo(stage).numTasks for stage in stages) <= n_files / 64
