"""Test approximate aggregates against exact results, and evaluate models on held-out data."""

import json
import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from frostline import storage
from frostline.frames import create_small_df
from frostline.models import faults, linear
from frostline.models import homogenize as homogenization
from frostline.models.forecast import forecast_next_day
from frostline.models.homogenize import homogenize
from frostline.models.impute import impute_missing_days
from frostline.models.linear import LinearModel
from frostline.models.zones import cluster_climate_zones
from frostline.operators import sketches
from frostline.operators.history import compute_normals, compute_place_anomalies
from frostline.operators.nearest import get_place_positions
from frostline.operators.readings import aggregate_daily
from frostline.queries import climate, estimates, weather
from frostline.queries.common_sql import READINGS_CTES
from frostline.queries.estimates import TEST_START_DATE
from frostline.queries.inputs import find_close_neighbours
from frostline.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, rows, run_duckdb_sql, table

parametrize_data_dirs = pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])


@parametrize_data_dirs
def test_approx_percentile_rank_error_is_within_one_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = f"WITH {READINGS_CTES} SELECT station_id, month(observed_at), list(temperature_celsius) FROM usable GROUP BY ALL"
    groups = {
        (station, month): np.array(v)
        for station, month, v in zip(
            *run_duckdb_sql(sql, data_dir).to_pydict().values()
        )
    }
    approx_rows = weather.approx_temperature_percentiles(spark, data_dir).collect()
    assert len(approx_rows) == len(groups)
    for station, month, count, *percentiles in approx_rows:
        values = groups[station, month]
        assert count == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), percentiles):
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


@parametrize_data_dirs
def test_approx_coverage_is_within_five_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""
        WITH {READINGS_CTES}
        SELECT period, count(*), count(DISTINCT station_id),
               count(DISTINCT (station_id, date_trunc('hour', observed_at)))
        FROM (SELECT *, unnest([strftime(observed_at, '%Y-%m'), strftime(observed_at, '%Y'), 'all']) period FROM usable)
        GROUP BY period"""
    assert rows(weather.approx_network_coverage(spark, data_dir)) == [
        (
            period,
            count,
            *(pytest.approx(exact, rel=0.05, abs=2) for exact in distinct_counts),
        )
        for period, count, *distinct_counts in sorted(
            zip(*run_duckdb_sql(sql, data_dir).to_pydict().values())
        )
    ]


@parametrize_data_dirs
def test_review_sample_is_full_size_uniform_and_deterministic(request, spark, data):
    data_dir = request.getfixturevalue(data)
    readings = read_table(spark, data_dir, "observations")
    sample = rows(sketches.sample_for_review(readings))
    assert sample == rows(
        sketches.sample_for_review(readings.union(readings).repartition(5))
    )

    sql = f"""
        WITH {READINGS_CTES}
        SELECT station_id, data_year, observed_at, max(temperature_celsius) FROM usable GROUP BY ALL"""
    candidates = defaultdict(list)
    for station, year, *point in sorted(
        zip(*run_duckdb_sql(sql, data_dir).to_pydict().values())
    ):
        candidates[station, year].append(point)
    assert (
        len(set(sample))
        == len(sample)
        == sum(min(len(points), 20) for points in candidates.values())
    )
    assert all(
        count == len(candidates[station, year]) for station, year, *_, count in sample
    )
    relative_ranks = [
        (candidates[station, year].index(point) + 0.5) / count
        for station, year, *point, count in sample
    ]
    assert abs(np.mean(relative_ranks) - 0.5) < 1.5 / math.sqrt(len(sample))


def test_forecast_outperforms_persistence_baseline(spark, sample_dir, tmp_path):
    daily = aggregate_daily(read_table(spark, sample_dir, "observations"))
    forecasts = forecast_next_day(daily, TEST_START_DATE, str(tmp_path))
    sql = f"""
        WITH {READINGS_CTES}
        SELECT b.station_id, b.observed_date AS forecast_date, b.daily_avg AS actual, a.daily_avg AS previous_day
        FROM daily a JOIN daily b ON a.station_id = b.station_id AND a.observed_date + 1 = b.observed_date
        WHERE b.observed_date >= '{TEST_START_DATE}'"""
    assert_same_rows(
        forecasts.drop("forecast").toArrow(), run_duckdb_sql(sql, sample_dir)
    )
    forecasts_pdf = forecasts.toPandas()
    metrics = json.loads((tmp_path / "errors.json").read_text())
    assert metrics["forecast_rmse"] == pytest.approx(
        np.sqrt(np.mean((forecasts_pdf.forecast - forecasts_pdf.actual) ** 2))
    )
    assert metrics["forecast_rmse"] < 0.95 * metrics["previous_day_rmse"]
    assert (
        LinearModel.load(spark, str(tmp_path / "model.json")).weights["seasonal_pull"]
        > 0
    )


def test_forecast_has_no_leakage_from_target_or_later_days(
    spark, awkward_dir, tmp_path
):
    daily = aggregate_daily(read_table(spark, awkward_dir, "observations"))
    daily = daily.where("station_id != 2 OR observed_date >= '2024-01-01'")
    altered = daily.selectExpr(
        "* EXCEPT (daily_avg)",
        "if(observed_date < '2024-03-01', daily_avg, 50) daily_avg",
    )
    forecasts = [
        forecast_next_day(series, TEST_START_DATE, str(tmp_path / name))
        .where("forecast_date <= '2024-03-01'")
        .drop("actual")
        for name, series in (("true", daily), ("altered", altered))
    ]
    assert_same_rows(*(df.toArrow() for df in forecasts))
    unseen_station = forecasts[0].where("station_id = 2").toPandas()
    assert len(unseen_station) and np.isfinite(unseen_station.forecast).all()


def get_unknown_days(data_dir):
    """Return missing or held-out days inside each station-year, with their actual and forward-filled means."""
    sql = f"""
        WITH {READINGS_CTES},
        holes AS (
            SELECT station_id, daily_avg AS repeated,
                   unnest(range(observed_date + 1, next_known, INTERVAL 1 DAY))::DATE AS observed_date
            FROM (SELECT *, lead(observed_date) OVER (PARTITION BY station_id, year(observed_date)
                                                      ORDER BY observed_date) AS next_known
                  FROM daily WHERE day(observed_date) <> 15))
        SELECT station_id, observed_date, daily_avg AS actual, repeated
        FROM holes LEFT JOIN daily USING (station_id, observed_date)"""
    return run_duckdb_sql(sql, data_dir)


def test_imputation_outperforms_forward_fill(spark, sample_dir):
    imputed = estimates.impute_missing_days(spark, sample_dir).toArrow()
    expected = get_unknown_days(sample_dir)
    assert_same_rows(
        imputed.drop_columns("estimate"), expected.drop_columns("repeated")
    )
    imputed = imputed.to_pandas()
    expected = expected.to_pandas()
    assert imputed.estimate.between(-90, 60).all()
    assert (imputed.estimate - imputed.actual).abs().mean() < 0.85 * (
        expected.repeated - expected.actual
    ).abs().mean()


def test_holdout_days_do_not_leak_into_imputation(spark, awkward_dir, tmp_path):
    daily = aggregate_daily(read_table(spark, awkward_dir, "observations"))
    neighbours = find_close_neighbours(spark, awkward_dir)
    with_holdout = impute_missing_days(
        daily, neighbours, str(tmp_path / "with")
    ).toArrow()
    without_holdout = impute_missing_days(
        daily.where("day(observed_date) != 15"), neighbours, str(tmp_path / "without")
    )
    assert_same_rows(
        with_holdout.drop_columns("estimate"),
        get_unknown_days(awkward_dir).drop_columns("repeated"),
    )
    assert_same_rows(
        with_holdout.drop_columns("actual"), without_holdout.drop("actual").toArrow()
    )
    filled = spark.read.parquet(str(tmp_path / "with/filled_days")).toPandas()
    assert np.isfinite(
        filled.daily_avg
    ).all() and filled.estimated.sum() == with_holdout.num_rows < len(filled)


def test_fault_classifier_has_high_auc_on_test_period(spark, sample_dir, tmp_path):
    reviews, readings = read_tables(
        spark, sample_dir, "reading_reviews", "observations"
    )
    neighbours = find_close_neighbours(spark, sample_dir)
    scored = faults.classify_faulty_readings(
        reviews, readings, neighbours, TEST_START_DATE, str(tmp_path)
    ).toPandas()
    faulty_scores, valid_scores = (
        scored.fault_probability[scored.faulty.eq(label)].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(faulty_scores[:, None] - valid_scores).mean() + 1) / 2
    assert auc > 0.9
    assert json.loads((tmp_path / "quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)


def test_all_test_period_reviews_are_scored_from_features_only(spark, awkward_dir):
    scored = estimates.classify_faulty_readings(spark, awkward_dir).toPandas()
    sql = f"SELECT * FROM reading_reviews WHERE isfinite(temperature_celsius) AND observed_at >= '{TEST_START_DATE}'"
    reviews = run_duckdb_sql(sql, awkward_dir).to_pandas()
    assert sorted(scored.review_id) == sorted(reviews.review_id)
    assert scored.fault_probability.between(0, 1).all()
    scores_by_reading = (
        reviews.merge(scored)
        .groupby(["station_id", "observed_at", "temperature_celsius"])
        .fault_probability
    )
    assert scores_by_reading.size().max() > 1 == scores_by_reading.nunique().max()


@parametrize_data_dirs
def test_climate_zones_are_compact_ordered_and_deterministic(
    request, spark, tmp_path, data
):
    normals = compute_normals(
        read_table(spark, request.getfixturevalue(data), "mart_history")
    )
    assignments = cluster_climate_zones(normals, str(tmp_path))
    assert_same_rows(
        assignments.toArrow(),
        cluster_climate_zones(
            normals.repartition(3), str(tmp_path / "again")
        ).toArrow(),
    )

    profiles = (
        normals.toPandas()
        .pivot(index="climate_id", columns="month", values="normal")
        .dropna()
    )
    assignments = assignments.toPandas().set_index("climate_id").sort_index()
    assert list(assignments.index) == list(profiles.index)
    centroids = profiles.groupby(assignments.zone).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5, 6]
        and centroids.mean(axis=1).is_monotonic_increasing
    )
    assert np.allclose(
        [
            centroid
            for _, centroid in rows(spark.read.parquet(str(tmp_path / "centres")))
        ],
        centroids,
    )
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(assignments.distance, distances.min(axis=1)) and np.allclose(
        assignments.annual_avg, profiles.mean(axis=1)
    )
    assert (assignments.distance**2).sum() < (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 4


@pytest.mark.parametrize(
    "levels",
    [[0.1] * 9, [0.1] * 9 + [5.0, 5.0, 9.0], [0.0] * 40 + [1e-3, 2e-3, 1, 30, 900]],
)
def test_zone_count_matches_distinct_profile_count(spark, tmp_path, levels):
    records = [
        (str(place), month, float(level))
        for place, level in enumerate(levels)
        for month in range(1, 13)
    ]
    assignments = cluster_climate_zones(
        create_small_df(spark, records, "climate_id string, month int, normal double"),
        str(tmp_path),
    )
    expected_zones = {
        str(place): sorted(set(levels)).index(level) + 1
        for place, level in enumerate(levels)
    }
    assert dict(rows(assignments, "climate_id", "zone")) == expected_zones


@pytest.mark.parametrize("max_km", [500, math.inf])
def test_homogenization_removes_injected_shifts_and_preserves_regional_trend(
    spark, max_km
):
    rng, months = random.Random(2), range(240)
    regional_signal = [
        0.003 * month + rng.gauss(0, 1.5) + (2 if month > 200 else 0)
        for month in months
    ]
    shifts = {
        "0": {100: 2.0},
        "1": {60: -1.5, 170: 2.5},
        "2": {104: 1.5},
        "remote": {120: 3.0},
    }
    latitudes = {str(index): 45 + index / 10 for index in range(9)} | {
        "remote": -45.0,
        "unlocated": None,
    }

    def get_bias(place, month):
        return -sum(
            shift for start, shift in shifts.get(place, {}).items() if month < start
        )

    history = [
        {
            "climate_id": place,
            "date_month": f"{date(2000 + month // 12, month % 12 + 1, 1):%Y-%m}",
            "temperature_celsius_avg": rng.gauss(
                index + month % 12 + regional_signal[month] + get_bias(place, month),
                0.2,
            ),
        }
        for index, place in enumerate(latitudes)
        for month in months[50 if place == "5" else 0 :]
        if rng.random() < 0.95
    ]
    places = [
        {"climate_id": place, "latitude": latitude, "longitude": 7.0}
        for place, latitude in latitudes.items()
    ]
    anomalies = compute_place_anomalies(table(spark, "mart_history", history))
    adjusted = homogenize(
        anomalies, get_place_positions(table(spark, "places", places)), max_km
    ).collect()

    assert len(adjusted) == len(history)
    for row in adjusted:
        month = (int(row.date_month[:4]) - 2000) * 12 + int(row.date_month[5:]) - 1
        expected_adjustment = (
            0
            if (row.climate_id, max_km) == ("remote", 500)
            else -get_bias(row.climate_id, month)
        )
        assert row.adjusted_celsius - row.raw_celsius == pytest.approx(
            expected_adjustment, abs=0.2
        ), row


@pytest.mark.parametrize(
    "query",
    [
        estimates.forecast_next_day,
        estimates.impute_missing_days,
        estimates.classify_faulty_readings,
        climate.climate_zones,
        climate.homogenize_history,
    ],
)
def test_models_handle_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_homogenization_converges_within_tolerance(spark, sample_dir, monkeypatch):
    original_settle = homogenization._settle
    changes = []

    def settle_with_extra_iteration(states, blocks, scratch):
        converged = original_settle(states, blocks, scratch)
        changes.extend(
            change
            for (change,) in rows(homogenization._realign(converged, blocks), "change")
        )
        return converged

    monkeypatch.setattr(homogenization, "_settle", settle_with_extra_iteration)
    assert (
        climate.homogenize_history(spark, sample_dir)
        .where("abs(adjustment) > 1")
        .count()
        > 0
    )
    assert len(changes) > 10 and max(changes) < homogenization.SETTLED_CELSIUS


def test_homogenization_limits_replication_and_is_independent_of_block_size(
    spark, sample_dir, monkeypatch
):
    original_settle = homogenization._settle
    replication_factors = []

    def record_replication_and_settle(states, blocks, scratch):
        replication_factors.append(blocks.series.count() / states.count())
        return original_settle(states, blocks, scratch)

    monkeypatch.setattr(homogenization, "_settle", record_replication_and_settle)
    single_block_result = climate.homogenize_history(spark, sample_dir).toArrow()
    monkeypatch.setattr(homogenization, "PLACES_PER_BLOCK", 16)
    assert_same_rows(
        climate.homogenize_history(spark, sample_dir).toArrow(), single_block_result
    )
    assert (
        replication_factors[0]
        == 1
        < replication_factors[1]
        < homogenization.NEIGHBOURS / 4
    )


def test_imputation_materializes_only_four_doubles_per_day(
    spark, sample_dir, monkeypatch
):
    original_materialize = storage.materialize
    schemas = {}

    def capture_schema(df, label):
        schemas[label] = df.schema.simpleString()
        return original_materialize(df, label)

    monkeypatch.setattr(storage, "materialize", capture_schema)
    assert estimates.impute_missing_days(spark, sample_dir).count() > 0
    assert (
        schemas["station-months"].count("double") == 4
        and schemas["station-months"].count("station_id") == 1
    )


def test_logistic_regression_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        linear.fit_logistic_regression(spark.range(100), ["id"], "id > 50")
