"""Boundary tests with hand-computed results, using synthetic rows at and just beyond each rule's threshold."""

import math
from datetime import date, timedelta

import pytest

from frostline.queries import climate, downloads, estimates, quality, weather
from frostline.schemas import TABLE_SCHEMAS
from tests.support import NAN, add_parquet_file, answer, ts, make_reading, rows

START = ts("2023-01-01")
parse_date = date.fromisoformat


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, *columns, **tables):
        for name in TABLE_SCHEMAS:
            add_parquet_file(tmp_path, name, tables.get(name, []))
        approx_expected = [
            tuple(
                pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in row
            )
            for row in expected
        ]
        assert rows(query(spark, str(tmp_path)), *columns) == approx_expected

    return assert_query_result


def hour(offset):
    return START + timedelta(hours=offset)


def make_hourly_readings(station, values, **others):
    """Build readings from a list of hourly values, or a dict of values keyed by hours since ``START``."""
    entries = values.items() if isinstance(values, dict) else enumerate(values)
    return [
        make_reading(station, hour(offset), value, **others)
        for offset, value in entries
    ]


def make_timestamped_readings(station, values):
    return [make_reading(station, time, value) for time, value in values.items()]


def history(place, values, **others):
    return [
        {
            "climate_id": place,
            "date_month": f"{year}-{month:02}",
            "temperature_celsius_avg": value,
        }
        | others
        for (year, month), value in values.items()
    ]


def make_january_history(place, values):
    return history(place, {(2000 + i, 1): value for i, value in enumerate(values)})


def test_resample_interpolates_three_hour_gaps_but_not_four_hour_gaps(check):
    expected = [
        (hour(0), 2.0, 2),
        (hour(1), 4.0, 0),
        (hour(2), 6.0, 0),
        (hour(3), 8.0, 0),
        (hour(4), 10.0, 1),
    ]
    readings = make_hourly_readings(1, {0: 1, 0.99: 3, 4: 10, 6: 60.1, 9: 60})
    check(
        weather.hourly_resample,
        [(1, *row) for row in [*expected, (hour(9), 60.0, 1)]],
        observations=readings,
    )


def test_daily_range_requires_four_distinct_hours(check):
    readings = make_hourly_readings(
        1,
        {
            0: 1,
            1: 2,
            2: 3,
            3: 5,
            24: 0,
            25: 9,
            25.5: 9,
            26: 50,
            48: -90,
            49: 0,
            50: 0,
            71: 10,
        },
    )
    check(weather.daily_temp_range, [(1, 1, 2, 52.0, 100.0)], observations=readings)


def test_yoy_joins_only_same_day_of_previous_year(check):
    values = {"2021-02-28": 9, "2023-02-28": 1, "2023-02-28 12:00": 3, "2023-03-01": 9}
    values |= {"2024-02-28": 7, "2024-02-29": 9}
    check(
        weather.like_for_like_yoy,
        [(1, "2024-02", 1, 7.0, 2.0, 5.0)],
        observations=make_timestamped_readings(1, values),
    )


def test_rolling_means_use_trailing_7_and_30_day_windows(check):
    readings = make_timestamped_readings(
        1,
        {
            "2023-01-01": 1,
            "2023-01-07": 3,
            "2023-01-08": 8,
            "2023-01-30": 4,
            "2023-01-31": 5,
        },
    )
    expected = [(1, 1.0, 1, 1.0, 1), (7, 2.0, 2, 2.0, 2), (8, 5.5, 2, 4.0, 3)]
    expected += [(30, 4.0, 1, 4.0, 4), (31, 4.5, 2, 5.0, 4)]
    columns = ["day(observed_date)", "avg_7d", "days_7d", "avg_30d", "days_30d"]
    check(weather.rolling_daily_means, expected, *columns, observations=readings)


def test_temperature_spell_requires_three_consecutive_days_at_threshold(check):
    hot_readings = make_timestamped_readings(
        1,
        {
            "2022-12-30": 29.9,
            "2022-12-31": 30,
            "2023-01-01": 31,
            "2023-01-02": 31,
            "2023-01-04": 40,
        },
    )
    cold_readings = make_hourly_readings(
        2, {0: -20, 24: -20, 48: -20, 72: -19.9, 96: -30, 120: -30}
    )
    expected = [
        (
            1,
            "hot",
            parse_date("2022-12-31"),
            parse_date("2023-01-02"),
            3,
            31.0,
            parse_date("2023-01-01"),
        ),
        (
            2,
            "cold",
            parse_date("2023-01-01"),
            parse_date("2023-01-03"),
            3,
            -20.0,
            parse_date("2023-01-01"),
        ),
    ]
    check(
        weather.temperature_spells, expected, observations=hot_readings + cold_readings
    )


def test_degree_days_use_base_18_and_reset_each_year(check):
    readings = make_hourly_readings(
        1, {0: 10, 1: 11, 2: 20, 24: 18}
    ) + make_timestamped_readings(1, {"2023-03-01": 20.5, "2024-01-01": 17})
    expected = [
        (1, "2023-01", 2, 3.0, 0.0, 3.0, 0.0),
        (1, "2023-03", 1, 0.0, 2.5, 3.0, 2.5),
        (1, "2024-01", 1, 1.0, 0.0, 1.0, 0.0),
    ]
    check(weather.degree_days, expected, observations=readings)


def test_frost_season_excludes_zero_degrees_and_starts_autumn_in_july(check):
    values = {"2023-06-30": -0.1, "2023-07-01": -1, "2024-02-28": -5, "2024-06-30": 0}
    expected = [
        (1, 2023, 2, 2, parse_date("2023-06-30"), parse_date("2023-07-01"), 0),
        (1, 2024, 2, 1, parse_date("2024-02-28"), None, None),
    ]
    check(
        weather.frost_season,
        expected,
        observations=make_timestamped_readings(1, values),
    )


def test_weather_conditions_are_counted_once_per_report(check):
    readings = [
        make_reading(1, START, None, weather=text)
        for text in ("Fog, FOG,GRÉSIL", "fog", " , ", None)
    ]
    check(
        weather.weather_frequencies,
        [(1, 1, "fog", 2, 1.0), (1, 1, "grésil", 1, 0.5)],
        observations=readings,
    )


def test_climate_normal_requires_five_years(check):
    check(
        climate.monthly_anomalies,
        [
            (1, "2023-01", 7.0, 5, 2.0, 5.0, math.sqrt(2.5)),
            (2, "2023-01", 7.0, 4, None, None, None),
        ],
        observations=make_hourly_readings(1, [7]) + make_hourly_readings(2, [7]),
        station_map=[
            {"station_id": 1, "climate_id": "A"},
            {"station_id": 2, "climate_id": "B"},
        ],
        mart_history=make_january_history("A", range(5))
        + make_january_history("B", range(4)),
    )


def test_trend_requires_five_years_of_ten_months_and_median_slope_is_robust_to_outlier(
    check,
):
    values = {
        (2000 + n, month): temperature
        for n, temperature in enumerate([0, 1, 2, 3, 14])
        for month in range(1, 11)
    }
    history_rows = history("A", values) + history("B", values)[1:]
    check(
        climate.warming_trend,
        [("A", 5, 2000, 2004, 30.0, 10.0)],
        mart_history=history_rows,
    )


def test_grid_cells_include_lower_bound_and_are_area_weighted(check):
    sites = {
        "A": (0.0, -180.0, 5),
        "B": (4.9, -175.1, 10),
        "C": (60.0, -0.1, 20),
        "D": (90.0, 0.0, 99),
    }
    places = [
        {"climate_id": name, "latitude": lat, "longitude": lon}
        for name, (lat, lon, _) in sites.items()
    ]
    history_rows = [
        row
        for name, site in sites.items()
        for row in make_january_history(name, [n * site[2] for n in range(5)])
    ]
    low_lat_weight = math.cos(math.radians(2.5))
    high_lat_weight = math.cos(math.radians(62.5))
    expected = [
        (
            f"{2002 + n}-01",
            *cell,
            n * slope,
            n
            * (7.5 * low_lat_weight + 20 * high_lat_weight)
            / (low_lat_weight + high_lat_weight),
        )
        for n in range(-2, 3)
        for *cell, slope in [(0, -180, 2, 7.5), (60, -5, 1, 20.0)]
    ]
    check(climate.gridded_anomalies, expected, places=places, mart_history=history_rows)


def test_level_shift_requires_score_above_16_and_two_years_on_each_side(check):
    def make_step_series(step_size):
        return {(2000 + n // 12, n % 12 + 1): step_size * (n >= 24) for n in range(48)}

    history_rows = (
        history("A", make_step_series(2))
        + history("B", make_step_series(math.sqrt(16 / 12)))
        + history("C", make_step_series(9))[1:]
    )
    check(
        climate.level_shifts,
        [("A", "2002-01", 1, 2.0, 48.0)],
        mart_history=history_rows,
    )


def test_seasonal_fit_recovers_sinusoid_and_requires_twelve_months(check):
    days = [ts(f"2023-{month:02}-15") for month in range(1, 13)]
    angles = {day: 2 * math.pi * day.timetuple().tm_yday / 365.25 for day in days}
    sinusoid = {
        day: 7 - 4 * math.cos(angle) + 3 * math.sin(angle)
        for day, angle in angles.items()
    }
    readings = (
        make_timestamped_readings(1, sinusoid)
        + make_timestamped_readings(2, sinusoid)[1:]
    )
    check(
        estimates.seasonal_cycle_fit,
        [(1, 12, 7.0, -4.0, 3.0, 5.0, 0.0)],
        observations=readings,
    )


def test_reporting_gap_exceeds_one_hour_and_is_at_least_twice_the_cadence(check):
    readings = make_hourly_readings(
        1, dict.fromkeys([0, 1, 2, 4, 5.99])
    ) + make_hourly_readings(2, dict.fromkeys([0, 0.25, 0.5, 1.5]))
    check(
        quality.reporting_gaps, [(1, hour(2), hour(4), 2.0, 1.0)], observations=readings
    )


def test_spike_differs_by_over_ten_degrees_from_neighbors_within_one_day(check):
    readings = (
        make_hourly_readings(1, {0: 0, 24: 10.1, 48: 0})
        + make_hourly_readings(2, [6.1, 16.1, 0])
        + make_hourly_readings(3, {0: 0, 1: -20, 25.01: 0})
    )
    check(
        quality.temperature_spikes,
        [(1, hour(24), 10.1, 0.0, 0.0)],
        observations=readings,
    )


def test_stuck_sensor_run_requires_six_readings_spanning_five_hours(check):
    hours_by_station = {
        1: [0, 1, 2, 3, 4, 5],
        2: [0, 1, 2, 3, 4, 4.9],
        3: [0, 1, 2, 3, 27, 51.1],
        4: [0, 1, 2, 3, 27, 51],
    }
    series_by_station = {
        station: dict.fromkeys(hours, 2) | {0.5: NAN}
        for station, hours in hours_by_station.items()
    }
    readings = [
        row
        for station, values in series_by_station.items()
        for row in make_hourly_readings(station, values)
    ]
    expected = [(1, hour(0), hour(5), 2.0, 6), (4, hour(0), hour(51), 2.0, 6)]
    check(quality.stuck_sensor_runs, expected, observations=readings * 2)


def test_duplicate_month_requires_twenty_readings_and_exact_match(check):
    values = list(range(20))
    series_by_station = {
        5: values,
        3: values,
        4: [*values[:19], 0],
        1: values[:19],
        2: values[:19],
    }
    readings = [
        row
        for station, series in series_by_station.items()
        for row in make_hourly_readings(station, series)
    ] + make_hourly_readings(5, values)
    check(
        quality.copied_months,
        [(3, "2023-01", 20, 2, 3), (5, "2023-01", 20, 2, 3)],
        observations=readings,
    )


def test_revision_diff_compares_each_version_with_previous(check):
    first_fetch = ts("2025-01-01")
    second_fetch = ts("2025-02-01")
    revisions = make_hourly_readings(
        1, {0: 1, 1: 4.5, 2: None, 3: NAN, 5: 0}, fetched_at=first_fetch
    )
    revisions += [make_reading(1, None, 1, fetched_at=second_fetch)]
    expected = [
        (1, 2023, first_fetch, 1, 1, 2, 2, 2.5),
        (1, 2023, second_fetch, 0, 5, 0, 0, None),
    ]
    check(
        quality.revision_diff,
        expected,
        observations=make_hourly_readings(1, [1, 2, 3, None, 5]),
        extract_revisions=revisions,
    )


def test_cleaning_drops_superseded_out_of_range_and_outlier_readings(check):
    # A single value that differs from otherwise equal ones has a z-score of 3.015 in a sample of 11, and 2.846 in 10.
    corrected_readings = make_hourly_readings(
        1, [0] * 10 + [11, 60.5]
    ) + make_hourly_readings(1, [50], received_at=hour(-1))
    expected = [
        (1, "2023-01", 13, 121.5 / 13, 10, 0.0, 0.0, 0.0),
        (2, "2023-01", 10, 6.0, 10, 6.0, 0.0, 60.0),
    ]
    check(
        quality.cleaned_monthly_rollup,
        expected,
        observations=corrected_readings + make_hourly_readings(2, [0] * 9 + [60]),
    )


def test_completeness_counts_leading_and_trailing_gaps_in_leap_february(check):
    readings = make_timestamped_readings(
        1, {"2024-02-03": 1, "2024-02-03 00:59": 1, "2024-02-03 01:00": 1}
    )
    readings += make_timestamped_readings(1, {"2024-02-10": 1, "2024-02-29": NAN})
    empty_months = [
        (month, 0, 0, n, n)
        for month, n in enumerate(
            [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31], start=1
        )
    ]
    expected = [
        (1, 2024, *row)
        for row in [empty_months[0], (2, 2, 3, 27, 19), *empty_months[2:]]
    ]
    check(quality.monthly_completeness, expected, observations=readings)


def test_station_map_audit_assigns_first_matching_status(check):
    sites = [("A", 90.0, -180.0), ("B", 90.1, 0.0)]
    check(
        quality.station_map_audit,
        [
            (0, "A", "ok", 0, None, 1),
            (1, "A", "ok", 2, hour(1), 1),
            (2, "B", "bad_coordinates", 0, None, 0),
            (3, "a", "unknown_place", 0, None, 0),
            (4, None, "unmapped", 0, None, 0),
            (9, None, "unlisted", 1, hour(0), 0),
        ],
        observations=make_hourly_readings(1, [1, None]) + make_hourly_readings(9, [1]),
        station_map=[
            {"station_id": n, "climate_id": place}
            for n, place in enumerate(["A", "A", "B", "a", None])
        ],
        places=[
            dict(zip(("climate_id", "latitude", "longitude"), site)) for site in sites
        ],
    )


def test_mart_audit_counts_duplicates_bound_violations_and_stale_yoy(check):
    def make_january_rows(year, avg, yoy_change, station_name="Alpha"):
        bounds = {"temperature_celsius_min": 1, "temperature_celsius_max": 4}
        return history(
            "A",
            {(year, 1): avg},
            station_name=station_name,
            temperature_celsius_yoy_avg=yoy_change,
            **bounds,
        )

    history_rows = (
        make_january_rows(2000, 1, 99) * 2
        + make_january_rows(2002, 4, 3.0000009)
        + make_january_rows(2003, 5, 1.000002)
        + make_january_rows(2004, 2, None, None)
    )
    check(quality.mart_audit, [("A", 5, 1, 1, 1, 2)], mart_history=history_rows)


def test_quality_findings_reports_only_extracts_with_issues(check):
    measure_columns = [
        "dew_point_celsius",
        "humidity_pct",
        "wind_dir_10deg",
        "wind_kmh",
        "visibility_km",
        "pressure_kpa",
    ]
    non_null_fields = dict.fromkeys(measure_columns, 1) | {"weather": ""}
    readings_with_issues = make_hourly_readings(
        1, dict(enumerate([0] * 10 + [11])) | {72: NAN}, **non_null_fields
    )
    expected_counts = {"missing_days": 2, "null_values": 1, "temperature_outliers": 1}
    check(
        quality.quality_findings,
        [(1, 2023, *finding, "Alpha") for finding in expected_counts.items()],
        observations=readings_with_issues
        + make_hourly_readings(2, [0] * 9 + [9], **non_null_fields),
        station_map=[{"station_id": 1, "climate_id": "A"}],
        places=[{"climate_id": "A", "station_name": "Alpha"}],
    )


def test_coverage_reports_each_outcome_and_carries_forward_last_landed_date(check):
    run_dates = [date(2025, 1, day) for day in range(1, 7)]
    responses = [
        ("a\n1", 399),
        ("a\n2", 400),
        ("a\n1,2", 200),
        ("a", 200),
        ("a\n1", 200),
        ("a\n1\n", 200),
    ]
    outcomes = [("landed", True, run_dates[0], True)]
    outcomes += [
        (name, False, run_dates[0], None) for name in ("failed", "broken", "empty")
    ]
    outcomes += [
        ("landed", True, run_dates[4], False),
        ("landed", True, run_dates[5], True),
    ]
    not_requested = ("not_requested", False, None, None)
    check(
        downloads.extract_coverage,
        [
            row
            for day, outcome in zip(run_dates, outcomes)
            for row in [(day, 1, 2023, *outcome), (day, 1, 2024, *not_requested)]
        ],
        station_map=[{"station_id": 1}],
        fetch_responses=[
            answer(1, day, body, http_status=status)
            for day, (body, status) in zip(run_dates, responses)
        ],
    )
