"""Test neighbour searches against brute-force SQL on a station network with several kinds of spatial skew."""

import random

import pytest

from frostline.operators.nearest import (
    get_place_positions,
    get_station_positions,
    find_nearest_neighbours,
)
from frostline.operators.networks import find_station_networks
from frostline.operators.rollup import monthly_rollup
from frostline.operators.vicinity import estimate_place_temperatures
from frostline.queries import spatial, spatial_sql
from frostline.sources.tables import read_tables
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_reading,
    rows,
    run_duckdb_sql,
)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    rng = random.Random(3)
    coords = [
        *[(10.0, 10.0)] * 150,
        *((10 + rng.gauss(0, 1e-8), 10.0) for _ in range(20)),
        *((rng.gauss(10, 0.2), rng.gauss(10, 0.2)) for _ in range(300)),
        *((rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(30)),
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)),
        # A chain of stations about 4,000 km long that crosses the antimeridian.
        *((-40.0, (160 + 0.25 * i + 180) % 360 - 180) for i in range(200)),
    ]
    rng.shuffle(coords)
    data_dir = tmp_path_factory.mktemp("crowded")
    ids = range(len(coords))
    add_parquet_file(
        data_dir,
        "places",
        [
            {"climate_id": str(i), "latitude": coords[i][0], "longitude": coords[i][1]}
            for i in ids
        ],
    )
    add_parquet_file(
        data_dir,
        "station_map",
        [{"station_id": i, "climate_id": str(i)} for i in ids[3:]],
    )
    station_days = [
        (i, day)
        for i in ids
        for day in ("2023-01-01", "2023-06-01")
        if rng.random() < 0.7
    ]
    add_parquet_file(
        data_dir,
        "observations",
        [
            make_reading(*station_day, rng.uniform(-10, 10))
            for station_day in station_days
        ],
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stations(spark, crowded_dir):
    return get_station_positions(
        *read_tables(spark, crowded_dir, "station_map", "places")
    )


def test_nearest_neighbours(stations, crowded_dir):
    assert_same_rows(
        find_nearest_neighbours(stations).toArrow(),
        run_duckdb_sql(spatial_sql.NEAREST_STATIONS, crowded_dir),
    )


def test_neighbour_check(spark, crowded_dir):
    result = spatial.neighbour_check(spark, crowded_dir)
    assert_same_rows(
        result.toArrow(), run_duckdb_sql(spatial_sql.NEIGHBOUR_CHECK, crowded_dir)
    )


def test_station_networks(stations, crowded_dir):
    result = find_station_networks(stations, sites_per_patch=4)
    assert_same_rows(
        result.toArrow(), run_duckdb_sql(spatial_sql.STATION_NETWORKS, crowded_dir)
    )


def test_place_estimates(spark, stations, crowded_dir):
    readings, places = read_tables(spark, crowded_dir, "observations", "places")
    result = estimate_place_temperatures(
        monthly_rollup(readings),
        stations,
        get_place_positions(places),
        sites_per_patch=7,
    )
    assert_same_rows(
        result.toArrow(),
        run_duckdb_sql(spatial_sql.ESTIMATE_PLACE_TEMPERATURES, crowded_dir),
    )


def test_finds_nearest_neighbour_at_antipode(spark):
    places = spark.createDataFrame(
        [("a", 0.0, 0.0), ("b", 0.0, 180.0)], ["climate_id", "latitude", "longitude"]
    )
    assert rows(
        find_nearest_neighbours(get_place_positions(places), key="climate_id")
    ) == [
        ("a", 1, "b", 20015.086796),
        ("b", 1, "a", 20015.086796),
    ]
