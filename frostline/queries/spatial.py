"""Spatial proximity queries for stations and places."""

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import nearest, networks, vicinity
from frostline.operators.readings import plausible
from frostline.operators.rollup import monthly_rollup
from frostline.queries.inputs import (
    find_close_neighbours,
    daily_means,
    load_located_stations,
)
from frostline.sources.tables import read_tables


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours, with no distance limit."""
    return nearest.find_nearest_neighbours(load_located_stations(spark, data_dir))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a station's mean deviates from its neighbours' median, which can indicate sensor bias."""
    daily = daily_means(spark, data_dir)
    return nearest.find_neighbour_outliers(
        daily, find_close_neighbours(spark, data_dir)
    )


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stations linked by at most 25 km; isolated stations cannot be cross-checked."""
    return networks.find_station_networks(load_located_stations(spark, data_dir))


def estimate_place_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's monthly temperature by inverse distance weighting of stations within 50 km."""
    readings, places = read_tables(spark, data_dir, "observations", "places")
    monthly = monthly_rollup(plausible(readings))
    stations = load_located_stations(spark, data_dir)
    return vicinity.estimate_place_temperatures(
        monthly, stations, nearest.get_place_positions(places)
    )
