"""Shared helpers that load query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import nearest
from frostline.operators.readings import aggregate_daily
from frostline.sinks.files import write_files
from frostline.sources.tables import read_table, read_tables
from frostline.storage import new_temp_path

# Beyond this distance, stations' daily weather is not comparable.
MAX_NEIGHBOUR_KM = 100


def unpack_files(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None = None
) -> str:
    """Write the files stored in ``table`` to ``output_dir`` (default: a new temp directory) and return its path."""
    output_dir = output_dir or new_temp_path(spark, table)
    write_files(read_table(spark, data_dir, table), output_dir)
    return output_dir


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations by station and day."""
    return aggregate_daily(read_table(spark, data_dir, "observations"))


def load_located_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stations that have valid coordinates."""
    return nearest.get_station_positions(
        *read_tables(spark, data_dir, "station_map", "places")
    )


def find_close_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours within ``MAX_NEIGHBOUR_KM``."""
    return nearest.find_nearest_neighbours(
        load_located_stations(spark, data_dir), max_km=MAX_NEIGHBOUR_KM
    )
