"""Queries for climate normals, anomalies and trends over the existing mart."""

from pyspark.sql import DataFrame, SparkSession

from frostline.models import homogenize, zones
from frostline.operators import climate, history
from frostline.operators.nearest import get_place_positions
from frostline.sources.tables import read_table, read_tables
from frostline.storage import new_temp_path


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's recent monthly anomalies relative to the long-term normals of its place."""
    return history.compute_monthly_anomalies(
        *read_tables(spark, data_dir, "observations", "station_map", "mart_history")
    )


def warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's trend per decade using least squares and the Theil-Sen estimator."""
    return climate.fit_warming_trend(_load_anomalies(spark, data_dir))


def gridded_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly anomalies on a five-degree grid, and their area-weighted mean."""
    return climate.compute_gridded_anomalies(
        _load_anomalies(spark, data_dir), read_table(spark, data_dir, "places")
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts in each place's monthly series, such as those caused by station relocations."""
    return climate.detect_level_shifts(_load_anomalies(spark, data_dir))


def homogenize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each place's monthly series for station relocations so that trends reflect climate."""
    return homogenize.homogenize(
        _load_anomalies(spark, data_dir),
        get_place_positions(read_table(spark, data_dir, "places")),
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places into six climate zones by their twelve monthly normals."""
    normals = history.compute_normals(read_table(spark, data_dir, "mart_history"))
    return zones.cluster_climate_zones(normals, new_temp_path(spark, "zones"))


def _load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.compute_place_anomalies(read_table(spark, data_dir, "mart_history"))
