"""Enrich stations and their monthly metrics with place attributes."""

from pyspark.sql import DataFrame

from frostline.frames import require_columns
from frostline.functions import exprs
from frostline.functions.sphere import HAS_COORDINATES
from frostline.operators.joins import join_dimension, cross_join
from frostline.schemas import MART_COLUMNS, PLACE_COLUMNS


def with_climate_id(df: DataFrame, station_map: DataFrame) -> DataFrame:
    """Add the ``climate_id`` of each row's station, or null if it is not in the station map.

    Station ids parsed from file names are strings; they match only ids with the same decimal representation.
    """
    require_columns(station_map, ("station_id", "climate_id"), "The station map")
    id_type = df.schema["station_id"].dataType.simpleString()
    lookup_df = station_map.selectExpr(
        f"CAST(station_id AS {id_type}) AS station_id", "climate_id"
    )
    return join_dimension(df, lookup_df, ["station_id"], "left")


def with_place(df: DataFrame, station_map: DataFrame, places: DataFrame) -> DataFrame:
    """Add the place columns of each row's station. Unmatched stations are kept, with nulls."""
    lookup_df = require_columns(places, PLACE_COLUMNS, "The place register").selectExpr(
        *PLACE_COLUMNS
    )
    return join_dimension(
        with_climate_id(df, station_map), lookup_df, ["climate_id"], "left"
    )


def keyed_mart(
    monthly: DataFrame, station_map: DataFrame, places: DataFrame
) -> DataFrame:
    """Return ``station_id`` and the mart columns, joining each station to its mapped place."""
    return with_place(monthly, station_map, places).selectExpr(
        "station_id", *MART_COLUMNS
    )


def build_cross_join_mart(monthly: DataFrame, places: DataFrame) -> DataFrame:
    """Build the mart without a station map by cross joining every station-month with every place.

    The result is a Cartesian product, so this suits a short, manually maintained list of places;
    for a full place register use :func:`keyed_mart`.
    """
    return cross_join(monthly, places.select(*PLACE_COLUMNS)).selectExpr(*MART_COLUMNS)


def audit_station_map(
    readings: DataFrame, station_map: DataFrame, places: DataFrame
) -> DataFrame:
    """Return each listed or reporting station's ``status``, activity and number of other stations at its place."""
    activity_df = readings.groupBy("station_id").agg(
        *exprs("count(*) AS record_count", "max(observed_at) AS last_observed_at")
    )
    shared_counts_df = station_map.groupBy("climate_id").agg(
        *exprs("count(*) - 1 AS shares_with")
    )
    place_status_df = places.selectExpr(
        "climate_id", f"if({HAS_COORDINATES}, 'ok', 'bad_coordinates') AS status"
    )
    station_status_df = join_dimension(
        join_dimension(station_map, shared_counts_df, ["climate_id"], "left"),
        place_status_df,
        ["climate_id"],
        "left",
    ).selectExpr(
        "station_id",
        "climate_id",
        "if(climate_id IS NULL, 'unmapped', coalesce(status, 'unknown_place')) AS status",
        "shares_with",
    )
    return station_status_df.join(activity_df, "station_id", "full").selectExpr(
        "station_id",
        "climate_id",
        "coalesce(status, 'unlisted') AS status",
        "coalesce(record_count, 0) AS record_count",
        "last_observed_at",
        "coalesce(shares_with, 0) AS shares_with",
    )


def rollup_by_area(mart: DataFrame) -> DataFrame:
    """Aggregate a keyed mart per month at three levels: map ``sheet``, ``region`` and ``all``.

    A region is the first three characters of a sheet. Stations are weighted equally at every level.
    """
    grouping_sets = [
        ["date_month", "region", "map"],
        ["date_month", "region"],
        ["date_month"],
    ]
    return (
        mart.selectExpr("*", "substring(map, 1, 3) AS region")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            *exprs(
                "CASE grouping_id() WHEN 0 THEN 'sheet' WHEN 1 THEN 'region' ELSE 'all' END AS level",
                "count(*) AS stations",
                "avg(temperature_celsius_avg) AS temperature_celsius_avg",
                "min(temperature_celsius_min) AS temperature_celsius_min",
                "max(temperature_celsius_max) AS temperature_celsius_max",
            )
        )
        .selectExpr(
            "level", "coalesce(map, region) AS area", "* EXCEPT (level, region, map)"
        )
    )
