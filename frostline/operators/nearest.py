"""Exact k-nearest-neighbour search on the sphere, and comparison of stations with their neighbours."""

from pyspark.sql import DataFrame

from frostline import storage
from frostline.functions import exprs, numbers, sphere
from frostline.functions.calendar import day_bitmask
from frostline.functions.sphere import AXES
from frostline.operators.joins import join_dimension, get_shuffle_partitions


def get_place_positions(places: DataFrame) -> DataFrame:
    """Return ``climate_id`` and the position ``x``, ``y``, ``z`` of the places with valid coordinates."""
    return places.filter(sphere.HAS_COORDINATES).selectExpr(
        "climate_id", *sphere.CARTESIAN_COLUMNS
    )


def get_station_positions(station_map: DataFrame, places: DataFrame) -> DataFrame:
    """Return ``station_id`` and the position of the stations whose place has valid coordinates."""
    return join_dimension(
        station_map, get_place_positions(places), ["climate_id"]
    ).select("station_id", *AXES)


def find_nearest_neighbours(
    points: DataFrame, k: int = 5, max_km: float = float("inf"), key: str = "station_id"
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each point, breaking ties by the lower ``key``.

    Returns ``key``, ``neighbour_rank``, ``neighbour_id`` and ``distance_km``. The search is exact and
    adapts to the local point density, following Connor and Kumar, "Fast construction of
    k-nearest neighbor graphs for point clouds" (2010):

    1. Among points at the same site (identical coordinates), only the lowest ``k + 1`` keys are candidates.
    2. The points adjacent to a site in Z-order give a search radius guaranteed to contain enough neighbours.
    3. Each site searches a grid whose cell width is close to its own search radius.
    """
    site_rank_expr = f"row_number() OVER (PARTITION BY x, y, z ORDER BY {key})"
    candidates_df = points.selectExpr(
        f"{key} AS neighbour_id", *AXES, f"{site_rank_expr} AS seat"
    ).filter(f"seat <= {k + 1}")
    observed_df, observation = storage.observe_metrics(
        _with_search_radius(candidates_df, k, max_km), "collect_set(level) AS levels"
    )
    candidates_df = storage.materialize(observed_df, "search-radii")
    levels = ", ".join(map(str, observation.get["levels"]))

    queries_df = candidates_df.filter("seat = 1").selectExpr(
        "struct(x, y, z) AS site", "radius", "level"
    )
    for axis in AXES:
        low, high = (
            sphere.grid_index(f"site.{axis} {sign} radius", "pow(2, level)")
            for sign in "-+"
        )
        queries_df = queries_df.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cube_{axis}"
        )
    cell_exprs = [
        f"{sphere.grid_index(axis, 'pow(2, level)')} AS cube_{axis}" for axis in AXES
    ]
    indexed_df = candidates_df.selectExpr(
        "neighbour_id",
        *AXES,
        f"explode(CAST(array({levels}) AS array<bigint>)) AS level",
    ).selectExpr("neighbour_id", "struct(x, y, z) AS other", "level", *cell_exprs)

    distance_rank_expr = (
        "row_number() OVER (PARTITION BY x, y, z ORDER BY distance_km, neighbour_id)"
    )
    nearest_by_site_df = (
        indexed_df.join(
            queries_df.hint("merge"), ["level", *(f"cube_{axis}" for axis in AXES)]
        )
        .filter(f"{sphere.chord_distance('site', 'other')} <= radius")
        .selectExpr(
            "site.*",
            "neighbour_id",
            f"{sphere.great_circle_km('site', 'other')} AS distance_km",
        )
        .selectExpr("*", f"{distance_rank_expr} AS place")
        .filter(f"place <= {k + 1}")
        .groupBy(*AXES)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(distance_km, neighbour_id))) AS shortlist"
            )
        )
    )
    neighbours_expr = (
        f"slice(filter(shortlist, entry -> entry.neighbour_id != {key}), 1, {k})"
    )
    return (
        join_dimension(points, nearest_by_site_df, AXES)
        .selectExpr(key, f"posexplode({neighbours_expr}) AS (position, entry)")
        .selectExpr(
            key,
            "position + 1 AS neighbour_rank",
            "entry.neighbour_id",
            "entry.distance_km",
        )
    )


def with_neighbour_median(
    daily: DataFrame, neighbours: DataFrame, value_col: str
) -> DataFrame:
    """Add the count (``neighbours``) and ``neighbour_median`` of the neighbours' ``value_col`` per station and date.

    Each station-month is packed into one row and joined to the same month of its few neighbours. This
    shuffles far fewer rows than a daily join, and a station that is the neighbour of many others is
    just a hot key, which :func:`join_dimension` handles.
    """
    month_keys = ["station_id", "month"]
    packed_cols = [
        "observed_date",
        *(
            f"`{name}`"
            for name in daily.columns
            if name not in ("station_id", "observed_date")
        ),
    ]
    # Pack each column into one date-ordered array per month, with a bitmask of the days present.
    array_fields = ", ".join(f"days.{name} AS {name}" for name in packed_cols)
    monthly_df = storage.materialize(
        daily.groupBy(*exprs("station_id", "trunc(observed_date, 'month') AS month"))
        .agg(
            *exprs(
                f"sort_array(collect_list(struct({', '.join(packed_cols)}))) AS days",
                f"bit_or({day_bitmask('observed_date')}) AS mask",
            )
        )
        .selectExpr(*month_keys, "mask", f"struct({array_fields}) AS days"),
        "station-months",
    )
    pairs_df = monthly_df.select(*month_keys).join(
        neighbours.select("station_id", "neighbour_id"), "station_id"
    )
    lookup_df = monthly_df.selectExpr(
        "station_id AS neighbour_id",
        "month",
        f"struct(mask, days.{value_col} AS value) AS other",
    )
    grouped_neighbours = join_dimension(
        pairs_df, lookup_df, ["neighbour_id", "month"]
    ).groupBy(*month_keys)
    same_day_value_expr = (
        "if(other.mask & bit = 0, NULL, other.value[bit_count(other.mask & (bit - 1))])"
    )
    sorted_values_expr = f"sort_array(array_compact(transform(coalesce(around, array()), other -> {same_day_value_expr})))"
    values_by_day_expr = f"transform(transform(days.observed_date, day -> {day_bitmask('day')}), bit -> {sorted_values_expr})"
    zipped_expr = f"arrays_zip({', '.join(f'days.{name}' for name in packed_cols)}, {values_by_day_expr})"
    return (
        monthly_df.join(
            grouped_neighbours.agg(*exprs("collect_list(other) AS around")),
            month_keys,
            "left",
        )
        .selectExpr(
            "station_id",
            f"inline({zipped_expr}) AS ({', '.join(packed_cols)}, _values)",
        )
        .selectExpr(
            *(f"`{name}`" for name in daily.columns),
            "size(_values) AS neighbours",
            f"{numbers.sorted_median('_values')} AS neighbour_median",
        )
    )


def find_neighbour_outliers(
    daily: DataFrame,
    neighbours: DataFrame,
    max_difference: float = 6,
    min_neighbours: int = 2,
) -> DataFrame:
    """Return the days on which a station's mean differs from its neighbours' median by more than ``max_difference``."""
    means_df = daily.select("station_id", "observed_date", "daily_avg")
    difference_expr = numbers.round_for_comparison("abs(daily_avg - neighbour_median)")
    compared_df = with_neighbour_median(means_df, neighbours, "daily_avg")
    return compared_df.filter(
        f"neighbours >= {min_neighbours} AND {difference_expr} > {max_difference}"
    )


def _with_search_radius(candidates: DataFrame, k: int, max_km: float) -> DataFrame:
    """Add a search ``radius`` that contains ``k`` other points, and the grid ``level`` to search at."""
    z_order_exprs = [
        f"{key} AS z_{index}" for index, key in enumerate(sphere.z_order_keys())
    ]
    z_order_window = f"OVER (PARTITION BY stretch ORDER BY z_0, z_1, seat ROWS BETWEEN {k} PRECEDING AND {k} FOLLOWING)"
    distances_expr = f"sort_array(transform(beside, other -> {sphere.chord_distance('site', 'other')}))"
    # Pad the radius to include every point that ties with the k-th neighbour once distances are rounded.
    radius_expr = f"least(get({distances_expr}, {k}) + {4 * sphere.ROUNDING_TOLERANCE_KM}, {sphere.max_chord_length(max_km)}D)"
    return (
        candidates.selectExpr("*", "struct(x, y, z) AS site", *z_order_exprs)
        .repartitionByRange(get_shuffle_partitions(candidates), "z_0", "z_1")
        .selectExpr("*", "spark_partition_id() AS stretch")
        .selectExpr("*", f"collect_list(site) {z_order_window} AS beside")
        .selectExpr(*candidates.columns, f"{radius_expr} AS radius")
        .selectExpr("*", "ceil(log2(radius)) AS level")
    )
