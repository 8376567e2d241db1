"""Spatial distance joins: temperature interpolation from nearby stations, and neighbour counts between stations.

Points with the same coordinates form one *site*. Sites are grouped into *patches*: bounded arrays
of sites that are close in Z-order and lie in the same grid cube. Only patches whose bounding boxes
are within the search radius are joined, and the pairs are repartitioned evenly, so a dense area is
spread over many tasks. Each task reduces its patch pairs to per-site sums, so site pairs are never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frostline import storage
from frostline.concurrency import run_concurrently
from frostline.functions import exprs, sphere
from frostline.functions.calendar import MONTH_LABEL
from frostline.functions.sphere import AXES
from frostline.operators.joins import join_dimension, get_shuffle_partitions

SITES_PER_PATCH = 128
CUBE_COLUMNS = ("cube_x", "cube_y", "cube_z")

_WEIGHTED_SUMS_SCHEMA = "x double, y double, z double, month_number int, n bigint, km double, weight double, total double"


def estimate_place_temperatures(
    monthly: DataFrame,
    stations: DataFrame,
    places: DataFrame,
    max_km: float = 50,
    sites_per_patch: int = SITES_PER_PATCH,
) -> DataFrame:
    """Estimate each place's monthly temperatures from the means of the stations within ``max_km``.

    ``stations`` and ``places`` must have ``x``, ``y`` and ``z`` coordinates. Uses inverse distance weighting
    with a power of 2; distances under 1 km are clamped to 1 km.
    """
    max_chord_km = sphere.max_chord_length(max_km)
    station_sites = (
        join_dimension(monthly, stations, ["station_id"])
        .groupBy(*exprs(*AXES, "year * 12 + month - 1 AS month_number"))
        .agg(*exprs("count(*) AS n", "sum(temperature_celsius_avg) AS total"))
        .groupBy(*AXES)
        .agg(*exprs("collect_list(struct(month_number, n, total)) AS months"))
    )
    place_patches, station_patches = run_concurrently(
        places.sparkSession,
        lambda: _build_patches(
            places.select(*AXES).distinct(), 2 * max_chord_km, sites_per_patch
        ),
        lambda: _build_patches(station_sites, 2 * max_chord_km, sites_per_patch),
    )

    def compute_batch_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sites, other_sites in zip(batch["sites"], batch["others"]):
                yield _compute_weighted_sums(sites.values, other_sites.values, max_km)

    estimates = (
        _join_nearby_patches(
            place_patches, station_patches, 2 * max_chord_km, max_chord_km
        )
        .select("sites", "others")
        .mapInArrow(compute_batch_sums, _WEIGHTED_SUMS_SCHEMA)
        .groupBy(*AXES, "month_number")
        .agg(
            *exprs(
                "sum(n) AS stations",
                "min(km) AS nearest_km",
                "sum(total) / sum(weight) AS estimate_celsius",
            )
        )
        .groupBy(*AXES)
        .agg(
            *exprs(
                "collect_list(struct(month_number, stations, nearest_km, estimate_celsius)) AS months"
            )
        )
    )
    return (
        join_dimension(places, estimates, AXES)
        .selectExpr("climate_id", "inline(months)")
        .selectExpr(
            "*", "month_number div 12 AS year", "month_number % 12 + 1 AS month"
        )
        .selectExpr(
            "climate_id", MONTH_LABEL, "stations", "nearest_km", "estimate_celsius"
        )
    )


def count_links_by_cube(
    stations: DataFrame, max_km: float, sites_per_patch: int = SITES_PER_PATCH
) -> DataFrame:
    """Count the ``stations`` within ``max_km`` of each site, including those at the site, grouped by grid cube.

    ``stations`` must have ``x``, ``y`` and ``z`` coordinates. Returns the site's coordinates, its ``cube``,
    ``other_cube`` and ``stations``. Cubes are sized so that all stations in one are within ``max_km`` of each other.
    """
    max_chord_km = sphere.max_chord_length(max_km)
    side_km = 0.999 * max_chord_km / math.sqrt(3)
    patches = _build_patches(
        stations.groupBy(*AXES).agg(*exprs("count(*) AS n")), side_km, sites_per_patch
    )
    # Collapse a patch that is entirely within the search radius to a single site, so dense clusters stay cheap.
    station_count_expr = "aggregate(others, 0L, (n, other) -> n + other.n)"
    collapsed_patch_expr = f"array(struct(others[0].x AS x, others[0].y AS y, others[0].z AS z, {station_count_expr} AS n))"
    return (
        _join_nearby_patches(patches, patches, side_km, max_chord_km)
        .selectExpr(
            "cube",
            "other_cube",
            "sites",
            f"explode(if(span <= {max_chord_km}D, {collapsed_patch_expr}, others)) AS other",
        )
        .selectExpr("cube", "other_cube", "other", "explode(sites) AS site")
        .filter(f"{sphere.chord_distance('site', 'other')} <= {max_chord_km}D")
        .groupBy(
            *exprs(*(f"site.{axis} AS {axis}" for axis in AXES), "cube", "other_cube")
        )
        .agg(*exprs("sum(other.n) AS stations"))
    )


def _build_patches(sites: DataFrame, side_km: float, sites_per_patch: int) -> DataFrame:
    """Materialize one row per ``patch`` with its cube, bounding ``box`` and at most ``sites_per_patch`` ``sites``."""
    cube_exprs = [f"{sphere.grid_index(axis, side_km)} AS cube_{axis}" for axis in AXES]
    z_order_exprs = [
        f"{key} AS z_{index}" for index, key in enumerate(sphere.z_order_keys())
    ]
    box_min, box_max = (
        ", ".join(f"{agg_func}(site.{axis}) AS {axis}" for axis in AXES)
        for agg_func in ("min", "max")
    )
    return storage.materialize(
        sites.selectExpr("struct(*) AS site", *cube_exprs, *z_order_exprs)
        .orderBy(*CUBE_COLUMNS, "z_0", "z_1", *(f"site.{axis}" for axis in AXES))
        .selectExpr("site", *CUBE_COLUMNS, "monotonically_increasing_id() AS position")
        .groupBy(*exprs(*CUBE_COLUMNS, f"position div {sites_per_patch} AS run"))
        .agg(
            *exprs(
                "min(position) AS patch",
                f"struct(struct({box_min}) AS low, struct({box_max}) AS high) AS box",
                "collect_list(site) AS sites",
            )
        )
        .drop("run"),
        "patches",
    )


def _join_nearby_patches(
    left: DataFrame, right: DataFrame, side_km: float, max_chord_km: float
) -> DataFrame:
    """Join patches whose bounding boxes are within ``max_chord_km`` of each other.

    Each pair has the left ``sites``, the right ``others``, and ``span``, the maximum distance between the boxes.
    """
    cube_expr = "struct(cube_x AS x, cube_y AS y, cube_z AS z)"
    search_cubes = left.selectExpr("patch", "box", f"{cube_expr} AS cube")
    for axis in AXES:
        min_index = sphere.grid_index(f"box.low.{axis} - {max_chord_km}D", side_km)
        max_index = sphere.grid_index(f"box.high.{axis} + {max_chord_km}D", side_km)
        search_cubes = search_cubes.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS cube_{axis}"
        )
    pairs = (
        join_dimension(
            search_cubes,
            right.selectExpr(*CUBE_COLUMNS, "patch AS other_patch", "box AS other_box"),
            CUBE_COLUMNS,
        )
        .filter(f"{sphere.min_box_distance('box', 'other_box')} <= {max_chord_km}D")
        .selectExpr(
            "patch",
            "other_patch",
            "cube",
            f"{cube_expr} AS other_cube",
            f"{sphere.max_box_distance('box', 'other_box')} AS span",
        )
    )
    return (
        pairs.join(left.select("patch", "sites"), "patch")
        .repartition(get_shuffle_partitions(pairs), "other_patch")
        .join(
            right.selectExpr("patch AS other_patch", "sites AS others"), "other_patch"
        )
    )


def _compute_weighted_sums(
    sites: pa.StructArray, station_sites: pa.StructArray, max_km: float
) -> pa.RecordBatch:
    """Compute the inverse-distance-weighted partial sums that ``station_sites`` contribute per site and month."""
    distances_km = _distance_matrix(sites, station_sites)
    in_range = distances_km <= max_km
    weights = in_range / np.maximum(distances_km, 1) ** 2
    entries = station_sites.field("months").flatten()
    parent_idx = station_sites.field("months").value_parent_indices().to_numpy()
    months, column_idx = np.unique(
        entries.field("month_number").to_numpy(), return_inverse=True
    )
    counts, totals = np.zeros((2, len(station_sites), len(months)))
    counts[parent_idx, column_idx], totals[parent_idx, column_idx] = (
        entries.field("n").to_numpy(),
        entries.field("total").to_numpy(),
    )
    month_order = np.argsort(column_idx)
    nearest_km = np.minimum.reduceat(
        distances_km.T[parent_idx[month_order]],
        np.searchsorted(column_idx[month_order], range(len(months))),
    ).T
    station_counts = in_range @ counts
    site_idx, month_idx = nonzero_idx = np.nonzero(station_counts)
    coordinates = {axis: sites.field(axis).take(site_idx) for axis in AXES}
    partials = {
        "n": station_counts.astype(np.int64),
        "km": nearest_km,
        "weight": weights @ counts,
        "total": weights @ totals,
    }
    return pa.record_batch(
        coordinates
        | {"month_number": months[month_idx]}
        | {name: partials[name][nonzero_idx] for name in partials}
    )


def _distance_matrix(sites: pa.StructArray, other_sites: pa.StructArray) -> np.ndarray:
    """Return the pairwise :func:`frostline.functions.sphere.great_circle_km` distances between two patches."""
    squared_chords = sum(
        np.subtract.outer(
            sites.field(axis).to_numpy(), other_sites.field(axis).to_numpy()
        )
        ** 2
        for axis in AXES
    )
    diameter = 2 * sphere.EARTH_RADIUS_KM
    return np.round(
        diameter * np.arcsin(np.minimum(np.sqrt(squared_chords) / diameter, 1)), 6
    )
