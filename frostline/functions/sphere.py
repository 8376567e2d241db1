"""Spherical geometry for distance calculations and spatial indexing.

Points use Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in kilometres. Chord distance
gives the same ordering as great-circle distance, and a 3D grid has no discontinuity at the
antimeridian and no distortion at the poles.
"""

import math

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")

# Distances are rounded to millimetres, so a distance up to half a millimetre over a limit is still within it.
ROUNDING_TOLERANCE_KM = 0.5e-6

HAS_COORDINATES = "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"

# Normalise longitude at the poles and the antimeridian so that identical points get identical coordinates.
_LONGITUDE_RADIANS = "radians(CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END)"
CARTESIAN_COLUMNS = (
    f"{EARTH_RADIUS_KM} * cos(radians(latitude)) * cos({_LONGITUDE_RADIANS}) AS x",
    f"{EARTH_RADIUS_KM} * cos(radians(latitude)) * sin({_LONGITUDE_RADIANS}) AS y",
    f"{EARTH_RADIUS_KM} * sin(radians(latitude)) AS z",
)


def max_chord_length(distance_km: float) -> float:
    """Return the maximum chord length between points whose rounded great-circle distance is at most ``distance_km``."""
    if distance_km >= math.pi * EARTH_RADIUS_KM:
        return 2.0 * EARTH_RADIUS_KM + ROUNDING_TOLERANCE_KM
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin((distance_km + ROUNDING_TOLERANCE_KM) / (2 * EARTH_RADIUS_KM))
    )


def chord_distance(a: str, b: str) -> str:
    """Return the Euclidean distance between two structs with ``x``, ``y`` and ``z`` fields."""
    return _euclidean_norm(f"{a}.{axis} - {b}.{axis}" for axis in AXES)


def great_circle_km(a: str, b: str) -> str:
    """Return the great-circle distance, rounded to six decimals. The formula is stable even for antipodal points."""
    antipodal_chord = _euclidean_norm(f"{a}.{axis} + {b}.{axis}" for axis in AXES)
    return f"(rint({2 * EARTH_RADIUS_KM}e6 * atan2({chord_distance(a, b)}, {antipodal_chord})) / 1e6)"


def min_box_distance(a: str, b: str) -> str:
    """Return the minimum chord distance between two bounding boxes, each a struct of ``low`` and ``high`` corners."""
    return _euclidean_norm(
        f"greatest({a}.low.{axis} - {b}.high.{axis}, {b}.low.{axis} - {a}.high.{axis}, 0)"
        for axis in AXES
    )


def max_box_distance(a: str, b: str) -> str:
    """Return the maximum chord distance between two bounding boxes."""
    return _euclidean_norm(
        f"greatest({a}.high.{axis} - {b}.low.{axis}, {b}.high.{axis} - {a}.low.{axis})"
        for axis in AXES
    )


def grid_index(coordinate: str, cell_size_km: str | float) -> str:
    """Return the index, along one axis, of the grid cell containing ``coordinate``."""
    return f"floor(({coordinate} + {EARTH_RADIUS_KM}) / double({cell_size_km}))"


def z_order_keys() -> list[str]:
    """Return Z-order (Morton) sort keys over ``x``, ``y`` and ``z``, which keep most nearby points close together.

    Each key interleaves 20 bits per axis; together they give sub-millimetre resolution.
    """
    cell_indexes = [grid_index(axis, 2.0**-26) for axis in AXES]
    # Parsing binary digits as octal spreads the bits three positions apart, ready for interleaving.
    return [
        " + ".join(
            f"{2**bit_offset} * bigint(conv(bin(shiftright({cell_index}, {shift}) & {2**20 - 1}), 8, 10))"
            for bit_offset, cell_index in enumerate(cell_indexes)
        )
        for shift in (20, 0)
    ]


def _euclidean_norm(components) -> str:
    return (
        "sqrt("
        + " + ".join(f"({component}) * ({component})" for component in components)
        + ")"
    )
