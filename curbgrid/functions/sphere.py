"""Spherical distance calculations.

Distance searches represent each point as an earth-centred Cartesian *vector* ``struct<x, y, z>``,
in metres. The *chord* distance between two vectors increases with their great-circle distance, and
a 3D grid of *cubes* indexes them without special cases at the poles or the antimeridian.
"""

import math

EARTH_RADIUS = 6_371_000.0
AXES = ("x", "y", "z")
_CUBE_BITS = 21
MIN_CUBE_SIDE = 8.0


def haversine_distance(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Compute the haversine distance between two points, in metres."""
    haversine = f"""pow(sin(radians({lat2} - {lat1}) / 2D), 2D)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2D), 2D)"""
    return f"({2 * EARTH_RADIUS}D * asin(sqrt(least({haversine}, 1D))))"


def to_vector(longitude: str, latitude: str) -> str:
    """Convert a longitude and latitude to an earth-centred Cartesian vector."""
    xy_radius = f"{EARTH_RADIUS}D * cos(radians({latitude}))"
    return f"""named_struct('x', {xy_radius} * cos(radians({longitude})),
        'y', {xy_radius} * sin(radians({longitude})),
        'z', {EARTH_RADIUS}D * sin(radians({latitude})))"""


def _norm(components: list[str]) -> str:
    return (
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


def chord_distance(a: str, b: str) -> str:
    """Compute the Euclidean distance between two vectors."""
    return _norm([f"({a}.{axis} - {b}.{axis})" for axis in AXES])


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length."""
    return 2 * EARTH_RADIUS * math.sin(min(metres / (2 * EARTH_RADIUS), math.pi / 2))


def cube_id(x: str, y: str, z: str) -> str:
    """Pack a cube's three grid indexes into a single 64-bit ID."""
    offset = 1 << (_CUBE_BITS - 1)
    return (
        f"(shiftleft({x} + {offset}L, {2 * _CUBE_BITS})"
        f" + shiftleft({y} + {offset}L, {_CUBE_BITS}) + ({z} + {offset}L))"
    )


def cube(vector: str, side: float) -> str:
    """Return the ID of the cube containing the vector, for a side length of ``side`` metres."""
    if side < MIN_CUBE_SIDE:
        raise ValueError(
            f"cube ids need a side of at least {MIN_CUBE_SIDE} m, not {side}"
        )
    return cube_id(*(f"floor({vector}.{axis} / {side!r}D)" for axis in AXES))


def cube_centre(vector: str, side: float) -> str:
    """Return the centre of the cube containing the vector."""
    centre_fields = (
        f"'{axis}', (floor({vector}.{axis} / {side!r}D) + 0.5D) * {side!r}D"
        for axis in AXES
    )
    return f"named_struct({', '.join(centre_fields)})"


def max_cube_side(metres: float) -> float:
    """Return the largest cube side for which any two points in a cube are at most ``metres`` apart."""
    return metres_to_chord(metres) / math.sqrt(3) * (1 - 1e-9)


def bounding_sphere_agg(vector: str) -> str:
    """Aggregate a group's vectors into a bounding sphere, ``struct<x, y, z, radius>``."""
    centre_fields = (
        f"'{axis}', (min({vector}.{axis}) + max({vector}.{axis})) * 0.5D"
        for axis in AXES
    )
    diagonal = _norm(
        [f"(max({vector}.{axis}) - min({vector}.{axis}))" for axis in AXES]
    )
    return f"named_struct({', '.join(centre_fields)}, 'radius', {diagonal} * 0.5D)"


def point_bounding_sphere(vector: str) -> str:
    """Return the zero-radius bounding sphere of a single vector."""
    centre_fields = (f"'{axis}', {vector}.{axis}" for axis in AXES)
    return f"named_struct({', '.join(centre_fields)}, 'radius', 0D)"


def min_chord_distance(a: str, b: str) -> str:
    """Return a lower bound on the distance between vectors in bounding spheres ``a`` and ``b``."""
    return f"({chord_distance(a, b)} - {a}.radius - {b}.radius)"


def max_chord_distance(a: str, b: str) -> str:
    """Return an upper bound on the distance between vectors in bounding spheres ``a`` and ``b``."""
    return f"({chord_distance(a, b)} + {a}.radius + {b}.radius)"
