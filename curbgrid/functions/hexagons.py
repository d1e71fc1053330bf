"""Cell ids and boundaries for the H3 hexagonal grid.

These functions return a ``Column``. Point indexing and boundaries use vectorised Arrow UDFs: the same
arithmetic in SQL generates a method too long for the JVM to compile, and runs ten times slower.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbgrid.functions.icosahedron import (
    SECOND_AXIS,
    base_cell_tables,
    face_frames,
    lattice_step,
)
from curbgrid.functions.shapes import SHAPE_TYPE

DEFAULT_RESOLUTION = 9
MAX_RESOLUTION = 15
# Bit offsets of the cell mode flag, resolution and base cell in an H3 id. One three-bit digit per
# resolution follows; all bits are set for unused resolutions.
_CELL_BIT = 59
_RESOLUTION_BIT = 52
_BASE_CELL_BIT = 45


def max_centre_spacing(resolution: int) -> float:
    """Return the maximum distance between the centres of neighbouring hexagons, in degrees."""
    return math.degrees(abs(lattice_step(resolution)))


def make_point_to_hexagon_udf() -> Callable[..., Column]:
    """Create the ``(longitude, latitude, resolution)`` UDF used by ``point_to_hexagon`` and from SQL."""
    frames, tables = face_frames(), base_cell_tables()

    @F.arrow_udf("id bigint, face bigint, a bigint, b bigint")
    def hexagon(x: pa.Array, y: pa.Array, resolutions: pa.Array) -> pa.Array:
        x, y, resolutions = (
            column.to_numpy(zero_copy_only=False) for column in (x, y, resolutions)
        )
        is_valid = (
            (abs(x) <= 180)
            & (abs(y) <= 90)
            & (resolutions >= 0)
            & (resolutions <= MAX_RESOLUTION)
        )
        result = np.zeros((4, len(x)), np.int64)
        for resolution in map(int, np.unique(resolutions[is_valid])):
            row_mask = is_valid & (resolutions == resolution)
            lattice_point = _nearest_lattice_point(
                frames, np.radians(x[row_mask]), np.radians(y[row_mask]), resolution
            )
            result[:, row_mask] = (
                _encode(*tables, *lattice_point, resolution),
                *lattice_point,
            )
        return pa.StructArray.from_arrays(
            list(result), ["id", "face", "a", "b"], mask=pa.array(~is_valid)
        )

    return hexagon


def point_to_hexagon(
    longitude: str, latitude: str, resolution: int = DEFAULT_RESOLUTION
) -> Column:
    """Return a point's hexagon as ``struct<id, face, a, b>``: its bigint id, face and lattice coordinates.

    The result is null for a null or out-of-range point.
    """
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"resolution must be from 0 to {MAX_RESOLUTION}, not {resolution}"
        )
    return make_point_to_hexagon_udf()(
        F.expr(f"double({longitude})"), F.expr(f"double({latitude})"), F.lit(resolution)
    )


def parent(hexagon_id: str, resolution: int | str) -> Column:
    """Return the id of a hexagon's ancestor at ``resolution``, which must be no finer than its own."""
    masked_id = f"{hexagon_id} & ~{MAX_RESOLUTION << _RESOLUTION_BIT}L"
    unused_digits = f"shiftleft(1L, 3 * ({MAX_RESOLUTION} - {resolution})) - 1L"
    return F.expr(
        f"({masked_id}) | shiftleft(bigint({resolution}), {_RESOLUTION_BIT}) | ({unused_digits})"
    )


def outline(hexagon: str, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """Return a hexagon struct's boundary as a shape, repeated on both sides of the antimeridian if it crosses."""
    frames = face_frames()
    step = lattice_step(resolution)
    offsets = np.exp(1j * math.pi * (np.arange(7) % 6 / 3 + 1 / 6)) / math.sqrt(3)

    @F.arrow_udf(SHAPE_TYPE)
    def hexagon_outline(face: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        vertices = (
            (a.to_numpy() + b.to_numpy() * SECOND_AXIS)[:, None] + offsets
        ) * step
        x, y, z = _face_coords_to_vectors(
            frames, np.repeat(face.to_numpy(), len(offsets)), vertices.ravel()
        ).T
        longitudes = np.unwrap(
            np.degrees(np.arctan2(y, x)).reshape(vertices.shape), period=360
        )
        latitudes = np.degrees(np.arctan2(z, np.hypot(x, y))).reshape(vertices.shape)
        return pa.array(
            [
                _unwrapped_ring_to_shape(ring)
                for ring in np.stack([longitudes, latitudes], -1).tolist()
            ]
        )

    return hexagon_outline(f"{hexagon}.face", f"{hexagon}.a", f"{hexagon}.b")


def _nearest_lattice_point(
    frames: np.ndarray, lon: np.ndarray, lat: np.ndarray, resolution: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the face that each point projects onto and the nearest lattice point on that face."""
    points = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    face = np.einsum("pi,fi->pf", points, frames[:, 0]).argmax(axis=1)
    local_z, local_x, local_y = np.einsum("pi,pai->ap", points, frames[face])
    projected = (local_x + 1j * local_y) / local_z / lattice_step(resolution)
    b = projected.imag / SECOND_AXIS.imag
    a = np.floor(projected.real + b / 2).astype(np.int64)
    b = np.floor(b).astype(np.int64)
    rhombus = np.array([0, 1, SECOND_AXIS, 1 + SECOND_AXIS])
    nearest_vertex = np.abs(
        (projected - a - b * SECOND_AXIS)[:, None] - rhombus
    ).argmin(axis=1)
    return face, a + nearest_vertex % 2, b + nearest_vertex // 2


def _encode(
    base_cells: np.ndarray,
    rotation_factors: np.ndarray,
    face: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    resolution: int,
) -> np.ndarray:
    """Encode H3 ids by walking up to the base lattice and recording the child digit (0-6) at each resolution."""
    digits, leading_digit = {}, np.zeros_like(a)
    for child_res in range(resolution, 0, -1):
        if child_res % 2:
            parent_a = (3 * a - b + 3) // 7
            parent_b = (a + 2 * b + 3) // 7
            offset_a = a - 2 * parent_a - parent_b
            offset_b = b + parent_a - 3 * parent_b
        else:
            parent_a = (2 * a + b + 3) // 7
            parent_b = (3 * b - a + 3) // 7
            offset_a = a - 3 * parent_a + parent_b
            offset_b = b - parent_a - 2 * parent_b
        digits[child_res] = (4 * offset_a + 2 * offset_b) % 7
        leading_digit = np.where(
            digits[child_res] > 0, digits[child_res], leading_digit
        )
        a, b = parent_a, parent_b
    ids = (
        1 << _CELL_BIT
        | resolution << _RESOLUTION_BIT
        | base_cells[face, a, b] << _BASE_CELL_BIT
    )
    factor = rotation_factors[face, a, b, leading_digit]
    for child_res, digit in digits.items():
        ids |= digit * factor % 7 << 3 * (MAX_RESOLUTION - child_res)
    return ids | (1 << 3 * (MAX_RESOLUTION - resolution)) - 1


def _face_coords_to_vectors(
    frames: np.ndarray, face: np.ndarray, face_coords: np.ndarray
) -> np.ndarray:
    """Convert face coordinates to 3D vectors, folding points beyond a face's edge onto the adjacent face."""
    centres = frames[:, 0]
    candidate_faces = np.argsort(-centres @ centres.T, axis=1)[:, :4]
    local_coords = np.stack(
        [np.ones(len(face_coords)), face_coords.real, face_coords.imag], axis=1
    )
    points = np.einsum("pa,pai->pi", local_coords, frames[face])
    # Near an icosahedron vertex, a point can lie up to three faces away.
    for _ in range(3):
        heights = np.einsum("pi,pni->pn", points, centres[candidate_faces[face]])
        target_face = candidate_faces[face, heights.argmax(axis=1)]
        bisector = centres[face] + centres[target_face]
        excess = (heights.max(axis=1) - 1) / np.einsum(
            "pi,pi->p", bisector, centres[target_face]
        )
        points = points - excess[:, None] * bisector
        face = target_face
    return points


def _unwrapped_ring_to_shape(ring: list[list[float]]) -> list:
    """Convert a ring whose unwrapped longitudes may extend past the antimeridian to a planar shape."""
    if abs(ring[-1][0] - ring[0][0]) > 180:
        pole = math.copysign(90, ring[0][1])
        ring += [[ring[-1][0], pole], [ring[0][0], pole], ring[0]]
    ring[-1] = ring[0]
    shifts = [0] + [-360] * (max(ring)[0] > 180) + [360] * (min(ring)[0] < -180)
    return [[[[x + shift, y] for x, y in ring]] for shift in shifts]
