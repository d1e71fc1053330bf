"""Constants for the H3 hexagonal grid, and the small lookup tables derived from them.

H3 defines a hexagonal lattice on each face of an icosahedron and maps it to the sphere with a gnomonic
projection. A lattice point ``(a, b)`` lies ``a`` steps along a face's first axis and ``b`` steps along
the axis 120 degrees counter-clockwise from it. Each resolution is sqrt(7) times finer than the previous one.
"""

import cmath
import math
from functools import cache
from itertools import product

import numpy as np

# Per face, in radians: latitude and longitude of its centre, and the azimuth of its first axis.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)
# Home face of each base cell (numbered north to south). Its axes define the orientation of the id digits.
HOME_FACES = tuple(int(face) for face in """
     1  2  1  2  0  1  1  2  0  2  1  1  3  3 11  4  0  6  0  2
     7  2  0  6 10  6  3 11  4  3  0  4  5  0  7 11  7 10 12  6
     7  4  3  3  4  6 11  8  5 14  5 12 10  4 12  7 11 10 13 10
    11  9  8  6  8  9 14  5 16  8  5 12  7 12 10  9 13 16 15 15
    16 14 13  5  8 14  9 14 17 12 16 17 15 16  9 15 13  8 13 17
    19 14 19 17 13 17 16  9 15 15 18 18 19 17 19 18 18 19 19 18
    19 18
    """.split())
# The digit of each of a hexagon's six outer children, counter-clockwise from the first axis.
DIGITS = (4, 6, 2, 3, 1, 5)
# The digits of a pentagon's five outer children, counter-clockwise from the one on its home face.
PENTAGON_DIGITS = (3, 5, 4, 6, 2)

# Base lattice spacing on a face's plane, for a unit sphere. A face's edges are one step from
# its centre and its vertices are two.
BASE_STEP = (3 - math.sqrt(5)) / 2
# Lattices at odd (Class III) resolutions are rotated counter-clockwise by this angle.
CLASS_III_ROTATION = math.asin(math.sqrt(3 / 28))
SECOND_AXIS = cmath.exp(2j * math.pi / 3)


def lattice_step(resolution: int) -> complex:
    """Return the first lattice basis vector on a face's plane, as a complex number."""
    return cmath.rect(
        BASE_STEP / math.sqrt(7) ** resolution, CLASS_III_ROTATION * (resolution % 2)
    )


@cache
def face_frames() -> np.ndarray:
    """Return each face's orthonormal basis: its centre vector, its first axis and their cross product."""
    lat, lon, azimuth = (column[:, None] for column in np.array(FACES).T)
    centre = np.hstack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    east = np.hstack([-np.sin(lon), np.cos(lon), np.zeros_like(lon)])
    first_axis = np.cos(azimuth) * np.cross(centre, east) + np.sin(azimuth) * east
    return np.stack([centre, first_axis, np.cross(centre, first_axis)], axis=1)


@cache
def base_cell_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by face and base lattice point ``a, b`` (including negative indexes).

    The first holds the base cell number. The second holds, per leading digit, the factor that rotates
    digits from this face's axes to those of the cell's home face: rotating a digit's direction by
    60 degrees is equivalent to multiplying it by 5 modulo 7.
    """
    vertices = [2 * SECOND_AXIS**k for k in range(3)]
    face_points = [0, *(cmath.rect(1, k * math.pi / 3) for k in range(6)), *vertices]
    centres = np.array(
        [_to_unit_vector(face, z) for face in range(len(FACES)) for z in face_points]
    )
    centres = centres[np.unique(-centres[:, 2].round(6), return_index=True)[1]]

    steps = range(-2, 3)
    base_cells = np.empty((len(FACES), len(steps), len(steps)), np.int64)
    rotation_factors = np.empty((*base_cells.shape, 7), np.int64)
    for face, a, b in product(range(len(FACES)), steps, steps):
        position = a + b * SECOND_AXIS
        cell = base_cells[face, a, b] = np.argmax(
            centres @ _to_unit_vector(face, position)
        )
        if any(cmath.isclose(position, vertex) for vertex in vertices):
            rotation_factors[face, a, b] = _pentagon_rotation_factors(
                face, HOME_FACES[cell], position, centres[cell]
            )
        else:
            rotation_factors[face, a, b] = _hexagon_rotation_factor(
                face, HOME_FACES[cell]
            )
    return base_cells, rotation_factors


def _to_unit_vector(face: int, position: complex) -> np.ndarray:
    point = (
        np.array([1, position.real * BASE_STEP, position.imag * BASE_STEP])
        @ face_frames()[face]
    )
    return point / np.linalg.norm(point)


def _sextant_toward(face: int, other_face: int) -> int:
    _, local_x, local_y = face_frames()[face] @ face_frames()[other_face, 0]
    return round(math.atan2(local_y, local_x) / (math.pi / 3))


def _hexagon_rotation_factor(face: int, home_face: int) -> int:
    rotations = (
        0
        if face == home_face
        else _sextant_toward(home_face, face) - _sextant_toward(face, home_face) - 3
    )
    return pow(5, rotations % 6, 7)


def _pentagon_rotation_factors(
    face: int, home_face: int, position: complex, vertex: np.ndarray
) -> list[int]:
    """Return a rotation factor per leading digit. It varies by child because only five faces meet at a vertex."""
    start, end = (np.cross(vertex, face_frames()[f, 0]) for f in (home_face, face))
    rotations = round(
        math.atan2(np.cross(start, end) @ vertex, start @ end) / (2 * math.pi / 5)
    )
    inward_sextant = round(cmath.phase(-position) / (math.pi / 3))
    factors = [1] * 7
    for offset in (-1, 0, 1):
        digit = DIGITS[(inward_sextant + offset) % 6]
        factors[digit] = (
            PENTAGON_DIGITS[(rotations + offset) % 5] * pow(digit, -1, 7) % 7
        )
    return factors
