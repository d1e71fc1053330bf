"""Square grid indexing: level L splits longitude and latitude into 2^L equal intervals each.

A cell includes its west and south edges. All edges are exact binary fractions, so a point's cell is always
consistent with comparing the point against that cell's edges. A level may be an integer or a SQL
expression.

Shapes are planar and may exceed the world bounds, so the grid extends to ``X_EXTENT`` and ``Y_EXTENT``.
That extent is surrounded by a single ring of *overflow cells*, which are unbounded on their outer side.
"""

import sys

from curbgrid.functions.scalars import clamp

Level = int | str

MIN_LEVEL = 1
MAX_LEVEL = 29
# Cells of about 460 m by 305 m at latitude 41, close in area to resolution-9 hexagons.
DEFAULT_LEVEL = 16
WORLD_AREA = 360.0 * 180.0
X_EXTENT = 720.0
Y_EXTENT = 360.0


def validate_level(level: int) -> int:
    """Return ``level``, or raise ``ValueError`` if it is outside the range that cell ids support."""
    if not MIN_LEVEL <= level <= MAX_LEVEL:
        raise ValueError(
            f"grid level must be from {MIN_LEVEL} to {MAX_LEVEL}, not {level}"
        )
    return level


def cells_per_side(level: Level) -> str:
    """Return the number of cells along each axis within the world bounds."""
    return (
        f"{2 ** validate_level(level)}L"
        if isinstance(level, int)
        else f"shiftleft(1L, {level})"
    )


def cell_width(level: Level) -> str:
    """Return the cell width in degrees of longitude."""
    return f"(360D / {cells_per_side(level)})"


def cell_height(level: Level) -> str:
    """Return the cell height in degrees of latitude."""
    return f"(180D / {cells_per_side(level)})"


def cell_area(level: Level) -> str:
    """Return the cell area in square degrees."""
    return f"({WORLD_AREA}D / pow(4D, {level}))"


def cell_x(longitude: str, level: Level) -> str:
    """Return the column index of a longitude, counted eastward from the antimeridian."""
    return f"(floor({longitude} / {cell_width(level)}) + shiftright({cells_per_side(level)}, 1))"


def cell_y(latitude: str, level: Level) -> str:
    """Return the row index of a latitude, counted from the south pole."""
    return f"(floor({latitude} / {cell_height(level)}) + shiftright({cells_per_side(level)}, 1))"


def west_edge(x: str, level: Level) -> str:
    """Return the longitude of the west edge of column ``x``."""
    return f"(({x}) * {cell_width(level)} - 180D)"


def south_edge(y: str, level: Level) -> str:
    """Return the latitude of the south edge of row ``y``."""
    return f"(({y}) * {cell_height(level)} - 90D)"


def extended_west_edge(x: str, level: Level) -> str:
    """Like ``west_edge``, but extend the outer edges of overflow cells to +/- the maximum double."""
    return extend_outer_edge(west_edge(x, level), X_EXTENT)


def extended_south_edge(y: str, level: Level) -> str:
    """Like ``south_edge``, but extend the outer edges of overflow cells to +/- the maximum double."""
    return extend_outer_edge(south_edge(y, level), Y_EXTENT)


def extend_outer_edge(edge: str, extent: float) -> str:
    """Extend a cell edge to +/- the maximum double if it lies beyond ``extent``."""
    return (
        f"IF(abs({edge}) > {extent}D, signum({edge}) * {sys.float_info.max!r}D, {edge})"
    )


def is_overflow_cell(x: str, y: str, level: Level) -> str:
    """Check whether a cell lies beyond the grid extent and is unbounded on its outer side."""
    centre = west_edge(f"{x} + 0.5D", level), south_edge(f"{y} + 0.5D", level)
    return f"(abs({centre[0]}) > {X_EXTENT}D OR abs({centre[1]}) > {Y_EXTENT}D)"


def is_in_world(x: str, y: str, level: Level) -> str:
    """Check whether a cell is within the valid longitude and latitude range."""
    return f"(least({x}, {y}) >= 0 AND greatest({x}, {y}) < {cells_per_side(level)})"


def cell_id(x: str, y: str, level: Level) -> str:
    """Encode a cell id as ``level * 2^58 + x * 2^29 + y``, which is unique across levels."""
    return f"(shiftleft(bigint({level}), {2 * MAX_LEVEL}) + shiftleft({x}, {MAX_LEVEL}) + {y})"


def point_cell(longitude: str, latitude: str, level: Level = DEFAULT_LEVEL) -> str:
    """Return a point's cell id; null for a null or out-of-range point. Level 0 is a single global cell."""
    cell = (
        "0L"
        if level == 0
        else cell_id(cell_x(longitude, level), cell_y(latitude, level), level)
    )
    return f"""CASE WHEN {longitude} >= -180D AND {longitude} < 180D
                     AND {latitude} >= -90D AND {latitude} < 90D THEN {cell} END"""


def point_cell_with_overflow(longitude: str, latitude: str, level: Level) -> str:
    """Return the cell id of any point. Coordinates that are null or beyond the extent map to overflow cells."""
    x = cell_x(
        clamp(longitude, f"-{X_EXTENT}D - {cell_width(level)}", f"{X_EXTENT}D"), level
    )
    y = cell_y(
        clamp(latitude, f"-{Y_EXTENT}D - {cell_height(level)}", f"{Y_EXTENT}D"), level
    )
    return cell_id(x, y, level)
