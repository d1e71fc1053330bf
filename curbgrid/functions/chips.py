"""Tessellate a shape into grid chips within a single row, for spatial joins written in plain SQL.

A *chip* is the intersection of a shape with one cell. A core chip lies entirely inside the shape. A boundary
chip stores only the edges that an eastward ray cast from within the cell can cross. Any part of
a shape outside the world bounds becomes one extra chip with the cell id ``OUTSIDE_CELL``.

Each shape is processed by a single task. For very large shapes, and for the fastest joins,
use ``curbgrid.operators.polygon_index``.
"""

from curbgrid.functions import grid, shapes
from curbgrid.functions.scalars import clamp, let

EDGES_TYPE = "array<struct<x1: double, y1: double, x2: double, y2: double>>"
CHIP_COLUMNS = f"cell BIGINT, is_core BOOLEAN, edges {EDGES_TYPE}"
OUTSIDE_CELL = -1


def split(shape: str, level: grid.Level) -> str:
    """Split a well-formed shape into an array of chips with the ``CHIP_COLUMNS`` schema."""
    max_index = f"{grid.cells_per_side(level)} - 1L"
    columns, rows = (
        f"sequence({', '.join(clamp(to_index(f'box.{bound}', level), '0L', max_index) for bound in bounds)})"
        for to_index, bounds in (
            (grid.cell_x, ("min_x", "max_x")),
            (grid.cell_y, ("min_y", "max_y")),
        )
    )
    south = grid.south_edge("y", level)
    north = grid.south_edge("y + 1L", level)
    row_edges = f"filter(outline, e -> greatest(e.y1, e.y2) >= {south} AND least(e.y1, e.y2) <= {north})"
    row_chips = let(
        "in_row",
        row_edges,
        f"transform({columns}, x -> {_build_chip(south, north, level)})",
    )
    chips = f"filter(flatten(transform({rows}, y -> {row_chips})), chip -> chip IS NOT NULL)"
    exceeds_world_bounds = (
        "box.min_x < -180D OR box.max_x > 180D OR box.min_y < -90D OR box.max_y > 90D"
    )
    outside_chip = (
        f"struct({OUTSIDE_CELL}L AS cell, false AS is_core, outline AS edges)"
    )
    all_chips = (
        f"concat({chips}, array_repeat({outside_chip}, int({exceeds_world_bounds})))"
    )
    return let(
        "box", shapes.bounds(shape), let("outline", shapes.edges(shape), all_chips)
    )


def _build_chip(south: str, north: str, level: grid.Level) -> str:
    """Build the chip for cell ``x, y`` from the ``in_row`` edges; null if the cell is outside the shape."""
    west = grid.west_edge("x", level)
    east = grid.west_edge("x + 1L", level)
    clipped_x_coords = ", ".join(
        f"""IF(e.y1 = e.y2, {x},
            {x} + ({clamp(y, south, north)} - {y}) * (e.x2 - e.x1) / (e.y2 - e.y1))"""
        for x, y in (("e.x1", "e.y1"), ("e.x2", "e.y2"))
    )
    candidate_edges = f"filter(in_row, e -> greatest({clipped_x_coords}) >= {west} - {shapes.ROUNDING_TOLERANCE}D)"
    is_boundary = f"exists(ahead, e -> least({clipped_x_coords}) <= {east} + {shapes.ROUNDING_TOLERANCE}D)"
    cell = f"{grid.cell_id('x', 'y', level)} AS cell"
    chip = f"""CASE WHEN {is_boundary} THEN struct({cell}, false AS is_core, ahead AS edges)
        WHEN {shapes.contains_point("ahead", west, south)} THEN struct({cell}, true AS is_core, NULL AS edges)
        END"""
    return let("ahead", candidate_edges, chip)
