"""Decompose shapes into trapezoids on the square grid, turning one complex row into many simple ones.

Work is partitioned by grid row, so even a single very large shape is processed in parallel:

1. Explode each edge into the cells it passes through.
2. Apply the even-odd rule to a running count of the edges entering each grid row from below. This
   identifies the interior and yields the runs of cells that no edge touches.
3. Slice each boundary cell at the latitudes where its edges start, end or intersect. Within a slice
   the edges (``walls``) are ordered west to east, and the region between two of them is a piece.

Holes, islands, self-intersecting rings and winding order need no special handling. Pieces are
described in ``curbgrid.functions.pieces``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import grid, pieces, shapes
from curbgrid.functions.scalars import clamp, let
from curbgrid.operators.segments import walk_grid
from curbgrid.runtime import repartition_by_keys

# The requested level is adjusted in steps of this size, to limit the number of distinct levels.
LEVEL_STEP = 3
MAX_CELLS_ACROSS = 512
MAX_POSITIONS_PER_CELL_ACROSS = 1024
# Slices of a dense cell are batched into tiers, so that each slice scans only nearby edges.
SLICES_PER_TIER = 32


def adaptive_level_sql(level: grid.Level, shape: str = "shape") -> str:
    """Return SQL that coarsens ``level`` for very large shapes and refines it for very complex ones.

    This bounds both the number of cells per shape and the mean number of edges per cell.
    """
    cells_across = f"""least(greatest((box.max_x - box.min_x) / {grid.cell_width(level)},
                                (box.max_y - box.min_y) / {grid.cell_height(level)}, 1e-9D), 1e12D)"""
    min_cells_across = (
        f"size({shapes.positions(shape)}) DIV {MAX_POSITIONS_PER_CELL_ACROSS}"
    )
    steps = f"""greatest(least(floor(log2({MAX_CELLS_ACROSS}D / {cells_across}) / {LEVEL_STEP}D), 0L),
                         ceil(log2(({min_cells_across}) / {cells_across}) / {LEVEL_STEP}D))"""
    adjusted_level = (
        f"{level} + {LEVEL_STEP} * int({let('box', shapes.bounds(shape), steps)})"
    )
    return clamp(adjusted_level, str(grid.MIN_LEVEL), str(grid.MAX_LEVEL))


def tessellate(layer: DataFrame, level: grid.Level) -> DataFrame:
    """Split each shape into pieces that each lie within a single cell.

    Columns other than ``shape`` are preserved. Added columns: ``level``, the cell's ``x`` and ``y``,
    and ``piece``. A shape's pieces do not overlap, and cover it fully even outside the grid extent.
    """
    by_cell = (
        _find_edge_gaps(layer, level)
        .where("inside")
        .selectExpr("*", "explode(sequence(first_x, last_x)) AS x")
    )
    piece = _piece(
        grid.extended_west_edge("x", "level"),
        grid.extended_west_edge("x + 1L", "level"),
    )
    return by_cell.selectExpr(*_keys(layer), "level", "x", "y", f"{piece} AS piece")


def covered_runs(layer: DataFrame, level: grid.Level) -> DataFrame:
    """Return the cells that overlap each shape's interior, as runs from ``first_x`` to ``last_x``.

    ``is_core`` is true for fully covered cells. Any other run is a single cell, with the shape's
    ``pieces`` in that cell. The unbounded overflow cells around the grid are excluded.
    """
    run_keys = [*_keys(layer), "level", "y", "first_x", "last_x"]
    piece = _piece(
        grid.west_edge("first_x", "level"), grid.west_edge("last_x + 1L", "level")
    )
    return (
        _find_edge_gaps(layer, level)
        .where(f"NOT {grid.is_overflow_cell('first_x', 'y', 'level')}")
        .selectExpr(*run_keys, "inside", f"{piece} AS piece")
        .where(f"{pieces.mean_width('piece')} > {shapes.ROUNDING_TOLERANCE}D")
        .groupBy(*run_keys)
        .agg(
            F.expr("bool_and(inside) AS is_core"),
            F.expr("bool_or(inside) AS reached"),
            F.expr("collect_list(IF(inside, piece, NULL)) AS pieces"),
        )
        .where("reached")
        .drop("reached")
    )


def cover(layer: DataFrame, level: grid.Level) -> DataFrame:
    """Return ``level, x, y, cell, is_core, pieces`` for each shape and each cell overlapping its interior.

    A core cell has a single piece, the cell itself.
    """
    whole_cell = f"""named_struct(
        'bottom', {grid.south_edge("y", "level")}, 'top', {grid.south_edge("y + 1L", "level")},
        'west_x', {grid.west_edge("x", "level")}, 'west_y', 0D, 'west_slope', 0D,
        'east_x', {grid.west_edge("x + 1L", "level")}, 'east_y', 0D, 'east_slope', 0D)"""
    by_cell = covered_runs(layer, level).selectExpr(
        "*", "explode(sequence(first_x, last_x)) AS x"
    )
    return by_cell.selectExpr(
        *_keys(layer),
        "level",
        "x",
        "y",
        f"{grid.cell_id('x', 'y', 'level')} AS cell",
        "is_core",
        f"IF(is_core, array({whole_cell}), pieces) AS pieces",
    )


def _keys(layer: DataFrame) -> list[str]:
    return [name for name in layer.columns if name not in ("shape", "level")]


def _find_edge_gaps(layer: DataFrame, level: grid.Level) -> DataFrame:
    """Return the regions between adjacent edges, with an ``inside`` flag. A null edge means the cell boundary."""
    strip_keys = [*_keys(layer), "level", "y"]
    edges = layer.selectExpr(*_keys(layer), f"{level} AS level", "shape").selectExpr(
        *_keys(layer), "level", f"inline({shapes.edges('shape')})"
    )
    cells = _aggregate_boundary_cells(walk_grid(edges), strip_keys)
    slices = _split_at_crossings(
        _split_into_slices(_split_into_tiers(cells, strip_keys), strip_keys), strip_keys
    )
    return slices.selectExpr(
        "*", "explode(sequence(0, size(walls))) AS gap"
    ).selectExpr(
        *strip_keys,
        "first_x",
        "last_x",
        "bottom",
        "top",
        "(walls_passed + gap) % 2 = 1 AS inside",
        "get(walls, gap - 1) AS west",
        "get(walls, gap) AS east",
    )


def _piece(cell_west: str, cell_east: str) -> str:
    edge_fields = (
        f"""'{edge}_x', coalesce({edge}.x1, {default_x}), '{edge}_y', coalesce({edge}.y1, 0D),
            '{edge}_slope', coalesce({edge}.slope, 0D)"""
        for edge, default_x in (("west", cell_west), ("east", cell_east))
    )
    return f"named_struct('bottom', bottom, 'top', top, {', '.join(edge_fields)})"


def _aggregate_boundary_cells(
    edge_cells: DataFrame, strip_keys: list[str]
) -> DataFrame:
    """Aggregate the edges and crossings in each cell that the shape's boundary touches.

    ``walls`` holds the edges with their latitude ranges in the cell. ``gates`` holds the latitudes at
    which the boundary crosses the cell's west side. ``rises`` counts the edges entering through the
    cell's south side, and ``rises_so_far`` is its running total from west to east.
    """

    def clipped_y_sql(end: str, other_end: str) -> str:
        # Match both endpoints exactly, so that adjacent cells compute the same shared point.
        interpolated = (
            f"y_in + (y_out - y_in) * ((clipped_{end} - x_in) / (x_out - x_in))"
        )
        return f"""CASE clipped_{end} WHEN x_{end} THEN y_{end}
            WHEN x_{other_end} THEN y_{other_end} ELSE least({interpolated}, y_out) END"""

    west = grid.extended_west_edge("x", "level")
    east = grid.extended_west_edge("x + 1L", "level")
    clipped = edge_cells.selectExpr(
        "*",
        f"{clamp('x_in', west, east)} AS clipped_in",
        f"{clamp('x_out', west, east)} AS clipped_out",
    )
    boundary = clipped.selectExpr(
        "*",
        f"{clipped_y_sql('in', 'out')} AS low",
        f"{clipped_y_sql('out', 'in')} AS high",
    ).selectExpr(
        *strip_keys,
        "x",
        "IF(low < high, struct(low, high, x1, y1, slope), NULL) AS wall",
        "CASE WHEN x > first_x THEN low WHEN x > last_x THEN high END AS gate",
        "IF(y1 < y_in AND x = first_x, 1L, 0L) AS rise",
    )
    window_spec = f"PARTITION BY {', '.join(strip_keys)} ORDER BY x"
    return (
        repartition_by_keys(boundary, strip_keys[0], "y")
        .groupBy(*strip_keys, "x")
        .agg(
            F.expr("collect_list(wall) AS walls"),
            F.expr("collect_list(gate) AS gates"),
            F.expr("sum(rise) AS rises"),
        )
        .selectExpr(
            "*",
            f"sum(rises) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS rises_so_far",
            f"lead(x) OVER ({window_spec}) AS next_x",
        )
    )


def _split_into_tiers(cells: DataFrame, strip_keys: list[str]) -> DataFrame:
    """Batch each cell's sorted slice latitudes (``cuts``) into tiers, each with the edges that overlap it."""
    y_bounds = f"array({grid.extended_south_edge('y', 'level')}, {grid.extended_south_edge('y + 1L', 'level')})"
    cuts = (
        f"sort_array(array_distinct(concat({y_bounds}, walls.low, walls.high, gates)))"
    )
    tier_top = f"cuts[least(tier + {SLICES_PER_TIER}, size(cuts) - 1)]"
    tiers = f"""transform(sequence(0, size(cuts) - 2, {SLICES_PER_TIER}), tier -> struct(
        tier AS tier,
        slice(cuts, tier + 1, {SLICES_PER_TIER + 1}) AS cuts,
        filter(walls, w -> w.high > cuts[tier] AND w.low < {tier_top}) AS walls))"""
    return cells.selectExpr("*", f"{cuts} AS cuts").selectExpr(
        *strip_keys, "x", "next_x", "rises", "rises_so_far", "gates", f"inline({tiers})"
    )


def _split_into_slices(tiers: DataFrame, strip_keys: list[str]) -> DataFrame:
    """Slice each boundary cell and append the run of interior cells east of it, if any.

    ``walls`` lists the edges spanning a slice, ordered west to east along its bottom. ``walls_passed`` is
    odd if the region west of the first edge is inside the shape. An interior run is a slice with no edges.
    """
    spanning_edges = _sort_edges_sql(
        "filter(walls, w -> w.low < top AND w.high >= top)", "cuts[i]", "top"
    )
    cell_slices = f"""transform(slice(cuts, 2, size(cuts)), (top, i) -> struct(
        x AS first_x, x AS last_x, cuts[i] AS bottom, top AS top,
        rises_so_far - rises + size(filter(gates, gate -> gate < top)) AS walls_passed,
        {spanning_edges} AS walls))"""
    interior_run = f"""array_repeat(struct(
        x + 1L AS first_x, next_x - 1L AS last_x,
        {grid.extended_south_edge("y", "level")} AS bottom, {grid.extended_south_edge("y + 1L", "level")} AS top,
        1L AS walls_passed, array() AS walls),
        IF(tier = 0 AND rises_so_far % 2 = 1 AND next_x > x + 1L, 1, 0))"""
    return tiers.selectExpr(
        *strip_keys, f"inline(concat({cell_slices}, {interior_run}))"
    )


def _split_at_crossings(slices: DataFrame, strip_keys: list[str]) -> DataFrame:
    """Split slices at the latitudes where their edges intersect, in the rare case that edge order changes."""
    bottom_gap = "(b.foot - a.foot)"
    intersection_y = f"least(bottom + (top - bottom) * {bottom_gap} / ({bottom_gap} + (a.head - b.head)), top)"
    crossings = f"""flatten(transform(walls, a ->
        transform(filter(walls, b -> a.foot < b.foot AND a.head > b.head), b -> {intersection_y})))"""
    mid_y = "(cuts[i] + cut) * 0.5D"
    subslices = let(
        "cuts",
        f"sort_array(array_union(array(bottom, top), {crossings}))",
        f"""transform(slice(cuts, 2, size(cuts)), (cut, i) ->
            struct(cuts[i] AS bottom, cut AS top, {_sort_edges_sql("walls", mid_y, "cut")} AS walls))""",
    )
    return slices.selectExpr(
        *strip_keys,
        "first_x",
        "last_x",
        "walls_passed",
        f"""inline(IF(size(walls) < 2 OR walls.head = sort_array(walls.head),
                      array(struct(bottom, top, walls)), {subslices}))""",
    )


def _sort_edges_sql(edges: str, bottom: str, top: str) -> str:
    """Return SQL that sorts edges by longitude at ``bottom`` then ``top``, added as ``foot`` and ``head``."""
    return f"""sort_array(transform({edges}, w -> struct(
        w.x1 + ({bottom} - w.y1) * w.slope AS foot, w.x1 + ({top} - w.y1) * w.slope AS head,
        w.x1 AS x1, w.y1 AS y1, w.slope AS slope)))"""
