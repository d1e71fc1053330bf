"""Detect self-intersecting shapes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import grid, shapes
from curbgrid.functions.scalars import clamp
from curbgrid.operators.segments import walk_grid

# Shapes with up to this many edges are checked pairwise within their row; larger ones are split by cell first.
MAX_BRUTE_FORCE_EDGES = 32
# Approximate cell size, as a multiple of the mean edge length.
EDGES_PER_CELL = 4


def self_crossing(layer: DataFrame) -> DataFrame:
    """Return the keys of shapes in which two edges cross at a point interior to both.

    ``layer`` has a well-formed ``shape``; its other columns are the keys. Edges that only touch or are
    collinear do not count as crossing. Each edge is compared only with the few in the same small cell,
    so cost is linear rather than quadratic in the number of edges.
    """
    keys = [name for name in layer.columns if name != "shape"]
    outlines = layer.selectExpr(
        *keys, f"explode(array({shapes.edges('shape')})) AS edges"
    )

    total_length = "aggregate(edges, 1e-12D, (sum, e) -> sum + abs(e.x2 - e.x1) + 2D * abs(e.y2 - e.y1))"
    level = f"int(log2(360D * size(edges) / ({EDGES_PER_CELL}D * {total_length})))"
    large_outlines = outlines.where(
        f"size(edges) > {MAX_BRUTE_FORCE_EDGES}"
    ).selectExpr(
        *keys,
        f"{clamp(level, str(grid.MIN_LEVEL), str(grid.MAX_LEVEL))} AS level",
        "edges",
    )
    by_cell = (
        walk_grid(large_outlines.selectExpr(*keys, "level", "inline(edges)"))
        .groupBy(*keys, "x", "y")
        .agg(F.expr("collect_list(struct(x1, y1, x2, y2)) AS edges"))
    )
    return (
        outlines.where(f"size(edges) <= {MAX_BRUTE_FORCE_EDGES}")
        .union(by_cell.select(*keys, "edges"))
        .selectExpr("*", "posexplode(edges) AS (i, a)")
        .selectExpr(*keys, "a", "explode(slice(edges, i + 2, size(edges))) AS b")
        .where(f"{_separates('a', 'b')} AND {_separates('b', 'a')}")
        .select(*keys)
        .distinct()
    )


def _separates(edge: str, other: str) -> str:
    """Return SQL testing whether ``other`` straddles the line through ``edge``, beyond rounding tolerance."""

    def orientation_sql(x: str, y: str) -> str:
        edge_dx = f"({edge}.x2 - {edge}.x1)"
        edge_dy = f"({edge}.y2 - {edge}.y1)"
        dx = f"({other}.{x} - {edge}.x1)"
        dy = f"({other}.{y} - {edge}.y1)"
        cross_product = f"({edge_dx} * {dy} - {edge_dy} * {dx})"
        tolerance = f"{shapes.ROUNDING_TOLERANCE}D * (abs({edge_dx}) + abs({edge_dy}) + abs({dx}) + abs({dy}))"
        return f"IF(abs({cross_product}) > {tolerance}, signum({cross_product}), 0D)"

    return f"{orientation_sql('x1', 'y1')} * {orientation_sql('x2', 'y2')} < 0D"
