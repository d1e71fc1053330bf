"""Square-grid traversal for line segments, producing one row per segment and cell."""

import sys
from typing import NamedTuple

from pyspark.sql import DataFrame

from curbgrid.functions import grid
from curbgrid.functions.scalars import clamp

ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")


class Box(NamedTuple):
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


WORLD = Box(-180.0, -90.0, 180.0, 90.0)
PLANE = Box(
    -sys.float_info.max, -sys.float_info.max, sys.float_info.max, sys.float_info.max
)


def estimated_cell_count_sql(level: int, bbox: Box) -> str:
    """Return SQL that estimates how many rows ``walk_grid`` produces for a segment."""
    west, south, east, north = (f"{bound!r}D" for bound in bbox)
    x_span = f"abs({clamp('x2', west, east)} - {clamp('x1', west, east)})"
    y_span = f"abs({clamp('y2', south, north)} - {clamp('y1', south, north)})"
    return f"""(1D + least({x_span}, {2 * grid.X_EXTENT}D) / {grid.cell_width(level)}
        + least({y_span}, {2 * grid.Y_EXTENT}D) / {grid.cell_height(level)})"""


def walk_grid(segments: DataFrame, bbox: Box = PLANE) -> DataFrame:
    """Explode each segment into the grid cells it passes through.

    ``segments`` has endpoints ``x1, y1, x2, y2`` and a grid ``level``; other columns are preserved.
    Endpoints are swapped where needed so that ``y1 <= y2``. Added columns:

    - ``slope``: degrees east per degree north, 0 for a horizontal segment;
    - ``x``, ``y``: the cell coordinates;
    - ``x_in, y_in, x_out, y_out``: where the segment enters and exits the grid row;
    - ``first_x``, ``last_x``: the grid columns of those two points.

    Cost scales with segment length, not bounding-box area. Grid rows outside ``bbox`` are skipped,
    and anything west or east of it is clamped to a single grid column on that side.
    """
    passthrough_columns = [
        name for name in segments.columns if name not in ENDPOINT_COLUMNS
    ]
    west, south, east, north = (f"{bound!r}D" for bound in bbox)

    def row_index_sql(latitude: str) -> str:
        clamped = clamp(
            clamp(latitude, south, north),
            f"-{grid.Y_EXTENT}D - _height",
            f"{grid.Y_EXTENT}D",
        )
        return f"floor({clamped} / _height) + _half"

    def column_index_sql(longitude: str) -> str:
        clamped = clamp(longitude, f"{west} - _width", f"{east} + _width")
        return f"floor({clamp(clamped, f'-{grid.X_EXTENT}D - _width', f'{grid.X_EXTENT}D')} / _width) + _half"

    oriented = segments.where(
        f"greatest(y1, y2) >= {south} AND least(y1, y2) <= {north}"
    ).selectExpr(
        *passthrough_columns,
        "IF(y1 <= y2, x1, x2) AS x1",
        "least(y1, y2) AS y1",
        "IF(y1 <= y2, x2, x1) AS x2",
        "greatest(y1, y2) AS y2",
        "IF(y1 = y2, 0D, (x2 - x1) / (y2 - y1)) AS slope",
        f"{grid.cell_width('level')} AS _width",
        f"{grid.cell_height('level')} AS _height",
        f"{grid.cells_per_side('level - 1')} AS _half",
    )
    by_row = oriented.selectExpr(
        "*", f"explode(sequence({row_index_sql('y1')}, {row_index_sql('y2')})) AS y"
    ).selectExpr(
        *passthrough_columns,
        *ENDPOINT_COLUMNS,
        "slope",
        "y",
        f"greatest(y1, {grid.extend_outer_edge('y * _height - 90D', grid.Y_EXTENT)}) AS y_in",
        f"least(y2, {grid.extend_outer_edge('(y + 1L) * _height - 90D', grid.Y_EXTENT)}) AS y_out",
        "x1 + (y_in - y1) * slope AS x_in",
        "IF(y_out = y2, x2, x1 + (y_out - y1) * slope) AS x_out",
        f"{column_index_sql('x_in')} AS first_x",
        f"{column_index_sql('x_out')} AS last_x",
    )
    return by_row.selectExpr("*", "explode(sequence(first_x, last_x)) AS x")
