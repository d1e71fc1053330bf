"""Spatial SQL functions. Geometries are passed as well-known text (WKT).

Invalid arguments, such as a line instead of a point or an unsupported grid level, produce null.
"""

from pyspark.sql import SparkSession

from curbgrid.functions import chips, geojson, grid, hexagons, pieces, shapes, wkt
from curbgrid.functions.scalars import let
from curbgrid.operators.tessellation import adaptive_level_sql

_X = wkt.point_x("point")
_Y = wkt.point_y("point")
_SHAPE = shapes.well_formed_or_null(wkt.to_shape("geom"))
_IS_VALID_LEVEL = f"level >= {grid.MIN_LEVEL} AND level <= {grid.MAX_LEVEL}"


def _if_valid_point(expr: str) -> str:
    return f"CASE WHEN {wkt.is_point('point')} THEN {expr} END"


def _if_valid_shape_and_level(expr: str) -> str:
    return let(
        "shape",
        _SHAPE,
        f"CASE WHEN shape IS NOT NULL AND {_IS_VALID_LEVEL} THEN {expr} END",
    )


def _contains_point(edges: str) -> str:
    return _if_valid_point(
        let(
            "at",
            f"struct({_X} AS x, {_Y} AS y)",
            shapes.contains_point(edges, "at.x", "at.y"),
        )
    )


# Maps each function's signature to its SQL body.
SQL_FUNCTIONS = {
    "st_point(x DOUBLE, y DOUBLE) RETURNS STRING": wkt.point("x", "y"),
    "st_x(point STRING) RETURNS DOUBLE": _if_valid_point(_X),
    "st_y(point STRING) RETURNS DOUBLE": _if_valid_point(_Y),
    "st_makeline(points ARRAY<STRING>) RETURNS STRING": wkt.line_from_points("points"),
    "st_geomfromgeojson(text STRING) RETURNS STRING": let(
        "given", geojson.parse_geometry("text"), geojson.to_wkt("given")
    ),
    "st_astext(geom STRING) RETURNS STRING": "geom",
    "st_aswkt(geom STRING) RETURNS STRING": "geom",
    "st_area(geom STRING) RETURNS DOUBLE": shapes.area(_SHAPE),
    "st_length(geom STRING) RETURNS DOUBLE": shapes.perimeter(
        f"coalesce({_SHAPE}, {wkt.line_to_shape('geom')})"
    ),
    "st_contains(geom STRING, point STRING) RETURNS BOOLEAN": _contains_point(
        shapes.edges(_SHAPE)
    ),
    "grid_cell(point STRING, level INT) RETURNS BIGINT": _if_valid_point(
        f"CASE WHEN {_IS_VALID_LEVEL} THEN {grid.point_cell(_X, _Y, 'level')} END"
    ),
    "grid_level(geom STRING, level INT) RETURNS INT": _if_valid_shape_and_level(
        adaptive_level_sql("level")
    ),
    f"grid_chips(geom STRING, level INT) RETURNS TABLE ({chips.CHIP_COLUMNS})": (
        f"SELECT inline({_if_valid_shape_and_level(chips.split('shape', 'level'))})"
    ),
    f"chip_contains(edges {chips.EDGES_TYPE}, point STRING) RETURNS BOOLEAN": _contains_point(
        "edges"
    ),
    f"piece_contains(piece {pieces.TRAPEZOID_TYPE}, point STRING) RETURNS BOOLEAN": _if_valid_point(
        pieces.contains("piece", _X, _Y)
    ),
    "h3_cell(point STRING, resolution INT) RETURNS BIGINT": (
        f"h3_locate({_if_valid_point(_X)}, {_Y}, resolution).id"
    ),
}


def register(spark: SparkSession) -> None:
    """Register ``SQL_FUNCTIONS`` for this session. Spark inlines them into the queries that call them."""
    spark.udf.register("h3_locate", hexagons.make_point_to_hexagon_udf())
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
