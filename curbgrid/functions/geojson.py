"""Parse and serialise GeoJSON geometries.

A *geometry* is a ``struct<type: string, coordinates: string>``. The coordinates remain a JSON string until
the type is known, since Polygon and MultiPolygon have different nesting depths and no common array type.
"""

from curbgrid.functions import shapes, wkt
from curbgrid.functions.scalars import is_finite, let

GEOMETRY_TYPE = "struct<type: string, coordinates: string>"
# Spark's JSON reader accepts these two non-standard extensions by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_geometry(json_text: str) -> str:
    """Parse a GeoJSON geometry string into a geometry struct."""
    return f"from_json({json_text}, '{GEOMETRY_TYPE}')"


def _multipolygon_coordinates(geometry: str) -> str:
    """Parse the coordinates of any supported geometry type, normalised to MultiPolygon nesting depth."""
    depth = f"""CASE {geometry}.type WHEN 'MultiPolygon' THEN 0 WHEN 'Polygon' THEN 1
        WHEN 'LineString' THEN 2 WHEN 'Point' THEN 3 END"""
    json_text = (
        f"concat(repeat('[', {depth}), {geometry}.coordinates, repeat(']', {depth}))"
    )
    all_finite = f"forall({shapes.positions('numbers')}, p -> {is_finite('get(p, 0)', 'get(p, 1)')})"
    return let(
        "numbers",
        f"from_json({json_text}, '{shapes.SHAPE_TYPE}')",
        f"IF({all_finite}, numbers, NULL)",
    )


def to_shape(geometry: str) -> str:
    """Convert a Polygon or MultiPolygon to a shape; null for other types or invalid coordinates."""
    return f"CASE WHEN {geometry}.type IN ('Polygon', 'MultiPolygon') THEN {_multipolygon_coordinates(geometry)} END"


def to_wkt(geometry: str) -> str:
    """Convert a geometry to WKT of the same type; null if it is empty, malformed or unsupported."""
    wkt_expr = f"""CASE
        WHEN {geometry}.type IN ('Point', 'LineString') THEN IF(size(nested[0][0]) > 0,
            concat(upper({geometry}.type), ' ', {wkt.format_positions("nested[0][0]")}), NULL)
        WHEN {shapes.is_well_formed("nested")}
            THEN {wkt.from_shape("nested", f"{geometry}.type = 'MultiPolygon'")} END"""
    return let("nested", _multipolygon_coordinates(geometry), wkt_expr)


def to_feature_json(properties: str, geometry: str) -> str:
    """Serialise a GeoJSON Feature to a single line, preserving the source's number format for coordinates."""
    return rf"""concat(
        '{{"type":"Feature","properties":', to_json({properties}, map('ignoreNullFields', 'false')),
        ',"geometry":{{"type":"', {geometry}.type,
        '","coordinates":', regexp_replace({geometry}.coordinates, r'\s++', ''), '}}}}')"""
