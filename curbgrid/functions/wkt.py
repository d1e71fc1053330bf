"""SQL expressions for parsing and formatting well-known text (WKT)."""

from curbgrid.functions.scalars import format_fixed_decimals, is_finite, let
from curbgrid.functions.shapes import positions

_NUMBER_PATTERN = r"[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[-+]?+[0-9]++)?+"


def _list_pattern(item_pattern: str) -> str:
    # Possessive quantifiers keep the regex engine from recursing once per position.
    return rf"\(\s*+{item_pattern}\s*+(?:,\s*+{item_pattern}\s*+)*+\)"


_POLYGON_BODY_PATTERN = _list_pattern(
    _list_pattern(rf"{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}")
)
_POLYGONAL_WKT_PATTERN = rf"(?i)\A\s*+(?:POLYGON\s*+{_POLYGON_BODY_PATTERN}|MULTIPOLYGON\s*+{_list_pattern(_POLYGON_BODY_PATTERN)})\s*+\z"


def point(x: str, y: str) -> str:
    """Format ``POINT (x y)`` with six decimal places; null unless both coordinates are finite."""
    return f"concat('POINT (', {format_fixed_decimals(x, y)}, ')')"


def is_point(text: str) -> str:
    """Check whether the text is a 2D WKT point, a precondition of the other point functions."""
    return rf"({text} RLIKE r'(?i)\A\s*+POINT\s*+\( *+{_NUMBER_PATTERN} ++{_NUMBER_PATTERN} *+\)\s*+\z')"


def _point_body(text: str) -> str:
    return f"trim(substring_index(substring_index({text}, '(', -1), ')', 1))"


def point_x(text: str) -> str:
    """Extract the longitude of a WKT point."""
    return f"try_cast(substring_index({_point_body(text)}, ' ', 1) AS DOUBLE)"


def point_y(text: str) -> str:
    """Extract the latitude of a WKT point."""
    return f"try_cast(substring_index({_point_body(text)}, ' ', -1) AS DOUBLE)"


def make_line(start: str, end: str) -> str:
    """Build a ``LINESTRING`` between two WKT points; null if either is null."""
    return (
        f"concat('LINESTRING (', {_point_body(start)}, ', ', {_point_body(end)}, ')')"
    )


def line_from_points(points: str) -> str:
    """Build a ``LINESTRING`` from an array of two or more WKT points; null if any is invalid."""
    body = _format_list(points, "vertex", _point_body("vertex"))
    return f"""CASE WHEN size({points}) > 1 AND forall({points}, vertex -> {is_point("vertex")})
        THEN concat('LINESTRING ', {body}) END"""


def _format_list(items: str, item_var: str, item_expr: str) -> str:
    return f"concat('(', array_join(transform({items}, {item_var} -> {item_expr}), ', '), ')')"


def format_positions(ring: str, decimals: int = 6) -> str:
    """Format an array of positions as ``(x y, x y, ...)``."""
    return _format_list(
        ring, "p", format_fixed_decimals("p[0]", "p[1]", decimals=decimals)
    )


def from_shape(shape: str, multi: str, decimals: int = 6) -> str:
    """A shape as ``MULTIPOLYGON`` text where ``multi`` holds, else as ``POLYGON`` text."""
    polygon = _format_list("polygon", "ring", format_positions("ring", decimals))
    return f"""concat(IF({multi}, 'MULTIPOLYGON (', 'POLYGON '),
        array_join(transform({shape}, polygon -> {polygon}), ', '), IF({multi}, ')', ''))"""


def line_to_shape(text: str) -> str:
    """Parse a ``LINESTRING`` into a shape with one open ring for measurement; null for other input."""
    positions_text = rf"regexp_extract({text}, r'(?is)\A\s*+LINESTRING(.*)', 1)"
    return to_shape(f"concat('POLYGON (', {positions_text}, ')')")


def is_multi(text: str) -> str:
    """True if the text starts as a ``MULTIPOLYGON``."""
    return rf"({text} RLIKE r'(?i)\A\s*+MULTIPOLYGON')"


def is_empty_polygon(text: str) -> str:
    """True for ``POLYGON EMPTY`` and ``MULTIPOLYGON EMPTY``."""
    return rf"({text} RLIKE r'(?i)\A\s*+(?:MULTI)?POLYGON\s++EMPTY\s*+\z')"


def to_shape(text: str) -> str:
    """Parse complete 2D (multi)polygon WKT into a shape, ignoring case and spacing; otherwise null.

    Rings are not validated; use ``shapes.is_well_formed`` to check them.
    """
    normalized = (
        rf"regexp_replace(regexp_replace({text}, r'\s++', ' '), r' ?([(),]) ?', '$1')"
    )
    body = rf"trim(BOTH '()' FROM regexp_replace({normalized}, r'\A[^(]*+', ''))"
    parsed = rf"""transform(split({body}, r'\)\),\(\('), polygon ->
        transform(split(polygon, r'\),\('), ring ->
            transform(split(ring, ','), p ->
                array(double(substring_index(p, ' ', 1)), double(substring_index(p, ' ', -1))))))"""
    all_finite = (
        f"forall(flatten({positions('numbers')}), number -> {is_finite('number')})"
    )
    finite_shape = let("numbers", parsed, f"IF({all_finite}, numbers, NULL)")
    return f"CASE WHEN {text} RLIKE r'{_POLYGONAL_WKT_PATTERN}' THEN {finite_shape} END"
