"""SQL expressions for the trapezoids (*pieces*) produced by tessellating shapes.

A trapezoid is a flat struct. It spans latitudes ``bottom`` (inclusive) to ``top`` (exclusive),
between its ``west`` edge (inclusive) and its ``east`` edge (exclusive). An edge is the line through
(``<edge>_x``, ``<edge>_y``) with a slope of ``<edge>_slope`` degrees east per degree north. Edges
retain the parameters of the source polygon edge, so containment tests do not depend on the grid.

Only the stack expressions iterate over arrays, so trapezoid joins stay within whole-stage code
generation.
"""

from itertools import product

from curbgrid.functions.shapes import ROUNDING_TOLERANCE

TRAPEZOID_TYPE = """struct<bottom: double, top: double,
    west_x: double, west_y: double, west_slope: double,
    east_x: double, east_y: double, east_slope: double>"""


def edge_x_at(trapezoid: str, edge: str, y: str) -> str:
    """Return the longitude of the trapezoid's ``'west'`` or ``'east'`` edge at latitude ``y``."""
    return f"({trapezoid}.{edge}_x + ({y} - {trapezoid}.{edge}_y) * {trapezoid}.{edge}_slope)"


def contains(trapezoid: str, x: str, y: str) -> str:
    """Check whether the trapezoid contains the point."""
    return (
        f"({y} >= {trapezoid}.bottom AND {y} < {trapezoid}.top"
        f" AND {x} >= {edge_x_at(trapezoid, 'west', y)} AND {x} < {edge_x_at(trapezoid, 'east', y)})"
    )


def is_stack(trapezoids: str) -> str:
    """Check whether each trapezoid in an array sorted south to north adjoins the previous one's top."""
    widths = ", ".join(
        _edge_offset(a, "east", b, "west", "_p.bottom")
        for a, b in product(("_p", "_q"), repeat=2)
    )
    upper, lower = (
        f"slice({trapezoids}, {start}, size({trapezoids}) - 1)" for start in (2, 1)
    )
    adjacent = f"zip_with({upper}, {lower}, (_p, _q) -> _p.bottom = _q.top AND least({widths}) > {ROUNDING_TOLERANCE}D)"
    return f"(NOT array_contains({adjacent}, false))"


def stack_to_shape(stack: str) -> str:
    """Convert a stack of trapezoids to a shape with a single counterclockwise ring.

    An edge shared by several trapezoids becomes one segment, and coincident vertices are merged.
    """
    below = f"get({stack}, _n - 1)"
    above = f"get({stack}, _n + 1)"

    def build_vertex(edge: str, y_bound: str, neighbour: str, is_turn: str) -> str:
        has_width = f"{_edge_offset('_p', 'east', '_p', 'west', f'_p.{y_bound}')} > {ROUNDING_TOLERANCE}D"
        is_required = f"IF({neighbour} IS NULL, {has_width if edge == 'east' else 'true'}, {is_turn})"
        return f"IF({is_required}, array(array({edge_x_at('_p', edge, f'_p.{y_bound}')}, _p.{y_bound})), array())"

    def trace_upward(edge: str) -> str:
        has_offset = f"abs({_edge_offset('_p', edge, below, edge, '_p.bottom')}) > {ROUNDING_TOLERANCE}D"
        edge_changes = " OR ".join(
            f"_p.{edge}_{field} != {above}.{edge}_{field}"
            for field in ("x", "y", "slope")
        )
        vertices = f"concat({build_vertex(edge, 'bottom', below, has_offset)}, {build_vertex(edge, 'top', above, edge_changes)})"
        return f"flatten(transform({stack}, (_p, _n) -> {vertices}))"

    start = f"array({edge_x_at(f'{stack}[0]', 'west', f'{stack}[0].bottom')}, {stack}[0].bottom)"
    return f"array(array(concat(array({start}), {trace_upward('east')}, reverse({trace_upward('west')}))))"


def _edge_offset(trapezoid: str, edge: str, other: str, other_edge: str, y: str) -> str:
    """Return one edge's eastward offset from another, subtracting large terms first for precision."""
    return (
        f"(({trapezoid}.{edge}_x - {other}.{other_edge}_x)"
        f" + ({y} - {trapezoid}.{edge}_y) * {trapezoid}.{edge}_slope"
        f" - ({y} - {other}.{other_edge}_y) * {other}.{other_edge}_slope)"
    )


def mean_width(trapezoid: str) -> str:
    """Return the mean of the trapezoid's bottom and top widths."""
    widths = (
        _edge_offset(trapezoid, "east", trapezoid, "west", f"{trapezoid}.{y}")
        for y in ("bottom", "top")
    )
    return f"(({' + '.join(widths)}) * 0.5D)"


def area(trapezoid: str) -> str:
    """Return the trapezoid's area in square degrees."""
    return f"({mean_width(trapezoid)} * ({trapezoid}.top - {trapezoid}.bottom))"


def _common_y_range(a: str, b: str) -> tuple[str, str]:
    return f"greatest({a}.bottom, {b}.bottom)", f"least({a}.top, {b}.top)"


def overlaps(a: str, b: str) -> str:
    """Check whether two trapezoids share a latitude range and overlap in longitude within it."""
    bottom, top = _common_y_range(a, b)
    x_overlap_checks = (
        f"({_edge_offset(p, 'east', q, 'west', bottom)} > 0D OR {_edge_offset(p, 'east', q, 'west', top)} > 0D)"
        for p, q in ((a, b), (b, a))
    )
    return f"({a}.bottom < {b}.top AND {b}.bottom < {a}.top AND {' AND '.join(x_overlap_checks)})"


def intersection_area(a: str, b: str) -> str:
    """Return the intersection area of two trapezoids whose latitude ranges overlap.

    Two intervals overlap by (|e1 - w2| + |w1 - e2| - |w1 - w2| - |e1 - e2|) / 2. Every term is the
    absolute value of a linear function of latitude, whose mean has a closed form.
    """
    bottom, top = _common_y_range(a, b)

    def mean_distance(edge_a: str, edge_b: str) -> str:
        dx_bottom = _edge_offset(a, edge_a, b, edge_b, bottom)
        dx_top = _edge_offset(a, edge_a, b, edge_b, top)
        abs_sum = f"(abs({dx_bottom}) + abs({dx_top}))"
        return f"({abs_sum} * 0.5D + least({dx_bottom} * {dx_top}, 0D) / greatest({abs_sum}, 1e-300D))"

    return f"""(({top} - {bottom}) * 0.5D * (
        {mean_distance("east", "west")} + {mean_distance("west", "east")}
        - {mean_distance("west", "west")} - {mean_distance("east", "east")}))"""


def intersects_segment(
    trapezoid: str, x1: str, y1: str, x2: str, y2: str, slope: str
) -> str:
    """Check whether a segment, given lower endpoint first, intersects the trapezoid.

    Once clipped to the trapezoid's latitude range, the segment is disjoint only if both endpoints
    lie outside the same edge.
    """
    min_y = f"greatest({y1}, {trapezoid}.bottom)"
    max_y = f"least({y2}, {trapezoid}.top)"
    endpoints = [
        (f"({x1} + ({min_y} - {y1}) * {slope})", min_y),
        (f"({x2} + ({max_y} - {y2}) * {slope})", max_y),
    ]
    inside_west = " OR ".join(
        f"{x} >= {edge_x_at(trapezoid, 'west', y)}" for x, y in endpoints
    )
    inside_east = " OR ".join(
        f"{x} < {edge_x_at(trapezoid, 'east', y)}" for x, y in endpoints
    )
    return f"({y1} < {trapezoid}.top AND {y2} >= {trapezoid}.bottom AND ({inside_west}) AND ({inside_east}))"
