"""SQL expressions for shape validation and planar measurements, in coordinate units."""

from curbgrid.functions.scalars import let

SHAPE_TYPE = "array<array<array<array<double>>>>"
MIN_RING_POSITIONS = 4
# Tolerance, in degrees, for the floating-point error of storing and computing coordinates as doubles.
ROUNDING_TOLERANCE = 1e-13


def positions(shape: str) -> str:
    """Flatten all rings into a single array of positions."""
    return f"flatten(flatten({shape}))"


def has_short_ring(shape: str) -> str:
    """Check whether any ring has too few positions to enclose an area."""
    return f"exists(flatten({shape}), ring -> size(ring) < {MIN_RING_POSITIONS})"


def has_open_ring(shape: str) -> str:
    """Check whether any ring's first and last positions differ."""
    return f"exists(flatten({shape}), ring -> get(ring, 0) != try_element_at(ring, -1))"


def is_well_formed(shape: str) -> str:
    """Check that the shape is non-empty and all rings are closed with enough positions; never null."""
    return f"""coalesce(size({shape}) > 0 AND forall({shape}, polygon -> size(polygon) > 0)
        AND NOT {has_short_ring(shape)} AND NOT {has_open_ring(shape)}, false)"""


def well_formed_or_null(shape: str) -> str:
    """Return the shape if it is well-formed, otherwise null."""
    return let("parsed", shape, f"IF({is_well_formed('parsed')}, parsed, NULL)")


def keep_well_formed(shape: str) -> str:
    """Build a SQL generator that yields the shape if it is well-formed and drops the row otherwise.

    A filter would be pushed below the projection that parses the shape, causing it to be parsed twice.
    """
    return f"explode(filter(array({shape}), parsed -> {is_well_formed('parsed')}))"


def edges(shape: str) -> str:
    """Return the edges of all rings as ``struct<x1, y1, x2, y2>``, in ring order."""
    return f"""flatten(transform(flatten({shape}), ring ->
        transform(slice(ring, 2, size(ring)), (p, i) ->
            named_struct('x1', ring[i][0], 'y1', ring[i][1], 'x2', p[0], 'y2', p[1]))))"""


def bounds(shape: str) -> str:
    """Return the bounding box as ``struct<min_x, min_y, max_x, max_y>``."""
    axes = f"""named_struct('xs', transform({positions(shape)}, p -> p[0]),
                            'ys', transform({positions(shape)}, p -> p[1]))"""
    bbox = """named_struct('min_x', array_min(axes.xs), 'min_y', array_min(axes.ys),
                          'max_x', array_max(axes.xs), 'max_y', array_max(axes.ys))"""
    return let("axes", axes, bbox)


def _total(values: str) -> str:
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def ring_area(ring: str) -> str:
    """Compute a ring's unsigned shoelace area, relative to its first position to preserve precision."""
    terms = f"""transform(slice({ring}, 2, size({ring})), (p, i) ->
        (({ring}[i][0] - {ring}[0][0]) + (p[0] - {ring}[0][0])) * (p[1] - {ring}[i][1]))"""
    return f"(abs({_total(terms)}) / 2D)"


def area(shape: str) -> str:
    """Compute the area of the exterior rings minus holes, regardless of winding order."""
    return _total(
        f"""flatten(transform({shape}, polygon ->
            transform(polygon, (ring, n) -> IF(n = 0, 1D, -1D) * {ring_area("ring")})))"""
    )


def perimeter(shape: str, x_scale: str = "1D", y_scale: str = "1D") -> str:
    """Compute the total length of all rings after scaling each axis."""
    edge_length = f"hypot((e.x2 - e.x1) * {x_scale}, (e.y2 - e.y1) * {y_scale})"
    return _total(f"transform({edges(shape)}, e -> {edge_length})")


def area_tolerance(shape: str) -> str:
    """Return the area that rounding error alone can produce for a shape with collinear positions."""
    return f"({perimeter(shape)} * {ROUNDING_TOLERANCE}D)"


def undirected_edges(shape: str) -> str:
    """Return the edges of non-zero length, normalized so that the smaller endpoint comes first."""
    return f"""transform(filter({edges(shape)}, e -> e.x1 != e.x2 OR e.y1 != e.y2), e ->
        least(e, named_struct('x1', e.x2, 'y1', e.y2, 'x2', e.x1, 'y2', e.y1)))"""


def contains_point(edge_list: str, x: str, y: str) -> str:
    """Run a point-in-polygon test using eastward ray casting and the even-odd rule.

    Each edge is evaluated from its lower endpoint, so a point on a boundary shared by two shapes
    belongs to exactly one of them.
    """
    return f"""(size(filter({edge_list}, e -> CASE
        WHEN e.y1 <= {y} AND {y} < e.y2
            THEN {x} < e.x1 + ({y} - e.y1) * ((e.x2 - e.x1) / (e.y2 - e.y1))
        WHEN e.y2 <= {y} AND {y} < e.y1
            THEN {x} < e.x2 + ({y} - e.y2) * ((e.x1 - e.x2) / (e.y1 - e.y2))
        ELSE false END)) % 2 = 1)"""
