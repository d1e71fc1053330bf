"""Dissolve the pieces of each chip into standard polygons for export to other spatial tools.

Spark tessellates the shapes and groups the few pieces of each chip. Most chips are a single stack of
pieces, whose ring has a closed form. Tracing boundaries around concavities, holes and islands is the only
step that built-in functions can't express, so it runs as an Arrow UDF.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbgrid.functions.pieces import is_stack, stack_to_shape
from curbgrid.functions.shapes import ROUNDING_TOLERANCE, SHAPE_TYPE

_Position = tuple[float, float]
_Ring = list[_Position]
_ARROW_SHAPE = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))


class _Edge(NamedTuple):
    x: float
    y: float
    slope: float

    def at(self, latitude: float) -> float:
        return self.x + (latitude - self.y) * self.slope


class _Piece(NamedTuple):
    bottom: float
    top: float
    west: _Edge
    east: _Edge


def with_outlines(chips: DataFrame) -> DataFrame:
    """Add ``shape``, the union of each row's ``pieces``, and ``is_traced``, true if built by the UDF."""
    traced = outline("IF(is_traced, pieces, NULL)")
    return (
        chips.withColumn("pieces", F.sort_array("pieces"))
        .withColumn("is_traced", ~F.expr(is_stack("pieces")))
        .withColumn(
            "shape",
            F.when(F.col("is_traced"), traced).otherwise(
                F.expr(stack_to_shape("pieces"))
            ),
        )
    )


def outline(pieces: str) -> Column:
    """Dissolve an array of pieces into a shape with counter-clockwise exterior rings."""
    return F.arrow_udf(_build_outlines, SHAPE_TYPE)(F.expr(pieces))


def common_outline(pairs: str) -> Column:
    """Intersect each pair in an array of ``struct<piece, other_piece>`` and dissolve into one shape."""
    return F.arrow_udf(_build_common_outlines, SHAPE_TYPE)(F.expr(pairs))


def _build_outlines(chips: pa.Array) -> pa.Array:
    return _build_shapes(chips, ([piece] for piece in _pieces(chips.flatten())))


def _build_common_outlines(chips: pa.Array) -> pa.Array:
    return _build_shapes(
        chips, map(_intersect_pieces, *map(_pieces, chips.flatten().flatten()))
    )


def _build_shapes(
    chips: pa.Array, piece_groups: Iterator[Iterable[_Piece]]
) -> pa.Array:
    """Build one shape per chip, given one group of pieces per element of the flattened ``chips``."""
    sizes = chips.value_lengths().to_pylist()
    shapes = [
        None if n is None else _build_polygons(chain(*islice(piece_groups, n)))
        for n in sizes
    ]
    return pa.array(shapes, _ARROW_SHAPE)


def _pieces(structs: pa.StructArray) -> Iterator[_Piece]:
    def read_field(name: str) -> list[float]:
        return structs.field(name).to_numpy().tolist()

    def read_edges(side: str) -> Iterator[_Edge]:
        lines = zip(
            read_field(f"{side}_x"),
            read_field(f"{side}_y"),
            read_field(f"{side}_slope"),
            strict=True,
        )
        return (_Edge(x, y if slope else 0.0, slope) for x, y, slope in lines)

    return map(
        _Piece,
        read_field("bottom"),
        read_field("top"),
        read_edges("west"),
        read_edges("east"),
    )


def _intersect_pieces(a: _Piece, b: _Piece) -> Iterator[_Piece]:
    """Yield the intersection of two pieces, split at the latitudes where their edges cross."""
    bottom = max(a.bottom, b.bottom)
    top = min(a.top, b.top)
    split_latitudes = {bottom, top}
    for edge_a, edge_b in product((a.west, a.east), (b.west, b.east)):
        if edge_a.slope != edge_b.slope:
            dx = edge_b.x - edge_a.x + (edge_a.y - edge_b.y) * edge_b.slope
            split_latitudes.add(
                min(max(edge_a.y + dx / (edge_a.slope - edge_b.slope), bottom), top)
            )
    for low, high in pairwise(sorted(split_latitudes)):
        mid_y = (low + high) / 2
        west_x, west = max((edge.at(mid_y), edge) for edge in (a.west, b.west))
        east_x, east = min((edge.at(mid_y), edge) for edge in (a.east, b.east))
        if east_x - west_x > ROUNDING_TOLERANCE:
            yield _Piece(low, high, west, east)


def _build_polygons(pieces: Iterable[_Piece]) -> list[list[_Ring]]:
    rings = sorted(
        (_signed_area(ring), ring)
        for ring in _trace_rings(_find_boundary_edges(pieces))
    )
    polygons = [[ring] for area, ring in rings if area > 0]
    for hole in (ring for area, ring in rings if area < 0):
        (x1, y1), (x2, y2) = hole[:2]
        enclosing_by_area = (
            p
            for p in polygons
            if _ring_contains_point(p[0], (x1 + x2) / 2, (y1 + y2) / 2)
        )
        next(enclosing_by_area, []).append(hole)
    return polygons[::-1]


def _find_boundary_edges(pieces: Iterable[_Piece]) -> list[tuple[_Position, _Position]]:
    """Return the edges not shared between pieces, oriented with the interior on their left."""
    deltas_by_edge = defaultdict(lambda: defaultdict(int))
    for piece in pieces:
        for edge, direction in ((piece.east, 1), (piece.west, -1)):
            deltas_by_edge[edge][piece.bottom] += direction
            deltas_by_edge[edge][piece.top] -= direction
    spans = [
        (edge, *ends)
        for edge, deltas in deltas_by_edge.items()
        for ends in _nonzero_intervals(deltas)
    ]
    vertices = _snap_vertices((edge, y) for edge, *ends in spans for y in ends)
    boundary_edges = [
        (vertices[edge, start], vertices[edge, end]) for edge, start, end in spans
    ]

    deltas_by_latitude = defaultdict(lambda: defaultdict(int))
    for (x1, y1), (x2, y2) in boundary_edges:
        deltas_by_latitude[y1][x1] -= 1
        deltas_by_latitude[y2][x2] += 1
    for y, deltas in deltas_by_latitude.items():
        boundary_edges += [
            ((start, y), (end, y)) for start, end in _nonzero_intervals(deltas)
        ]
    return boundary_edges


def _nonzero_intervals(deltas: dict[float, int]) -> Iterator[tuple[float, float]]:
    """Yield the intervals where the running sum of ``deltas`` is nonzero, oriented by its sign."""
    total = 0
    for low, high in pairwise(
        sorted(position for position, delta in deltas.items() if delta)
    ):
        total += deltas[low]
        yield from [(low, high) if total > 0 else (high, low)] * abs(total)


def _snap_vertices(
    endpoints: Iterable[tuple[_Edge, float]],
) -> dict[tuple[_Edge, float], _Position]:
    """Map edge endpoints to vertices, snapping those within rounding error to the most vertical edge."""
    xs_by_latitude, vertices = defaultdict(list), {}
    for edge, y in sorted(
        set(endpoints), key=lambda endpoint: (abs(endpoint[0].slope), endpoint)
    ):
        x, tolerance = edge.at(y), ROUNDING_TOLERANCE * (1 + abs(edge.slope))
        x = next(
            (seen_x for seen_x in xs_by_latitude[y] if abs(seen_x - x) <= tolerance), x
        )
        xs_by_latitude[y].append(x)
        vertices[edge, y] = (x, y)
    return vertices


def _trace_rings(edges: list[tuple[_Position, _Position]]) -> Iterator[_Ring]:
    """Trace directed edges into closed rings, taking the leftmost turn where rings touch."""
    adjacency = defaultdict(list)
    for start, end in sorted(edges):
        adjacency[start].append(end)
    for start in list(adjacency):
        path, path_index = [start], {start: 0}
        while targets := adjacency[path[-1]]:
            vertex = (
                max(targets, key=lambda end: _turn_angle(*path[-2:], end))
                if path[1:2]
                else targets[0]
            )
            targets.remove(vertex)
            if vertex in path_index:
                yield [*path[path_index[vertex] :], vertex]
                while path[-1] != vertex:
                    del path_index[path.pop()]
            else:
                path_index[vertex] = len(path)
                path.append(vertex)


def _turn_angle(a: _Position, b: _Position, c: _Position) -> float:
    ux = b[0] - a[0]
    uy = b[1] - a[1]
    vx = c[0] - b[0]
    vy = c[1] - b[1]
    return math.atan2(ux * vy - uy * vx, ux * vx + uy * vy)


def _signed_area(ring: _Ring) -> float:
    origin = ring[0][0]
    return (
        sum(
            (x1 - origin + x2 - origin) * (y2 - y1)
            for (x1, y1), (x2, y2) in pairwise(ring)
        )
        / 2
    )


def _ring_contains_point(ring: _Ring, x: float, y: float) -> bool:
    crossings = sum(
        (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for (x1, y1), (x2, y2) in pairwise(ring)
    )
    return crossings % 2 == 1
