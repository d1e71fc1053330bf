"""Slow, simple reference geometry using exact fractions, for validating the Spark jobs."""

import math
import random
import re
import struct
from fractions import Fraction
from itertools import combinations, pairwise

from curbgrid.functions.shapes import SHAPE_TYPE
from tests.frames import create_df


def ring(*positions) -> list:
    """Build a closed ring from the given positions."""
    return [[float(x), float(y)] for x, y in (*positions, positions[0])]


def box(west, south, east, north) -> list:
    return ring((west, south), (east, south), (east, north), (west, north))


def cell_box(level: int, x: int, y: int) -> list:
    width, height = 360 / 2**level, 180 / 2**level
    return [
        [
            box(
                x * width - 180,
                y * height - 90,
                (x + 1) * width - 180,
                (y + 1) * height - 90,
            )
        ]
    ]


def point_to_cell(level: int, x: float, y: float) -> tuple[int, int]:
    return math.floor((x + 180) * 2**level / 360), math.floor((y + 90) * 2**level / 180)


def bounding_box_cells(shape: list, level: int) -> list[tuple[int, int]]:
    xs, ys = zip(
        *(point_to_cell(level, *start) for start, _ in edges(shape)), strict=True
    )
    return [
        (x, y) for x in range(min(xs), max(xs) + 1) for y in range(min(ys), max(ys) + 1)
    ]


def edges(shape: list) -> list:
    return [
        edge
        for polygon in shape
        for positions in polygon
        for edge in pairwise(positions)
    ]


def contains(shape: list, x: float, y: float) -> bool:
    """Test whether the shape contains a point, using ray casting with the even-odd rule."""
    upward_edges = (sorted(edge, key=lambda vertex: vertex[1]) for edge in edges(shape))
    crossings = [
        y1 <= y < y2 and x < x1 + (y - y1) * ((x2 - x1) / (y2 - y1))
        for (x1, y1), (x2, y2) in upward_edges
    ]
    return sum(crossings) % 2 == 1


def shoelace(shape: list) -> float:
    """Compute the area of the outer rings minus the holes, using the shoelace formula."""

    def ring_area(positions: list) -> Fraction:
        vertices = [(Fraction(x), Fraction(y)) for x, y in positions]
        return (
            abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(vertices))) / 2
        )

    return float(
        sum(ring_area(outer) - sum(map(ring_area, holes)) for outer, *holes in shape)
    )


def intersection_area(*shapes: list) -> Fraction:
    """Compute the intersection area of all shapes under the even-odd rule, with a west-to-east sweep line."""
    west = max(min(start[0] for start, _ in edges(shape)) for shape in shapes)
    east = min(max(start[0] for start, _ in edges(shape)) for shape in shapes)
    segments = []
    for shape_id, shape in enumerate(shapes):
        for start, end in map(sorted, edges(shape)):
            if start[0] < end[0] and start[0] < east and end[0] > west:
                x1, y1, x2, y2 = map(Fraction, (*start, *end))
                slope = (y2 - y1) / (x2 - x1)
                segments.append((x1, x2, slope, y1 - slope * x1, shape_id))
    event_xs = {x for segment in segments for x in segment[:2]}
    for a, b in combinations(segments, 2):
        if a[0] < b[1] and b[0] < a[1] and a[2] != b[2]:
            event_xs.add(
                min(max((b[3] - a[3]) / (a[2] - b[2]), a[0], b[0]), a[1], b[1])
            )
    area = Fraction(0)
    for left, right in pairwise(sorted(event_xs)):
        mid_x, active_shapes = (left + right) / 2, set()
        crossings = sorted(
            (slope * mid_x + intercept, i)
            for x1, x2, slope, intercept, i in segments
            if x1 < mid_x < x2
        )
        for (low, shape_id), (high, _) in pairwise(crossings):
            active_shapes ^= {shape_id}
            if len(active_shapes) == len(shapes):
                area += (high - low) * (right - left)
    return area


def metres(a, b) -> float:
    """Return the great-circle distance in metres between two (longitude, latitude) points."""
    x1, y1, x2, y2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((y2 - y1) / 2) ** 2
        + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine)))


def to_wkt(shape: list, multi: bool = False) -> str:
    def format_list(items) -> str:
        return f"({', '.join(items)})"

    polygons = [
        format_list(format_list(f"{x!r} {y!r}" for x, y in r) for r in polygon)
        for polygon in shape
    ]
    return (
        f"MULTIPOLYGON {format_list(polygons)}"
        if multi or len(shape) > 1
        else f"POLYGON {polygons[0]}"
    )


def from_wkt(text: str) -> list:
    polygons = re.split(r"\)\s*\)\s*,", text)
    return [
        [
            [
                [float(coord) for coord in position.split()]
                for position in ring_text.split(",")
            ]
            for ring_text in re.findall(r"\(([^()]*\d[^()]*)", polygon_text)
        ]
        for polygon_text in polygons
    ]


def from_wkb(data: bytes) -> tuple[int, list]:
    """Parse little-endian WKB into its geometry type code and shape."""
    offset = 0

    def unpack_next(fmt: str) -> tuple:
        nonlocal offset
        offset += struct.calcsize(fmt)
        return struct.unpack_from(fmt, data, offset - struct.calcsize(fmt))

    def read_geometry() -> tuple[int, list]:
        byte_order, geom_type, count = unpack_next("<BII")
        assert byte_order == 1 and geom_type in (3, 6)
        if geom_type == 6:
            return geom_type, [read_geometry()[1][0] for _ in range(count)]
        return geom_type, [
            [
                [list(unpack_next("<dd")) for _ in range(unpack_next("<I")[0])]
                for _ in range(count)
            ]
        ]

    parsed = read_geometry()
    assert offset == len(data)
    return parsed


def create_layer_df(spark, shapes: list, key: str = "id"):
    return create_df(
        spark, list(enumerate(shapes)), f"{key} bigint, shape {SHAPE_TYPE}"
    )


def make_edge_case_shapes(level: int, num_random: int = 12, seed: int = 1) -> list:
    """Build shapes a few cells wide that touch cell edges and corners, self-touch or self-intersect."""
    x0, y0 = point_to_cell(level, -73.8, 40.7)
    x0, y0 = x0 - x0 % 8, y0 - y0 % 8
    shapes_in_cell_units = [
        [[box(0, 0, 8, 8)]],
        [[box(0.5, 0.5, 9.25, 8.5), box(2, 2, 4.5, 5)]],
        [[box(0, 0, 7, 7), box(1, 1, 6, 6)], [box(2, 2, 5, 5), box(3, 3, 4, 4)]],
        [[box(0.2, 0.2, 0.4, 0.4)]],
        [[box(0, 0, 2.5, 4)], [box(2.5, 0, 4, 4)]],
        [[ring((4, 0), (8, 4), (4, 8), (0, 4))]],
        [[ring((0, 0), (6, 5), (6, 0), (0, 5))]],
        [[ring((3, 0), (5, 6), (0, 2.25), (6, 2.25), (1, 6))]],
        [[ring((0, 0), (3, 0), (3, 1.5), (7, 1.5), (3, 1.5), (3, 3), (3, 3), (0, 3))]],
        [[ring((0.5, 0.5), (2.5, 4.5), (1.5, 2.5))]],
        [[box(0, 0, 4, 4), ring((0, 2), (2, 1), (2, 3))]],
    ]
    rng = random.Random(seed)
    for i in range(num_random):
        scale = (1, 2, 1024)[i % 3]
        vertices = [
            [rng.randrange(7 * scale) / scale for _ in "xy"]
            for _ in range(rng.randint(3, 9))
        ]
        shapes_in_cell_units.append([[ring(*vertices)]])
    width, height = 360 / 2**level, 180 / 2**level
    return [
        [
            [
                [[(x0 + x) * width - 180, (y0 + y) * height - 90] for x, y in r]
                for r in p
            ]
            for p in shape
        ]
        for shape in shapes_in_cell_units
    ]
