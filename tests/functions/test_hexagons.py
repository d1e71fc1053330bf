"""Tests that cell ids match the H3 reference values and that cells tile the globe."""

import math
import random
from collections import Counter

import pytest

from curbgrid.functions import hexagons
from tests import geometry
from tests.frames import create_df

# Examples from the H3 documentation: longitude, latitude, resolution and cell id.
REFERENCE_CELLS = [
    (-122.0553238, 37.3615593, 5, 0x85283473FFFFFFF),
    (-122.0553238, 37.3615593, 7, 0x87283472BFFFFFF),
    (-122.41795063018799, 37.775938728915946, 9, 0x8928308280FFFFF),
    (-122.388903, 37.769377, 9, 0x89283082E73FFFF),
    (-74.044444, 40.689167, 10, 0x8A2A1072B59FFFF),
    (123.0, 20.0, 2, 0x824B9FFFFFFFFFF),
    (40.0, 45.0, 2, 0x822D57FFFFFFFFF),
    (0.0, 0.0, 0, 0x8075FFFFFFFFFFF),
]
PENTAGON_BASE_CELLS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}


def locate_points(spark, points, resolution):
    points_df = create_df(spark, points, "x double, y double")
    return points_df.select(
        "x", "y", hexagons.point_to_hexagon("x", "y", resolution).alias("place")
    )


@pytest.mark.parametrize(("x", "y", "resolution", "expected"), REFERENCE_CELLS)
def test_cell_ids_match_h3_reference(spark, x, y, resolution, expected):
    assert locate_points(spark, [(x, y)], resolution).first().place.id == expected


def test_parent_cell_matches_h3_reference(spark):
    child = REFERENCE_CELLS[1][3]
    ancestor = REFERENCE_CELLS[0][3]
    parents = create_df(spark, [(child,)], "h3 bigint").select(
        *(hexagons.parent("h3", n) for n in (5, 7))
    )
    assert tuple(parents.first()) == (ancestor, child)


def test_rejects_invalid_coordinates_and_resolution(spark):
    points = [
        (None, 1.0),
        (math.nan, 1.0),
        (1.0, math.inf),
        (181.0, 0.0),
        (0.0, -91.0),
        (180.0, 90.0),
    ]
    assert [row.place is None for row in locate_points(spark, points, 9).collect()] == [
        True
    ] * 5 + [False]
    with pytest.raises(ValueError, match="resolution"):
        hexagons.point_to_hexagon("x", "y", 16)


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_cells_tile_the_globe(spark, resolution):
    num_points = 20_000 if resolution < 2 else 80_000
    spiral_points = [
        (
            n * 137.507764 % 360 - 180,
            math.degrees(math.asin((2 * n + 1) / num_points - 1)),
        )
        for n in range(num_points)
    ]
    cells_df = (
        locate_points(spark, spiral_points, resolution).select("place").distinct()
    )
    boundaries = cells_df.select(
        "place.id", hexagons.outline("place", resolution)
    ).collect()

    by_cell = {}
    for cell, shape in boundaries:
        vertices = frozenset(
            (round(x % 360, 5), round(y, 5)) for x, y in shape[0][0] if abs(y) < 90
        )
        assert (
            by_cell.setdefault(cell, vertices) == vertices
        ), "every face must give a cell the same id"
    num_cells = 2 + 120 * 7**resolution
    assert len(by_cell) == len(set(by_cell.values())) == num_cells
    assert Counter(map(len, by_cell.values())) == {5: 12, 6: num_cells - 12}
    assert {
        cell >> 45 & 127 for cell, vertices in by_cell.items() if len(vertices) == 5
    } == PENTAGON_BASE_CELLS
    assert set(
        Counter(vertex for vertices in by_cell.values() for vertex in vertices).values()
    ) == {3}


def test_cell_boundary_contains_indexed_point(spark):
    rng = random.Random(2)
    points = [(rng.uniform(-180, 180), rng.uniform(-89, 89)) for _ in range(2000)]
    points += [(179.99999, 10.0), (-179.99999, 10.0), (33.0, 89.99999)]
    boundaries = (
        locate_points(spark, points, 9)
        .select("x", "y", hexagons.outline("place", 9))
        .collect()
    )
    assert all(geometry.contains(shape, x, y) for x, y, shape in boundaries)
