"""Tests that covers, chips and overlays match areas computed with exact rational arithmetic."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from curbgrid.functions import hexagons
from curbgrid.operators.compact_cover import compact_cover
from curbgrid.operators.hexagon_cover import hexagon_cover
from curbgrid.operators.outlines import common_outline, outline, with_outlines
from curbgrid.operators.overlay import INTERSECTION_AREA, TessellatedLayer
from curbgrid.operators.self_crossing import self_crossing
from curbgrid.operators.tessellation import cover
from tests import geometry
from tests.comparing import assert_same_rows
from tests.frames import create_df

LEVEL = 16
CELL_AREA = Fraction(64800, 4**LEVEL)
SHAPES = geometry.make_edge_case_shapes(LEVEL)


@pytest.fixture(scope="module")
def layer(spark):
    return geometry.create_layer_df(spark, SHAPES)


@pytest.fixture(scope="module")
def shares() -> dict:
    """Return the fraction of each cell covered by each shape, omitting zeros."""
    coverage = {
        (shape_id, x, y): geometry.intersection_area(
            shape, geometry.cell_box(LEVEL, x, y)
        )
        / CELL_AREA
        for shape_id, shape in enumerate(SHAPES)
        for x, y in geometry.bounding_box_cells(shape, LEVEL)
    }
    return {key: fraction for key, fraction in coverage.items() if fraction}


def test_cover_returns_overlapping_cells(layer, shares):
    expected = [
        (n, (LEVEL << 58) + (x << 29) + y, fraction == 1)
        for (n, x, y), fraction in shares.items()
    ]
    assert_same_rows(cover(layer, LEVEL).select("id", "cell", "is_core"), expected)


def all_traced(cells):
    return cells.withColumn("shape", outline("pieces"))


@pytest.mark.parametrize("outlined", [with_outlines, all_traced])
def test_chips_are_valid_polygons_matching_shape_cell_intersection(
    spark, layer, shares, outlined
):
    chips = outlined(cover(layer, LEVEL)).select("id", "x", "y", "shape").collect()
    for shape_id, x, y, chip in chips:
        expected_area = pytest.approx(
            float(shares[shape_id, x, y] * CELL_AREA), abs=1e-15
        )
        assert geometry.shoelace(chip) == expected_area
        assert (
            float(
                geometry.intersection_area(
                    chip, SHAPES[shape_id], geometry.cell_box(LEVEL, x, y)
                )
            )
            == expected_area
        )
        assert all(
            len({tuple(p) for p in ring}) == len(ring) - 1
            for polygon in chip
            for ring in polygon
        )
    assert self_crossing(
        geometry.create_layer_df(spark, [chip.shape for chip in chips])
    ).isEmpty()


def test_convex_shape_chips_skip_python_tracing(spark):
    convex_shape = [
        [
            geometry.ring(
                (0.0011, 0.0003), (0.0213, 0.0052), (0.0172, 0.0131), (-0.0031, 0.0077)
            )
        ]
    ]
    chips = with_outlines(
        cover(geometry.create_layer_df(spark, [convex_shape]), LEVEL)
    ).collect()
    assert any(len(chip.pieces) > 1 for chip in chips) and not any(
        chip.is_traced for chip in chips
    )


@pytest.mark.parametrize("coarsest", [LEVEL, LEVEL - 2, LEVEL - 5])
def test_compact_cover_merges_core_cells_up_to_coarsest_level(layer, shares, coarsest):
    expected = [
        (n, LEVEL, x, y, False)
        for (n, x, y), fraction in shares.items()
        if fraction < 1
    ]
    core_cells = {key for key, fraction in shares.items() if fraction == 1}
    for level in range(LEVEL, coarsest - 1, -1):
        child_counts = Counter((n, x // 2, y // 2) for n, x, y in core_cells)
        parents = {
            key
            for key, count in child_counts.items()
            if count == 4 and level > coarsest
        }
        expected += [
            (n, level, x, y, True)
            for n, x, y in core_cells
            if (n, x // 2, y // 2) not in parents
        ]
        core_cells = parents
    assert_same_rows(compact_cover(layer, coarsest, LEVEL), expected)


@pytest.fixture(scope="module")
def common_areas() -> dict:
    pairs = combinations(range(len(SHAPES)), 2)
    return {
        (a, b): float(geometry.intersection_area(SHAPES[a], SHAPES[b]))
        for a, b in pairs
    }


@pytest.mark.parametrize("other_level", [LEVEL - 3, LEVEL, LEVEL + 1])
def test_overlay_computes_intersection_areas(layer, common_areas, other_level):
    left_layer = TessellatedLayer.build(layer, LEVEL).select("id AS a")
    right_layer = TessellatedLayer.build(layer, other_level).select("id AS b")
    intersections = (
        left_layer.overlay(right_layer, "a < b")
        .groupBy("a", "b")
        .agg(
            F.expr(f"sum({INTERSECTION_AREA}) AS area"),
            F.expr("collect_list(struct(piece, other_piece)) AS pairs"),
        )
        .select("a", "b", "area", common_outline("pairs").alias("shape"))
        .collect()
    )
    zero_areas = dict.fromkeys(common_areas, 0.0)
    expected = pytest.approx(common_areas, abs=1e-14)
    assert zero_areas | {(row.a, row.b): row.area for row in intersections} == expected
    assert (
        zero_areas
        | {(row.a, row.b): geometry.shoelace(row.shape) for row in intersections}
        == expected
    )


def test_hexagon_chips_preserve_area_and_point_containment(spark):
    antimeridian_shape = [
        [geometry.box(179.995, 60, 180, 60.004)],
        [geometry.box(-180, 60, -179.995, 60.004)],
    ]
    shapes = [*SHAPES[1:4], SHAPES[7], antimeridian_shape]
    chips = {
        (row.id, row.hexagon): row
        for row in hexagon_cover(geometry.create_layer_df(spark, shapes)).collect()
    }
    assert all((chip.chip is None) == chip.is_core for chip in chips.values())
    assert any(chip.is_core for chip in chips.values())

    points = []
    for shape_id, shape in enumerate(shapes):
        total_area = sum(
            chip.area
            for (chip_shape_id, _), chip in chips.items()
            if chip_shape_id == shape_id
        )
        assert total_area == pytest.approx(
            float(geometry.intersection_area(shape)), rel=1e-9
        )
        for (x, y), _ in geometry.edges(shape):
            steps = range(-4, 5)
            offsets = [
                (dx * 0.00171 + 1e-7, dy * 0.00093 + 3e-7)
                for dx in steps
                for dy in steps
            ]
            points += [
                (shape_id, x + dx, y + dy) for dx, dy in offsets if abs(x + dx) < 180
            ]
    points_df = create_df(spark, points, "id bigint, x double, y double")
    for shape_id, x, y, cell in points_df.withColumn(
        "cell", hexagons.point_to_hexagon("x", "y")["id"]
    ).collect():
        chip = chips.get((shape_id, cell))
        in_chip = chip is not None and (
            chip.is_core or geometry.contains(chip.chip, x, y)
        )
        assert in_chip == geometry.contains(shapes[shape_id], x, y)
