"""Tests that the indexed spatial join matches plain ray casting at any grid level."""

import math
import random
from fractions import Fraction

import pytest

from curbgrid.operators.polygon_index import PolygonIndex
from curbgrid.operators.ray_casting import EdgeBands
from tests import geometry
from tests.comparing import assert_same_rows
from tests.frames import create_df, get_physical_plan
from tests.geometry import ring

LEVEL = 16
POINT_SCHEMA = "point bigint, x double, y double"
CONTINENT = [[ring((-100, 10), (-73.78, 40.69), (-200, 95))]]
SHAPES = [*geometry.make_edge_case_shapes(LEVEL), CONTINENT]


@pytest.fixture(scope="module")
def points() -> list:
    """Return random points, points aligned with cell boundaries and vertices, and invalid points."""
    rng = random.Random(3)
    (west, south), _, (east, north), *_ = SHAPES[0][0][0]
    coords = [
        (rng.uniform(west - 0.01, east + 0.01), rng.uniform(south, north))
        for _ in range(1500)
    ]
    coords += [
        (x, south + (north - south) * rng.randrange(17) / 16) for x, _ in coords[:500]
    ]
    coords += [
        (west + (east - west) * rng.randrange(17) / 16, y) for _, y in coords[:500]
    ]
    coords += [
        (-179.9, 80.0),
        (-120.0, 40.0),
        (None, south),
        (math.nan, south),
        (west, math.inf),
    ]
    return [(point_id, *coord) for point_id, coord in enumerate(coords)]


@pytest.fixture(scope="module")
def matches(points) -> list:
    return [
        (point_id, shape_id)
        for point_id, x, y in points
        for shape_id, shape in enumerate(SHAPES)
        if x is not None and geometry.contains(shape, x, y)
    ]


@pytest.fixture(scope="module")
def index(spark) -> PolygonIndex:
    return PolygonIndex.build(geometry.create_layer_df(spark, SHAPES), LEVEL)


@pytest.mark.parametrize("level", [3, LEVEL - 1, LEVEL + 2])
def test_matches_are_independent_of_grid_level(spark, points, matches, level):
    level_index = PolygonIndex.build(geometry.create_layer_df(spark, SHAPES), level)
    assert_same_rows(
        level_index.join(create_df(spark, points, POINT_SCHEMA), "x", "y").select(
            "point", "id"
        ),
        matches,
    )


def test_all_join_types_return_expected_rows(
    spark, index, points, matches, either_join
):
    points_df = create_df(spark, points, POINT_SCHEMA)
    matched_ids = {point_id for point_id, _ in matches}
    assert_same_rows(index.join(points_df, "x", "y").select("point", "id"), matches)
    for how, expected in (
        ("left_semi", matched_ids),
        ("left_anti", {p for p, _, _ in points} - matched_ids),
    ):
        assert sorted(
            row.point for row in index.join(points_df, "x", "y", how).collect()
        ) == sorted(expected)
    rows_with_matches = index.with_matches(points_df, "x", "y", "id", "ids").collect()
    assert len(rows_with_matches) == len(points)
    assert_same_rows(
        [(row.point, shape_id) for row in rows_with_matches for shape_id in row.ids],
        matches,
    )


def test_ray_casting_join_returns_same_matches(spark, points, matches):
    edge_bands = EdgeBands.build(geometry.create_layer_df(spark, SHAPES))
    result_df = edge_bands.join(create_df(spark, points, POINT_SCHEMA), "x", "y", "id")
    assert_same_rows(result_df.select("point", "id"), matches)


def test_oversized_and_complex_shapes_use_separate_levels(spark):
    angles = (n * math.tau / 6000 for n in range(6000))
    circle = [
        [
            ring(
                *(
                    (1e-4 * math.cos(angle) + 0.001, 1e-4 * math.sin(angle) + 0.001)
                    for angle in angles
                )
            )
        ]
    ]
    index = PolygonIndex.build(
        geometry.create_layer_df(spark, [CONTINENT, SHAPES[0], circle]), LEVEL
    )
    coarse_level, base_level, fine_level = index.levels
    assert coarse_level < base_level == LEVEL < fine_level
    assert index.pieces().count() < 100_000


def test_point_on_shared_border_matches_exactly_one_shape(spark):
    a, b = (-73.79, 40.70), (-73.72, 40.73)
    halves = [
        [[ring((-73.8, 40.7), a, b, (-73.8, 40.73))]],
        [[ring(a, (-73.7, 40.7), (-73.7, 40.73), b)]],
    ]
    border_points = [
        (n, round(a[0] + 7e-5 * n, 6), round(a[1] + 3e-5 * n, 6)) for n in range(1000)
    ]
    index = PolygonIndex.build(geometry.create_layer_df(spark, halves))
    result_df = index.join(create_df(spark, border_points, POINT_SCHEMA), "x", "y")
    assert sorted(row.point for row in result_df.collect()) == list(range(1000))


def test_small_index_uses_broadcast_join_without_shuffle_lambda_or_udf(
    spark, index, points
):
    plan = get_physical_plan(
        index.join(create_df(spark, points, POINT_SCHEMA), "x", "y")
    )
    assert "BroadcastHashJoin" in plan
    assert (
        "hashpartitioning" not in plan and "lambda" not in plan and "Python" not in plan
    )


def test_join_segments_returns_intersecting_shapes(spark, points, either_join):
    simple_shapes = [*SHAPES[:4], *SHAPES[5:8], CONTINENT]
    coords = [(x, y) for _, x, y in points[:300]]
    segments = [
        *zip(coords[::2], coords[1::2], strict=True),
        *((coord, coord) for coord in coords[:20]),
    ]
    segments += [
        ((x, y), far_end)
        for x, y in coords[:20]
        for far_end in ((170.0, y), (x, -80.0), (y, x))
    ]
    rows = [(line_id, *a, *b) for line_id, (a, b) in enumerate(segments)]
    segments_df = create_df(
        spark, rows, "line bigint, x1 double, y1 double, x2 double, y2 double"
    )

    def separates_endpoints(edge, other) -> bool:
        (x1, y1), (x2, y2) = ((Fraction(x), Fraction(y)) for x, y in edge)
        cross_products = (
            (x2 - x1) * (Fraction(y) - y1) - (y2 - y1) * (Fraction(x) - x1)
            for x, y in other
        )
        return math.prod(cross_products) < 0

    expected = []
    for line_id, segment in enumerate(segments):
        for shape_id, shape in enumerate(simple_shapes):
            contains_endpoint = any(
                geometry.contains(shape, *endpoint) for endpoint in segment
            )
            crosses = any(
                separates_endpoints(e, segment) and separates_endpoints(segment, e)
                for e in geometry.edges(shape)
            )
            if contains_endpoint or crosses:
                expected.append((line_id, shape_id, contains_endpoint))
    assert_same_rows(
        PolygonIndex.build(
            geometry.create_layer_df(spark, simple_shapes)
        ).join_segments(segments_df),
        expected,
    )


def test_partition_size_stays_bounded_as_segment_count_grows(spark, monkeypatch):
    monkeypatch.setattr(
        "curbgrid.operators.polygon_index.CELLS_PER_TASK", 1000, raising=False
    )
    square = [[ring((10.0, 10.0), (10.1, 10.0), (10.1, 10.1), (10.0, 10.1))]]
    index = PolygonIndex.build(geometry.create_layer_df(spark, [square]))
    for num_segments in (500, 5000):
        rows = [
            (line_id, 9.9, 10.01, 10.2, 10.01 + 0.08 * line_id / num_segments)
            for line_id in range(num_segments)
        ]
        segments_df = create_df(
            spark, rows, "line bigint, x1 double, y1 double, x2 double, y2 double"
        )
        result_pdf = (
            index.join_segments(segments_df)
            .selectExpr("line", "spark_partition_id() AS task")
            .toPandas()
        )
        assert sorted(result_pdf.line) == list(range(num_segments))
        assert result_pdf.task.value_counts().max() < 150


def test_join_handles_out_of_bounds_shapes_with_diagonal_edges(spark):
    rng = random.Random(9)
    coords = [(rng.uniform(-2e3, 2e3), rng.uniform(-1e3, 1e3)) for _ in range(2018)]
    shapes = [[[ring(*coords[start : start + 6])]] for start in (0, 6, 12)]
    point_rows = [(n, *coord) for n, coord in enumerate(coords[18:])]
    index = PolygonIndex.build(geometry.create_layer_df(spark, shapes), 2)
    result_df = index.join(create_df(spark, point_rows, POINT_SCHEMA), "x", "y")
    expected = [
        (n, k)
        for n, x, y in point_rows
        for k, shape in enumerate(shapes)
        if geometry.contains(shape, x, y)
    ]
    assert_same_rows(result_df.select("point", "id"), expected)


def test_multi_level_semi_join_scans_points_once(spark, index):
    points = spark.range(10).selectExpr("double(id) AS x", "double(id) AS y")
    assert len(index.levels) > 1
    assert (
        get_physical_plan(index.join(points, "x", "y", "left_semi")).count(") Range")
        == 1
    )


def test_join_fanout_is_bounded_in_dense_cell(spark, either_join):
    rng = random.Random(4)
    jagged_boundary = [
        (0.001 + rng.uniform(0, 0.002), 0.0001 + n * 1e-6) for n in range(2000)
    ]
    shape = [[ring(*jagged_boundary, (-0.1, 0.1), (-0.1, -0.1))]]
    index = PolygonIndex.build(geometry.create_layer_df(spark, [shape]))
    assert (
        index.pieces().groupBy("cell").count().groupBy().max("count").first()[0] >= 2000
    )
    assert (
        index.keyed_for_points()
        .rows.groupBy("_cell")
        .count()
        .groupBy()
        .max("count")
        .first()[0]
        < 20
    )
    point_rows = [
        (n, rng.uniform(-0.001, 0.004), rng.uniform(-0.001, 0.003)) for n in range(300)
    ]
    result_df = index.join(create_df(spark, point_rows, POINT_SCHEMA), "x", "y").select(
        "point"
    )
    assert_same_rows(
        result_df, [(n,) for n, x, y in point_rows if geometry.contains(shape, x, y)]
    )
