"""Tests for calling the registered spatial functions from Spark SQL."""

import random

import pytest

from curbgrid.functions import catalog
from curbgrid.plans import gold, silver
from tests import geometry
from tests.comparing import assert_same_rows, by_sql
from tests.frames import create_df, get_physical_plan

POLYGON_WITH_HOLE = "'POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))'"


@pytest.fixture(scope="module", autouse=True)
def registered(spark):
    catalog.register(spark)


@pytest.mark.parametrize(
    ("call", "expected"),
    [
        ("st_astext(st_point(1, 2))", "POINT (1.000000 2.000000)"),
        ("st_aswkt(st_point(NULL, 2))", None),
        ("array(st_x('point( 1.5  -2 )'), st_y('point( 1.5  -2 )'))", [1.5, -2.0]),
        (
            "st_makeline(array('POINT (0 0)', 'POINT (3 4)', 'POINT (3 5)'))",
            "LINESTRING (0 0, 3 4, 3 5)",
        ),
        ("st_makeline(array('POINT (0 0)', NULL))", None),
        (
            """st_geomfromgeojson('{"type":"Point","coordinates":[1,2]}')""",
            "POINT (1.000000 2.000000)",
        ),
        ("st_geomfromgeojson('{')", None),
        (
            f"array(st_area({POLYGON_WITH_HOLE}), st_length({POLYGON_WITH_HOLE}))",
            [15.0, 20.0],
        ),
        ("st_length('LINESTRING (0 0, 3 4)')", 5.0),
        ("st_area('POLYGON ((0 0, 1 0, 1 1))')", None),
        (f"st_contains({POLYGON_WITH_HOLE}, st_point(3, 3))", True),
        (f"st_contains({POLYGON_WITH_HOLE}, st_point(1.5, 1.5))", False),
        ("grid_cell(st_point(0, 0), 16)", (16 << 58) + (2**15 << 29) + 2**15),
        ("grid_cell(st_point(180, 0), 16)", None),
        (f"st_contains({POLYGON_WITH_HOLE}, 'LINESTRING (3 99, 99 3)')", None),
        ("st_y('POINT Z (1 2 3)')", None),
        ("st_makeline(array('POINT EMPTY', 'junk'))", None),
        ("grid_cell(st_point(1, 2), 40)", None),
        (
            f"array(grid_level({POLYGON_WITH_HOLE}, 16), grid_level('junk', 16))",
            [13, None],
        ),
        ("h3_cell('MULTIPOINT (1 2)', 9)", None),
        ("h3_cell(st_point(-74.044444, 40.689167), 10)", 0x8A2A1072B59FFFF),
    ],
)
def test_sql_function_returns_expected_value(spark, call, expected):
    assert spark.sql(f"SELECT {call}").first()[0] == expected


@pytest.mark.parametrize("level", [14, 16])
def test_chip_join_matches_ray_casting(spark, level):
    shapes = geometry.make_edge_case_shapes(16)
    rng = random.Random(1)
    (west, south), _, (east, north), *_ = shapes[0][0][0]
    xs = [rng.uniform(west - 0.01, east + 0.01) for _ in range(600)]
    ys = [rng.uniform(south, north) for _ in range(400)]
    ys += [south + (north - south) * (n % 17) / 16 for n in range(200)]
    points = [
        (n, f"POINT ({x!r} {y!r})") for n, (x, y) in enumerate(zip(xs, ys, strict=True))
    ]
    wkt_strings = [*map(geometry.to_wkt, shapes), None, "POLYGON ((0 0, 1 0, 1 1))"]
    matches = spark.sql(
        """SELECT point, shape
        FROM (SELECT shape, chip.* FROM {layer}, LATERAL grid_chips(text, :level) AS chip) AS chips
        JOIN {points} ON chips.cell = grid_cell(geom, :level)
        WHERE is_core OR chip_contains(edges, geom)""",
        args={"level": level},
        layer=create_df(spark, list(enumerate(wkt_strings)), "shape int, text string"),
        points=create_df(spark, points, "point int, geom string"),
    )
    expected = [
        (point_id, shape_id)
        for point_id, _ in points
        for shape_id, shape in enumerate(shapes)
        if geometry.contains(shape, xs[point_id], ys[point_id])
    ]
    assert "NestedLoopJoin" not in get_physical_plan(
        matches
    ) and "CartesianProduct" not in get_physical_plan(matches)
    assert_same_rows(matches, expected)


def test_gold_table_built_from_session_views_matches_reference(
    spark, town, town_trips, town_zones
):
    index = town_zones.index("zone")
    gold.register_views(silver.slim_trips(town_trips), index)
    cell_exprs = ", ".join(
        f"grid_cell(dropoff_geom, {level})" for level in index.levels
    )
    result = spark.sql(
        f"""SELECT trip_distance, pickup_geom, dropoff_geom, pickup_cell, dropoff_cell,
                   pickup_zone, zone, st_makeline(array(pickup_geom, dropoff_geom))
        FROM (SELECT *, explode(cells) AS cell
              FROM (SELECT *, array({cell_exprs}) AS cells FROM trips_with_pickup_zone))
        JOIN zones_indexed USING (cell)
        WHERE piece_contains(piece, dropoff_geom)"""
    )
    assert_same_rows(result, by_sql("gold_trips_table", town))
