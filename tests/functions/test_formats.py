"""Tests for parsing and serializing WKT, GeoJSON and WKB."""

import json
import math
import random

import pytest

from curbgrid.functions import geojson, shapes, wkb, wkt
from curbgrid.functions.scalars import format_fixed_decimals
from tests import geometry
from tests.frames import evaluate, create_df
from tests.geometry import box

SQUARE = [[box(0, 0, 1, 1)]]
MULTIPOLYGON = [[box(0, 0, 9, 9), box(1, 1, 2, 2)], [box(-5, -5, -4.5, -4.25)]]


def test_format_fixed_decimals_matches_printf(spark):
    rng = random.Random(1)
    numbers = [round(rng.uniform(-1000, 1000), rng.randint(0, 6)) for _ in range(2000)]
    numbers += [0.0, 1e-6, -1e-5, -0.5, 0.9999999, 99999999.5, 1e8, -1e15]
    formatted = evaluate(
        spark, format_fixed_decimals("n"), [(n,) for n in numbers], "n double"
    )
    assert formatted == [f"{n:.6f}" for n in numbers]


def test_wkt_point_requires_finite_coordinates(spark):
    points = [
        (-73.75, 40.7001),
        (None, 1.0),
        (1.0, math.nan),
        (math.inf, 1.0),
        (1.0, -math.inf),
    ]
    actual = evaluate(spark, wkt.point("x", "y"), points, "x double, y double")
    assert actual == ["POINT (-73.750000 40.700100)", None, None, None, None]


def test_wkt_parser_accepts_format_variants_and_rejects_malformed_input(spark):
    cases = {
        geometry.to_wkt(MULTIPOLYGON): MULTIPOLYGON,
        "\tpolygon(( 0 0,1.00  0 ,\n+1 1e0,.0 1., 0 0 ) ) ": SQUARE,
        "MultiPolygon ( ( (0 0, 1 0, 1 1, 0 1, 0 0) ) )": SQUARE,
        "POLYGON ((0 0, 1 0))": [[[[0.0, 0.0], [1.0, 0.0]]]],
    }
    # Synthetic, deliberately malformed inputs.
    malformed = [
        None,
        "",
        "POLYGON EMPTY",
        "POLYGON ((0 0, 1 0)",
        "POLYGON ((0 0,))",
        "POLYGON ((0 0)) x",
    ]
    malformed += [
        "POLYGON ((0 0 0))",
        "POLYGON ((NaN 0))",
        "POLYGON ((1e999 0))",
        "MULTIPOLYGON ((0 0))",
    ]
    cases |= dict.fromkeys(malformed)
    assert evaluate(
        spark, wkt.to_shape("t"), [(t,) for t in cases], "t string"
    ) == list(cases.values())


def test_wkt_parser_does_not_truncate_long_rings(spark):
    long_ring = geometry.ring(*((n, n * n % 7) for n in range(200_000)))
    count_expr = f"size({shapes.positions(wkt.to_shape('t'))})"
    assert evaluate(
        spark, count_expr, [(geometry.to_wkt([[long_ring]]),)], "t string"
    ) == [200_001]


def test_geojson_to_wkt_preserves_geometry_type(spark):
    triangle = [[0, 0], [1.5, 0, 99], [0, 1], [0, 0]]
    triangle_wkt = (
        "((0.000000 0.000000, 1.500000 0.000000, 0.000000 1.000000, 0.000000 0.000000))"
    )
    cases = [
        ("Point", [1, -2], "POINT (1.000000 -2.000000)"),
        (
            "LineString",
            [[1, 2], [3, 4]],
            "LINESTRING (1.000000 2.000000, 3.000000 4.000000)",
        ),
        ("Polygon", [triangle], f"POLYGON {triangle_wkt}"),
        (
            "MultiPolygon",
            [[triangle], [triangle]],
            f"MULTIPOLYGON ({triangle_wkt}, {triangle_wkt})",
        ),
        ("Polygon", [triangle, triangle[:-1]], None),
        ("Polygon", [[triangle]], None),
        ("MultiPolygon", [triangle], None),
        ("Polygon", [[*triangle, None]], None),
        ("Polygon", [[["0", "0"]] * 4], None),
        ("MultiPoint", [[1, 2]], None),
        ("Point", [1], None),
        *(
            (geom_type, empty, None)
            for geom_type in ("Point", "LineString", "Polygon")
            for empty in ([], [[]], None)
        ),
    ]
    rows = [
        ({"type": geom_type, "coordinates": json.dumps(coords)},)
        for geom_type, coords, _ in cases
    ]
    actual = evaluate(spark, geojson.to_wkt("g"), rows, f"g {geojson.GEOMETRY_TYPE}")
    assert actual == [expected for *_, expected in cases]


@pytest.mark.parametrize("rows_per_batch", [1, 1000])
def test_wkb_round_trip(spark, setting, rows_per_batch):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    rows = [
        (None, True),
        (SQUARE, False),
        (SQUARE, True),
        (None, None),
        (MULTIPOLYGON, False),
        ([], False),
    ]
    df = create_df(spark, rows, f"shape {shapes.SHAPE_TYPE}, multi boolean").coalesce(1)
    encoded = [row[0] for row in df.select(wkb.from_shape("shape", "multi")).collect()]
    decoded = [data and geometry.from_wkb(data) for data in encoded]
    assert decoded == [None, (3, SQUARE), (6, SQUARE), None, (6, MULTIPOLYGON), (6, [])]


def test_area_and_perimeter_ignore_winding_order_start_vertex_and_translation(spark):
    reversed_rings = [
        [positions[::-1] for positions in polygon] for polygon in MULTIPOLYGON
    ]
    translated = [
        [[[x + 170, y - 80] for x, y in [*r[1:], r[1], r[1]]] for r in p]
        for p in MULTIPOLYGON
    ]
    expr = f"array({shapes.area('s')}, {shapes.perimeter('s')})"
    actual = evaluate(
        spark,
        expr,
        [(MULTIPOLYGON,), (reversed_rings,), (translated,)],
        f"s {shapes.SHAPE_TYPE}",
    )
    assert actual == [[80.375, 42.5]] * 3
