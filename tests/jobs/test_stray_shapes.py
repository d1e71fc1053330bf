"""Tests that shapes partly or fully outside longitude/latitude bounds are treated as ordinary planar geometry."""

import pytest

from curbgrid.layers import parcel_quality, parcels, zones
from curbgrid.operators.hexagon_cover import hexagon_cover
from curbgrid.queries import discover_queries
from tests import geometry
from tests import town as made_up_town
from tests.comparing import assert_same_rows, by_sql
from tests.town import OUT_OF_BOUNDS_BOXES

OUT_OF_BOUNDS_IDS = range(1000, 1000 + 2 * len(OUT_OF_BOUNDS_BOXES), 2)


@pytest.fixture(scope="module")
def strays(tmp_path_factory) -> str:
    return made_up_town.write(
        tmp_path_factory.mktemp("strays"),
        made_up_town.tables_with_out_of_bounds_shapes(),
    )


@pytest.mark.parametrize(
    "name", ["gold_trips_table", "sql_gold_run", "parcel_trip_join"]
)
def test_point_in_polygon_joins_support_out_of_bounds_shapes(spark, strays, name):
    assert_same_rows(discover_queries()[name](spark, strays), by_sql(name, strays))


def test_identical_out_of_bounds_parcels_fully_overlap(spark, strays):
    actual = parcels.parcel_overlap_pairs(spark, strays).where("parcel_b >= 1000")
    assert_same_rows(actual, [(n, n + 1, 1.0) for n in OUT_OF_BOUNDS_IDS])


def test_out_of_bounds_parcels_need_no_repair(spark, strays):
    actual = parcel_quality.parcel_geometry_repair(spark, strays).where(
        "parcel_id >= 1000"
    )
    assert {row.action for row in actual.collect()} == {"kept"}


def test_chips_preserve_area_but_hexagon_cover_is_empty_out_of_bounds(spark):
    boxes = OUT_OF_BOUNDS_BOXES[:5]
    layer = geometry.create_layer_df(
        spark, [[[geometry.box(*bounds)]] for bounds in OUT_OF_BOUNDS_BOXES]
    )
    areas = (
        zones.cut_into_chips(layer)
        .groupBy("id")
        .sum("chip_area")
        .where(f"id < {len(boxes)}")
    )
    assert_same_rows(
        areas,
        [
            (n, (xmax - xmin) * (ymax - ymin))
            for n, (xmin, ymin, xmax, ymax) in enumerate(boxes)
        ],
    )
    assert hexagon_cover(layer.where("id IN (2, 5, 6)")).isEmpty()
