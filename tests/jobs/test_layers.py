"""Tests for polygon layer jobs with no SQL equivalent, using round trips and exact reference geometry."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from curbgrid.layers import parcel_quality, parcels, resolution, zones
from curbgrid.plans import releases
from curbgrid.sources.tables import PARCELS
from tests import geometry
from tests.comparing import assert_same_rows, by_sql
from tests.frames import create_df


def read_column_by_key(
    query_name: str, data_dir: str, key_col: str, value_col: str
) -> dict:
    table = by_sql(query_name, data_dir)
    return dict(
        zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )


def parcel_shapes(data_dir: str, *statuses: str) -> dict:
    status_by_id = read_column_by_key(
        "parcel_geometry_audit", data_dir, "parcel_id", "status"
    )
    shapes = read_column_by_key("parcel_texts", data_dir, "parcel_id", "shape")
    return {
        key: shape for key, shape in shapes.items() if status_by_id[key] in statuses
    }


@pytest.fixture(scope="module")
def zone_areas(city) -> dict:
    areas = read_column_by_key("zone_measures", city, "objectid", "area")
    return {key: area for key, area in areas.items() if area}


@pytest.fixture(scope="module")
def measurable(town) -> dict:
    return {
        key: shape
        for key, shape in parcel_shapes(town, "valid").items()
        if geometry.shoelace(shape) > 1e-15
    }


def test_zone_chips_sum_to_zone_areas_and_match_cover(spark, city, zone_areas):
    cells = {
        (row.objectid, row.cell): row.is_core
        for row in zones.zone_cover(spark, city).collect()
    }
    assert spark.catalog.tableExists(zones.COVER_VIEW)
    totals = Counter()
    for chip in zones.zone_chips(spark, city).collect():
        totals[chip.objectid] += chip.chip_area
        assert cells.pop((chip.objectid, chip.cell)) == chip.is_core
        assert geometry.shoelace(geometry.from_wkb(chip.wkb)[1]) == pytest.approx(
            chip.chip_area, abs=1e-15
        )
    assert totals == pytest.approx(
        zone_areas, abs=zones.MIN_CHIP_AREA * (len(cells) + 1)
    )


def test_hexagon_chips_sum_to_zone_areas(spark, city, zone_areas):
    totals = Counter()
    for chip in zones.zone_hex_cover(spark, city).collect():
        area = (
            chip.chip_area
            if chip.is_core
            else geometry.shoelace(geometry.from_wkb(chip.wkb)[1])
        )
        totals[chip.objectid] += area
    assert totals == pytest.approx(zone_areas, rel=1e-9)


def test_sampled_resolution_metrics_are_representative_of_all_zones(
    spark, city, zone_areas
):
    areas = list(zone_areas.values())
    rows = resolution.resolution_metrics(spark, city).collect()
    assert [(row.level, row.sampled) for row in rows] == [
        (level, 150) for level in range(10, 23)
    ]
    for row in rows:
        assert row.cell_area == 64800 / 4**row.level
        assert row.cells_mean * row.cell_area == pytest.approx(np.mean(areas), rel=0.25)
        for probability, cell_count in (
            (0.25, row.cells_p25),
            (0.5, row.cells_median),
            (0.75, row.cells_p75),
        ):
            low, high = np.quantile(areas, [probability - 0.15, probability + 0.15])
            assert low <= cell_count * row.cell_area <= high


def test_recommended_level_fits_median_shape_area(spark, city, zone_areas):
    parcel_areas = map(
        geometry.shoelace, parcel_shapes(city, "valid", "self_crossing").values()
    )
    areas = {
        "taxi_zones": list(zone_areas.values()),
        "land_parcels": list(parcel_areas),
    }
    for layer, shape_count, level in resolution.optimal_resolution(
        spark, city
    ).collect():
        median_bounds = np.quantile(areas[layer], [0.65, 0.35])
        min_level, max_level = (
            math.ceil(math.log(16 * 64800 / area, 4)) for area in median_bounds
        )
        assert shape_count == len(areas[layer]) and min_level <= level <= max_level


def test_join_cost_counts_chips_candidates_and_matches(spark, city):
    costs = {
        row.level: row for row in resolution.resolution_join_cost(spark, city).collect()
    }
    match_count = by_sql("zoned_pickups", city).num_rows
    actual = {
        level: row.core_matches + row.border_matches for level, row in costs.items()
    }
    assert actual == dict.fromkeys(range(13, 18), match_count)

    pickups = Counter(by_sql("trips_indexed", city)["pickup_cell"].to_pylist())
    chips, candidates = Counter(), Counter()
    for row in zones.zone_cover(spark, city).collect():
        chips[row.is_core] += 1
        candidates[row.is_core] += pickups[row.cell]
    assert costs[16][1:5] == (
        chips[True],
        chips[False],
        candidates[True],
        candidates[False],
    )


@pytest.mark.parametrize("tables", ["town", "city"])
def test_stored_wkb_round_trips_input_geometry(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    shapes = parcel_shapes(data_dir, "valid", "self_crossing")
    expected = {
        key: (
            land_use,
            (
                (6 if "MULTI" in wkt.upper() else 3, shapes[key])
                if key in shapes
                else None
            ),
        )
        for key, land_use, wkt in PARCELS.read(spark, data_dir).collect()
    }
    stored = parcels.parcel_wkb_table(spark, data_dir).collect()
    assert {
        key: (land_use, wkb and geometry.from_wkb(wkb)) for key, land_use, wkb in stored
    } == expected


def test_compact_cover_bounds_each_parcel_area(spark, city):
    core_area, cover_area = Counter(), Counter()
    for row in parcels.parcel_cover_compact(spark, city).collect():
        assert 14 <= row.level <= 21 and (row.is_core or row.level == 21)
        core_area[row.parcel_id] += row.is_core * 64800 / 4**row.level
        cover_area[row.parcel_id] += 64800 / 4**row.level
    for key, shape in parcel_shapes(city, "valid").items():
        assert core_area[key] <= geometry.shoelace(shape) <= cover_area[key]


def test_overlapping_parcels(spark, town, measurable, either_join):
    expected = []
    for a, b in combinations(sorted(measurable), 2):
        min_area = min(geometry.shoelace(measurable[key]) for key in (a, b))
        expected.append(
            (
                a,
                b,
                float(geometry.intersection_area(measurable[a], measurable[b]))
                / min_area,
            )
        )
    assert_same_rows(
        parcels.parcel_overlap_pairs(spark, town),
        [row for row in expected if row[2] > 0.001],
    )


def test_parcels_are_apportioned_to_zones(spark, town, measurable):
    current_zones = [
        row for row in by_sql("release_shapes", town).to_pylist() if not row["is_new"]
    ]
    expected = [
        (
            key,
            int(zone["id"]),
            float(geometry.intersection_area(shape, zone["shape"]))
            / geometry.shoelace(shape),
        )
        for key, shape in measurable.items()
        for zone in current_zones
    ]
    assert_same_rows(
        parcels.parcel_zone_overlay(spark, town),
        [row for row in expected if row[2] > 0.001],
    )


def test_overlapping_zones(spark, town):
    features = by_sql("release_shapes", town).to_pylist()
    current_zones = {
        int(row["id"]): row["shape"] for row in features if not row["is_new"]
    }
    expected = []
    for a, b in combinations(sorted(current_zones), 2):
        min_area = min(geometry.shoelace(current_zones[key]) for key in (a, b))
        expected.append(
            (
                a,
                b,
                float(geometry.intersection_area(current_zones[a], current_zones[b]))
                / min_area,
            )
        )
    assert_same_rows(
        zones.zone_overlap_pairs(spark, town),
        [row for row in expected if row[2] > 0.001],
    )


def test_crosswalk_apportions_zones_to_new_release(spark, town):
    features = by_sql("release_shapes", town).to_pylist()
    expected = []
    for old in (row for row in features if not row["is_new"]):
        for new in (row for row in features if row["is_new"]):
            share = float(
                geometry.intersection_area(old["shape"], new["shape"])
            ) / geometry.shoelace(old["shape"])
            expected.append((int(old["id"]), old["zone"], new["zone"], share))
    actual = releases.zone_release_crosswalk(spark, town).drop("new_objectid")
    assert_same_rows(actual, [row for row in expected if row[3] > 0.001])


def test_validation_writes_every_parcel_unchanged_to_silver_or_quarantine(
    spark, town, warehouse
):
    source = PARCELS.read(spark, town)
    silver, quarantine = parcel_quality.write_validation_results(warehouse, source)
    assert_same_rows(silver.union(quarantine.drop("status")), source)
    assert {row.parcel_id for row in silver.collect()} == set(
        parcel_shapes(town, "valid")
    )


@pytest.mark.parametrize("tables", ["town", "city"])
def test_repaired_parcels_are_valid_and_preserve_footprint(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    repaired = parcel_quality.parcel_geometry_repair(spark, data_dir)
    source_wkts = read_column_by_key("parcel_texts", data_dir, "parcel_id", "geometry")
    source_shapes = read_column_by_key("parcel_texts", data_dir, "parcel_id", "shape")
    rows = parcel_quality.validate_parcels(repaired).collect()
    assert {row.parcel_id for row in rows} == set(source_wkts)
    assert {row.action for row in rows} == {"kept", "repaired", "discarded"}
    for row in rows:
        assert row.status == ("missing" if row.action == "discarded" else "valid")
        if row.action == "kept":
            assert row.geometry == source_wkts[row.parcel_id]
        elif source_shapes[row.parcel_id]:
            closed = [
                [[*ring, ring[0]] for ring in polygon]
                for polygon in source_shapes[row.parcel_id]
            ]
            expected_area = pytest.approx(
                float(geometry.intersection_area(closed)), rel=1e-4, abs=1e-15
            )
            repaired_shape = geometry.from_wkt(row.geometry) if row.geometry else []
            assert geometry.shoelace(repaired_shape) == expected_area
            assert (
                not repaired_shape
                or float(geometry.intersection_area(repaired_shape, closed))
                == expected_area
            )


def test_repair_discards_horizontal_and_vertical_degenerate_rings(spark):
    wkts = ["POLYGON ((1 1, 1.1 1, 1.2 1, 1 1))", "POLYGON ((1 1, 1 1.1, 1 1.2, 1 1))"]
    degenerate = create_df(
        spark, [(n, None, wkt) for n, wkt in enumerate(wkts)], PARCELS.schema
    )
    assert (
        parcel_quality.repair_parcels(degenerate).select("action", "geometry").collect()
        == [("discarded", None)] * 2
    )


def test_recommend_level_respects_sample_fraction_and_ignores_row_order(spark):
    layer = geometry.create_layer_df(spark, [[[geometry.box(0, 0, 0.01, 0.01)]]] * 2000)
    original, repartitioned = (
        resolution.recommend_level(df).first() for df in (layer, layer.repartition(5))
    )
    assert original == repartitioned and original.sampled == pytest.approx(1500, abs=60)
    assert resolution.recommend_level(layer, 0.1).first().sampled == pytest.approx(
        200, abs=45
    )


def test_land_use_dissolve_counts_overlapping_area_once(spark, town_zones):
    def make_shape(*offsets) -> list:
        return [
            [
                geometry.ring(
                    *((round(40 + x * 1e-4, 6), round(y * 1e-4, 6)) for x, y in offsets)
                )
            ]
        ]

    shape_a = make_shape((0, 0), (9, 1), (4, 8))
    shape_b = make_shape((0, 6), (5, -2), (9, 7))
    large = make_shape((100, 0), (9000, 0), (100, 9000))
    on_boundary = make_shape((95, 10), (108, 12), (99, 19))
    land_uses = [
        (" Park", shape_a),
        ("PARK", shape_a),
        ("park", shape_b),
        ("park", make_shape((4, 3), (5, 3), (5, 4))),
    ]
    land_uses += [
        ("farm", large),
        ("farm", on_boundary),
        ("", shape_a),
        (None, shape_b),
    ]
    rows = [
        (n, land_use, geometry.to_wkt(shape))
        for n, (land_use, shape) in enumerate(land_uses)
    ]

    def union(a: list, b: list) -> float:
        return (
            geometry.shoelace(a)
            + geometry.shoelace(b)
            - float(geometry.intersection_area(a, b))
        )

    areas = {
        "park": union(shape_a, shape_b),
        "farm": union(large, on_boundary),
        "unknown": union(shape_a, shape_b),
    }
    actual = parcels.compute_land_use_by_zone(
        create_df(spark, rows, PARCELS.schema), town_zones
    )
    assert_same_rows(
        actual, [(8, land_use, area, area / 2837.5) for land_use, area in areas.items()]
    )
