"""Tests for analytics with no SQL equivalent: graph metrics, clustering, and approximation error bounds."""

import datetime
import math
from collections import Counter

import numpy as np
import pytest

from curbgrid.analytics import demand, estimates, flows, hotspots, network
from curbgrid.functions import hexagons
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.sources.tables import TRIPS
from tests import geometry
from tests.brute_force import (
    max_modularity_gain,
    components_of,
    dbscan,
    modularity,
    exact_pagerank,
)
from tests.comparing import assert_same_rows, by_sql
from tests.frames import create_df, get_physical_plan
from tests.town import EAST, make_trip, create_trips_df


@pytest.fixture(params=["town", "city"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def valid_points(data_dir: str, side: str) -> list:
    endpoints = by_sql("trip_ends", data_dir).to_pylist()
    return [
        (point["x"], point["y"])
        for point in endpoints
        if point["is_valid"] and point["side"] == side
    ]


def link_weights(data_dir: str) -> Counter:
    table = by_sql("zoned_trips", data_dir)
    pairs = zip(
        table["pickup_objectid"].to_pylist(),
        table["dropoff_objectid"].to_pylist(),
        strict=True,
    )
    return Counter((src, dst) for src, dst in pairs if src != dst)


def test_flow_rank_matches_exact_pagerank(spark, data_dir):
    nodes = by_sql("trips_per_zone", data_dir)["objectid"].to_pylist()
    expected = exact_pagerank(nodes, link_weights(data_dir))
    assert dict(network.zone_flow_rank(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-9
    )


def test_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, data_dir
):
    weights = link_weights(data_dir)
    actual = network.zone_communities(spark, data_dir).collect()
    communities = {row.objectid: row.community for row in actual}
    boroughs = {
        row["objectid"]: row["borough"]
        for row in by_sql("trips_per_zone", data_dir).to_pylist()
    }
    strengths = Counter(zone for pair in weights.elements() for zone in pair)
    assert {row.objectid: row.strength for row in actual} == strengths
    assert all(
        label == min(z for z in communities if communities[z] == label)
        for label in communities.values()
    )
    assert modularity(weights, communities) >= modularity(weights, boroughs)
    assert max_modularity_gain(weights, communities) <= 1e-9


def test_hotspot_regions_match_connected_components(spark, data_dir):
    counts = Counter(
        geometry.point_to_cell(18, *point) for point in valid_points(data_dir, "pickup")
    )
    hot_cells = {
        cell
        for cell, count in counts.items()
        if count * len(counts) >= 2 * counts.total()
    }
    adjacent_pairs = (
        ((x, y), (x + dx, y + dy))
        for x, y in hot_cells
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    )
    regions = components_of((a, b) for a, b in adjacent_pairs if b in hot_cells)
    sizes = Counter(regions.values())
    pickups = Counter()
    for cell in hot_cells:
        pickups[regions[cell]] += counts[cell]
    expected = [
        (*cell, counts[cell], *region, sizes[region], pickups[region])
        for cell, region in regions.items()
    ]
    assert_same_rows(hotspots.hotspot_regions(spark, data_dir), expected)


def test_hex_pyramid_counts_all_valid_endpoints_at_each_resolution(spark, town):
    actual = hotspots.trip_hex_pyramid(spark, town).toArrow().to_pandas()
    assert actual.h3.is_unique
    for side in ("pickup", "dropoff"):
        points = create_df(spark, valid_points(town, side), "x double, y double")
        expected = Counter(
            cell
            for (cell,) in points.select(
                hexagons.point_to_hexagon("x", "y")["id"]
            ).collect()
        )
        counts = actual.set_index(["resolution", "h3"])[f"{side}s"]
        assert Counter(counts[9].to_dict()) == expected
        assert counts.groupby("resolution").sum().to_dict() == dict.fromkeys(
            (7, 8, 9), expected.total()
        )


def test_dropoff_clusters_match_reference_dbscan(spark, data_dir):
    weights = Counter(valid_points(data_dir, "dropoff"))
    labels = dbscan(weights, 50, max(5, weights.total() / 5000))
    cluster_ids = {
        label: n
        for n, label in enumerate(
            sorted({label for _, label in labels.values() if label}), 1
        )
    }
    expected = [
        (*point, weights[point], role, cluster_ids.get(label))
        for point, (role, label) in labels.items()
    ]
    assert_same_rows(hotspots.dropoff_density_clusters(spark, data_dir), expected)


def test_line_crossings_differ_from_brute_force_only_where_lines_touch(spark, data_dir):
    trips = (
        by_sql("described_trips", data_dir)
        .to_pandas()
        .query("valid_pickup and valid_dropoff")
    )
    starts = (trips.pickup_longitude + 1j * trips.pickup_latitude).to_numpy()
    ends = (trips.dropoff_longitude + 1j * trips.dropoff_latitude).to_numpy()
    zoned_points = by_sql("point_zones", data_dir).to_pandas()
    actual = {
        row.objectid: row
        for row in flows.trip_line_zone_crossings(spark, data_dir).collect()
    }

    def straddle_sign(a, b, c, d) -> np.ndarray:
        """Return -1 if c and d are on opposite sides of line ab, 0 if either is collinear with it, else 1."""
        cross_products = [((b - a).conj() * (point - a)).imag for point in (c, d)]
        return math.prod(
            np.sign(cross) * (abs(cross) > 1e-14) for cross in cross_products
        )

    for objectid, edges in (
        by_sql("zone_edges", data_dir).to_pandas().groupby("objectid")
    ):
        points_in_zone = zoned_points[zoned_points.objectid == objectid]
        overlaps_bbox = np.ones(len(starts), bool)
        for axis, values in ((np.real, edges.x1), (np.imag, edges.y1)):
            overlaps_bbox &= np.maximum(axis(starts), axis(ends)) >= values.min()
            overlaps_bbox &= np.minimum(axis(starts), axis(ends)) <= values.max()
        line = starts[overlaps_bbox, None], ends[overlaps_bbox, None]
        edge = (edges.x1 + 1j * edges.y1).to_numpy(), (
            edges.x2 + 1j * edges.y2
        ).to_numpy()
        crossing_sign = np.maximum(
            straddle_sign(*line, *edge), straddle_sign(*edge, *line)
        ).min(axis=1)
        endpoint_in_zone = np.isin(
            np.hstack(line), points_in_zone.x + 1j * points_in_zone.y
        ).any(axis=1)
        _, crossing, through = actual.pop(objectid)
        assert crossing - through == endpoint_in_zone.sum()
        assert (
            (crossing_sign[~endpoint_in_zone] < 0).sum()
            <= through
            <= (crossing_sign[~endpoint_in_zone] <= 0).sum()
        )
    assert not actual


def test_approx_pickups_misassign_only_points_near_zone_boundaries(spark, data_dir):
    pickups = by_sql("zoned_pickups", data_dir).to_pandas()
    all_points = np.array(
        [complex(*point) for point in valid_points(data_dir, "pickup")]
    )
    estimated = dict(estimates.approx_zone_pickups(spark, data_dir).collect())
    boundaries = dict(
        list(by_sql("zone_edges", data_dir).to_pandas().groupby("objectid"))
    )
    assert set(estimated) == set(boundaries)

    def count_near_edges(points: np.ndarray, edges) -> int:
        start = (edges.x1 + 1j * edges.y1).to_numpy()
        direction = (edges.x2 + 1j * edges.y2).to_numpy() - start
        offset = (
            points[
                abs(points - start.mean()) <= abs(start - start.mean()).max() + 0.001,
                None,
            ]
            - start
        )
        projection = np.clip(
            (offset * direction.conj()).real / np.maximum(abs(direction) ** 2, 1e-300),
            0,
            1,
        )
        return int((abs(offset - projection * direction).min(axis=1) <= 0.001).sum())

    for objectid, edges in boundaries.items():
        rows = pickups[pickups.objectid == objectid]
        min_count = len(rows) - count_near_edges(
            (rows.pickup_longitude + 1j * rows.pickup_latitude).to_numpy(), edges
        )
        assert (
            min_count
            <= estimated[objectid]
            <= min_count + count_near_edges(all_points, edges)
        )


def test_approx_distinct_destinations_are_within_tolerance(spark, data_dir):
    rows = by_sql("zoned_pickups", data_dir).to_pandas().query("valid_dropoff")
    dropoffs = zip(rows.dropoff_longitude, rows.dropoff_latitude, strict=True)
    rows["cell"] = [geometry.point_to_cell(20, *point) for point in dropoffs]
    exact = {
        key: (len(group), group.cell.nunique())
        for key, group in rows.groupby("objectid")
    }
    min_zone_id = rows.groupby(
        ["pickup_longitude", "pickup_latitude"]
    ).objectid.transform("min")
    exact[None] = ((rows.objectid == min_zone_id).sum(), rows.cell.nunique())
    actual = estimates.approx_distinct_destinations(spark, data_dir).collect()
    assert {row.objectid: row.trips for row in actual} == {
        key: trips for key, (trips, _) in exact.items()
    }
    assert all(
        row.destinations == pytest.approx(exact[row.objectid][1], rel=0.05, abs=2)
        for row in actual
    )


def test_approx_fare_quantiles_are_within_rank_error(spark, data_dir):
    rows = by_sql("zoned_pickups", data_dir).to_pandas()
    amounts = (
        rows[np.isfinite(rows.total_amount)]
        .groupby("objectid")
        .total_amount.apply(sorted)
    )
    actual = estimates.approx_fare_quantiles(spark, data_dir).collect()
    assert {row.objectid: row.trips for row in actual} == amounts.apply(len).to_dict()
    for objectid, trip_count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * trip_count), 1)
            max_rank = min(
                math.ceil((probability + 0.005) * trip_count) + 1, trip_count
            )
            assert (
                amounts[objectid][min_rank - 1]
                <= value
                <= amounts[objectid][max_rank - 1]
            )


def test_zone_sample_is_uniform_and_ignores_row_order_and_duplicates(spark, city):
    pickups = by_sql("zoned_pickups", city).to_pandas()
    ids_by_zone = pickups.groupby("objectid").trip_id.apply(
        lambda ids: sorted(set(ids))
    )
    sample = estimates.zone_trip_sample(spark, city)
    assert "WindowGroupLimit" in get_physical_plan(sample)
    rows = sample.collect()
    expected_sizes = {key: min(100, len(ids)) for key, ids in ids_by_zone.items()}
    assert Counter(row.objectid for row in set(rows)) == expected_sizes
    assert all(
        row.weight == len(ids_by_zone[row.objectid]) / min(100, row.population)
        for row in rows
    )
    ranks = [
        (ids_by_zone[r.objectid].index(r.trip_id) + 0.5) / r.population
        for r in rows
        if r.population > 100
    ]
    assert len(ranks) > 1000 and 0.45 < np.mean(ranks) < 0.55

    trips = TRIPS.read(spark, city)
    shuffled = trips.union(trips).repartition(5, "fare_amount")
    assert_same_rows(
        estimates.sample_per_zone(shuffled, ZoneMap.read(spark, city)), rows
    )


def test_scan_prunes_columns_and_pushes_down_date_filter(spark, city):
    plan = get_physical_plan(demand.zone_demand_anomalies(spark, city))
    assert (
        "struct<pickup_datetime:timestamp_ntz,pickup_longitude:double,pickup_latitude:double>"
        in plan
    )
    assert "GreaterThanOrEqual(pickup_datetime,2024-01-15T00:00)" in plan


def test_disruption_recovery_finds_worst_day_in_any_month_and_ignores_data_gaps(
    spark, town_zones
):
    storm = datetime.datetime(2024, 4, 17, 12)
    pickups = dict.fromkeys([*range(-120, -80), *range(-40, 9), 5000], 10) | {
        0: 0,
        1: 4,
        2: 8,
    }
    rows = [
        make_trip(n, EAST, at=storm + datetime.timedelta(day))
        for day in pickups
        for n in range(pickups[day])
    ]
    actual = demand.compute_disruption_recovery(
        create_trips_df(spark, rows), town_zones
    ).where("objectid = 3")
    assert actual.collect() == [(3, storm.date(), 0, 10.0, 3)]
