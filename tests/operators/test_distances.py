"""Tests that distance searches match brute-force results anywhere on the globe."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbgrid.operators import radius_search
from curbgrid.operators.density import density_clusters
from curbgrid.operators.k_means import k_means
from curbgrid.operators.proximity import join_within, with_nearest_site
from tests.brute_force import dbscan
from tests.comparing import assert_same_rows
from tests.disk import bytes_written
from tests.frames import create_df
from tests.geometry import metres

POINT_SCHEMA = "point bigint, x double, y double"
PLACE_SCHEMA = "place bigint, longitude double, latitude double"
LOCATION_SCHEMA = "longitude double, latitude double, weight bigint"


def random_points(rng: random.Random, count: int, stddev_degrees: float) -> list:
    """Generate points around a city, on both sides of the antimeridian, and near the North Pole."""
    points = []
    for _ in range(count):
        dx = rng.gauss(0, stddev_degrees)
        dy = rng.gauss(0, stddev_degrees)
        antimeridian_point = (dx % 360 - 180, dy - 16)
        polar_point = (rng.uniform(-179, 179), 90 - abs(dy) - 1e-7)
        points.append(
            rng.choice([(dx - 73.75, dy + 40.75), antimeridian_point, polar_point])
        )
    return points


def with_ids(points: list) -> list:
    return [(point_id, *point) for point_id, point in enumerate(points)]


def test_join_within_matches_brute_force(spark, either_join):
    rng = random.Random(1)
    points = with_ids(random_points(rng, 500, 0.005))
    places = with_ids(random_points(rng, 30, 0.005))
    result = join_within(
        create_df(spark, points, POINT_SCHEMA),
        "x",
        "y",
        create_df(spark, places, PLACE_SCHEMA),
        400,
    )
    expected = [
        (p[0], q[0]) for p in points for q in places if metres(p[1:], q[1:]) <= 400
    ]
    assert_same_rows(result.select("point", "place"), expected)


def test_finds_nearest_site_at_any_distance(spark, either_join):
    rng = random.Random(2)
    distant_points = [
        (rng.uniform(-179, 179), rng.uniform(-89, 89)) for _ in range(200)
    ]
    points = with_ids(random_points(rng, 500, 0.02) + distant_points)
    sites = with_ids(random_points(rng, 60, 0.02) * 2)
    result = with_nearest_site(
        create_df(spark, points, POINT_SCHEMA),
        "x",
        "y",
        create_df(spark, sites, PLACE_SCHEMA),
        "place",
    )
    expected = [
        (p[0], *min((metres(p[1:], s[1:]), s[0]) for s in sites)) for p in points
    ]
    assert_same_rows(result.select("point", "distance_m", "place"), expected)


def test_nearest_site_breaks_ties_by_lowest_id(spark):
    points_df = create_df(spark, [(0, -73.75, 40.75)], POINT_SCHEMA)
    for west_id, east_id in ((1, 2), (2, 1)):
        sites_df = create_df(
            spark,
            [(west_id, -73.7613, 40.76), (east_id, -73.7387, 40.76)],
            PLACE_SCHEMA,
        )
        assert (
            with_nearest_site(points_df, "x", "y", sites_df, "place").first().place == 1
        )


def test_nearest_site_is_null_without_sites(spark):
    points_df = create_df(spark, [(0, 1.0, 2.0)], POINT_SCHEMA)
    result = with_nearest_site(
        points_df, "x", "y", create_df(spark, [], PLACE_SCHEMA), "place"
    )
    assert_same_rows(result, [(0, 1.0, 2.0, None, None)])


def test_radius_search_is_exact_across_multiple_levels(spark, monkeypatch, either_join):
    monkeypatch.setattr(radius_search, "FEW_COMPARISONS", 1.5)
    rng = random.Random(5)
    rows = [(*point, rng.randint(0, 3)) for point in random_points(rng, 900, 0.0002)]
    search = radius_search.RadiusSearch(50)
    indexed_df = search.place(create_df(spark, rows, LOCATION_SCHEMA)).withColumn(
        "group", F.lit(0)
    )
    expected = [
        a for a in rows if sum(b[2] for b in rows if metres(a[:2], b[:2]) <= 50) >= 350
    ]
    assert 100 < len(expected) < 800
    assert_same_rows(
        search.reaching(indexed_df, 350).select("longitude", "latitude", "weight"),
        expected,
    )


def test_radius_search_limits_write_amplification_for_dense_locations(spark):
    rng = random.Random(6)
    rows = [
        (rng.uniform(-73.752, -73.748), rng.uniform(40.748, 40.751), 1)
        for _ in range(40_000)
    ]
    search = radius_search.RadiusSearch(50)
    indexed_df = search.place(create_df(spark, rows, LOCATION_SCHEMA)).withColumn(
        "group", F.lit(0)
    )
    result_rows = []
    # Close to a typical neighbourhood's total weight, so few locations are resolved at a coarse level.
    min_weight = 2800
    num_bytes = bytes_written(
        spark,
        lambda: result_rows.extend(search.reaching(indexed_df, min_weight).collect()),
    )
    assert num_bytes < 150 * len(rows)

    core_points = {(row.longitude, row.latitude) for row in result_rows}
    assert 5000 < len(core_points) == len(result_rows) < 35_000
    for a in rows[:40]:
        assert (a[:2] in core_points) == (
            sum(metres(a[:2], b[:2]) <= 50 for b in rows) >= min_weight
        )


def test_density_clusters_match_dbscan_when_dense_regions_are_split_before_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr(radius_search, "MAX_LOCATIONS_PER_QUESTION", 150)
    rng = random.Random(7)
    weights = Counter(random_points(rng, 300, 0.003) + random_points(rng, 1500, 0.0003))
    rows = [(*point, weight) for point, weight in weights.items()]
    result = density_clusters(create_df(spark, rows, LOCATION_SCHEMA), 50, 250)
    labels = {
        (r.longitude, r.latitude): (r.role, r.cluster and tuple(r.cluster))
        for r in result.collect()
    }
    assert labels == dbscan(weights, 50, 250)
    assert {role for role, _ in labels.values()} == {"core", "border", "noise"}


@pytest.mark.parametrize("min_weight", [5, 400])
def test_density_clusters_match_dbscan(spark, min_weight):
    rng = random.Random(3)
    street_points = [(-73.7 + n * 0.0002, 40.7) for n in range(150)]
    weights = Counter(
        random_points(rng, 1500, 0.003)
        + random_points(rng, 2500, 0.0003)
        + street_points
    )
    weights[-73.74, 40.75] = 2000
    rows = [(*point, weight) for point, weight in weights.items()]
    result = density_clusters(create_df(spark, rows, LOCATION_SCHEMA), 50, min_weight)
    labels = {
        (r.longitude, r.latitude): (r.role, r.cluster and tuple(r.cluster))
        for r in result.collect()
    }
    assert labels == dbscan(weights, 50, min_weight)
    assert {role for role, _ in labels.values()} == {"core", "border", "noise"}


@pytest.mark.parametrize("outlier", [[], [(1e6, 1e6, 1)]])
def test_k_means_weights_and_costs_match_nearest_centre_assignment(spark, outlier):
    rng = random.Random(4)
    rows = [
        (rng.gauss(n % 4 * 9, 1), rng.gauss(0, 1), rng.randint(1, 5))
        for n in range(400)
    ] + outlier
    points_df = create_df(spark, rows, "x double, y double, weight bigint")
    centres = k_means(points_df, 6, (2.0, 3.0)).collect()
    assert [c.centre for c in centres] == list(range(6))
    assert [(c.x, c.y) for c in centres] == sorted((c.x, c.y) for c in centres)

    x, y, weight = np.array(rows).T
    squared_distances = np.array(
        [(2 * (x - c.x)) ** 2 + (3 * (y - c.y)) ** 2 for c in centres]
    )
    assert [c.weight for c in centres] == np.bincount(
        squared_distances.argmin(axis=0), weight
    ).tolist()
    costs = np.bincount(
        squared_distances.argmin(axis=0), weight * squared_distances.min(axis=0)
    )
    assert [c.cost for c in centres] == pytest.approx(costs)
    assert_same_rows(k_means(points_df.repartition(5, "y"), 6, (2.0, 3.0)), centres)


def test_k_means_returns_one_centre_per_point_when_k_exceeds_point_count(spark):
    points_df = create_df(
        spark, [(2.0, 1.0, 3), (1.0, 5.0, 1)], "x double, y double, weight bigint"
    )
    assert_same_rows(
        k_means(points_df, 6, (1.0, 1.0)),
        [(0, 1.0, 5.0, 1, 0.0), (1, 2.0, 1.0, 3, 0.0)],
    )
