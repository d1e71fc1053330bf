"""Tests that shareable trip counts match a brute-force pairwise comparison regardless of partitioning."""

import datetime
import random
from collections import Counter

import pytest

from curbgrid.analytics import sharing
from tests.comparing import assert_same_rows
from tests.disk import bytes_written
from tests.frames import create_df
from tests.geometry import metres

TRIP_SCHEMA = """trip_id bigint, pickup_datetime timestamp_ntz, pickup_longitude double, pickup_latitude double,
    dropoff_longitude double, dropoff_latitude double"""
MIDNIGHT = datetime.datetime(2024, 2, 1)


def generate_trips(count: int) -> list:
    """Generate trips on whole minutes around midnight in a town, across the antimeridian and at the North Pole."""
    rng = random.Random(6)

    def sample_point(region: int) -> tuple[float, float]:
        dx, dy = rng.gauss(0, 0.002), rng.gauss(0, 0.002)
        polar_point = (rng.uniform(-179, 179), 90 - abs(dy) - 1e-7)
        return [(dx - 73.75, dy + 40.75), (dx % 360 - 180, dy - 16), polar_point][
            region
        ]

    pickup_times = (
        MIDNIGHT + datetime.timedelta(minutes=round(rng.gauss(0, 45)))
        for _ in range(count)
    )
    return [
        (i, time, *sample_point(i % 3), *sample_point(i % 3))
        for i, time in enumerate(pickup_times)
    ]


def are_shareable(a: tuple, b: tuple) -> bool:
    close_in_time = a[0] != b[0] and abs((a[1] - b[1]).total_seconds()) <= 300
    return (
        close_in_time and metres(a[2:4], b[2:4]) <= 200 and metres(a[4:], b[4:]) <= 200
    )


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_BLOCK_TRIPS": 400}, {"MAX_COMPARISONS_PER_TRIP": 4}]
)
def test_trips_are_matched_across_block_and_date_boundaries(
    spark, monkeypatch, either_join, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(sharing, name, value)
    rows = generate_trips(1200)
    rows += rows[:100]
    trip_counts = Counter(row[1].date() for row in rows)
    shareable_counts = Counter(
        a[1].date() for a in rows if any(are_shareable(a, b) for b in rows)
    )
    assert 200 < shareable_counts.total() < 1100
    expected = [
        (day, count, shareable_counts[day]) for day, count in trip_counts.items()
    ]
    assert_same_rows(
        sharing.count_shareable_trips(create_df(spark, rows, TRIP_SCHEMA)), expected
    )


def test_duplicates_are_shareable_only_with_a_different_trip_id(spark):
    endpoints = (-73.75, 40.75, -73.7, 40.7)
    duplicates = [(1, MIDNIGHT, *endpoints)] * 3000
    earlier = MIDNIGHT - datetime.timedelta(seconds=300)
    without_match = sharing.count_shareable_trips(
        create_df(spark, duplicates, TRIP_SCHEMA)
    )
    assert_same_rows(without_match, [(MIDNIGHT.date(), 3000, 0)])
    with_match = sharing.count_shareable_trips(
        create_df(spark, [*duplicates, (2, earlier, *endpoints)], TRIP_SCHEMA)
    )
    assert_same_rows(
        with_match, [(MIDNIGHT.date(), 3000, 3000), (earlier.date(), 1, 1)]
    )


def test_disk_bytes_written_per_trip_are_bounded(spark, nothing_is_small):
    rows = generate_trips(20_000)
    trips = create_df(spark, rows, TRIP_SCHEMA)
    assert bytes_written(
        spark, lambda: sharing.count_shareable_trips(trips).collect()
    ) < 100 * len(rows)
