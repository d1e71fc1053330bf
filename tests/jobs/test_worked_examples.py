"""Reports on a few synthetic trips in the town dataset match hand-calculated results."""

import datetime
import math

import pyarrow as pa
import pytest

from curbgrid.queries import discover_queries
from tests import geometry
from tests import town as made_up_town
from tests.comparing import assert_same_rows
from tests.town import EAST, NORTH, make_trip

NOON = datetime.datetime(2024, 2, 1, 12)
# IDs of the zones containing the EAST and NORTH points.
EAST_ZONE, NORTH_ZONE = 3, 5


def after(minutes: float) -> datetime.datetime:
    return NOON + datetime.timedelta(minutes=minutes)


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the town dataset, overriding the rows of the given tables."""

    def run(query_name: str, **overrides: list[dict]):
        tables = made_up_town.tables()
        tables |= {
            table: pa.Table.from_pylist(rows, tables[table].schema)
            for table, rows in overrides.items()
        }
        return discover_queries()[query_name](
            spark, made_up_town.write(tmp_path, tables)
        )

    return run


def test_hotspot_scores_for_three_adjacent_cells(report):
    two_cells_west = EAST[0] - 2 * 360 / 2**16, EAST[1]
    result_df = report(
        "pickup_hotspot_scores",
        taxi_trips=[make_trip(1, EAST)] * 5 + [make_trip(2, two_cells_west)],
    )
    # The counts 1, 0 and 5 have a mean of 2 and a variance of 14/3.
    (x, y), stddev = geometry.point_to_cell(16, *EAST), math.sqrt(14 / 3)
    expected = [
        (x - 2, y, 1, 1, -3 / stddev),
        (x - 1, y, 0, 6, None),
        (x, y, 5, 5, 1 / stddev),
    ]
    assert_same_rows(result_df, expected)


def test_peak_concurrency_is_end_exclusive_and_counts_trips_spanning_midnight(report):
    starts = [0, 5, 10, 715, 721, 721]
    result_df = report(
        "peak_concurrent_trips",
        taxi_trips=[make_trip(1, EAST, at=after(start)) for start in starts],
    )
    expected = [
        ("Old Town", NOON.date(), 2, after(5)),
        ("Old Town", after(721).date(), 3, after(721)),
    ]
    assert_same_rows(result_df, expected)


def test_long_gaps_must_exceed_one_hour_and_ties_resolve_to_earliest(report):
    trips = [make_trip(1, EAST, at=after(start)) for start in (240, 0, 60, 60, 150)] + [
        make_trip(2, NORTH, at=NOON)
    ]
    result_df = report("zone_service_gaps", taxi_trips=trips).where(
        f"objectid IN {EAST_ZONE, NORTH_ZONE}"
    )
    assert_same_rows(
        result_df, [(EAST_ZONE, 2, 5400.0, after(60)), (NORTH_ZONE, 0, None, None)]
    )


def test_unzoned_pickup_snaps_to_nearest_zone_with_lowest_id(report):
    near, far = (-73.76, 40.748), (-73.76, 40.744)
    result_df = report(
        "unzoned_pickup_snap",
        taxi_trips=[
            make_trip(1, near),
            make_trip(2, far),
            make_trip(3),
            make_trip(4, (0, 0)),
        ],
    )
    assert_same_rows(result_df, [(1, *near, 1, 0.002), (2, *far, None, None)])


def test_dropoff_near_two_hospitals_counts_once(report):
    hospitals = [
        {"place_id": n, "kind": "hospital", "longitude": 1, "latitude": 1}
        for n in (1, 2)
    ]
    # These dropoffs are 144 m and 156 m from the hospitals.
    near, far = (1, 1.0013), (1, 1.0014)
    trips = [
        make_trip(1, EAST, near, seconds=100),
        make_trip(2, EAST, near, seconds=301, total_amount=math.inf),
    ]
    trips += [make_trip(3, EAST, far), make_trip(4, EAST, near, seconds=59)]
    result_df = report(
        "hospital_access", taxi_trips=trips, city_places=hospitals
    ).where("hospital_trips > 0")
    assert_same_rows(result_df, [(EAST_ZONE, 2, 200.5, 10.5)])


def test_trip_ends_per_hectare_on_the_equator(report):
    square_wkt = geometry.to_wkt([[geometry.box(1, -0.0005, 1.001, 0.0005)]])
    interior_point = (1.0004, 0.0001)
    hectares = 111.195**2 / 10_000
    result_df = report(
        "land_use_trip_rates",
        taxi_trips=[
            make_trip(1, interior_point, interior_point),
            make_trip(2, interior_point),
        ],
        land_parcels=[{"parcel_id": 1, "land_use": " Park", "geometry": square_wkt}],
    )
    assert_same_rows(result_df, [("park", 1, hectares, 2, 1, 3 / hectares)])
