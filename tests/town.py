"""Synthetic test dataset for a small town, covering edge cases and malformed records."""

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from curbgrid.sources.tables import TRIP_CHANGES, TRIP_COLUMNS, TRIPS
from tests.geometry import box, ring, to_wkt

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
TRIP_SCHEMA = pa.schema({name: _TYPES[dtype] for name, dtype in TRIP_COLUMNS.items()})
CHANGE_SCHEMA = pa.schema(
    [
        ("change_id", pa.int64()),
        ("change_type", pa.string()),
        ("committed_at", pa.timestamp("us")),
        *TRIP_SCHEMA,
    ]
)

TAXI_STAND = (-73.755, 40.765)
WEST = (-73.775, 40.755)
EAST = (-73.745, 40.755)
NORTH = (-73.776, 40.772)
NOWHERE = (-73.0, 40.0)
# Start of daylight saving time: many time zones skip the hour that begins here.
DST_START = datetime.datetime(2024, 3, 10, 2)

# Boxes that cross or lie beyond the longitude and latitude limits, or use units other than degrees.
OUT_OF_BOUNDS_BOXES = [
    (179.99, -0.02, 180.1, 0.02),
    (-180.05, 10.0, -179.99, 10.02),
    (201.0, 40.0, 201.001, 40.001),
    (20.0, 89.99, 20.02, 90.03),
    (-180.01, -90.01, -179.99, -89.99),
    (719.99, -360.01, 720.02, -359.99),
    (-5e5, 4e3, -4e5, 4e3 + 1),
]

_EDGE_CASE_POINTS = [
    (None, None),
    (None, 40.76),
    (math.nan, 40.76),
    (-73.76, math.inf),
    (-math.inf, 40.76),
    (0.0, 0.0),
    (40.76, -73.76),
    (-737.6, 40.76),
    (180.0, 0.0),
    (-180.0, -90.0),
    (179.999999, 89.999999),
    (0.00001, -0.5),
    (-73.76, 40.76),
    (-73.76, 40.77),
    (-73.78, 40.75),
    (-73.7805, 40.7495),
    (-73.76, 40.749),
    (12.0, 11.0),
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, 0.0, -4.5, 99999.0]


def _zones() -> list[tuple]:
    """Return the name, borough, GeoJSON type and coordinates of each zone."""
    west = box(-73.78, 40.75, -73.76, 40.77)
    pond = box(-73.752, 40.757, -73.748, 40.761)
    north = ring(
        (-73.78, 40.77),
        (-73.76, 40.77),
        (-73.74, 40.77),
        (-73.745, 40.79),
        (-73.76, 40.776),
        (-73.775, 40.79),
    )
    islands = [
        [box(-73.738, 40.75, -73.734, 40.76)],
        [box(-73.738, 40.77, -73.734, 40.78)],
    ]
    return [
        ("West", "Old Town", "Polygon", [west]),
        ("West", "Old Town", "MultiPolygon", [[west[::-1]]]),
        ("East", "Old Town", "Polygon", [box(-73.76, 40.75, -73.74, 40.77), pond]),
        ('Pond "Côte"', None, "Polygon", [pond]),
        ("North", "Heights", "Polygon", [north]),
        (None, "Isles", "MultiPolygon", islands),
        (
            "west ",
            "Heights",
            "Polygon",
            [ring((-73.77, 40.76), (-73.75, 40.763), (-73.758, 40.774))],
        ),
        ("Overseas", "Isles", "Polygon", [ring((5, 5), (45, -80), (60, 30))]),
        ("Open", "Isles", "Polygon", [west[:-1]]),
        ("Short", "Isles", "Polygon", [[west[0], west[1], west[0]]]),
        ("Empty", "Isles", "MultiPolygon", []),
        ("Hollow", "Isles", "MultiPolygon", [[]]),
        ("Pier", "Isles", "LineString", west[:2]),
        ("Buoy", "Isles", "Point", west[0]),
        ("Unmapped", "Isles", None, None),
    ]


def feature(name, borough, geometry_type, coordinates) -> dict:
    geometry = geometry_type and {"coordinates": coordinates, "type": geometry_type}
    return {
        "type": "Feature",
        "properties": {"zone": name, "borough": borough},
        "geometry": geometry,
    }


def feature_collection_json(features: list[dict], **json_kwargs) -> str:
    return json.dumps(
        {"features": features, "type": "FeatureCollection"}, **json_kwargs
    )


def _make_zone_files() -> dict[str, str]:
    features = [feature(*zone) for zone in _zones()]
    features[3]["properties"]["zone"] = "Pond"
    features[4]["geometry"]["coordinates"] = [box(-73.78, 40.77, -73.74, 40.78)]
    features[5]["properties"] = None
    valid_json = feature_collection_json(features[:4], indent=2).replace("\n", "\r\n")
    return {
        "a.geojson": valid_json,
        "_b ü+%20.geojson": feature_collection_json(
            [*features[4:], features[2]], ensure_ascii=False
        ),
        "../cut.geojson": valid_json[:-30],
        "trailing.geojson.gz": valid_json + "{}",
        "list.geojson": "[1, 2]",
        "quotes.geojson": "{'type': 'FeatureCollection'}",
        "none.geojson": feature_collection_json([]),
        "error.geojson": '{"error": true, "features": null}',
        "blank.geojson": "",
    }


def make_trip(
    trip_id: int, pickup=WEST, dropoff=EAST, at=DST_START, seconds=600.0, **others
) -> dict:
    """Build a raw trip record, using defaults for unspecified columns."""
    values = [
        trip_id,
        "V1",
        at,
        at and at + datetime.timedelta(seconds=seconds),
        1,
        2.0,
        *pickup,
    ]
    values += ["1", "N", *dropoff, "CARD", 9.0, 1.0, 0.0, 10.5]
    return dict(zip(TRIP_COLUMNS, values, strict=True)) | others


def change(change_id: int, change_type: str, values: dict) -> dict:
    return {
        "change_id": change_id,
        "change_type": change_type,
        "committed_at": DST_START,
        **values,
    }


def _random_trip(rng: random.Random, trip_id: int) -> dict:
    def random_point() -> tuple:
        sample = rng.random()
        if sample < 0.08:
            return rng.choice(_EDGE_CASE_POINTS)
        if sample < 0.5:
            return tuple(
                round(rng.gauss(coord, 0.001), 6)
                for coord in rng.choice([TAXI_STAND, WEST])
            )
        return round(rng.uniform(-73.785, -73.73), 6), round(
            rng.uniform(40.745, 40.795), 6
        )

    def random_number(high: float) -> float:
        return (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.05
            else round(rng.uniform(0, high), 2)
        )

    max_offset_seconds = rng.choice([600, 4 * 3600, 60 * 86400])
    pickup_time = DST_START - datetime.timedelta(
        hours=2, seconds=rng.uniform(-max_offset_seconds, max_offset_seconds)
    )
    if rng.random() < 0.1:
        pickup_time = rng.choice(
            [
                None,
                datetime.datetime(1969, 12, 31, 23, 50),
                pickup_time.replace(second=0, microsecond=0),
            ]
        )
    return make_trip(
        trip_id,
        random_point(),
        random_point(),
        pickup_time,
        rng.choice([rng.uniform(0, 4000)] * 8 + [60, 10_800, 10_800.000001, -30, 0]),
        passenger_count=rng.choice([None, 0, 1, 4]),
        trip_distance=random_number(6),
        payment_type=rng.choice(["card", " Card ", "CASH", "", " ", None]),
        fare_amount=random_number(40),
        tip_amount=random_number(5),
        total_amount=random_number(50),
    )


def _trips(rng: random.Random) -> list[dict]:
    """Generate random trips with key skew (10% share one ID), plus duplicates totaling about a third of all rows."""
    rows = [_random_trip(rng, 7 if i % 10 == 0 else i) for i in range(1200)]
    rows += rng.sample(rows, 50) + [make_trip(5000, TAXI_STAND, NORTH)] * 600
    rows += [
        make_trip(5001, dropoff_datetime=None),
        make_trip(5002, tolls_amount=-0.0),
        make_trip(5002),
    ]
    rng.shuffle(rows)
    return rows


def _make_changes(rng: random.Random) -> list[dict]:
    rows = []
    for change_id in range(300):
        trip_id = rng.randrange(1100, 1300)
        change_type = rng.choice(["insert", "update", "delete", "DELETE"])
        values = (
            {"trip_id": trip_id}
            if change_type == "delete"
            else _random_trip(rng, trip_id)
        )
        rows.append(change(change_id, change_type, values))
    rows += [*rng.sample(rows, 20), change(300, "update", make_trip(7, EAST, NORTH))]
    rng.shuffle(rows)
    return rows


def _make_csv_lines() -> list[str | None]:
    """Return a valid synthetic trip CSV line along with malformed and edge-case variants."""
    valid_line = "1,V1,2024-03-10 02:30:00,2024-03-10 02:40:00,1,2.5,-73.7,40.7,1,N,-73.8,40.8,Card,9,1,0,10.5"
    replacements = [
        ("2.5", text)
        for text in ("nan", "1e3", "2.", ".5", "+2", "$2", "", " 2 ", "٢", "2,5")
    ]
    replacements += [
        ("03-10 02:30", "02-30 02:30"),
        ("02:30:00", "24:00:00"),
        ("02:30:00", "02:30:60"),
    ]
    replacements += [
        (" 02:30:00", ""),
        (",1,2", ",2147483648,2"),
        ("1,V1", ",V1"),
        ("1,V1", "9" * 19 + ","),
    ]
    edge_cases = [
        None,
        "",
        " \r",
        "\t",
        ",",
        " trip_id ,x",
        valid_line + "\r",
        valid_line[:40],
        valid_line * 200,
        "," * 16,
    ]
    return [
        valid_line,
        valid_line,
        *edge_cases,
        *(valid_line.replace(old, new, 1) for old, new in replacements),
    ]


def parcel_texts() -> list[str | None]:
    def make_ring_near_stand(*offsets) -> list:
        return ring(
            *(
                (round(TAXI_STAND[0] + x * 1e-4, 6), round(TAXI_STAND[1] + y * 1e-4, 6))
                for x, y in offsets
            )
        )

    def make_rectangle(west, south, east, north) -> list:
        return make_ring_near_stand(*box(west, south, east, north)[:-1])

    jagged_circle = [
        ((9 + n % 2) * math.cos(n * math.pi / 40), 9 * math.sin(n * math.pi / 40))
        for n in range(80)
    ]
    self_intersecting = [
        *jagged_circle[:10],
        jagged_circle[13],
        jagged_circle[11],
        jagged_circle[12],
        jagged_circle[10],
        *jagged_circle[14:],
    ]
    shapes = [
        [[make_rectangle(-2, -2, 2, 2)]],
        [[make_rectangle(-2, -2, 2, 2)[::-1]]],
        [[make_rectangle(2, -2, 5, 2)]],
        [[make_rectangle(-8, -8, 8, 8), make_rectangle(-3, -3, 3, 3)]],
        [[make_rectangle(-55, -4, -46, 4)], [make_rectangle(1, 1, 3, 60)]],
        [[make_ring_near_stand(*jagged_circle)]],
        [[make_ring_near_stand(*self_intersecting)]],
        [[make_ring_near_stand((-6, -6), (7, 5), (6, -6), (-6, 6))]],
        [[make_rectangle(0, 0, 6, 6), make_rectangle(4, 4, 9, 9)]],
        [[make_ring_near_stand((0, 0), (9, 3), (9, 9), (3, 1), (0, 9))]],
        [[make_ring_near_stand((0, 0), (3, 7), (6, 14))]],
        [[make_ring_near_stand((0, 0), (4, 0), (4, 0), (0, 4))]],
        [[make_rectangle(0, 0, 4, 4)[:-1]]],
        [[make_rectangle(0, 0, 4, 4)[:3]]],
        [[make_rectangle(0, 0, 4, 4), make_ring_near_stand((1, 1), (2, 2))]],
        [[make_ring_near_stand((1, 1), (2, 2))]],
        [[ring((-74.5, 40.0), (-73.0, 40.2), (-73.757, 40.768))]],
    ]
    valid_wkt = to_wkt(shapes[0])
    reformatted_wkts = [
        f" {valid_wkt.lower().replace(', ', ' ,  ')}\n",
        valid_wkt.replace(", ", ",").replace(" (", "("),
    ]
    invalid_wkts = [
        None,
        " \t",
        "polygon  empty",
        "POINT (1 2)",
        valid_wkt[:-1],
        valid_wkt + ")",
        "POLYGON (())",
    ]
    invalid_wkts += ["POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))", "MULTI" + valid_wkt]
    return [
        *map(to_wkt, shapes),
        to_wkt(shapes[0], multi=True),
        *reformatted_wkts,
        *invalid_wkts,
    ]


def _make_places(rng: random.Random) -> list[dict]:
    points = [
        (round(rng.uniform(-73.78, -73.74), 6), round(rng.uniform(40.75, 40.79), 6))
        for _ in range(20)
    ]
    places = [
        (rng.choice(["station", "hospital", "Station", None]), point)
        for point in points
    ]
    for kind in ("station", "hospital"):
        places += [
            (kind, point)
            for point in (
                TAXI_STAND,
                TAXI_STAND,
                (0.0, 0.0),
                (None, 40.7),
                (-179.9, 89.9995),
            )
        ]
    return [
        {
            "place_id": -i,
            "place_name": "Place",
            "kind": kind,
            "longitude": x,
            "latitude": y,
        }
        for i, (kind, (x, y)) in enumerate(places)
    ]


def tables() -> dict[str, pa.Table]:
    """Return all input tables, keyed by name."""
    rng = random.Random(5)
    zones = [
        {
            "objectid": object_id,
            "properties": (
                {"location_id": "1", "zone": name, "borough": borough}
                if geometry_type
                else None
            ),
            "geometry": geometry_type
            and {"type": geometry_type, "coordinates": json.dumps(coordinates)},
        }
        for object_id, (name, borough, geometry_type, coordinates) in enumerate(
            _zones(), 1
        )
    ]
    lines = [
        {"line_id": n, "file_name": f"{n % 2}.csv", "raw_line": line}
        for n, line in enumerate(_make_csv_lines())
    ]
    parcels = [
        {"parcel_id": n, "land_use": [None, " Park"][n % 2], "geometry": wkt}
        for n, wkt in enumerate(parcel_texts())
    ]
    return {
        "taxi_trips": pa.Table.from_pylist(_trips(rng), TRIP_SCHEMA),
        "trip_changes": pa.Table.from_pylist(_make_changes(rng), CHANGE_SCHEMA),
        "trip_csv_lines": pa.Table.from_pylist(lines),
        "taxi_zones": pa.Table.from_pylist(zones),
        "zone_files": pa.table(
            {
                "file_name": list(_make_zone_files()),
                "body": list(_make_zone_files().values()),
            }
        ),
        "land_parcels": pa.Table.from_pylist(parcels),
        "city_places": pa.Table.from_pylist(_make_places(rng)),
    }


def tables_with_out_of_bounds_shapes() -> dict[str, pa.Table]:
    """Return the tables plus a zone, two identical parcels and a trip per out-of-bounds box. New IDs start at 1000."""
    extra_rows = {"taxi_zones": [], "land_parcels": [], "taxi_trips": []}
    for i, (west, south, east, north) in enumerate(OUT_OF_BOUNDS_BOXES):
        rings, first_id = [box(west, south, east, north)], 1000 + 2 * i
        geometry = {"type": "Polygon", "coordinates": json.dumps(rings)}
        extra_rows["taxi_zones"].append({"objectid": first_id, "geometry": geometry})
        extra_rows["land_parcels"] += [
            {"parcel_id": first_id + n, "geometry": to_wkt([rings])} for n in (0, 1)
        ]
        corners = (west + 2e-4, south + 2e-4), (east - 2e-4, north - 2e-4)
        extra_rows["taxi_trips"].append(
            make_trip(first_id, *((round(x, 6), round(y, 6)) for x, y in corners))
        )
    return {
        name: pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows.get(name, []), table.schema)]
        )
        for name, table in tables().items()
    }


def write(data_dir: Path, tables_by_name: dict[str, pa.Table]) -> str:
    """Write the tables as Parquet in the layout the queries expect and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables_by_name.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def create_trips_df(spark, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, TRIP_SCHEMA), TRIPS.schema)


def create_changes_df(spark, rows: list[dict]):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, CHANGE_SCHEMA), TRIP_CHANGES.schema
    )
