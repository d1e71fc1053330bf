"""Trip activity around points of interest: stations, hospitals, shelters and taxi stands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions.scalars import is_valid_point
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.proximity import join_within, with_nearest_site
from curbgrid.operators.quantiles import exact_quantiles
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import PLACES, TRIPS
from curbgrid.trips import (
    DROPOFF,
    HAS_PLAUSIBLE_DURATION,
    PICKUP,
    DURATION_SECONDS,
    count_trip_ends,
    trip_ends,
)

CATCHMENT_RADIUS_METRES = 400.0
HOSPITAL_RADIUS_METRES = 150.0

_POINT_COLUMNS = ("longitude", "latitude")
_HAS_VALID_POINT = is_valid_point(*_POINT_COLUMNS)


def _filter_valid_places(places: DataFrame, kind: str | None = None) -> DataFrame:
    selected_places = places if kind is None else places.where(F.col("kind") == kind)
    return selected_places.where(_HAS_VALID_POINT).select("place_id", *_POINT_COLUMNS)


def count_catchment_trips(
    trips: DataFrame, places: DataFrame, radius_m: float = CATCHMENT_RADIUS_METRES
) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` within ``radius_m`` of each place; null if its location is invalid."""
    matches = join_within(
        trip_ends(trips).where(_HAS_VALID_POINT),
        *_POINT_COLUMNS,
        _filter_valid_places(places),
        radius_m,
    )
    return places.join(
        count_trip_ends(matches, "place_id"), "place_id", "left"
    ).selectExpr(
        "place_id",
        "kind",
        f"IF({_HAS_VALID_POINT}, coalesce(pickups, 0L), NULL) AS pickups",
        f"IF({_HAS_VALID_POINT}, coalesce(dropoffs, 0L), NULL) AS dropoffs",
    )


def find_nearest_place_to_dropoff(
    trips: DataFrame, places: DataFrame, kind: str
) -> DataFrame:
    """Return the nearest place of the given kind and its ``distance_m`` for each trip with a valid dropoff."""
    dropoffs = trips.where(DROPOFF.is_valid).select("trip_id", *DROPOFF.point)
    nearest = with_nearest_site(
        dropoffs, *DROPOFF.point, _filter_valid_places(places, kind), "place_id"
    )
    return nearest.drop(*DROPOFF.point)


def compute_hospital_access(
    trips: DataFrame,
    zones: ZoneMap,
    places: DataFrame,
    radius_m: float = HOSPITAL_RADIUS_METRES,
) -> DataFrame:
    """Compute the count, median duration and median cost of trips ending at a hospital, per pickup zone."""
    valid_trips = trips.where(f"{HAS_PLAUSIBLE_DURATION} AND {DROPOFF.is_valid}")
    hospital_trips = join_within(
        valid_trips,
        *DROPOFF.point,
        _filter_valid_places(places, "hospital"),
        radius_m,
        "left_semi",
    )
    measures = zones.match(hospital_trips, PICKUP).selectExpr(
        "objectid",
        f"stack(2, true, {DURATION_SECONDS}, false, total_amount) AS (is_duration, value)",
    )
    medians = exact_quantiles(
        checkpoint(measures),
        ["objectid", "is_duration"],
        "value",
        {"median": 0.5},
        {"trips": "true"},
    )
    return (
        zones.ids()
        .unionByName(medians, allowMissingColumns=True)
        .groupBy("objectid")
        .agg(
            F.expr("sum(IF(is_duration, trips, 0L)) AS hospital_trips"),
            F.expr("max(IF(is_duration, median, NULL)) AS median_seconds"),
            F.expr("max(IF(NOT is_duration, median, NULL)) AS median_amount"),
        )
    )


def place_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups and dropoffs within walking distance of each place."""
    return count_catchment_trips(
        TRIPS.read(spark, data_dir), PLACES.read(spark, data_dir)
    )


def dropoff_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each dropoff's nearest station, to show where taxis feed or replace public transport."""
    return find_nearest_place_to_dropoff(
        TRIPS.read(spark, data_dir), PLACES.read(spark, data_dir), "station"
    )


def hospital_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median duration and cost of hospital trips from each zone, for health planning."""
    return compute_hospital_access(
        TRIPS.read(spark, data_dir),
        ZoneMap.read(spark, data_dir),
        PLACES.read(spark, data_dir),
    )
