"""The silver layer: one row per zone feature and per trip, with geometry as well-known text (WKT)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import geojson, wkt
from curbgrid.plans import bronze
from curbgrid.sources.feature_files import explode_features
from curbgrid.sources.tables import TRIPS, ZONE_FILES
from curbgrid.sources.warehouse import Warehouse
from curbgrid.trips import BOTH_ENDS

ZONES_TABLE = "zones_silver"
TRIPS_TABLE = "trips_silver"
TRIP_COLUMNS = (
    "trip_distance",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_geom",
    "dropoff_geom",
    "total_amount",
)


def extract_zone_features(collections: DataFrame) -> DataFrame:
    """Return ``type, properties, json_geometry`` and WKT ``geometry`` for each feature.

    Features with missing or malformed geometry are kept, with null WKT.
    """
    return explode_features(collections).selectExpr(
        "type",
        "properties",
        "json_geometry",
        f"{geojson.to_wkt('geometry')} AS geometry",
    )


def with_points(trips: DataFrame) -> DataFrame:
    """Add ``pickup_geom`` and ``dropoff_geom`` as WKT points, null for non-finite coordinates."""
    return trips.withColumns(
        {end.column("geom"): F.expr(wkt.point(*end.point)) for end in BOTH_ENDS}
    )


def slim_trips(trips: DataFrame) -> DataFrame:
    """Select each trip's distance, timestamps, total amount and pickup and dropoff WKT points."""
    return with_points(trips).select(*TRIP_COLUMNS)


def create_zones_table(warehouse: Warehouse, collections: DataFrame) -> DataFrame:
    """Create the silver zones table from bronze collections if it does not exist."""
    return warehouse.create_if_absent(
        ZONES_TABLE, lambda: extract_zone_features(collections).drop("json_geometry")
    )


def store_trips(warehouse: Warehouse) -> DataFrame:
    """Create the silver trips table from the bronze table if it does not exist."""
    return warehouse.create_if_absent(
        TRIPS_TABLE, lambda: slim_trips(warehouse.read(bronze.TRIPS_TABLE))
    )


def silver_zones_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver zones table, built from the downloaded GeoJSON files."""
    warehouse = Warehouse.of_session(spark)
    return create_zones_table(
        warehouse, bronze.load_zones(warehouse, ZONE_FILES.read(spark, data_dir))
    )


def silver_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver trips table: distance, timestamps, amount and pickup and dropoff WKT points."""
    warehouse = Warehouse.of_session(spark)
    bronze.register_trips(warehouse, TRIPS.path(data_dir))
    return store_trips(warehouse)
