"""Declarative pipeline of four datasets, each defined by a function and materialised as a table.

Unlike ``curbgrid.plans.medallion``, every run is a full refresh, silver keeps nearly all raw
columns, and gold matches only pickups to zones.
"""

from pyspark.sql import DataFrame, SparkSession

from curbgrid.functions import grid
from curbgrid.operators.polygon_index import PolygonIndex
from curbgrid.plans import bronze, gold, silver
from curbgrid.sources.tables import TRIPS, ZONE_FILES
from curbgrid.sources.warehouse import Warehouse
from curbgrid.trips import PICKUP

TRIPS_BRONZE = "declared_trips_bronze"
TRIPS_SILVER = "declared_trips_silver"
ZONES_SILVER = "declared_zones_silver"
PICKUP_GOLD = "declared_pickup_gold"

# Taxi meter metadata that spatial analysis does not need.
DROPPED_COLUMNS = ("vendorid", "ratecodeid", "store_and_fwd_flag", "payment_type")
GOLD_COLUMNS = (
    "trip_distance",
    "pickup_geom",
    "pickup_zone",
    "dropoff_geom",
    "pickup_cell",
    "dropoff_cell",
)


def wide_trips(bronze_trips: DataFrame) -> DataFrame:
    """Drop ``DROPPED_COLUMNS`` (case-insensitive) and add the pickup and dropoff WKT points."""
    columns_to_drop = [
        name for name in bronze_trips.columns if name.lower() in DROPPED_COLUMNS
    ]
    return silver.with_points(bronze_trips.drop(*columns_to_drop))


def pickup_gold(
    silver_trips: DataFrame, silver_zones: DataFrame, level: int = grid.DEFAULT_LEVEL
) -> DataFrame:
    """Return one row per trip and matching pickup zone. The dropoff may be unmatched or missing."""
    zone_index = PolygonIndex.build(gold.silver_zone_layer(silver_zones), level)
    return gold.with_zone(
        gold.index_trips(silver_trips, level), zone_index, PICKUP
    ).select(*GOLD_COLUMNS)


def refresh_zones(warehouse: Warehouse, location: str) -> DataFrame:
    """Land the zone files and overwrite the silver zones table directly from the landing directory."""
    landing_path = bronze.land_zone_files(
        warehouse, bronze.read_downloads(warehouse.spark, location)
    )
    collections = bronze.read_zone_folder(warehouse.spark, landing_path)
    return warehouse.replace(ZONES_SILVER, silver.extract_zone_features(collections))


def refresh_trips(
    warehouse: Warehouse, location: str, source: str = "parquet"
) -> DataFrame:
    """Overwrite the bronze table with the raw trips, then rebuild the wide silver table from it."""
    warehouse.replace(
        TRIPS_BRONZE, bronze.read_trips(warehouse.spark, location, source)
    )
    return warehouse.replace(TRIPS_SILVER, wide_trips(warehouse.read(TRIPS_BRONZE)))


def run(
    warehouse: Warehouse,
    zones_location: str,
    trips_location: str,
    level: int = grid.DEFAULT_LEVEL,
    source: str = "parquet",
) -> DataFrame:
    """Refresh all four datasets from trips in the ``source`` format, and return gold at grid ``level``."""
    refresh_trips(warehouse, trips_location, source)
    refresh_zones(warehouse, zones_location)
    gold_df = pickup_gold(
        warehouse.read(TRIPS_SILVER), warehouse.read(ZONES_SILVER), level
    )
    return warehouse.replace(PICKUP_GOLD, gold_df)


def declared_zones_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the declarative silver zones dataset, with each geometry as both GeoJSON and WKT."""
    return refresh_zones(Warehouse.of_session(spark), ZONE_FILES.path(data_dir))


def declared_trips_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the declarative wide silver trips dataset, dropping meter metadata and adding WKT points."""
    return refresh_trips(Warehouse.of_session(spark), TRIPS.path(data_dir))


def declared_pickup_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all four declarative datasets and return the gold trips with their pickup zones."""
    return run(
        Warehouse.of_session(spark), ZONE_FILES.path(data_dir), TRIPS.path(data_dir)
    )
