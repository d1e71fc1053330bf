"""A single, resumable entry point for building the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from curbgrid.functions import grid
from curbgrid.operators.polygon_index import PolygonIndex
from curbgrid.plans import bronze, gold, silver
from curbgrid.sources.tables import TRIPS, ZONE_FILES
from curbgrid.sources.warehouse import Warehouse

GOLD_TABLE = "medallion_trips_gold"


def run(
    warehouse: Warehouse,
    zones_location: str,
    trips_location: str,
    level: int = grid.DEFAULT_LEVEL,
    source: str = "parquet",
) -> DataFrame:
    """Build any tables missing from ``warehouse`` and return the gold table.

    Every run lands the zone files again and replaces the bronze zones table. Completed silver and
    gold tables are left unchanged, so an interrupted run can be resumed by rerunning it.
    ``level`` is the grid level of the gold table, and ``source`` is the file format of the raw trips.
    """
    collections = bronze.load_zones(
        warehouse, bronze.read_downloads(warehouse.spark, zones_location)
    )
    bronze.register_trips(warehouse, trips_location, source)
    zones = silver.create_zones_table(warehouse, collections)
    trips = silver.store_trips(warehouse)
    return warehouse.create_if_absent(
        GOLD_TABLE,
        lambda: gold.gold_rows(
            trips, PolygonIndex.build(gold.silver_zone_layer(zones), level), level
        ),
    )


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw zone files and trips, materialising silver, and return the gold table."""
    return run(
        Warehouse.of_session(spark), ZONE_FILES.path(data_dir), TRIPS.path(data_dir)
    )
