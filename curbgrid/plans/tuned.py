"""Build the gold table by indexing zones and trips at the grid level recommended for the zones."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import grid
from curbgrid.layers import resolution
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.plans import bronze, gold, silver
from curbgrid.sources.tables import TRIPS, ZONES
from curbgrid.sources.warehouse import Warehouse

GOLD_TABLE = "tuned_trips_gold"

_log = logging.getLogger(__name__)


def run(
    warehouse: Warehouse,
    zones_location: str,
    trips_location: str,
    level: int | None = None,
    source: str = "parquet",
) -> DataFrame:
    """Rebuild the tuned gold table, recording the grid level in a ``level`` column.

    ``zones_location`` is a Parquet table of features, and ``source`` is the file format of the trips.
    ``level`` defaults to the recommended level. It affects cell IDs but not which zones match.
    """
    features = warehouse.spark.read.schema(ZONES.schema).parquet(zones_location)
    if level is None:
        recommendation = resolution.recommend_level(ZoneMap(features).layer()).first()
        _log.info(
            "Advised grid level for %d zones: %s",
            recommendation.shapes,
            recommendation.level,
        )
        level = recommendation.level if recommendation.shapes else grid.DEFAULT_LEVEL
    zone_index = ZoneMap(features, max(level, grid.MIN_LEVEL)).index("zone")
    trips = silver.with_points(
        bronze.read_trips(warehouse.spark, trips_location, source)
    )
    gold_df = gold.gold_rows(trips, zone_index, level)
    return warehouse.replace(GOLD_TABLE, gold_df.withColumn("level", F.lit(level)))


def build_tuned_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table at the grid level recommended for the current zones."""
    return run(Warehouse.of_session(spark), ZONES.path(data_dir), TRIPS.path(data_dir))
