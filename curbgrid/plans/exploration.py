"""Exploratory pipeline for new data, with silver as two temporary views plus profiling reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbgrid.functions import grid, shapes, wkt
from curbgrid.layers import resolution
from curbgrid.operators.polygon_index import PolygonIndex
from curbgrid.plans import bronze, gold, silver
from curbgrid.sources.tables import TRIPS, ZONE_FILES
from curbgrid.sources.warehouse import Warehouse

GOLD_TABLE = "explored_trips_gold"
TRIPS_VIEW = "explored_trips"
ZONES_VIEW = "explored_zones"
MEASURES_VIEW = "explored_zone_measures"
METRICS_VIEW = "explored_level_metrics"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Exploration:
    """Results of an exploratory run. To index at ``advised_level``, pass it to ``run`` as ``level``."""

    zone_measures: DataFrame
    advised_level: int | None
    level_metrics: DataFrame
    with_pickup_zone: DataFrame
    gold: DataFrame


def run(
    warehouse: Warehouse,
    zones_location: str,
    trips_location: str,
    level: int = grid.DEFAULT_LEVEL,
    source: str = "parquet",
) -> Exploration:
    """Register bronze, expose intermediate steps as temporary views, and create gold if it does not exist."""
    spark = warehouse.spark
    collections = bronze.load_zones(
        warehouse, bronze.read_downloads(spark, zones_location)
    )
    trips = silver.with_points(bronze.register_trips(warehouse, trips_location, source))
    _register_view(trips.select(*silver.TRIP_COLUMNS), TRIPS_VIEW)
    zones = _register_view(
        silver.extract_zone_features(collections).drop("json_geometry"), ZONES_VIEW
    )

    layer = gold.silver_zone_layer(zones)
    recommendation = resolution.recommend_level(layer).first()
    _log.info(
        "Advised grid level for %d zones: %s",
        recommendation.shapes,
        recommendation.level,
    )

    zone_index = PolygonIndex.build(layer, level)
    gold.register_views(trips, zone_index, level)
    with_pickup_zone = spark.table(gold.PICKUP_ZONE_VIEW)
    return Exploration(
        zone_measures=_register_view(_compute_zone_measures(zones), MEASURES_VIEW),
        advised_level=recommendation.level,
        level_metrics=_register_view(resolution.level_metrics(layer), METRICS_VIEW),
        with_pickup_zone=with_pickup_zone,
        gold=warehouse.create_if_absent(
            GOLD_TABLE,
            lambda: gold.build_gold_rows(with_pickup_zone, zone_index, trips),
        ),
    )


def _register_view(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df


def _compute_zone_measures(silver_zones: DataFrame) -> DataFrame:
    shape_sql = shapes.well_formed_or_null(wkt.to_shape("geometry"))
    return silver_zones.selectExpr("*", f"{shape_sql} AS shape").selectExpr(
        "properties.objectid",
        "properties.zone",
        "geometry",
        f"{shapes.area('shape')} AS area",
        f"{shapes.perimeter('shape')} AS length",
    )


def exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory pipeline, register its reports as temporary views, and return the pickup-zone view."""
    result = run(
        Warehouse.of_session(spark), ZONE_FILES.path(data_dir), TRIPS.path(data_dir)
    )
    return result.with_pickup_zone
