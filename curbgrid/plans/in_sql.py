"""Build silver and gold in pure SQL, using the functions from ``curbgrid.functions.catalog``."""

from pyspark.sql import DataFrame, SparkSession

from curbgrid.functions import catalog, grid
from curbgrid.functions.chips import OUTSIDE_CELL
from curbgrid.plans import bronze, gold
from curbgrid.sources.tables import TRIPS, ZONES
from curbgrid.sources.warehouse import Warehouse

ZONES_BRONZE = "sql_zones_bronze"
ZONES_SILVER = "sql_zones_silver"
TRIPS_SILVER = "sql_trips_silver"
GOLD_TABLE = "sql_trips_gold"
INDEXED_TRIPS_VIEW = "sql_trips_indexed"
INDEXED_ZONES_VIEW = "sql_zones_indexed"
PICKUP_ZONE_VIEW = "sql_trips_with_pickup_zone"

_SILVER_ZONES = """
    SELECT objectid, properties, st_astext(st_geomfromgeojson(
        concat('{{"type":"', geometry.type, '","coordinates":', geometry.coordinates, '}}'))) AS geometry
    FROM (SELECT /*+ REPARTITION({tasks}, objectid) */ * FROM {zones})"""
_SILVER_TRIPS = """
    SELECT trip_distance, pickup_datetime, dropoff_datetime,
           st_astext(st_point(pickup_longitude, pickup_latitude)) AS pickup_geom,
           st_astext(st_point(dropoff_longitude, dropoff_latitude)) AS dropoff_geom, total_amount
    FROM {trips}"""
_INDEXED_TRIPS = """
    SELECT *, grid_cell(pickup_geom, {level}) AS pickup_cell,
           grid_cell(dropoff_geom, {level}) AS dropoff_cell,
           st_makeline(array(pickup_geom, dropoff_geom)) AS trip_line
    FROM {trips}"""
_ZONES_WITH_LEVEL = "SELECT *, grid_level(geometry, {level}) AS zone_level FROM {zones}"
_INDEXED_ZONES = """
    SELECT objectid, properties.zone, chip.*
    FROM ({levelled}), LATERAL grid_chips(geometry, zone_level) AS chip"""
_WITH_ZONE = """
    SELECT {columns}
    FROM (SELECT *, explode(array_distinct(cells)) AS cell FROM (SELECT *, {cells} AS cells FROM {trips}))
    JOIN (SELECT zone AS {end}_zone, cell, is_core, edges FROM {zones}) USING (cell)
    WHERE is_core OR chip_contains(edges, {end}_geom)"""


def run(
    warehouse: Warehouse,
    zones_location: str,
    trips_location: str,
    level: int = grid.DEFAULT_LEVEL,
    source: str = "parquet",
) -> DataFrame:
    """Create any missing silver and gold tables, replace the three temporary views, and return gold.

    ``zones_location`` is a Parquet table of features. Very wide zones are tessellated at a coarser level
    than ``level``, so each point is joined to chips on its cell at every level in use.
    """
    spark = warehouse.spark
    full_name = warehouse.full_name
    catalog.register(spark)
    warehouse.register(ZONES_BRONZE, zones_location)
    bronze.register_trips(warehouse, trips_location, source)
    num_partitions = spark.sparkContext.defaultParallelism
    warehouse.create_by_sql(
        ZONES_SILVER,
        _SILVER_ZONES.format(zones=full_name(ZONES_BRONZE), tasks=num_partitions),
    )
    warehouse.create_by_sql(
        TRIPS_SILVER, _SILVER_TRIPS.format(trips=full_name(bronze.TRIPS_TABLE))
    )

    zone_levels_sql = _ZONES_WITH_LEVEL.format(
        zones=full_name(ZONES_SILVER), level=grid.validate_level(level)
    )
    levels = spark.sql(
        f"SELECT collect_set(zone_level) FROM ({zone_levels_sql})"
    ).first()[0] or [level]

    def build_zone_join_sql(trips_view: str, end: str, columns: tuple[str, ...]) -> str:
        cell_exprs = (
            f"{end}_cell" if n == level else f"grid_cell({end}_geom, {n})"
            for n in sorted(levels)
        )
        cells_sql = f"array({', '.join(f'coalesce({cell}, {OUTSIDE_CELL})' for cell in cell_exprs)})"
        return _WITH_ZONE.format(
            columns=", ".join(columns),
            cells=cells_sql,
            trips=trips_view,
            zones=INDEXED_ZONES_VIEW,
            end=end,
        )

    views = {
        INDEXED_TRIPS_VIEW: _INDEXED_TRIPS.format(
            trips=full_name(TRIPS_SILVER), level=level
        ),
        INDEXED_ZONES_VIEW: _INDEXED_ZONES.format(levelled=zone_levels_sql),
        PICKUP_ZONE_VIEW: build_zone_join_sql(
            INDEXED_TRIPS_VIEW, "pickup", gold.PICKUP_ZONE_COLUMNS
        ),
    }
    for view_name, query in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {query}")
    return warehouse.create_by_sql(
        GOLD_TABLE, build_zone_join_sql(PICKUP_ZONE_VIEW, "dropoff", gold.COLUMNS)
    )


def sql_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver tables, views and gold table in pure SQL, and return gold."""
    return run(Warehouse.of_session(spark), ZONES.path(data_dir), TRIPS.path(data_dir))
