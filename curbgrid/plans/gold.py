"""The gold layer: trips enriched with their pickup and dropoff zones.

Both spatial joins are inner joins. A trip is dropped if either endpoint has no zone, and overlapping
zones produce one row per match; ``curbgrid.plans.assurance`` accounts for both effects.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import grid, hexagons, shapes, wkt
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.polygon_index import PolygonIndex
from curbgrid.plans import silver
from curbgrid.runtime import with_row_ids
from curbgrid.sources.tables import TRIPS
from curbgrid.sources.warehouse import Warehouse
from curbgrid.trips import BOTH_ENDS, DROPOFF, PICKUP, TripEnd

TABLE = "trips_gold"
HEXAGON_TABLE = "trips_gold_h3"
INDEXED_TRIPS_VIEW = "trips_indexed"
INDEXED_ZONES_VIEW = "zones_indexed"
PICKUP_ZONE_VIEW = "trips_with_pickup_zone"

INDEXED_COLUMNS = (*silver.TRIP_COLUMNS, "pickup_cell", "dropoff_cell", "trip_line")
COLUMNS = (
    "trip_distance",
    "pickup_geom",
    "dropoff_geom",
    "pickup_cell",
    "dropoff_cell",
    "pickup_zone",
    "dropoff_zone",
    "trip_line",
)
PICKUP_ZONE_COLUMNS = tuple(name for name in COLUMNS if name != "dropoff_zone")


def with_coordinates(trips: DataFrame, *ends: TripEnd) -> DataFrame:
    """Parse each endpoint's longitude and latitude from its WKT point, unless the columns already exist.

    A missing point yields NaN. With null, Spark would infer a filter that parses the WKT a second time.
    """
    coordinate_columns = {
        name: F.coalesce(F.expr(extract(end.column("geom"))), F.lit(math.nan))
        for end in ends
        for name, extract in zip(end.point, (wkt.point_x, wkt.point_y), strict=True)
        if name not in trips.columns
    }
    return trips.withColumns(coordinate_columns) if coordinate_columns else trips


def index_trips(silver_trips: DataFrame, level: int = grid.DEFAULT_LEVEL) -> DataFrame:
    """Add coordinates and grid cells for both endpoints, and the straight ``trip_line`` between them."""
    cell_columns = {
        end.column("cell"): F.expr(grid.point_cell(*end.point, level))
        for end in BOTH_ENDS
    }
    trip_line = F.expr(wkt.make_line("pickup_geom", "dropoff_geom"))
    return with_coordinates(silver_trips, *BOTH_ENDS).withColumns(
        {**cell_columns, "trip_line": trip_line}
    )


def silver_zone_layer(silver_zones: DataFrame) -> DataFrame:
    """Convert silver zones to a ``feature, zone, shape`` layer. Duplicate features get distinct IDs."""
    shape_sql = shapes.keep_well_formed(wkt.to_shape("geometry"))
    parsed_zones = silver_zones.selectExpr("properties.zone", f"{shape_sql} AS shape")
    return with_row_ids(parsed_zones, "feature")


def with_zone(
    trips: DataFrame,
    zone_index: PolygonIndex,
    end: TripEnd,
    stats_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per trip and zone matching ``end``, with the zone name added, e.g. as ``pickup_zone``."""
    aliased_index = zone_index.select(f"zone AS {end.column('zone')}")
    return aliased_index.join(
        with_coordinates(trips, end), *end.point, counted=stats_df
    )


def register_views(
    silver_trips: DataFrame, zone_index: PolygonIndex, level: int = grid.DEFAULT_LEVEL
) -> DataFrame:
    """Register temporary views for indexed trips, indexed zones and trips with their pickup zone.

    Returns the trips with their pickup zone, including the coordinate columns that the view omits.
    """
    indexed_trips = index_trips(silver_trips, level)
    with_pickup = with_zone(indexed_trips, zone_index, PICKUP)
    indexed_trips.select(*INDEXED_COLUMNS).createOrReplaceTempView(INDEXED_TRIPS_VIEW)
    zone_index.pieces().createOrReplaceTempView(INDEXED_ZONES_VIEW)
    with_pickup.select(*PICKUP_ZONE_COLUMNS).createOrReplaceTempView(PICKUP_ZONE_VIEW)
    return with_pickup


def build_gold_rows(
    with_pickup: DataFrame, zone_index: PolygonIndex, silver_trips: DataFrame
) -> DataFrame:
    """Build gold rows by adding dropoff zones to the ``silver_trips`` already matched in ``with_pickup``."""
    return with_zone(
        with_pickup, zone_index, DROPOFF, with_coordinates(silver_trips, DROPOFF)
    ).select(*COLUMNS)


def gold_rows(
    silver_trips: DataFrame, zone_index: PolygonIndex, level: int = grid.DEFAULT_LEVEL
) -> DataFrame:
    """Build gold rows from silver trips at grid ``level``. The index must have a ``zone`` attribute."""
    return build_gold_rows(
        with_zone(index_trips(silver_trips, level), zone_index, PICKUP),
        zone_index,
        silver_trips,
    )


def with_hexagons(
    trips: DataFrame, resolution: int = hexagons.DEFAULT_RESOLUTION
) -> DataFrame:
    """Add ``pickup_h3`` and ``dropoff_h3``, which are null for missing or out-of-range endpoints."""
    return with_coordinates(trips, *BOTH_ENDS).withColumns(
        {
            end.column("h3"): hexagons.point_to_hexagon(*end.point, resolution)["id"]
            for end in BOTH_ENDS
        }
    )


def keyed_by_hexagon(
    gold_df: DataFrame, resolution: int = hexagons.DEFAULT_RESOLUTION
) -> DataFrame:
    """Replace the grid cell columns in either pipeline's gold rows with ``pickup_h3`` and ``dropoff_h3``."""
    column_mapping = {end.column("cell"): end.column("h3") for end in BOTH_ENDS}
    return with_hexagons(gold_df, resolution).select(
        *(column_mapping.get(name, name) for name in gold_df.columns)
    )


def gold_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table of trips with their zones, grid cells and trip line, creating it if needed."""
    zone_index = ZoneMap.read(spark, data_dir).index("zone")
    trips = silver.with_points(TRIPS.read(spark, data_dir))
    with_pickup = register_views(trips, zone_index)
    return Warehouse.of_session(spark).create_if_absent(
        TABLE, lambda: build_gold_rows(with_pickup, zone_index, trips)
    )


def gold_hex_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table keyed by resolution-9 H3 IDs for H3 consumers, creating it if needed."""
    zone_index = ZoneMap.read(spark, data_dir).index("zone")
    gold_df = gold_rows(silver.with_points(TRIPS.read(spark, data_dir)), zone_index)
    return Warehouse.of_session(spark).create_if_absent(
        HEXAGON_TABLE, lambda: keyed_by_hexagon(gold_df)
    )


def trips_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temporary view of silver trips with their grid cells and trip line."""
    indexed_trips = index_trips(silver.with_points(TRIPS.read(spark, data_dir)))
    indexed_trips.select(*INDEXED_COLUMNS).createOrReplaceTempView(INDEXED_TRIPS_VIEW)
    return spark.table(INDEXED_TRIPS_VIEW)


def trips_hex_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver trips with resolution-9 H3 IDs for both endpoints, as join keys for other H3 data."""
    indexed_trips = silver.with_points(with_hexagons(TRIPS.read(spark, data_dir)))
    return indexed_trips.select(
        "trip_id", *silver.TRIP_COLUMNS, "pickup_h3", "dropoff_h3"
    )
