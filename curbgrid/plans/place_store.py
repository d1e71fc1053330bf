"""Cluster trips by pickup location so that bounding-box queries can skip most of the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import grid
from curbgrid.operators.segments import Box
from curbgrid.sources.tables import TRIPS
from curbgrid.sources.warehouse import Warehouse
from curbgrid.trips import PICKUP

TABLE = "trips_by_place"
DOWNTOWN = Box(west=-73.77, south=40.76, east=-73.74, north=40.79)
# Z-order resolution: cells of about 30 m by 20 m.
Z_ORDER_LEVEL = 20


def cluster_by_pickup(trips: DataFrame, level: int = Z_ORDER_LEVEL) -> DataFrame:
    """Range-partition and sort trips by the Z-order value of their pickup cell.

    Each file, row group and page then covers a small area, so coordinate filters can skip data using
    Parquet statistics. Trips with an invalid pickup are grouped separately to keep min/max ranges tight.
    The last two sort keys spread hot spots and heavily duplicated rows across multiple files.
    """
    x, y = PICKUP.point
    z_order_sql = " | ".join(
        f"shiftleft(_x & {1 << bit}L, {bit + 1}) | shiftleft(_y & {1 << bit}L, {bit})"
        for bit in range(level)
    )
    sort_keys = ["_curve", "trip_id", "_source"]
    return (
        trips.selectExpr(
            "*",
            f"IF({PICKUP.is_valid}, {grid.cell_x(x, level)}, NULL) AS _x",
            f"IF({PICKUP.is_valid}, {grid.cell_y(y, level)}, NULL) AS _y",
        )
        .selectExpr(
            *trips.columns,
            f"{z_order_sql} AS _curve",
            "spark_partition_id() AS _source",
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*trips.columns)
    )


def store_clustered_trips(
    warehouse: Warehouse, trips: DataFrame, refresh: bool = False
) -> DataFrame:
    """Return the clustered trips table, creating it if absent or rebuilding it if ``refresh`` is set."""
    if refresh:
        return warehouse.replace(TABLE, cluster_by_pickup(trips))
    return warehouse.create_if_absent(TABLE, lambda: cluster_by_pickup(trips))


def filter_by_pickup_window(trips: DataFrame, window: Box) -> DataFrame:
    """Return trips picked up within the bounding box ``window``, boundary included."""
    x, y = map(F.col, PICKUP.point)
    return trips.where(
        x.between(window.west, window.east) & y.between(window.south, window.north)
    )


def trips_window_lookup(
    spark: SparkSession, data_dir: str, window: Box = DOWNTOWN, refresh: bool = False
) -> DataFrame:
    """Query the clustered trips table for pickups within a bounding box."""
    clustered_trips = store_clustered_trips(
        Warehouse.of_session(spark), TRIPS.read(spark, data_dir), refresh
    )
    return filter_by_pickup_window(clustered_trips, window).select(
        "trip_id", "pickup_datetime", *PICKUP.point, "trip_distance", "total_amount"
    )
