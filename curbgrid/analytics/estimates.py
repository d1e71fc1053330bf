"""Approximate queries using sketches, coarse grids and sampling, each with a documented error."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbgrid.functions import grid
from curbgrid.functions.scalars import is_finite
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.runtime import checkpoint_with_metrics
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import BOTH_ENDS, DROPOFF, PICKUP

TOLERANCE_DEGREES = 0.001
DESTINATION_LEVEL = 20
# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
ROUTE_LEVEL = 15
HEAVY_ROUTE_DIVISOR = 2000
SAMPLE_SIZE_PER_ZONE = 100


def estimate_pickups(
    trips: DataFrame, zones: ZoneMap, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Estimate pickups per zone; only those within ``tolerance`` degrees of a boundary may be misassigned.

    Pickups are aggregated by grid cell, and only the cell centres are joined to zones. The grid is the
    coarsest whose cell corners lie within ``tolerance`` of the cell centre.
    """
    level = math.ceil(math.log2(math.hypot(360, 180) / 2 / tolerance))
    x, y = PICKUP.point
    cell_centres = (
        trips.where(f"abs({x}) <= 180D AND abs({y}) <= 90D")
        .groupBy(
            F.expr(grid.cell_x(x, level)).alias("x"),
            F.expr(grid.cell_y(y, level)).alias("y"),
        )
        .count()
        .selectExpr(
            f"{grid.west_edge('x + 0.5D', level)} AS {x}",
            f"{grid.south_edge('y + 0.5D', level)} AS {y}",
            "count",
        )
    )
    zone_counts = (
        zones.match(cell_centres, PICKUP)
        .groupBy("objectid")
        .agg(F.sum("count").alias("pickups"))
    )
    return (
        zones.layer().select("objectid").join(zone_counts, "objectid", "left").fillna(0)
    )


def estimate_distinct_destinations(
    trips: DataFrame, zones: ZoneMap, level: int = DESTINATION_LEVEL
) -> DataFrame:
    """Return ``trips`` and the approximate number of distinct dropoff cells per pickup zone.

    The row with a null ``objectid`` is the total across all zones, counting each trip once. Only
    fixed-size HyperLogLog sketches are shuffled.
    """
    valid_trips = trips.where(DROPOFF.is_valid).selectExpr(
        *PICKUP.point, f"{grid.point_cell(*DROPOFF.point, level)} AS cell"
    )
    aggregates = (
        F.count("*").alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cell", SKETCH_BITS)).alias(
            "destinations"
        ),
    )
    zone_stats = zones.match(valid_trips, PICKUP).groupBy("objectid").agg(*aggregates)
    return zone_stats.unionByName(
        zones.zoned(valid_trips, PICKUP).agg(*aggregates), allowMissingColumns=True
    )


def estimate_fare_quantiles(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of finite total amounts per pickup zone."""
    quantiles = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        zones.match(trips.where(is_finite("total_amount")), PICKUP)
        .groupBy("objectid")
        .agg(F.count("*").alias("trips"), quantiles.alias("amounts"))
        .selectExpr(
            "objectid",
            "trips",
            "amounts[0] AS amount_p50",
            "amounts[1] AS amount_p90",
            "amounts[2] AS amount_p99",
        )
    )


def find_heavy_routes(
    trips: DataFrame, level: int = ROUTE_LEVEL, divisor: int = HEAVY_ROUTE_DIVISOR
) -> DataFrame:
    """Return the cell-to-cell routes that account for at least ``1 / divisor`` of trips.

    The counts are exact. Route cardinality within a city is limited and counts are pre-aggregated
    map-side, so a sketch would save little.
    """
    cell_columns = [
        F.expr(cell_index_fn(coordinate, level)).alias(end.column(axis))
        for end in BOTH_ENDS
        for cell_index_fn, coordinate, axis in zip(
            (grid.cell_x, grid.cell_y), end.point, "xy", strict=True
        )
    ]
    valid_trips = trips.where(f"{PICKUP.is_valid} AND {DROPOFF.is_valid}")
    routes, metrics = checkpoint_with_metrics(
        valid_trips.groupBy(*cell_columns).agg(F.count("*").alias("trips")),
        trips="coalesce(sum(trips), 0)",
    )
    return routes.where(F.col("trips") * divisor >= metrics["trips"])


def sample_per_zone(
    trips: DataFrame,
    zones: ZoneMap,
    sample_size: int = SAMPLE_SIZE_PER_ZONE,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample up to ``sample_size`` distinct trips per pickup zone, with sampling weights.

    The ids with the lowest hashes are selected, so the sample is deterministic regardless of row order.
    For sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task shuffles only its local
    top-k rows, so a busy zone's trips never all land in one partition.
    """
    zone_trips = zones.match(trips, PICKUP).select("objectid", "trip_id").distinct()
    hash_window = Window.partitionBy("objectid").orderBy(
        F.xxhash64("trip_id", "objectid", F.lit(seed)), "trip_id"
    )
    sample = zone_trips.withColumn("place", F.row_number().over(hash_window)).where(
        F.col("place") <= sample_size
    )
    populations = zone_trips.groupBy("objectid").agg(
        F.count("trip_id").alias("population")
    )
    return sample.join(populations, "objectid").selectExpr(
        "objectid",
        "trip_id",
        "population",
        f"population / least(population, {sample_size}) AS weight",
    )


def approx_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pickups per zone; points within 0.001 degrees of a boundary may be misassigned."""
    return estimate_pickups(TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir))


def approx_distinct_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct destinations per pickup zone and citywide."""
    return estimate_distinct_destinations(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of total fares per pickup zone."""
    return estimate_fare_quantiles(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cell-to-cell routes that account for at least 1 in 2,000 trips."""
    return find_heavy_routes(TRIPS.read(spark, data_dir))


def zone_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 trips per pickup zone, with weights, so low-volume zones are visible on maps."""
    return sample_per_zone(TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir))
