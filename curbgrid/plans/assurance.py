"""Validate the gold layer's zone joins and handle the trips that they drop or duplicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions.scalars import is_finite
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.proximity import with_nearest_outline
from curbgrid.operators.ray_casting import EdgeBands
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import BOTH_ENDS, DROPOFF, PICKUP

# Relative tolerance within which zone areas are treated as equal.
AREA_TOLERANCE = 1e-6
# About 500 m, which exceeds GPS drift between tall buildings.
SNAP_DEGREES = 0.005


def match_without_index(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return one row per trip, pickup zone and dropoff zone, matched by plain ray casting."""
    edge_bands = EdgeBands.build(zones.layer("zone"))
    matched = trips.select("trip_id", "trip_distance", *PICKUP.point, *DROPOFF.point)
    for end in BOTH_ENDS:
        zone_columns = (
            f"{name} AS {end.column(name)}" for name in ("objectid", "zone")
        )
        matched = edge_bands.join(matched, *end.point, *zone_columns).drop(*end.point)
    return matched


def reconcile(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count trips and their resulting gold rows by number of pickup and dropoff zone matches."""
    for end in BOTH_ENDS:
        trips = zones.index().with_matches(
            trips, *end.point, "objectid", end.column("zones")
        )
    return (
        trips.groupBy(
            F.size("pickup_zones").alias("pickup_matches"),
            F.size("dropoff_zones").alias("dropoff_matches"),
            F.expr(f"NOT {is_finite(*PICKUP.point, *DROPOFF.point)}").alias(
                "lacks_point"
            ),
        )
        .agg(F.count("*").alias("trips"))
        .withColumn("gold_rows", F.expr("trips * pickup_matches * dropoff_matches"))
    )


def with_single_zones(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Add the ``objectid`` and ``zone`` of the smallest pickup and dropoff zones, keeping one row per trip.

    Where districts overlap zones, the smallest match is the most specific. Ties are broken by lowest
    objectid. An unmatched pickup or dropoff gets nulls.
    """
    smallest_zones = f"filter(_zones, z -> z.area - {AREA_TOLERANCE}D * abs(z.area) <= array_min(_zones.area))"
    selected_zone = f"IF(size(_zones) < 2, get(_zones, 0), array_min({smallest_zones}))"
    for end in BOTH_ENDS:
        columns = trips.columns
        trips = (
            zones.index("zone", "area")
            .with_matches(trips, *end.point, "struct(objectid, zone, area)", "_zones")
            .withColumn("_chosen", F.expr(selected_zone))
            .selectExpr(
                *columns,
                f"_chosen.objectid AS {end.column('objectid')}",
                f"_chosen.zone AS {end.column('zone')}",
            )
        )
    return trips


def snap_unzoned(
    trips: DataFrame, zones: ZoneMap, max_degrees: float = SNAP_DEGREES
) -> DataFrame:
    """Return valid pickups that match no zone, each with its nearest zone within ``max_degrees``."""
    pickups = trips.where(PICKUP.is_valid).select("trip_id", *PICKUP.point)
    unmatched = checkpoint(zones.index().join(pickups, *PICKUP.point, how="left_anti"))
    return with_nearest_outline(
        unmatched, *PICKUP.point, zones.layer(), "objectid", max_degrees
    )


def zone_join_unindexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pickups and dropoffs to zones without a grid index, as a baseline for the gold table."""
    return match_without_index(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with gold by counting the trips that the joins drop, keep or duplicate."""
    return reconcile(TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir))


def trips_single_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign at most one zone per pickup and dropoff, so that no trip is dropped or double-counted."""
    labelled = with_single_zones(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )
    return labelled.select(
        "trip_id",
        "total_amount",
        "pickup_objectid",
        "pickup_zone",
        "dropoff_objectid",
        "dropoff_zone",
    )


def unzoned_pickup_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap pickups that fall just outside every zone because of GPS drift to their nearest zone."""
    return snap_unzoned(TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir))
