"""Measure, convert, index and join land parcels, a large WKT layer of widely varying geometries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import pieces, shapes, wkb, wkt
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.compact_cover import compact_cover
from curbgrid.operators.dissolve import dissolve
from curbgrid.operators.lookup import Lookup
from curbgrid.operators.overlay import (
    INTERSECTION_AREA,
    TessellatedLayer,
    area_shares,
    overlapping_pairs,
)
from curbgrid.operators.polygon_index import PolygonIndex
from curbgrid.operators.self_crossing import self_crossing
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import PARCELS, TRIPS
from curbgrid.sources.warehouse import Warehouse
from curbgrid.trips import count_trip_ends, trip_ends

WKB_TABLE = "parcels_wkb"
# Cells of about 30 m by 20 m, slightly larger than a typical parcel.
PARCEL_LEVEL = 20
COVER_LEVELS = (14, 21)
METRES_PER_DEGREE = 111_195.0
SQUARE_METRES_PER_HECTARE = 10_000
# About one square decimetre, in square degrees.
MIN_USE_AREA = 1e-12


def build_parcel_layer(parcels: DataFrame, *attributes: str) -> DataFrame:
    """Return ``parcel_id``, ``attributes`` and ``shape`` for parcels with well-formed polygon WKT."""
    shape = shapes.keep_well_formed(wkt.to_shape("geometry"))
    return parcels.selectExpr("parcel_id", *attributes, f"{shape} AS shape")


def filter_measurable_parcels(parcels: DataFrame) -> DataFrame:
    """Return ``parcel_id, area, shape`` for parcels with a positive area and no self-intersections."""
    layer = checkpoint(
        build_parcel_layer(parcels).selectExpr(
            "parcel_id",
            f"{shapes.area('shape')} AS area",
            f"{shapes.area_tolerance('shape')} AS rounding",
            "shape",
        )
    )
    self_intersection_lookup = Lookup.of(
        self_crossing(layer.select("parcel_id", "shape"))
    )
    non_degenerate = layer.where("area > rounding").drop("rounding")
    return self_intersection_lookup.join(non_degenerate, ["parcel_id"], how="left_anti")


def measure_parcels(parcels: DataFrame, *attributes: str) -> DataFrame:
    """Compute each parcel's component counts, bounding box, area and perimeter.

    Area and perimeter are in metric units, using an equirectangular projection at the parcel's latitude.
    """
    x_scale = f"{METRES_PER_DEGREE}D * cos(radians((min_y + max_y) / 2D))"
    return (
        build_parcel_layer(parcels, *attributes)
        .selectExpr("*", f"inline(array({shapes.bounds('shape')}))")
        .withColumn("x_scale", F.expr(x_scale))
        .selectExpr(
            "parcel_id",
            *attributes,
            "size(shape) AS polygons",
            "size(flatten(shape)) - size(shape) AS holes",
            f"size({shapes.positions('shape')}) AS positions",
            "min_x",
            "min_y",
            "max_x",
            "max_y",
            f"{shapes.area('shape')} * x_scale * {METRES_PER_DEGREE}D AS area_m2",
            f"{shapes.perimeter('shape', 'x_scale', f'{METRES_PER_DEGREE}D')} AS perimeter_m",
        )
    )


def to_wkb(parcels: DataFrame) -> DataFrame:
    """Convert each parcel's WKT to ``wkb`` of the same geometry type; null if it is not well-formed."""
    shape = shapes.well_formed_or_null(wkt.to_shape("geometry"))
    wkb_col = wkb.from_shape(shape, wkt.is_multi("geometry"))
    return parcels.select("parcel_id", "land_use", wkb_col.alias("wkb"))


def join_trip_ends_to_parcels(
    trips: DataFrame, parcels: DataFrame, level: int = PARCEL_LEVEL
) -> DataFrame:
    """Return one row per trip endpoint and containing parcel, using the even-odd rule."""
    index = PolygonIndex.build(build_parcel_layer(parcels, "land_use"), level)
    matched = index.join(trip_ends(trips, "trip_id"), "longitude", "latitude")
    return matched.select("trip_id", "side", "parcel_id", "land_use")


def compute_trip_rates(trips: DataFrame, parcels: DataFrame) -> DataFrame:
    """Aggregate parcel count, area and trip endpoints by land use, normalizing case and whitespace.

    Where parcels overlap, both the area and the trip endpoints are counted for each parcel.
    """
    normalized_land_use = r"coalesce(nullif(lower(trim(regexp_replace(land_use, r'\s+', ' '))), ''), 'unknown')"
    parcels = parcels.withColumn("land_use", F.expr(normalized_land_use))
    return (
        measure_parcels(parcels, "land_use")
        .groupBy("land_use")
        .agg(
            F.count("*").alias("parcels"),
            (F.sum("area_m2") / SQUARE_METRES_PER_HECTARE).alias("hectares"),
        )
        .join(
            count_trip_ends(join_trip_ends_to_parcels(trips, parcels), "land_use"),
            "land_use",
            "left",
        )
        .fillna(0, ["pickups", "dropoffs"])
        .withColumn(
            "ends_per_hectare", F.expr("try_divide(pickups + dropoffs, hectares)")
        )
    )


def compute_land_use_by_zone(parcels: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute each land use's ``area`` per zone, in square degrees, and its ``share`` of the zone.

    Overlaps within one land use are counted once; overlaps between land uses are counted for each.
    """
    normalized = parcels.withColumn(
        "land_use", F.expr("coalesce(nullif(lower(trim(land_use)), ''), 'unknown')")
    )
    zone_layer = TessellatedLayer.build(zones.layer(), zones.level)
    zone_areas = zone_layer.table.rows.groupBy("objectid").agg(
        F.expr(f"sum({pieces.area('piece')}) AS zone_area")
    )
    return (
        dissolve(build_parcel_layer(normalized, "land_use"), "land_use", PARCEL_LEVEL)
        .overlay(zone_layer)
        .groupBy("objectid", "land_use")
        .agg(F.expr(f"sum({INTERSECTION_AREA}) AS area"))
        .where(F.col("area") > MIN_USE_AREA)
        .join(zone_areas, "objectid")
        .selectExpr(
            "objectid", "land_use", "area", "least(area / zone_area, 1D) AS share"
        )
    )


def parcel_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, perimeter, complexity and bounding box of each parcel."""
    return measure_parcels(PARCELS.read(spark, data_dir))


def parcel_wkb_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parcels to a table of WKB geometries that other spatial tools can read."""
    return Warehouse.of_session(spark).replace(
        WKB_TABLE, to_wkb(PARCELS.read(spark, data_dir))
    )


def parcel_cover_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover each parcel with cells of levels 14 to 21: coarse in the interior, fine at the boundary."""
    return compact_cover(
        build_parcel_layer(PARCELS.read(spark, data_dir)), *COVER_LEVELS
    )


def parcel_trip_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pickups and dropoffs to their containing parcels, including land use."""
    return join_trip_ends_to_parcels(
        TRIPS.read(spark, data_dir), PARCELS.read(spark, data_dir)
    )


def land_use_trip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip rates per hectare for each land use, to forecast traffic from new developments."""
    return compute_trip_rates(
        TRIPS.read(spark, data_dir), PARCELS.read(spark, data_dir)
    )


def land_use_dissolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each land use per zone, dissolving overlaps to avoid double counting."""
    return compute_land_use_by_zone(
        PARCELS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def parcel_zone_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each parcel to zones by area, for areal interpolation between the layers."""
    zones = ZoneMap.read(spark, data_dir)
    return area_shares(
        filter_measurable_parcels(PARCELS.read(spark, data_dir)),
        zones.layer(),
        zones.level,
    )


def parcel_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping parcels, which would cause row fan-out in a spatial join."""
    pairs = overlapping_pairs(
        filter_measurable_parcels(PARCELS.read(spark, data_dir)), PARCEL_LEVEL
    )
    return pairs.toDF("parcel_a", "parcel_b", "share")
