"""Measure zones and tessellate them on the square and hexagonal grids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import geojson, grid, pieces, shapes, wkb
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.hexagon_cover import hexagon_cover
from curbgrid.operators.outlines import with_outlines
from curbgrid.operators.overlay import overlapping_pairs
from curbgrid.operators.tessellation import cover

COVER_VIEW = "zone_cover"
# About one square decimetre, in square degrees.
MIN_CHIP_AREA = 1e-12


def measure_zones(zones: ZoneMap) -> DataFrame:
    """Compute each zone's planar ``area`` and perimeter ``length`` in degrees; null if it has no shape."""
    shape = shapes.well_formed_or_null(geojson.to_shape("geometry"))
    return zones.features.selectExpr(
        "objectid", "properties.zone", f"{shape} AS shape"
    ).selectExpr(
        "objectid",
        "zone",
        f"{shapes.area('shape')} AS area",
        f"{shapes.perimeter('shape')} AS length",
    )


def cut_into_chips(layer: DataFrame, level: int = grid.DEFAULT_LEVEL) -> DataFrame:
    """Clip shapes to grid cells, returning ``cell, is_core, chip_area`` and the chip as ``wkb``."""
    key_cols = [name for name in layer.columns if name != "shape"]
    area_expr = (
        f"aggregate(pieces, 0D, (total, piece) -> total + {pieces.area('piece')})"
    )
    cells = cover(layer, level).selectExpr(
        "*",
        f"explode(filter(array({area_expr}), a -> a > {MIN_CHIP_AREA}D)) AS chip_area",
    )
    return with_outlines(cells).select(
        *key_cols, "cell", "is_core", "chip_area", wkb.from_shape("shape").alias("wkb")
    )


def zone_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and perimeter of every zone."""
    return measure_zones(ZoneMap.read(spark, data_dir))


def zone_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping zones, where the gold layer counts a trip more than once."""
    zones = ZoneMap.read(spark, data_dir)
    return overlapping_pairs(zones.measurable(), zones.level).toDF(
        "objectid_a", "objectid_b", "share"
    )


def zone_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells that intersect each zone, flagging fully contained cells as core.

    Also registers the result as the temporary view ``zone_cover``.
    """
    cells = cover(ZoneMap.read(spark, data_dir).layer("zone"), grid.DEFAULT_LEVEL)
    cells.select("objectid", "zone", "cell", "is_core").createOrReplaceTempView(
        COVER_VIEW
    )
    return spark.table(COVER_VIEW)


def zone_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each zone along the grid into small WKB polygons to distribute work evenly."""
    return cut_into_chips(ZoneMap.read(spark, data_dir).layer())


def zone_hex_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tessellate zones into resolution-9 hexagons, with the clipped geometry of boundary cells as WKB."""
    return hexagon_cover(ZoneMap.read(spark, data_dir).layer("zone")).select(
        "objectid",
        "zone",
        F.col("hexagon").alias("h3"),
        "is_core",
        F.col("area").alias("chip_area"),
        wkb.from_shape("chip").alias("wkb"),
    )
