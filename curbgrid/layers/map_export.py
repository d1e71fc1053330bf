"""Export zones and their trip counts as newline-delimited GeoJSON for map rendering."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import geojson, shapes
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.runtime import checkpoint_with_metrics
from curbgrid.sources.tables import TRIPS
from curbgrid.sources.versions import VersionedDirectory
from curbgrid.sources.warehouse import Warehouse
from curbgrid.trips import count_trip_ends

EXPORT_NAME = "zone_map"
BYTES_PER_FILE = 32 * 1024 * 1024


def build_geojson_features(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return ``objectid`` and a GeoJSON ``feature`` with trip counts for each well-formed zone."""
    shape = shapes.keep_well_formed(geojson.to_shape("geometry"))
    properties = "struct(objectid, properties.zone AS zone, pickups, dropoffs)"
    return (
        zones.features.selectExpr("*", shape)
        .join(count_trip_ends(zones.match_ends(trips), "objectid"), "objectid", "left")
        .fillna(0, ["pickups", "dropoffs"])
        .selectExpr(
            "objectid", f"{geojson.to_feature_json(properties, 'geometry')} AS feature"
        )
    )


def export_map(
    trips: DataFrame,
    zones: ZoneMap,
    export_dir: str,
    bytes_per_file: int = BYTES_PER_FILE,
) -> str:
    """Write one feature per line to a new version of ``export_dir`` and return its path.

    Each version contains exactly one export and replaces the previous one only once complete, so
    readers never see a mix of two. The file count is based on the total size and ``bytes_per_file``.
    """
    features, metrics = checkpoint_with_metrics(
        build_geojson_features(trips, zones),
        size="coalesce(sum(octet_length(feature)), 1)",
    )
    repartitioned = features.repartition(
        math.ceil(metrics["size"] / bytes_per_file), "objectid"
    )
    lines = repartitioned.sortWithinPartitions("objectid").select("feature")
    return VersionedDirectory(trips.sparkSession, export_dir).write(
        lines, source="text"
    )


def read_map(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest export as ``objectid, pickups, dropoffs`` and the raw ``feature`` JSON."""
    schema = "properties struct<objectid: bigint, pickups: bigint, dropoffs: bigint>"
    lines = spark.read.text(VersionedDirectory(spark, export_dir).latest()).toDF(
        "feature"
    )
    return lines.withColumn("parsed", F.from_json("feature", schema)).select(
        "parsed.properties.*", "feature"
    )


def zone_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export zones and their trip counts as GeoJSON files, then read the export back."""
    export_dir = Warehouse.of_session(spark).folder(EXPORT_NAME)
    export_map(TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir), export_dir)
    return read_map(spark, export_dir)
