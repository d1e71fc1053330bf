"""Parse GeoJSON FeatureCollections (one document per file or row) into one row per feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import geojson
from curbgrid.runtime import repartition_by_keys

# Keep features as JSON strings so that one schema preserves every geometry type and a malformed
# feature can't corrupt the rest of the collection.
COLLECTION_SCHEMA = "type string, features array<string>"
PROPERTIES_TYPE = (
    "struct<objectid: string, location_id: string, zone: string, borough: string>"
)


def parse_collections(documents: DataFrame) -> DataFrame:
    """Parse ``file_name, body`` rows into ``file_name, readable, type, features``.

    A body is readable if it is exactly one valid JSON object; otherwise the parsed fields are null.
    """
    return _parse_objects(documents, COLLECTION_SCHEMA).select(
        "file_name", "readable", "members.*"
    )


def select_readable_files(documents: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each readable document without materializing its features."""
    return (
        _parse_objects(documents, "type string").where("readable").select("file_name")
    )


def _parse_objects(documents: DataFrame, schema: str) -> DataFrame:
    # Spark's parser ignores content after the first value, so wrap the body in an array with its digest
    # as a sentinel. The digest is the second element only if the body is exactly one complete value.
    digest = F.sha2("body", 256)
    wrapped = F.concat(
        F.lit('{"listed":['), "body", F.lit(',{"type":"'), digest, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped, f"listed array<struct<{schema}>>", geojson.STRICT_JSON
    )
    return documents.select(
        "file_name",
        F.when(F.col("body").rlike(r"\A\s*+\{"), digest).alias("digest"),
        F.explode(F.array(parsed)).alias("parsed"),
    ).selectExpr(
        "file_name",
        "coalesce(get(parsed.listed, 1).type = digest, false) AS readable",
        "IF(readable, get(parsed.listed, 0), NULL) AS members",
    )


def explode_features(collections: DataFrame) -> DataFrame:
    """Return ``file_name, position, type, properties, json_geometry, geometry`` for each feature.

    ``type`` is the collection's type. A single task reads each document regardless of its size, so
    features are repartitioned across the cluster before their geometries are parsed.
    """
    features = collections.selectExpr(
        "file_name",
        "type",
        "posexplode(coalesce(features, array())) AS (position, feature)",
    )
    parse_feature_sql = (
        f"from_json(feature, 'properties {PROPERTIES_TYPE}, geometry string')"
    )
    return (
        repartition_by_keys(features, "file_name", "position")
        .selectExpr(
            "file_name", "position", "type", f"inline(array({parse_feature_sql}))"
        )
        .withColumnRenamed("geometry", "json_geometry")
        .withColumn("geometry", F.expr(geojson.parse_geometry("json_geometry")))
    )
