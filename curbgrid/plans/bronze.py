"""The bronze layer: unmodified raw inputs registered as catalog tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbgrid.functions.geojson import STRICT_JSON
from curbgrid.sources import files
from curbgrid.sources.feature_files import (
    COLLECTION_SCHEMA,
    parse_collections,
    select_readable_files,
)
from curbgrid.sources.tables import TRIPS, ZONE_FILES
from curbgrid.sources.warehouse import Warehouse

ZONES_TABLE = "zones_bronze"
TRIPS_TABLE = "trips_bronze"
RAW_ZONES = "raw_zones"
MULTI_LINE_JSON = {"multiLine": "true", **STRICT_JSON}
# Reader options for the formats that need an explicit trip schema.
TEXT_FORMATS = {"csv": {"header": "true", "enforceSchema": "false"}, "json": {}}


def read_downloads(spark: SparkSession, location: str) -> DataFrame:
    """Read ``file_name, body`` rows from a ``.parquet`` table of downloads or from plain text files."""
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(ZONE_FILES.schema).parquet(location)
    return _read_texts(spark, location)


def land_zone_files(warehouse: Warehouse, downloads: DataFrame) -> str:
    """Write downloaded ``file_name, body`` rows under the raw zones directory and return the landing path.

    Each delivery gets its own directory so that files from earlier deliveries are not read with it.
    """
    landing_path = f"{warehouse.folder(RAW_ZONES)}/delivery-{uuid.uuid4().hex[:12]}"
    files.write_text_files(downloads, landing_path)
    return landing_path


def load_zones(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Land the zone files, replace the bronze zones table, and return its readable feature collections."""
    landing_path = land_zone_files(warehouse, downloads)
    warehouse.drop(ZONES_TABLE)
    schema = StructType.fromDDL(COLLECTION_SCHEMA)
    bronze_zones = warehouse.register(
        ZONES_TABLE, landing_path, schema, "json", **MULTI_LINE_JSON
    )
    return _filter_readable(bronze_zones, landing_path)


def read_zone_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readable feature collections in a multi-line GeoJSON directory, in one pass per file."""
    return (
        parse_collections(_read_texts(spark, folder)).where("readable").drop("readable")
    )


def _filter_readable(documents: DataFrame, folder: str) -> DataFrame:
    """Return ``file_name, type, features`` for files that contain exactly one JSON object.

    On its own, the JSON reader also accepts an array of objects and ignores trailing content.
    """
    readable_files = select_readable_files(_read_texts(documents.sparkSession, folder))
    with_file_name = documents.selectExpr(
        f"{files.decode_file_name_sql()} AS file_name", "type", "features"
    )
    return with_file_name.join(readable_files, "file_name", "left_semi")


def _read_texts(spark: SparkSession, location: str) -> DataFrame:
    text_df = spark.read.text(location, wholetext=True)
    return text_df.selectExpr(
        f"{files.decode_file_name_sql()} AS file_name", "value AS body"
    )


def register_trips(
    warehouse: Warehouse, location: str, source: str = "parquet"
) -> DataFrame:
    """Register the raw trip files as the bronze trips table if it does not exist. No data is copied."""
    schema = StructType.fromDDL(TRIPS.schema) if source in TEXT_FORMATS else None
    return warehouse.register(
        TRIPS_TABLE, location, schema, source, **TEXT_FORMATS.get(source, {})
    )


def read_trips(
    spark: SparkSession, location: str, source: str = "parquet"
) -> DataFrame:
    """Read raw trips in any file format that Spark supports. CSV files must have a header."""
    schema = TRIPS.schema if source in TEXT_FORMATS else None
    return spark.read.load(location, source, schema, **TEXT_FORMATS.get(source, {}))


def delivery_report(downloads: DataFrame, collections: DataFrame) -> DataFrame:
    """Return the ``readable`` flag, ``type`` and ``feature_count`` of each downloaded file."""
    file_stats = collections.selectExpr(
        "file_name", "true AS readable", "type", "array_size(features) AS feature_count"
    )
    return (
        downloads.select("file_name")
        .join(file_stats, "file_name", "left")
        .fillna({"readable": False})
    )


def bronze_zones_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded GeoJSON files into the bronze zones table and return a per-file report."""
    downloads = ZONE_FILES.read(spark, data_dir)
    return delivery_report(
        downloads, load_zones(Warehouse.of_session(spark), downloads)
    )


def bronze_trips_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw trips as the bronze trips table in the current database."""
    warehouse = Warehouse.of_session(spark, only_for=TRIPS.path(data_dir))
    warehouse.use()
    return register_trips(warehouse, TRIPS.path(data_dir))
