"""Input tables and their explicit schemas. Each is stored at ``<data_dir>/<name>.parquet``."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbgrid.functions.geojson import GEOMETRY_TYPE
from curbgrid.runtime import repartition_by_keys
from curbgrid.sources.files import escape_glob

# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024

TRIP_COLUMNS = {
    "trip_id": "bigint",
    "vendorid": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "ratecodeid": "string",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "string",
    "fare_amount": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
}
_TRIP_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRIP_COLUMNS.items()
)


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory with a known schema.

    Set ``costly_rows`` for tables that take far longer to parse than to read. These are repartitioned
    on read if they have fewer input splits than there are cores.
    """

    name: str
    schema: str
    costly_rows: bool = False

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table. The explicit schema avoids schema inference from the Parquet footers."""
        df = spark.read.schema(self.schema).parquet(self.path(data_dir))
        if self.costly_rows and _has_fewer_splits_than_cores(
            spark, self.path(data_dir)
        ):
            return repartition_by_keys(df, df.columns[0])
        return df

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        # The file stream source accepts a single file only if its path is a glob pattern.
        pattern = f"{escape_glob(str(data_dir).rstrip('/'))}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(pattern)


def _has_fewer_splits_than_cores(spark: SparkSession, path: str) -> bool:
    num_cores = spark.sparkContext.defaultParallelism
    files = spark.read.format("binaryFile").load(path).select("length").take(num_cores)
    return sum(math.ceil(file.length / ROW_GROUP_BYTES) for file in files) < num_cores


TRIPS = InputTable("taxi_trips", _TRIP_SCHEMA)
TRIP_CHANGES = InputTable(
    "trip_changes",
    f"change_id bigint, change_type string, committed_at timestamp_ntz, {_TRIP_SCHEMA}",
)
TRIP_CSV_LINES = InputTable(
    "trip_csv_lines", "line_id bigint, file_name string, raw_line string"
)
ZONES = InputTable(
    "taxi_zones",
    "objectid bigint, properties struct<location_id: string, zone: string, borough: string>,"
    f" geometry {GEOMETRY_TYPE}",
)
ZONE_FILES = InputTable("zone_files", "file_name string, body string")
PARCELS = InputTable(
    "land_parcels",
    "parcel_id bigint, land_use string, geometry string",
    costly_rows=True,
)
PLACES = InputTable(
    "city_places",
    "place_id bigint, place_name string, kind string, longitude double, latitude double",
)
