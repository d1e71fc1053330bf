"""Streaming silver and gold trip tables, appended through Spark's exactly-once file sink."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from curbgrid.layers.zone_map import ZoneMap
from curbgrid.plans import silver
from curbgrid.runtime import use_rocksdb_state_store
from curbgrid.sources.tables import TRIP_COLUMNS, TRIPS
from curbgrid.sources.warehouse import Warehouse
from curbgrid.streaming.sinks import run_available_now, checkpointed_writer
from curbgrid.trips import DROPOFF, PICKUP

GOLD_JOB = "trips_gold_stream"
SILVER_JOB = "trips_silver_stream"
GOLD_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "trip_distance",
    "pickup_geom",
    "dropoff_geom",
    "pickup_zone",
    "dropoff_zone",
)
SILVER_COLUMNS = ("trip_id", *silver.TRIP_COLUMNS)

_DEDUP_KEY = ["trip_id", "hash_1", "hash_2"]


@dataclass(frozen=True)
class GoldStream:
    """Joins streaming trips to zones. The zones are static, so the job is stateless."""

    spark: SparkSession
    folder: str

    def writer(self, trips: DataFrame, zones: ZoneMap) -> DataStreamWriter:
        """Return a writer that appends one row per trip, pickup zone and dropoff zone."""
        matched_df = silver.with_points(zones.match_both(trips, "zone"))
        return _parquet_append_writer(matched_df.select(*GOLD_COLUMNS), self.folder)

    def read(self) -> DataFrame:
        """Read the gold rows written so far."""
        return _stored(self.spark, self.folder, GOLD_COLUMNS)


@dataclass(frozen=True)
class SilverStream:
    """Builds the silver table from streaming trips, deduplicating on all columns.

    Duplicates can arrive arbitrarily late, so state never expires, but it holds only each record's
    ``trip_id`` and a 128-bit hash. State is kept in RocksDB unless the session configures another store.
    """

    spark: SparkSession
    folder: str

    def writer(self, trips: DataFrame) -> DataStreamWriter:
        """Return a writer that appends deduplicated trips."""
        use_rocksdb_state_store(trips.sparkSession)
        # xxhash64 skips nulls, so include a null flag for each column.
        hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in TRIP_COLUMNS)
        hashed_df = trips.selectExpr(
            *(
                name
                for name in (*SILVER_COLUMNS, *PICKUP.point, *DROPOFF.point)
                if name in TRIP_COLUMNS
            ),
            *(f"xxhash64({seed}, {hash_inputs}) AS hash_{seed}" for seed in (1, 2)),
        )
        deduped_df = hashed_df.mapInArrow(
            _deduplicate_batches, hashed_df.schema
        ).dropDuplicates(_DEDUP_KEY)
        return _parquet_append_writer(
            silver.with_points(deduped_df).select(*SILVER_COLUMNS), self.folder
        )

    def read(self) -> DataFrame:
        """Read the silver rows written so far."""
        return _stored(self.spark, self.folder, SILVER_COLUMNS)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation, so a hot key's rows would all go to one task.
    """
    for batch in batches:
        keys = pa.table(batch.select(_DEDUP_KEY)).append_column(
            "row", [np.arange(len(batch))]
        )
        first_rows = keys.group_by(_DEDUP_KEY, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_rows["row_min"].combine_chunks())


def _parquet_append_writer(df: DataFrame, job_dir: str) -> DataStreamWriter:
    return (
        checkpointed_writer(df, job_dir)
        .format("parquet")
        .option("path", f"{job_dir}/table")
    )


def _stored(spark: SparkSession, job_dir: str, columns: tuple[str, ...]) -> DataFrame:
    schema = ", ".join(f"{name} {TRIP_COLUMNS.get(name, 'string')}" for name in columns)
    return spark.read.schema(schema).parquet(f"{job_dir}/table")


def stream_gold_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available trips through the zone join and return the gold table."""
    job = GoldStream(spark, Warehouse.of_session(spark).folder(GOLD_JOB))
    run_available_now(
        job.writer(TRIPS.stream(spark, data_dir), ZoneMap.read(spark, data_dir))
    )
    return job.read()


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available trips through deduplication and return the silver table."""
    job = SilverStream(spark, Warehouse.of_session(spark).folder(SILVER_JOB))
    run_available_now(job.writer(TRIPS.stream(spark, data_dir)))
    return job.read()
