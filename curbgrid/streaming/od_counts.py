"""Incrementally maintain origin-destination counts from a stream of trip changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbgrid.analytics.flows import ZONE_PAIR_KEYS
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.plans.changes import MergedTable
from curbgrid.sources.tables import TRIP_CHANGES, TRIPS
from curbgrid.sources.warehouse import Warehouse
from curbgrid.streaming.sinks import (
    RunningTotals,
    run_available_now,
    checkpointed_writer,
)

JOB = "od_counts"


class OdCounts:
    """Trip counts per zone pair, with retractions for updated and deleted trips.

    Change events have no before image, so each trip's current zone pairs are stored in a separate
    table. Both tables share one version number per batch; if a batch is interrupted between the two
    writes, its retry skips the committed merge and only updates the counts.
    """

    def __init__(self, spark: SparkSession, folder: str, zones: ZoneMap) -> None:
        def match_zone_pairs(trips: DataFrame) -> DataFrame:
            return zones.match_both(trips).select(
                "trip_id", "change_id", *ZONE_PAIR_KEYS
            )

        self._folder = folder
        self._trips = MergedTable(spark, f"{folder}/trips", match_zone_pairs)
        key_types = dict.fromkeys(ZONE_PAIR_KEYS, "bigint")
        self._counts = RunningTotals(spark, f"{folder}/table", key_types, ["trips"])

    def create_if_absent(self, trips: DataFrame) -> None:
        """Write the initial trip snapshot and its counts if they do not exist."""
        self._trips.create_if_absent(trips)
        if not self._counts.has(0):
            self._counts.add(0, self._trips.read().withColumn("trips", F.expr("1L")))

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Return a writer that applies changes, tolerating out-of-order and duplicate events."""
        return checkpointed_writer(changes, self._folder).foreachBatch(self._apply)

    def read(self) -> DataFrame:
        """Return ``pickup_objectid, dropoff_objectid, trips`` for zone pairs that currently have trips."""
        return self._counts.read()

    def compact(self) -> None:
        """Compact applied changes into the trips table without waiting for periodic compaction."""
        self._trips.compact()

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        self._trips.merge(changes, version)
        removed, added = self._trips.effect_of(version)
        retractions = removed.withColumn("trips", F.expr("-1L"))
        self._counts.add(
            version, added.withColumn("trips", F.expr("1L")).union(retractions)
        )


def stream_od_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available inserts, updates and deletes, and return trip counts per zone pair."""
    job = OdCounts(
        spark, Warehouse.of_session(spark).folder(JOB), ZoneMap.read(spark, data_dir)
    )
    job.create_if_absent(TRIPS.read(spark, data_dir))
    run_available_now(job.writer(TRIP_CHANGES.stream(spark, data_dir)))
    return job.read()
