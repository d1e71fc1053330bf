"""Streaming metrics per zone: sliding-window pickup counts and bursts (gap-based sessions)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbgrid.functions import clock
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import TRIPS
from curbgrid.sources.warehouse import Warehouse
from curbgrid.streaming.sinks import (
    RunningTotals,
    run_available_now,
    checkpointed_writer,
)
from curbgrid.trips import PICKUP

WINDOWS_JOB = "zone_windows"
BURSTS_JOB = "pickup_bursts"
WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"
BURST_GAP_SECONDS = 600
# Stored bursts are looked up by time buckets this many gaps wide: six hours by default.
GAPS_PER_TIME_BUCKET = 36


def _match_pickups_to_zones(
    trips: DataFrame, zones: ZoneMap, *columns: str
) -> DataFrame:
    matched_df = zones.match(trips.where("pickup_datetime IS NOT NULL"), PICKUP)
    return matched_df.select("objectid", "pickup_datetime", *columns)


class ZoneWindows:
    """Counts pickups and passengers per zone in sliding windows. Late rows are never dropped."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        keys = {"objectid": "bigint", "window_start": "timestamp_ntz"}
        self._totals = RunningTotals(
            spark, f"{folder}/table", keys, ["pickups", "passengers"]
        )

    def writer(
        self,
        trips: DataFrame,
        zones: ZoneMap,
        length: str = WINDOW_LENGTH,
        slide: str = WINDOW_SLIDE,
    ) -> DataStreamWriter:
        """Return a writer that adds each pickup to every window containing its event time."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            deltas_df = batch_df.select(
                "objectid",
                F.window("pickup_datetime", length, slide)["start"].alias(
                    "window_start"
                ),
                F.expr("1L AS pickups"),
                F.expr("coalesce(passenger_count, 0L) AS passengers"),
            )
            self._totals.add(batch_id, deltas_df)

        pickups = _match_pickups_to_zones(trips, zones, "passenger_count")
        return checkpointed_writer(pickups, self._folder).foreachBatch(process_batch)

    def read(self) -> DataFrame:
        """Return ``objectid, window_start, pickups, passengers`` for every non-empty window."""
        return self._totals.read()


class PickupBursts:
    """Sessionizes each zone's pickups into bursts by inactivity gap. A late pickup may merge two bursts."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        keys = {
            "objectid": "bigint",
            "first_pickup": "timestamp_ntz",
            "last_pickup": "timestamp_ntz",
        }
        self._totals = RunningTotals(spark, f"{folder}/table", keys, ["pickups"])

    def writer(
        self, trips: DataFrame, zones: ZoneMap, gap_seconds: int = BURST_GAP_SECONDS
    ) -> DataStreamWriter:
        """Return a writer that creates, extends and merges bursts as pickups arrive."""
        batch_fn = partial(self._update, gap_seconds=gap_seconds)
        return checkpointed_writer(
            _match_pickups_to_zones(trips, zones), self._folder
        ).foreachBatch(batch_fn)

    def read(self) -> DataFrame:
        """Return ``objectid, first_pickup, last_pickup, pickups`` for every burst, including open ones."""
        return self._totals.read()

    def _update(self, batch_df: DataFrame, batch_id: int, gap_seconds: int) -> None:
        """Retract the stored bursts this batch may affect and insert their merged replacements."""
        if self._totals.has(batch_id):
            return
        # All pickups within one gap-length period belong to the same burst. Pre-aggregating them
        # leaves at most one row per zone and period, however busy the zone is.
        batch_bursts = checkpoint(
            batch_df.groupBy(
                "objectid",
                F.expr(clock.period("pickup_datetime", gap_seconds)).alias("period"),
            )
            .agg(
                F.min("pickup_datetime").alias("first_pickup"),
                F.max("pickup_datetime").alias("last_pickup"),
                F.count("*").alias("pickups"),
            )
            .drop("period")
        )
        affected_df = self._totals.read(
            partial(bursts_near, spells=batch_bursts, gap_seconds=gap_seconds)
        )
        merged_df = merge_bursts(affected_df.unionByName(batch_bursts), gap_seconds)
        self._totals.add(
            batch_id,
            merged_df.union(affected_df.withColumn("pickups", -F.col("pickups"))),
        )


def bursts_near(bursts: DataFrame, spells: DataFrame, gap_seconds: int) -> DataFrame:
    """Return bursts in or adjacent to a time bucket where their zone has new activity (``spells``).

    A pickup whose timestamp is years off selects only its neighbouring bursts, not the range in between.
    """
    first_bucket, last_bucket = (
        clock.period(column, GAPS_PER_TIME_BUCKET * gap_seconds)
        for column in ("first_pickup", "last_pickup")
    )
    lookup = Lookup.of(
        spells.groupBy("objectid").agg(
            F.expr(f"collect_set({first_bucket}) AS stretches")
        )
    )
    is_near = f"exists(stretches, stretch -> stretch >= {first_bucket} - 1 AND stretch <= {last_bucket} + 1)"
    return lookup.join(bursts, ["objectid"], is_near, "left_semi")


def merge_bursts(spells: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each zone's ``first_pickup, last_pickup, pickups`` intervals at most ``gap_seconds`` apart."""
    window_spec = "PARTITION BY objectid ORDER BY first_pickup, last_pickup"
    prev_max_end = f"max(last_pickup) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spells.selectExpr(
            "*",
            f"first_pickup - {prev_max_end} > {clock.interval(gap_seconds)} AS is_break",
        )
        .selectExpr("*", f"count_if(is_break) OVER ({window_spec}) AS burst")
        .groupBy("objectid", "burst")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("pickups").alias("pickups"),
        )
        .drop("burst")
    )


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips and return pickups and passengers per zone in 1-hour windows sliding by 15 minutes."""
    job = ZoneWindows(spark, Warehouse.of_session(spark).folder(WINDOWS_JOB))
    run_available_now(
        job.writer(TRIPS.stream(spark, data_dir), ZoneMap.read(spark, data_dir))
    )
    return job.read()


def stream_pickup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips and return each zone's bursts of pickups at most ten minutes apart."""
    job = PickupBursts(spark, Warehouse.of_session(spark).folder(BURSTS_JOB))
    run_available_now(
        job.writer(TRIPS.stream(spark, data_dir), ZoneMap.read(spark, data_dir))
    )
    return job.read()
