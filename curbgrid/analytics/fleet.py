"""Fleet analytics: vehicle balance by zone and required fleet size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import clock
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import HAS_PLAUSIBLE_DURATION, PICKUP, count_trip_ends

# Time bucket size for partitioning the running count of active trips. Must divide a day evenly.
BLOCK_SECONDS = 600


def compute_vehicle_balance(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return ``departures``, ``arrivals`` and their running balance since midnight, per zone and hour."""
    endpoints = zones.match_ends(trips).where("time IS NOT NULL")
    hourly_endpoints = endpoints.withColumn(
        "hour_start", F.expr(clock.period_start("time", clock.SECONDS_PER_HOUR))
    )
    return count_trip_ends(hourly_endpoints, "objectid", "hour_start").selectExpr(
        "objectid",
        "hour_start",
        "pickups AS departures",
        "dropoffs AS arrivals",
        """sum(dropoffs - pickups) OVER (PARTITION BY objectid, date(hour_start) ORDER BY hour_start)
            AS running_balance""",
    )


def compute_peak_concurrency(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return peak concurrent trips at any pickup time and its first occurrence, per pickup borough and date.

    Each trip emits +1 at pickup and -1 at dropoff. To avoid summing a whole borough in one task, local
    peaks are computed in short time buckets, then offset by the net change of all earlier buckets.
    """
    borough_index = zones.index("borough").where("borough IS NOT NULL")
    other_index = borough_index.select(
        "objectid AS other_objectid", "borough AS other_borough"
    )
    # Deduplicate trips that match overlapping zones in one borough, keeping the lowest objectid.
    deduped_trips = other_index.join(
        borough_index.join(trips.where(HAS_PLAUSIBLE_DURATION), *PICKUP.point),
        *PICKUP.point,
        how="left_anti",
        condition="other_objectid < objectid AND other_borough = borough",
    )
    deltas = (
        deduped_trips.selectExpr(
            "borough",
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (time, step)",
        )
        .groupBy("borough", "time")
        .agg(F.sum("step").alias("change"), F.expr("max(step) = 1 AS is_pickup"))
    )
    bucket_stats = (
        deltas.withColumn("block", F.expr(clock.period("time", BLOCK_SECONDS)))
        .selectExpr(
            "*", "sum(change) OVER (PARTITION BY borough, block ORDER BY time) AS rise"
        )
        .groupBy("borough", "block")
        .agg(
            F.sum("change").alias("change"),
            F.expr("min(IF(is_pickup, struct(-rise AS fall, time), NULL)) AS peak"),
        )
    )
    bucket_offset = "sum(change) OVER (PARTITION BY borough ORDER BY block) - change"
    return (
        bucket_stats.selectExpr(
            "borough", "peak.time", f"{bucket_offset} - peak.fall AS under_way"
        )
        .where("time IS NOT NULL")
        .groupBy("borough", F.expr("date(time)").alias("pickup_date"))
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.expr("min(struct(-under_way, time)).time AS peak_at"),
        )
    )


def zone_vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly vehicle inflow, outflow and running balance for each zone."""
    return compute_vehicle_balance(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per borough and day, a lower bound on the required fleet size."""
    return compute_peak_concurrency(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )
