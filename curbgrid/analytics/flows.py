"""Origin-destination flows between zones: trip counts, travel times and routes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbgrid.functions.scalars import finite_or_null, is_finite
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.quantiles import exact_quantiles
from curbgrid.operators.segments import ENDPOINT_COLUMNS
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import (
    DROPOFF,
    HAS_PLAUSIBLE_DURATION,
    METRES_PER_MILE,
    PICKUP,
    DURATION_SECONDS,
    GREAT_CIRCLE_METRES,
)

ZONE_PAIR_KEYS = ("pickup_objectid", "dropoff_objectid")
TOP_DESTINATIONS = 5
HOURS_PER_DAY_PART = 6
# Below this distance, positioning error dominates the detour ratio.
MIN_DETOUR_METRES = 500
DETOUR_RATIO_THRESHOLD = 2


def count_by_zone_pair(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count ``trips`` by ``pickup_objectid`` and ``dropoff_objectid``."""
    return (
        zones.match_both(trips)
        .groupBy(*ZONE_PAIR_KEYS)
        .agg(F.count("*").alias("trips"))
    )


def summarise_gold(gold: DataFrame) -> DataFrame:
    """Return the trip count and mean distance for each pair of zone names."""
    return gold.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count("*").alias("trips"),
        F.expr(f"avg({finite_or_null('trip_distance')}) AS mean_distance"),
    )


def compute_borough_flows(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count distinct trips per borough pair; a null borough marks a total over that dimension.

    One shuffle by ``trip_id`` serves all four grouping sets: each trip is reduced to its set of
    borough pairs, and the totals are derived from the few distinct sets.
    """
    pair_expr = "struct(coalesce(pickup_borough, 'unknown') AS a, coalesce(dropoff_borough, 'unknown') AS b)"
    cube_expr = """array_distinct(flatten(transform(pairs, p ->
        array(p, struct(p.a, NULL AS b), struct(NULL AS a, p.b), struct(NULL AS a, NULL AS b)))))"""
    default_grand_total = trips.sparkSession.sql("SELECT NULL, NULL, 0L")
    return (
        zones.match_both(trips, "borough")
        .groupBy("trip_id")
        .agg(F.expr(f"sort_array(collect_set({pair_expr})) AS pairs"))
        .groupBy("pairs")
        .count()
        .selectExpr(
            f"inline({cube_expr}) AS (pickup_borough, dropoff_borough)", "count"
        )
        .union(default_grand_total)
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(F.sum("count").alias("trips"))
    )


def find_top_destinations(
    trips: DataFrame, zones: ZoneMap, top_n: int = TOP_DESTINATIONS
) -> DataFrame:
    """Return each pickup zone's ``top_n`` dropoff zones, with their share of all its trips."""
    origin_window = Window.partitionBy("pickup_objectid")
    rank_window = origin_window.orderBy(F.desc("trips"), "dropoff_objectid")
    return (
        count_by_zone_pair(trips, zones)
        .select(
            "pickup_objectid",
            F.row_number().over(rank_window).alias("position"),
            "dropoff_objectid",
            "trips",
            (F.col("trips") / F.sum("trips").over(origin_window)).alias("share"),
        )
        .where(F.col("position") <= top_n)
    )


def compute_travel_times(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute the exact median and 90th percentile duration per zone pair and six-hour period of the day."""
    from_hour_expr = (
        f"hour(pickup_datetime) - hour(pickup_datetime) % {HOURS_PER_DAY_PART}"
    )
    matched_trips = zones.match_both(trips.where(HAS_PLAUSIBLE_DURATION))
    return exact_quantiles(
        matched_trips.withColumn("from_hour", F.expr(from_hour_expr)),
        [*ZONE_PAIR_KEYS, "from_hour"],
        DURATION_SECONDS,
        {"median_seconds": 0.5, "p90_seconds": 0.9},
        counts={"trips": "true"},
    )


def compute_detour_stats(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return the median ratio of metered to great-circle distance and the detour count per pickup zone."""
    trip_ratios = (
        zones.zoned(
            trips.where(f"{is_finite('trip_distance')} AND trip_distance > 0"), DROPOFF
        )
        .withColumn("straight", F.expr(GREAT_CIRCLE_METRES))
        .where(f"straight >= {MIN_DETOUR_METRES}")
        .withColumn("ratio", F.expr(f"trip_distance * {METRES_PER_MILE}D / straight"))
    )
    return exact_quantiles(
        zones.match(trip_ratios, PICKUP),
        ["objectid"],
        "ratio",
        {"median_ratio": 0.5},
        counts={"trips": "true", "long_way_trips": f"ratio > {DETOUR_RATIO_THRESHOLD}"},
    ).select("objectid", "trips", "median_ratio", "long_way_trips")


def count_line_crossings(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count the pickup-to-dropoff segments that intersect each zone, and those with neither endpoint in it."""
    coordinate_columns = [*PICKUP.point, *DROPOFF.point]
    endpoints = dict(zip(ENDPOINT_COLUMNS, map(F.col, coordinate_columns), strict=True))
    valid_trips = trips.where(f"{PICKUP.is_valid} AND {DROPOFF.is_valid}")
    # Group identical segments so each is traversed only once.
    segments = valid_trips.groupBy(*coordinate_columns).count()
    crossings = (
        zones.index()
        .join_segments(
            segments.withColumns(endpoints), counted=valid_trips.withColumns(endpoints)
        )
        .groupBy("objectid")
        .agg(
            F.sum("count").alias("crossing_trips"),
            F.expr("sum(IF(holds_end, 0L, count)) AS through_trips"),
        )
    )
    return (
        zones.layer().select("objectid").join(crossings, "objectid", "left").fillna(0)
    )


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gold-layer trips into an origin-destination matrix by zone name."""
    zones = ZoneMap.read(spark, data_dir)
    return summarise_gold(zones.match_both(TRIPS.read(spark, data_dir), "zone"))


def borough_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trips between boroughs, with origin and destination subtotals and a grand total."""
    return compute_borough_flows(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most common destination zones for each pickup zone."""
    return find_top_destinations(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def od_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 90th percentile travel times between zones, by time of day."""
    return compute_travel_times(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def zone_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metered and great-circle distance to find zones whose trips take long detours."""
    return compute_detour_stats(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def trip_line_zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickup-to-dropoff segments that intersect each zone, as a proxy for through traffic."""
    return count_line_crossings(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )
