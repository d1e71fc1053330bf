"""Predict a trip's likely destination zones at pickup time."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.analytics.flows import ZONE_PAIR_KEYS, count_by_zone_pair
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.models.duration import FIRST_TEST_DAY
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import split_by_pickup_date

TOP_K = 5
# Cap on the total weight of a zone's inbound trips, in equivalent outbound trips.
REVERSE_PRIOR_TRIPS = 200


def rank_destinations(
    trips: DataFrame, zones: ZoneMap, top_k: int = TOP_K
) -> DataFrame:
    """Return the ``predicted`` dropoff zones for every zone (``pickup_objectid``), most likely first.

    Destinations are ranked by historical trip count. Riders tend to make return trips, so trips in
    the reverse direction also count, which helps low-volume zones. Zones with too little history are
    padded with the most popular destinations citywide.
    """
    pair_counts_df = checkpoint(count_by_zone_pair(trips, zones))
    popular_zones = (
        pair_counts_df.select("dropoff_objectid", "trips")
        .union(zones.ids().selectExpr("objectid", "0L"))
        .groupBy("dropoff_objectid")
        .agg(F.sum("trips").alias("trips"))
        .orderBy(F.desc("trips"), "dropoff_objectid")
        .take(top_k)
    )
    fallback = F.array(*(F.lit(row.dropoff_objectid) for row in popular_zones)).cast(
        "array<bigint>"
    )

    arrival_count = "sum(trips) OVER (PARTITION BY dropoff_objectid)"
    reverse_counts_df = pair_counts_df.selectExpr(
        "dropoff_objectid",
        "pickup_objectid",
        f"trips * least(1D, {REVERSE_PRIOR_TRIPS} / {arrival_count})",
    )
    rank_window = (
        "PARTITION BY pickup_objectid ORDER BY evidence DESC, dropoff_objectid"
    )
    ranked_df = (
        pair_counts_df.union(reverse_counts_df)
        .groupBy(*ZONE_PAIR_KEYS)
        .agg(F.sum("trips").alias("evidence"))
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS place")
        .where(f"place <= {top_k}")
        .groupBy("pickup_objectid")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, dropoff_objectid))) AS ranked"
            )
        )
    )
    candidates = F.array_union(
        F.coalesce("ranked.dropoff_objectid", fallback), fallback
    )
    return (
        zones.ids()
        .toDF("pickup_objectid")
        .join(ranked_df, "pickup_objectid", "left")
        .select("pickup_objectid", F.slice(candidates, 1, top_k).alias("predicted"))
    )


def predict_holdout_destinations(
    trips: DataFrame, zones: ZoneMap, first_test_day: datetime.date
) -> DataFrame:
    """Train on trips before ``first_test_day`` and return predicted and actual zones for the rest."""
    train_df, test_df = split_by_pickup_date(trips, first_test_day)
    model = Lookup.of(rank_destinations(train_df, zones))
    return model.join(zones.match_both(test_df), ["pickup_objectid"]).select(
        "trip_id", *ZONE_PAIR_KEYS, "predicted"
    )


def dropoff_zone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five predicted dropoff zones and the actual zone for trips in the last two weeks."""
    zones = ZoneMap.read(spark, data_dir)
    return predict_holdout_destinations(
        TRIPS.read(spark, data_dir), zones, FIRST_TEST_DAY
    )
