"""Anonymise trips for publication by removing exact locations and times and suppressing small groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import TRIPS
from curbgrid.sources.warehouse import Warehouse
from curbgrid.trips import BOTH_ENDS

TABLE = "trips_open_data"
MIN_TRIPS = 5

_BY_ZONE = ["pickup_date", "pickup_objectid", "dropoff_objectid"]
_BY_BOROUGH = ["pickup_date", "pickup_borough", "dropoff_borough"]


def generalise(
    trips: DataFrame, zones: ZoneMap, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Generalise each trip to the finest ``detail`` shared by at least ``min_trips`` distinct trip IDs.

    Trips are grouped by date and ``zone`` pair, then the remainder by date and ``borough`` pair. The rest have
    all of these suppressed (``hidden``). Overlapping zones resolve to the lowest ID, and joins are null-safe.
    """
    matched_trips = trips
    for end in BOTH_ENDS:
        matched_trips = zones.index("borough").with_matches(
            matched_trips,
            *end.point,
            "struct(objectid, borough)",
            end.name,
            counted=trips,
        )
    location_exprs = (
        f"array_min({end.name}).{name} AS {end.column(name)}"
        for end in BOTH_ENDS
        for name in ("objectid", "borough")
    )
    base_df = checkpoint(
        matched_trips.selectExpr(
            "trip_id",
            "trip_distance",
            "total_amount",
            "date(pickup_datetime) AS pickup_date",
            *location_exprs,
        )
    )

    def flag_publishable(
        df: DataFrame, candidates: DataFrame, keys: list[str], flag: str
    ) -> DataFrame:
        group_sizes = candidates.groupBy(*keys).agg(
            F.count_distinct("trip_id").alias("trips")
        )
        publishable = Lookup.of(
            group_sizes.where(F.col("trips") >= min_trips).selectExpr(
                *keys, f"true AS {flag}"
            )
        )
        return publishable.join(df, keys, how="left", nulls_match=True, counted=base_df)

    by_zone = flag_publishable(base_df, base_df, _BY_ZONE, "shows_zone")
    flagged_trips = flag_publishable(
        by_zone, by_zone.where("shows_zone IS NULL"), _BY_BOROUGH, "shows_borough"
    )
    return flagged_trips.selectExpr(
        "CASE WHEN shows_zone THEN 'zone' WHEN shows_borough THEN 'borough' ELSE 'hidden' END AS detail",
        *(
            f"IF(shows_zone OR shows_borough, {name}, NULL) AS {name}"
            for name in _BY_BOROUGH
        ),
        *(f"IF(shows_zone, {name}, NULL) AS {name}" for name in _BY_ZONE[1:]),
        "trip_distance",
        "total_amount",
    )


def trips_open_data_release(
    spark: SparkSession, data_dir: str, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Publish anonymised trips, suppressing zones and dates shared by fewer than ``min_trips`` trips."""
    anonymised_trips = generalise(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir), min_trips
    )
    # Shuffle the rows: in arrival order, a suppressed date could be inferred from neighbouring rows.
    shuffled_trips = anonymised_trips.hint("rebalance").sortWithinPartitions(
        F.xxhash64(*anonymised_trips.columns)
    )
    return Warehouse.of_session(spark).replace(TABLE, shuffled_trips)
