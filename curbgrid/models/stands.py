"""Propose taxi stand sites by clustering pickup locations."""

from pyspark.sql import DataFrame, SparkSession

from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.k_means import k_means
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import PICKUP

NUM_STANDS = 50
# Metres per degree of longitude and of latitude, at the city's latitude.
CITY_METRES_PER_DEGREE = (84_200.0, 111_200.0)


def propose_stands(
    trips: DataFrame,
    zones: ZoneMap,
    num_stands: int = NUM_STANDS,
    scale: tuple[float, float] = CITY_METRES_PER_DEGREE,
) -> DataFrame:
    """Choose stand sites by running weighted k-means on the pickups that fall within a zone.

    ``pickups`` counts the pickups nearest to a site; ``cost`` sums their squared distances in metres.
    """
    locations = (
        zones.zoned(trips, PICKUP)
        .groupBy(*PICKUP.point)
        .count()
        .toDF("x", "y", "weight")
    )
    return k_means(locations, num_stands, scale).selectExpr(
        "centre + 1 AS site",
        "x AS longitude",
        "y AS latitude",
        "weight AS pickups",
        "cost",
    )


def taxi_stand_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50 proposed taxi stand sites with the number of pickups each would serve."""
    return propose_stands(TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir))
