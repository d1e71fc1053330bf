"""Graph analytics with zones as nodes and the trips between them as edges."""

from pyspark.sql import DataFrame, SparkSession

from curbgrid.analytics.flows import ZONE_PAIR_KEYS, count_by_zone_pair
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.communities import communities
from curbgrid.operators.page_rank import page_rank
from curbgrid.operators.quantiles import exact_quantiles
from curbgrid.operators.shortest_paths import shortest_paths
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import HAS_PLAUSIBLE_DURATION, DURATION_SECONDS

# With fewer trips, the median duration is too unreliable to use as an edge cost.
MIN_EDGE_TRIPS = 3


def _build_edges(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    edges = count_by_zone_pair(trips, zones).toDF("source", "target", "weight")
    return edges.where("source != target")


def rank_zones(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute each zone's PageRank ``score``, with edges weighted by trip count."""
    return page_rank(zones.ids(), _build_edges(trips, zones)).toDF("objectid", "score")


def find_fastest_paths(
    trips: DataFrame, zones: ZoneMap, min_trips: int = MIN_EDGE_TRIPS
) -> DataFrame:
    """Compute shortest-path ``seconds`` between zones, using median trip duration as the edge cost."""
    matched_trips = zones.match_both(trips.where(HAS_PLAUSIBLE_DURATION))
    medians = exact_quantiles(
        matched_trips,
        ZONE_PAIR_KEYS,
        DURATION_SECONDS,
        {"cost": 0.5},
        counts={"trips": "true"},
    )
    edges = (
        medians.where(f"trips >= {min_trips}")
        .drop("trips")
        .toDF("source", "target", "cost")
    )
    return shortest_paths(edges).toDF(
        "from_objectid", "to_objectid", "seconds", "direct_seconds"
    )


def detect_communities(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return each connected zone's ``strength`` and ``community``; never worse than grouping by borough."""
    borough_labels = zones.features.selectExpr(
        "objectid AS node", "xxhash64(properties.borough) AS label"
    )
    return communities(_build_edges(trips, zones), borough_labels).selectExpr(
        "node AS objectid", "bigint(strength) AS strength", "community"
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's centrality in the trip graph."""
    return rank_zones(TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times over observed edges, including pairs with few direct trips."""
    return find_fastest_paths(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into communities whose trips are mostly internal."""
    return detect_communities(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )
