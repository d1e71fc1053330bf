"""Compare a downloaded zone release with the current one and migrate the gold table to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import geojson, shapes
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.overlay import area_shares
from curbgrid.operators.polygon_index import PolygonIndex
from curbgrid.plans import gold, silver
from curbgrid.runtime import with_row_ids
from curbgrid.sources.feature_files import explode_features, parse_collections
from curbgrid.sources.tables import TRIPS, ZONE_FILES, ZONES
from curbgrid.sources.warehouse import Warehouse
from curbgrid.trips import trip_ends


def union_releases(zones: DataFrame, downloads: DataFrame) -> DataFrame:
    """Union the current and downloaded features as ``is_new, zone, geometry``."""
    old_features = zones.selectExpr("false AS is_new", "properties.zone", "geometry")
    new_features = explode_features(parse_collections(downloads))
    return old_features.union(
        new_features.selectExpr("true AS is_new", "properties.zone", "geometry")
    )


def compare_releases(releases: DataFrame) -> DataFrame:
    """Return each zone name's feature count in both releases and its change ``status``.

    The status is ``added``, ``removed``, ``reshaped`` or ``same``. Boundaries are compared as sets of
    undirected edges, ignoring ring orientation, start vertex and how a zone is split into features.
    """
    edges_sql = shapes.undirected_edges(
        shapes.well_formed_or_null(geojson.to_shape("geometry"))
    )
    # Append one null edge per feature as a sentinel for counting features.
    edges = releases.where("zone IS NOT NULL").selectExpr(
        "zone",
        "is_new",
        f"explode(array_append(coalesce({edges_sql}, array()), NULL)) AS edge",
    )
    return (
        edges.groupBy("zone", "edge")
        .agg(F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new"))
        .groupBy("zone")
        .agg(
            F.expr("sum(IF(edge IS NULL, old, 0)) AS old_features"),
            F.expr("sum(IF(edge IS NULL, new, 0)) AS new_features"),
            F.expr("bool_or(old = 0 OR new = 0) AS differs"),
        )
        .selectExpr(
            "zone",
            "old_features",
            "new_features",
            """CASE WHEN old_features = 0 THEN 'added' WHEN new_features = 0 THEN 'removed'
                WHEN differs THEN 'reshaped' ELSE 'same' END AS status""",
        )
    )


def crosswalk(zones: ZoneMap, downloads: DataFrame) -> DataFrame:
    """Compute the ``share`` of each current zone's area that falls in each downloaded feature.

    A zone's shares can sum to more than 1 if the new features overlap or contain duplicates.
    """
    new_features = explode_features(parse_collections(downloads)).selectExpr(
        "position",
        "file_name",
        "properties.objectid AS new_objectid",
        "properties.zone AS new_zone",
        f"{shapes.keep_well_formed(geojson.to_shape('geometry'))} AS shape",
    )
    shares = area_shares(zones.measurable("zone"), new_features, zones.level)
    return shares.select("objectid", "zone", "new_objectid", "new_zone", "share")


def index_releases(releases: DataFrame) -> PolygonIndex:
    """Build one polygon index over both releases, with attributes ``zone``, ``in_old`` and ``in_new``.

    Most features are identical in both releases. These are tessellated once and have both flags set.
    """
    shape_sql = shapes.keep_well_formed(geojson.to_shape("geometry"))
    features = (
        releases.selectExpr("zone", "is_new", f"{shape_sql} AS shape")
        .groupBy("zone", "shape")
        .agg(F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new"))
        .selectExpr("*", "explode(sequence(1, greatest(old, new))) AS copy")
        .selectExpr("zone", "copy <= old AS in_old", "copy <= new AS in_new", "shape")
    )
    return PolygonIndex.build(with_row_ids(features, "feature"))


def find_rezoned_trip_ends(trips: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return ``trip_id, side, old_zones, new_zones`` for trip ends whose sorted zone names changed.

    Only ends in a polygon piece unique to one release can change, so a semi join filters out the rest
    first. For a redrawn boundary, only the cells along that boundary remain.
    """
    point_columns = ("longitude", "latitude")
    named_index = index.where("zone IS NOT NULL").merge_equal_pieces(
        "zone", "bool_or(in_old) AS in_old", "bool_or(in_new) AS in_new"
    )
    candidates = named_index.where("in_old != in_new").join(
        trip_ends(trips, "trip_id"), *point_columns, how="left_semi"
    )
    matched = named_index.with_matches(
        candidates, *point_columns, "struct(zone, in_old, in_new)", "zones"
    )
    return matched.selectExpr(
        "trip_id",
        "side",
        "sort_array(array_distinct(filter(zones, z -> z.in_old).zone)) AS old_zones",
        "sort_array(array_distinct(filter(zones, z -> z.in_new).zone)) AS new_zones",
    ).where("old_zones != new_zones")


def rezone(warehouse: Warehouse, trips: DataFrame, index: PolygonIndex) -> DataFrame:
    """Rebuild the gold table with the new release and return the trip ends whose zones changed.

    Gold is rebuilt from the source trips because it omits those that only match in the new release.
    """
    warehouse.replace(
        gold.TABLE, gold.gold_rows(silver.with_points(trips), index.where("in_new"))
    )
    return find_rezoned_trip_ends(trips, index)


def zone_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which zone names are added, removed, reshaped or unchanged in the downloaded release."""
    return compare_releases(
        union_releases(ZONES.read(spark, data_dir), ZONE_FILES.read(spark, data_dir))
    )


def zone_release_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an area-weighted crosswalk from current to new zones for reallocating historical metrics."""
    return crosswalk(ZoneMap.read(spark, data_dir), ZONE_FILES.read(spark, data_dir))


def rezone_gold_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold with the downloaded zone release and return the trip ends whose zones changed."""
    releases = union_releases(
        ZONES.read(spark, data_dir), ZONE_FILES.read(spark, data_dir)
    )
    return rezone(
        Warehouse.of_session(spark),
        TRIPS.read(spark, data_dir),
        index_releases(releases),
    )
