"""Exact density-based clustering (DBSCAN) of weighted locations on a sphere."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import sphere
from curbgrid.operators.components import connected_components
from curbgrid.operators.lookup import Lookup
from curbgrid.operators.radius_search import RadiusSearch
from curbgrid.runtime import checkpoint

_LOCATION = ["longitude", "latitude"]


def density_clusters(
    locations: DataFrame, radius_metres: float, min_weight: float
) -> DataFrame:
    """Add ``role`` and ``cluster`` to distinct, valid ``longitude, latitude, weight`` rows.

    A location is ``core`` if the total weight within ``radius_metres`` is at least ``min_weight``.
    Core locations within that radius of each other share a cluster. A non-core location within the
    radius of a core location is ``border`` and joins the lowest such cluster; the rest are ``noise``.
    A cluster's ID is its minimum core location, as ``struct<longitude, latitude>``.

    Neighbour pairs are never materialised; see ``curbgrid.operators.radius_search``. ``locations`` is
    read several times, so checkpoint it if it is expensive to compute.
    """
    search = RadiusSearch(radius_metres)
    indexed = search.place(locations.selectExpr(*_LOCATION, "weight", "0 AS group"))
    core_locations = search.reaching(indexed, min_weight).selectExpr(
        *_LOCATION, "true AS is_core"
    )
    flagged = search.place(
        checkpoint(locations.join(core_locations, _LOCATION, "left"))
    )

    groups = _group_core_locations(search, flagged.where("is_core"))
    grouped = groups.select("cube", "group").join(flagged, ["cube"], how="left")
    query_points = grouped.selectExpr(
        *_LOCATION, "point", "cube", "group", "IF(is_core, 1L, 0L) AS weight"
    )
    matches = checkpoint(
        search.reaching(query_points, 1, "NOT group <=> other_group").drop(
            "point", "cube"
        )
    )

    cluster_ids = _assign_cluster_ids(
        groups, matches.where("weight > 0").select("group", "other_group")
    )
    border_assignments = (
        cluster_ids.select("group AS other_group", "cluster")
        .join(matches.where("weight = 0"), ["other_group"])
        .groupBy(*_LOCATION)
        .agg(F.min("cluster").alias("touched"))
    )
    return (
        cluster_ids.join(grouped, ["group"], how="left")
        .join(border_assignments, _LOCATION, "left")
        .withColumn("cluster", F.least("cluster", "touched"))
        .selectExpr(
            *locations.columns,
            "CASE WHEN is_core THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END AS role",
            "cluster",
        )
    )


def _group_core_locations(search: RadiusSearch, core_locations: DataFrame) -> Lookup:
    """Return each ``cube`` with core locations, their minimum (``first``) and a subcluster ``group``.

    Linking one representative location per cube already connects most of each cluster, so the search
    for the remaining edges only has to check the boundaries between groups.
    """
    bounding_sphere = sphere.point_bounding_sphere(
        sphere.to_vector("first.longitude", "first.latitude")
    )
    representatives = Lookup.of(
        core_locations.groupBy("cube")
        .agg(F.min(F.struct("longitude", "latitude")).alias("first"))
        .withColumn("ball", F.expr(bounding_sphere))
    )
    edges = search.nearby_cubes(representatives.rows, representatives).select(
        "cube", "other_cube"
    )
    groups = connected_components(edges).toDF("cube", "group")
    return Lookup.of(representatives.select("cube", "first").join(groups, ["cube"]))


def _assign_cluster_ids(groups: Lookup, edges: DataFrame) -> Lookup:
    """Map each ``group`` to its ``cluster``, given the edges between groups."""
    representatives = groups.rows.groupBy("group").agg(F.min("first").alias("first"))
    return Lookup.of(
        representatives.join(
            connected_components(edges).toDF("group", "component"), "group", "left"
        ).selectExpr(
            "group",
            "min(first) OVER (PARTITION BY coalesce(component, group)) AS cluster",
        )
    )
