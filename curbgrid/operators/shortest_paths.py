"""All-pairs shortest paths in a weighted directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint_with_metrics, repartition_by_keys

# When the edges are broadcast, each task extends the paths of its own sources without a shuffle.
HOPS_PER_CHECKPOINT = 4


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source, target, cost, direct_cost`` for every pair of distinct nodes connected by a path.

    ``edges`` has one row per bigint ``source`` and ``target``, with a non-negative ``cost``.
    ``direct_cost`` is the cost of the direct edge, or null if there is none. Each iteration extends the
    newly improved paths by one edge, until convergence (Bellman-Ford from all sources at once).
    """
    # Only improved paths follow an edge. Every path also has a self-loop that carries it forward unchanged.
    transitions_sql = """stack(3,
        source, true, target, cost,
        target, true, target, NULL,
        target, false, target, NULL) AS (target, improved, beyond, extra)"""
    hops = Lookup.of(
        edges.where("source != target").selectExpr(transitions_sql).distinct()
    )
    paths = hops.rows.where("extra IS NOT NULL").selectExpr(
        "target AS source",
        "beyond AS target",
        "extra AS cost",
        "extra AS direct_cost",
        "improved",
    )
    while True:
        paths = repartition_by_keys(paths, "source")
        for _ in range(HOPS_PER_CHECKPOINT if hops.is_small else 1):
            paths = _extend_paths(paths, hops)
        paths, metrics = checkpoint_with_metrics(paths, improved="count_if(improved)")
        if not metrics["improved"]:
            return paths.drop("improved")


def _extend_paths(paths: DataFrame, hops: Lookup) -> DataFrame:
    return (
        hops.join(paths, ["target", "improved"], "beyond != source")
        .groupBy("source", "beyond")
        .agg(
            F.expr("min(cost + extra) AS offered"),
            F.expr("min(IF(extra IS NULL, cost, NULL)) AS earlier"),
            F.expr("min(IF(extra IS NULL, direct_cost, NULL)) AS direct_cost"),
        )
        .selectExpr(
            "source",
            "beyond AS target",
            "least(offered, earlier) AS cost",
            "direct_cost",
            "coalesce(offered < earlier, earlier IS NULL) AS improved",
        )
    )
