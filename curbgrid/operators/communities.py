"""Louvain community detection for weighted, undirected graphs (Blondel et al., 2008).

Alternates between moving individual nodes and whole communities to the neighbouring community with
the largest modularity gain, until no move improves modularity.

A *grouping* is a ``Lookup`` of ``node``, its ``strength`` and its community ``label``.
"""

from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint_with_metrics

MIN_GAIN = 1e-9


def communities(edges: DataFrame, initial_labels: DataFrame) -> DataFrame:
    """Return each ``node``, its ``strength`` (weighted degree) and ``community`` (lowest member ID).

    ``edges`` has ``source``, a different ``target`` and a positive ``weight``; direction is ignored.
    ``initial_labels`` assigns every ``node`` a bigint ``label``. The result has at least the modularity
    of that assignment, and moving any single node improves it by at most ``MIN_GAIN``.
    """
    symmetric_edges_with_self_loops = """stack(4,
        source, target, double(weight), target, source, double(weight),
        source, source, 0D, target, target, 0D)"""
    graph = _Graph.of(edges.selectExpr(symmetric_edges_with_self_loops))
    strengths = graph.links.groupBy("source").sum("weight").toDF("node", "strength")
    grouping = Lookup.of(strengths.join(initial_labels, "node"))
    while True:
        grouping = graph.settle(graph.rate(grouping))
        community_graph = graph.between(grouping)
        scored_communities = community_graph.rate(
            grouping.narrowed(_communities_as_nodes)
        )
        if scored_communities.totals["best_mover"] is None:
            break
        merged = community_graph.settle(scored_communities).select(
            "node AS label", "label AS merged"
        )
        relabelled = merged.join(grouping.rows, ["label"])
        grouping = Lookup.of(
            relabelled.selectExpr("node", "strength", "merged AS label")
        )
    community_ids = grouping.narrowed(
        lambda df: df.groupBy("label").agg(F.min("node").alias("community"))
    )
    return community_ids.join(grouping.rows, ["label"]).select(
        "node", "strength", "community"
    )


@dataclass(frozen=True)
class _Graph:
    """A symmetric edge list with a self-loop on every node, and its total edge weight."""

    links: DataFrame
    total: float

    @classmethod
    def of(cls, edges: DataFrame) -> Self:
        renamed = edges.toDF("source", "target", "weight")
        aggregated = renamed.groupBy("source", "target").agg(
            F.sum("weight").alias("weight")
        )
        checkpointed, metrics = checkpoint_with_metrics(
            aggregated, weight="coalesce(sum(weight), 1D)"
        )
        return cls(checkpointed, metrics["weight"])

    def between(self, grouping: Lookup) -> Self:
        """Return the aggregated graph with one node per community."""
        edges = self.links
        for endpoint in ("source", "target"):
            edges = grouping.select(
                f"node AS {endpoint}", f"label AS {endpoint}_label"
            ).join(edges, [endpoint])
        return self.of(edges.select("source_label", "target_label", "weight"))

    def rate(self, grouping: Lookup) -> Lookup:
        """Add each node's best community (``better``) and the ``gain`` from moving only that node.

        The result's totals hold the ``modularity`` and, if any move improves it, the ``best_mover``.
        """
        node_community_weights = (
            grouping.select("node AS target", "label")
            .join(self.links, ["target"])
            .groupBy(F.col("source").alias("node"), "label")
            .agg(
                F.sum("weight").alias("weight"),
                F.expr("sum(IF(source = target, 0D, weight)) AS to_others"),
                F.expr("bool_or(source = target) AS is_own"),
            )
        )
        volumes = grouping.narrowed(_communities_as_nodes).select(
            "label", "strength AS volume"
        )
        total_weight = f"{self.total!r}D"
        expected_weight = (
            f"strength * (volume - IF(is_own, strength, 0D)) / {total_weight}"
        )
        scored = (
            volumes.join(node_community_weights, ["label"])
            .selectExpr("*", "sum(weight) OVER (PARTITION BY node) AS strength")
            .selectExpr(
                "*",
                f"round(2D * (to_others - {expected_weight}) / {total_weight}, 12) AS worth",
            )
            .selectExpr(
                "*", "max(struct(worth, label)) OVER (PARTITION BY node) AS best"
            )
            .where("is_own")
            .selectExpr(
                "node",
                "strength",
                "label",
                "best.label AS better",
                "best.worth - worth AS gain",
                f"(weight - strength * volume / {total_weight}) / {total_weight} AS modularity",
            )
        )
        best_mover = f"max(IF(gain > {MIN_GAIN}D, struct(gain, node), NULL)).node"
        return Lookup.of(scored, modularity="sum(modularity)", best_mover=best_mover)

    def settle(self, scored: Lookup) -> Lookup:
        """Run the local moving phase until no move improves modularity.

        Nodes move in parallel, so moves can conflict. A step that doesn't increase modularity is
        retried with half as many nodes, down to the single best move, which always increases it.
        """
        move_fraction, seeds = 1.0, count()
        while (best_node := scored.totals["best_mover"]) is not None:
            is_sampled = (
                f"abs(xxhash64(node, {next(seeds)}) / pow(2D, 63D)) <= {move_fraction}D"
            )
            should_move = f"node = {best_node} OR (gain > {MIN_GAIN}D AND {is_sampled})"
            candidate = self.rate(
                scored.select(
                    "node", "strength", f"IF({should_move}, better, label) AS label"
                )
            )
            if (
                candidate.totals["modularity"]
                > scored.totals["modularity"] + MIN_GAIN / 2
            ):
                scored = candidate
                move_fraction = min(2 * move_fraction, 1.0)
            else:
                move_fraction /= 2
        return scored


def _communities_as_nodes(grouping: DataFrame) -> DataFrame:
    community_strengths = grouping.groupBy("label").agg(
        F.sum("strength").alias("strength")
    )
    return community_strengths.selectExpr("label AS node", "strength", "label")
