"""Connected components of an undirected graph."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint

# Number of Arrow batches a task holds in memory at once: 500,000 edges at the default batch size.
BATCHES_PER_MERGE = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (lowest member ID), given two bigint edge columns.

    Add a self-loop to include an isolated node. Each task first contracts its own edges to stars,
    which resolves most of the graph when neighbours have close IDs, as grid cells do. Stars from
    different tasks are merged with the alternating algorithm of Kiveris et al. ("Connected
    Components in MapReduce and Beyond", 2014). The number of iterations is logarithmic in the length
    of the longest chain.
    """
    initial_stars = stars = _merge_within_partitions(
        edges.toDF("node", "other").distinct()
    )
    while _has_overlapping_stars(stars):
        stars = _merge_within_partitions(_small_star(checkpoint(_large_star(stars))))
    return (
        stars.union(initial_stars)
        .groupBy("node")
        .agg(F.min("other").alias("component"))
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    sorted_edges = edges.repartitionByRange("node", "other").sortWithinPartitions(
        "node"
    )
    return checkpoint(
        sorted_edges.mapInArrow(_find_local_components, "node bigint, other bigint")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of batches, mapping every node to its lowest connected node."""
    for chunk in batched(batches, BATCHES_PER_MERGE):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes[root]], ["node", "other"])


def _has_overlapping_stars(stars: DataFrame) -> bool:
    overlap_flags = stars.groupBy("node").agg(
        F.expr("min(other) < max(other) AS several")
    )
    return overlap_flags.where("several").count() > 0


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.expr("least(min(other), node) AS lowest")
    )
    return Lookup.of(min_neighbours).join(edges, ["node"])


def _large_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = descending_edges.union(descending_edges.select("other", "node"))
    rewired = (
        _with_min_neighbour(symmetric_edges)
        .where("other > node")
        .select("other", "lowest")
    )
    return rewired.toDF("node", "other").distinct()


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    rewired = _with_min_neighbour(descending_edges).selectExpr(
        "IF(other = lowest, node, other)", "lowest"
    )
    return rewired.toDF("node", "other").distinct()
