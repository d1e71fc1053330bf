"""Tests that the graph operators match reference implementations of the standard algorithms."""

import heapq
import random
from collections import Counter

import numpy as np
import pytest

from curbgrid.operators.communities import communities
from curbgrid.operators.components import connected_components
from curbgrid.operators.page_rank import page_rank
from curbgrid.operators.shortest_paths import shortest_paths
from tests.brute_force import (
    max_modularity_gain,
    components_of,
    modularity,
    exact_pagerank,
)
from tests.comparing import assert_same_rows
from tests.frames import create_df

LINK_SCHEMA = "source bigint, target bigint"


@pytest.mark.parametrize("links_per_batch", [1, 10_000])
def test_connected_components_handles_long_chains_and_hubs(
    spark, setting, links_per_batch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    setting("spark.sql.adaptive.coalescePartitions.enabled", links_per_batch > 1)
    rng = random.Random(1)
    chain = rng.sample(range(2**62, 2**62 + 1000), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((-5, n) for n in range(-40, 0)),
        (7, 7),
        (9, 8),
        (8, 9),
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, LINK_SCHEMA)),
        list(components_of(edges).items()),
    )


def test_page_rank_matches_exact_solution(spark):
    rng = random.Random(2)
    nodes = list(range(12))
    weights = {
        (a, b): rng.randint(1, 9)
        for a in range(9)
        for b in range(10)
        if rng.random() < 0.8
    }
    edges_df = create_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        f"{LINK_SCHEMA}, weight bigint",
    )
    nodes_df = create_df(spark, [(node,) for node in nodes], "id bigint")
    scores = dict(page_rank(nodes_df, edges_df, tolerance=1e-7).collect())
    assert scores == pytest.approx(exact_pagerank(nodes, weights), abs=1e-7)
    assert np.isclose(sum(scores.values()), 1)


def test_shortest_paths_match_dijkstra(spark, either_join):
    rng = random.Random(3)
    costs = {
        (a, b): float(rng.randint(0, 20))
        for a in range(15)
        for b in range(17)
        if rng.random() < 0.2
    }
    expected = []
    for source in range(15):
        distances, queue = {}, [(0.0, source)]
        while queue:
            cost, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = cost
                for (a, b), edge_cost in costs.items():
                    if a == node:
                        heapq.heappush(queue, (cost + edge_cost, b))
        del distances[source]
        expected += [
            (source, target, cost, costs.get((source, target)))
            for target, cost in distances.items()
        ]
    edges_df = create_df(
        spark,
        [(*edge, cost) for edge, cost in costs.items()],
        f"{LINK_SCHEMA}, cost double",
    )
    assert_same_rows(shortest_paths(edges_df), expected)


def test_communities_recover_planted_partition(spark, either_join):
    rng = random.Random(4)
    weights = Counter()
    for a in range(18):
        for b in range(18):
            if a != b and rng.random() < (0.9 if a % 3 == b % 3 else 0.08):
                weights[a, b] = rng.randint(1, 3)
    edges_df = create_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        f"{LINK_SCHEMA}, weight bigint",
    )
    initial_labels_df = create_df(
        spark, [(n, n // 2) for n in range(20)], "node bigint, label bigint"
    )
    result_rows = communities(edges_df, initial_labels_df).collect()
    membership = {row.node: row.community for row in result_rows}
    assert membership == {n: n % 3 for n in range(18)}
    assert all(
        row.strength == sum(w for edge, w in weights.items() if row.node in edge)
        for row in result_rows
    )
    assert modularity(weights, membership) > modularity(
        weights, {n: n // 2 for n in membership}
    )
    assert max_modularity_gain(weights, membership) <= 1e-9
