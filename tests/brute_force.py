"""Brute-force reference implementations of the graph and clustering algorithms, for small inputs."""

from collections import Counter, defaultdict

import numpy as np


def components_of(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    components = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = root
                stack += adjacency[node]
    return components


def exact_pagerank(nodes: list, weights: dict, damping: float = 0.85) -> dict:
    """Compute PageRank by solving its linear system directly."""
    node_index = {node: i for i, node in enumerate(nodes)}
    transition = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        transition[node_index[a], node_index[b]] = weight
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transition.T, teleport),
            strict=True,
        )
    )


def modularity(weights: dict, communities: dict) -> float:
    total_weight = sum(weights.values())
    volumes = Counter()
    for (a, b), weight in weights.items():
        volumes[communities[a]] += weight
        volumes[communities[b]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if communities[a] == communities[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def max_modularity_gain(weights: dict, communities: dict) -> float:
    """Return the largest modularity gain from moving one node to another community."""
    candidates = (
        {**communities, node: label}
        for node in communities
        for label in set(communities.values())
    )
    return max(modularity(weights, candidate) for candidate in candidates) - modularity(
        weights, communities
    )


def dbscan(weights: dict, eps_metres: float, min_weight: float) -> dict:
    """Map each (longitude, latitude) to its role and cluster, labelled by its smallest core point."""
    points = sorted(weights)
    point_weights = np.array([weights[point] for point in points])
    x, y = np.radians(points).T
    neighbours = []
    lat_order = np.argsort(y)
    lat_margin = 2 * eps_metres / 6_371_000
    latitudes = y[lat_order]
    for lon, lat in zip(x, y, strict=True):
        candidates = lat_order[
            slice(*np.searchsorted(latitudes, [lat - lat_margin, lat + lat_margin]))
        ]
        haversine = np.sin((y[candidates] - lat) / 2) ** 2
        haversine += (
            np.cos(y[candidates]) * np.cos(lat) * np.sin((x[candidates] - lon) / 2) ** 2
        )
        neighbours.append(
            candidates[
                2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= eps_metres
            ].tolist()
        )
    core = {
        i
        for i in range(len(points))
        if point_weights[neighbours[i]].sum() >= min_weight
    }
    components = components_of((i, j) for i in core for j in neighbours[i] if j in core)
    assignments = {}
    for i, point in enumerate(points):
        cluster = min(
            (points[components[j]] for j in neighbours[i] if j in core), default=None
        )
        assignments[point] = (
            "core" if i in core else "border" if cluster else "noise",
            cluster,
        )
    return assignments
