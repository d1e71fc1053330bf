"""Deterministic weighted k-means in two dimensions.

The result is independent of the input partitioning and takes few passes over the data. Centres are
initialised on a grid summary of bounded size, then refined with Lloyd iterations over the full
dataset.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.runtime import checkpoint_with_metrics

SUMMARY_CELLS_PER_SIDE = 160
RESTARTS = 3
# Stop when moving every centre to its cluster mean would reduce the cost by less than this fraction.
MIN_COST_IMPROVEMENT = 1e-3
# Multiplier on each centre's step toward its cluster mean, since centres tend to keep moving in the
# same direction. Any value below 2 still reduces the cost.
OVER_RELAXATION_FACTOR = 1.5

_SUM_COLUMNS = ["weight", "pull_x", "pull_y", "cost"]


def k_means(
    points: DataFrame, k: int, scale: tuple[float, float], seed: int = 0
) -> DataFrame:
    """Return ``centre, x, y, weight, cost`` for up to ``k`` clusters of distinct ``x, y, weight`` rows.

    Distances are measured after multiplying the axes by ``scale``. Centres are numbered from 0 by
    ``x``, then ``y``. Each point is assigned to the nearest centre, with ties broken by lowest index.
    ``cost`` is the weighted sum of squared distances. No cluster is empty.
    """
    spark = points.sparkSession
    axis_scale = np.array(scale)
    points, metrics = checkpoint_with_metrics(
        points,
        rows="count(*)",
        extent=f"greatest((max(x) - min(x)) * {scale[0]}D, (max(y) - min(y)) * {scale[1]}D)",
    )
    schema = "centre int, x double, y double, weight bigint, cost double"
    if metrics["rows"] <= k:
        singleton_clusters = [
            (i, *row, 0.0) for i, row in enumerate(sorted(points.collect()))
        ]
        return spark.createDataFrame(singleton_clusters, schema)

    centres = _init_centres(
        _summarise_by_cell(points, metrics["extent"], scale), k, axis_scale, seed
    )
    while True:
        centres = np.unique(centres, axis=0)
        stats = _assign_to_centres(points, centres, axis_scale)
        shift = stats[["pull_x", "pull_y"]].to_numpy() / stats[["weight"]].to_numpy()
        cost_reduction = (
            stats["weight"] * ((shift * axis_scale) ** 2).sum(axis=1)
        ).sum()
        if (
            len(stats) == k
            and cost_reduction <= MIN_COST_IMPROVEMENT * stats["cost"].sum()
        ):
            clusters = stats.assign(x=centres[:, 0], y=centres[:, 1])
            return spark.createDataFrame(
                pa.table(clusters[["centre", "x", "y", "weight", "cost"]]), schema
            )
        # Reseed missing or empty clusters at the points farthest from their assigned centres.
        farthest = (
            stats[stats["away"] > 0]
            .nlargest(k - len(stats), "away")[["x", "y"]]
            .to_numpy()
        )
        centres = np.vstack(
            [
                centres[stats["centre"]] + (OVER_RELAXATION_FACTOR * shift).round(12),
                farthest,
            ]
        )


def _summarise_by_cell(
    points: DataFrame, extent: float, scale: tuple[float, float]
) -> pd.DataFrame:
    """Bin points into a fixed-size grid over their extent and return each cell's centroid and weight."""
    cell_size = extent / SUMMARY_CELLS_PER_SIDE
    cells = points.groupBy(
        F.floor(F.col("x") * scale[0] / cell_size),
        F.floor(F.col("y") * scale[1] / cell_size),
    )
    centroids = cells.agg(
        F.expr("sum(x * weight) / sum(weight) AS x"),
        F.expr("sum(y * weight) / sum(weight) AS y"),
        F.sum("weight").alias("weight"),
    )
    summary = centroids.select("x", "y", "weight").toArrow().to_pandas()
    # Round to a binary fraction so the result doesn't depend on floating-point summation order.
    precision = 2.0 ** math.floor(math.log2(cell_size / max(scale)) - 6)
    summary[["x", "y"]] = (summary[["x", "y"]] / precision).round() * precision
    return summary.groupby(["x", "y"], as_index=False).sum()


def _init_centres(
    summary: pd.DataFrame, k: int, axis_scale: np.ndarray, seed: int
) -> np.ndarray:
    """Return the best of several k-means++ runs (Arthur and Vassilvitskii, 2007) with Lloyd iterations."""
    coords = summary[["x", "y"]].to_numpy() * axis_scale
    weights = summary["weight"].to_numpy()
    rng = np.random.default_rng(seed)

    def fit_once() -> tuple[float, np.ndarray]:
        centre_indices = []
        sq_dist = np.full(len(coords), np.ptp(coords, axis=0).sum() ** 2)
        while len(centre_indices) < min(k, len(coords)):
            centre_indices.append(
                rng.choice(len(coords), p=weights * sq_dist / (weights @ sq_dist))
            )
            sq_dist = np.minimum(
                sq_dist, _nearest(coords, coords[centre_indices[-1:]])[1]
            )
        centres, cost = coords[centre_indices], math.inf
        while True:
            labels, sq_dist = _nearest(coords, centres)
            if weights @ sq_dist >= cost * (1 - MIN_COST_IMPROVEMENT):
                return cost, centres
            cost = weights @ sq_dist
            cluster_weights = np.bincount(labels, weights)
            weighted_sums = np.stack(
                [np.bincount(labels, weights * axis) for axis in coords.T], axis=1
            )
            centres = (
                weighted_sums[cluster_weights > 0]
                / cluster_weights[cluster_weights > 0, None]
            )

    return (
        min((fit_once() for _ in range(RESTARTS)), key=lambda result: result[0])[1]
        / axis_scale
    )


def _nearest(coords: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sq_dist = (coords[:, :1] - centres[:, 0]) ** 2 + (
        coords[:, 1:] - centres[:, 1]
    ) ** 2
    labels = sq_dist.argmin(axis=1)
    return labels, sq_dist[np.arange(len(coords)), labels]


def _assign_to_centres(
    points: DataFrame, centres: np.ndarray, axis_scale: np.ndarray
) -> pd.DataFrame:
    """Compute the ``_SUM_COLUMNS`` totals and farthest point of each non-empty cluster in one pass."""

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coords = batch[["x", "y"]].to_numpy()
            weight = batch["weight"].to_numpy()
            labels, sq_dist = _nearest(coords * axis_scale, centres * axis_scale)
            weighted_dx, weighted_dy = (coords - centres[labels]).T * weight
            rows = batch.assign(
                centre=labels,
                away=sq_dist,
                pull_x=weighted_dx,
                pull_y=weighted_dy,
                cost=sq_dist * weight,
            )
            farthest = (
                rows.sort_values(["away", "x", "y"])
                .groupby("centre")[["away", "x", "y"]]
                .last()
            )
            yield farthest.join(
                rows.groupby("centre")[_SUM_COLUMNS].sum()
            ).reset_index()

    schema = """centre int, away double, x double, y double,
        weight bigint, pull_x double, pull_y double, cost double"""
    stats = (
        points.mapInPandas(aggregate_batches, schema)
        .groupBy("centre")
        .agg(
            F.max(F.struct("away", "x", "y")).alias("farthest"),
            *(F.sum(c).alias(c) for c in _SUM_COLUMNS),
        )
        .select("centre", "farthest.*", *_SUM_COLUMNS)
    )
    return stats.toArrow().to_pandas().sort_values("centre", ignore_index=True)
