"""PageRank of a weighted, directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.runtime import checkpoint_with_metrics

# Iterations between checkpoints reuse one shuffle of the edges; only the scores are reshuffled.
STEPS_PER_CHECKPOINT = 6


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, the stationary probability of a random walk.

    ``nodes`` is one column of distinct bigints; ``edges`` has ``source``, ``target`` and a positive
    ``weight``. With probability ``damping`` the walk follows an outgoing edge, chosen by weight;
    otherwise, or at a dangling node, it teleports to a random node. Iteration stops when the relative
    L1 change in scores falls below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    # Zero-weight self-loops keep every node in the result and carry its outflow and previous score.
    self_loops = nodes.toDF("source").selectExpr(
        "source", "source AS target", "0D AS weight"
    )
    edges, graph_metrics = checkpoint_with_metrics(
        self_loops.unionByName(edges), nodes="count_if(weight = 0)"
    )
    scores = edges.groupBy("source").agg(
        F.sum("weight").alias("outflow"),
        F.lit(1.0).alias("score"),
        F.lit(0.0).alias("earlier"),
    )
    while True:
        scores, metrics = checkpoint_with_metrics(
            scores,
            moved="coalesce(sum(abs(score - earlier)) / sum(score), 0D)",
            mass="sum(score)",
            walking="sum(IF(outflow > 0, score, 0D))",
        )
        if metrics["moved"] < tolerance:
            return scores.select("source", F.col("score") / metrics["mass"]).toDF(
                "node", "score"
            )
        # Rescale so that the per-node teleport mass is 1, letting every pass reuse the same compiled code.
        teleport_mass = (
            metrics["mass"] - damping * metrics["walking"]
        ) / graph_metrics["nodes"]
        scores = scores.withColumn("score", F.col("score") / teleport_mass)
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = _propagate_scores(edges, scores, damping)


def _propagate_scores(edges: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    return (
        edges.join(scores.hint("shuffle_hash"), "source")
        .groupBy(F.col("target").alias("source"))
        .agg(
            F.expr("sum(IF(weight = 0, outflow, 0D)) AS outflow"),
            F.expr(
                f"1D + {damping!r}D * sum(IF(weight > 0, score * weight / outflow, 0D)) AS score"
            ),
            F.expr("sum(IF(weight = 0, score, 0D)) AS earlier"),
        )
    )
