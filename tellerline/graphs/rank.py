"""Weighted PageRank with a proven per-node error bound."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.scale.joins import broadcast_if_small, lookup, union_all
from tellerline.scale.scratch import pin

# Iterations between checkpoints. They run as one query that shuffles or broadcasts the edges once.
_CHECKPOINT_INTERVAL = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank over ``edges`` (source, target, weight), normalized to a mean score of 1.

    Dangling nodes distribute their score uniformly across all nodes. This only rescales the
    solution, so the iterations drop that mass and the result is normalized once at the end.

    Each node has a residual (``change``) not yet included in its score. An iteration applies the
    residual and propagates it along outgoing edges only if it exceeds a threshold, so converged
    regions send no updates. If all residuals lie in an interval around zero of width
    w * (1 - damping), the relative error of each normalized score is at most w / (1 - w).
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    input_checkpoint = pin(edges.toDF("node", "target", "weight"))
    edges = input_checkpoint.frame
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("sent"))
    share_expr = f"{damping}D * weight / sent AS share"
    transitions = pin(
        lookup(edges, out_weights, "node").selectExpr("node", "target", share_expr)
    )
    input_checkpoint.release()
    transitions_df = broadcast_if_small(transitions.frame, transitions.rows)

    residual_range = F.greatest(F.max("change"), F.lit(0.0)) - F.least(
        F.min("change"), F.lit(0.0)
    )
    max_residual_range = (1 - damping) * tolerance / (1 + tolerance)
    is_active = F.abs("change") > max_residual_range / 4

    def propagate(residuals: DataFrame) -> DataFrame:
        # A shuffle hash join avoids sorting the edges each iteration when they can't be broadcast.
        active = residuals.filter(is_active).hint("shuffle_hash")
        incoming = lookup(transitions_df, active, "node", "inner").groupBy(
            F.col("target").alias("node")
        )
        # The next lookup implies this filter. Making it explicit lets both consumers reuse a shuffle.
        has_node = F.isnotnull(F.greatest("node", "node"))
        return incoming.agg(F.expr("sum(share * change) AS change")).filter(has_node)

    def apply_residuals(residuals: DataFrame, score: Column) -> DataFrame:
        score = F.when(is_active, score + F.col("change")).otherwise(score)
        remaining = F.when(is_active, 0.0).otherwise(F.col("change"))
        return residuals.select("node", score.alias("score"), remaining.alias("change"))

    endpoints = transitions.frame.selectExpr(
        "stack(2, node, 0D, target, share) AS (node, share)"
    )
    initial_residuals = endpoints.groupBy("node").agg(
        (F.sum("share") - damping).alias("change")
    )
    metrics = {"band": residual_range, "mean": F.expr("avg(score + change)")}
    current = pin(initial_residuals.withColumn("score", F.lit(1.0)), **metrics)
    while current["band"] > max_residual_range:
        residuals = current.frame.select("node", "change")
        updates = [apply_residuals(current.frame, F.col("score"))]
        for _ in range(_CHECKPOINT_INTERVAL - 1):
            residuals = propagate(residuals)
            updates.append(apply_residuals(residuals, F.lit(0.0)))
        grouped = union_all(
            [*updates, propagate(residuals)], fill_missing=True
        ).groupBy("node")
        scores = grouped.agg(
            F.sum("score").alias("score"), F.sum("change").alias("change")
        )
        previous = current
        current = pin(scores, **metrics)
        previous.release()
    transitions.release()
    score = F.expr("score + change") / (current["mean"] or 1.0)
    return current.frame.select("node", score.alias("score"))
