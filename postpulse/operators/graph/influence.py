"""Account influence scores using weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit

from postpulse.operators.graph.groups import assign_node_ids
from postpulse.operators.graph.network import drop_self_mentions, weighted_edges
from postpulse.operators.joins import detect_hot_keys, salted_join
from postpulse.sources.scratch import Scratch, saved

# Iterations in the same query plan reuse one shuffle of the edges.
_CHECKPOINT_INTERVAL = 6


def compute_pagerank(
    mentions: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return `account_id, score` for every account with an edge, normalized to a mean score of 1.

    Redistributing the scores of dangling nodes (accounts that mention nobody) would only scale the
    solution, so they are not propagated and the result is rescaled once at the end. Iteration stops when
    every score's remaining relative change, estimated as a geometric series, is within `tolerance`.
    """
    with Scratch(mentions.sparkSession) as scratch:
        nodes, indexed_mentions = assign_node_ids(drop_self_mentions(mentions), scratch)
        edges = scratch.save(
            weighted_edges(indexed_mentions).select(
                col("author_id").alias("node"), "target_id", "weight"
            )
        )
        hot_keys = detect_hot_keys(edges, ["node"])
        out_weights = edges.groupBy("node").agg(F.sum("weight").alias("made"))
        transition_weight = (damping * col("weight") / col("made")).alias("share")
        transitions = scratch.save(
            salted_join(edges, out_weights, ["node"], hot=hot_keys).select(
                "node", "target_id", transition_weight
            )
        )

        base_scores = nodes.select("node", lit(1 - damping).alias("score"))
        contribution_cols = [
            col("target_id").alias("node"),
            (col("share") * col("score")).alias("score"),
        ]
        score_sum = F.sum("score").alias("score")
        metrics = array(F.max(F.abs(1 - col("before") / col("score"))), avg("score"))
        decay = damping**_CHECKPOINT_INTERVAL
        scores, estimated_error = nodes.withColumn("score", lit(1.0)), float("inf")
        while estimated_error > tolerance:
            previous_scores = new_scores = scores.select("node", "score")
            for _ in range(_CHECKPOINT_INTERVAL):
                contributions = salted_join(
                    transitions, new_scores, ["node"], hot=hot_keys
                ).select(contribution_cols)
                new_scores = (
                    contributions.union(base_scores).groupBy("node").agg(score_sum)
                )
            joined_scores = new_scores.join(
                previous_scores.withColumnRenamed("score", "before"), "node"
            )
            scores, (max_change, mean_score) = scratch.save_measured(
                joined_scores, metrics
            )
            estimated_error = (max_change or 0.0) * decay / (1 - decay)
        normalized_score = (col("score") / (mean_score or 1.0)).alias("score")
        return saved(
            scores.join(nodes, "node").select(
                col("id").alias("account_id"), normalized_score
            )
        )
