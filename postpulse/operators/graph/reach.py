"""Shortest-path distance from the watched accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, min_by, struct, when

from postpulse.operators.graph.network import drop_self_mentions
from postpulse.operators.joins import detect_hot_keys, salted_join
from postpulse.sources.scratch import Scratch, saved

_PRUNE_INTERVAL_LEVELS = 4
# BFS covers a typical social graph in a few levels. Reaching this depth indicates long chains.
_MAX_BFS_LEVELS = 3 * _PRUNE_INTERVAL_LEVELS


def compute_reachability(roots: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return `account_id, hops, nearest_root` for every account with a mention path to a root `id`.

    Runs a breadth-first search that joins only the frontier at each level and periodically prunes
    the outgoing edges of visited accounts. Falls back to `_relax_distances` for very deep paths.
    """
    with Scratch(mentions.sparkSession) as scratch:
        mention_edges = drop_self_mentions(mentions).select(
            col("author_id").alias("account_id"), "target_id"
        )
        edges = scratch.save(mention_edges.distinct())
        hot_keys = detect_hot_keys(edges, ["target_id"])
        level = roots.selectExpr("id AS account_id", "0 AS hops", "id AS nearest_root")
        levels: list[DataFrame] = []
        while True:
            level, level_size = scratch.save_counted(level)
            levels.append(level)
            if level_size == 0:
                return saved(scratch.union(levels))
            recently_visited = scratch.union(levels[-_PRUNE_INTERVAL_LEVELS:]).select(
                "account_id"
            )
            if len(levels) % _PRUNE_INTERVAL_LEVELS == 0:
                edges = scratch.save(
                    salted_join(edges, recently_visited, ["account_id"], "left_anti")
                )
            if len(levels) == _MAX_BFS_LEVELS:
                return saved(
                    scratch.union(levels[:-1]).union(
                        _relax_distances(level, edges, scratch)
                    )
                )
            frontier = level.selectExpr("account_id AS target_id", "nearest_root")
            level = (
                salted_join(edges, frontier, ["target_id"], hot=hot_keys)
                .groupBy("account_id")
                .agg(
                    lit(len(levels)).alias("hops"),
                    F.min("nearest_root").alias("nearest_root"),
                )
                .join(recently_visited, "account_id", "left_anti")
            )


def _relax_distances(
    frontier: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return distances for `frontier` and all accounts that reach it, given the unvisited accounts' outgoing `edges`.

    Relaxes distances until convergence, using both the edges and shortcuts whose length doubles
    while that improves a distance, so a chain of n accounts takes about log2(n) iterations. Each
    shortcut represents a real path, so it speeds up convergence without changing the result.
    """
    weighted_edges = edges.withColumn("length", lit(1))
    chain_accounts = (
        edges.groupBy("account_id").count().where("count <= 2").drop("count")
    )
    base_shortcuts = salted_join(
        weighted_edges, chain_accounts, ["account_id"]
    ).selectExpr("*", "target_id AS via", "account_id AS last")
    shortcuts, shortcut_length = base_shortcuts, 1
    distances = frontier.selectExpr("account_id", "struct(hops, nearest_root) AS best")
    while True:
        paths = weighted_edges.union(shortcuts.select(weighted_edges.columns))
        candidates = salted_join(
            paths,
            distances.selectExpr("account_id AS target_id", "best"),
            ["target_id"],
        ).selectExpr(
            "account_id",
            "length",
            "struct(best.hops + length AS hops, best.nearest_root) AS offer",
        )
        grouped = (
            distances.select("account_id", "best")
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("account_id")
        )
        best = least(F.min("best"), F.min("offer"))
        candidate_order = when(
            col("offer").isNotNull(), struct("offer", -col("length"))
        )
        improving_length = when(
            ~best.eqNullSafe(F.min("best")), min_by("length", candidate_order)
        )
        updated = grouped.agg(best.alias("best"), improving_length.alias("length"))
        distances, max_improving_length = scratch.save_measured(
            updated, F.max("length")
        )
        if max_improving_length is None:
            return distances.select("account_id", "best.*")
        if max_improving_length == shortcut_length:
            shortcuts = scratch.save(_double_shortcuts(shortcuts))
            shortcut_length = 2 * shortcut_length
        else:
            shortcuts, shortcut_length = base_shortcuts, 1


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut with one that does not backtrack. `via` is its first hop, `last` its penultimate node."""
    next_shortcuts = shortcuts.selectExpr(
        "account_id AS target_id", "struct(via, last, target_id, length) AS onward"
    )
    return (
        salted_join(shortcuts, next_shortcuts, ["target_id"])
        .where("onward.via != last")
        .groupBy("account_id", "via", "length")
        .agg(F.min("onward").alias("onward"))
        .selectExpr(
            "account_id",
            "via",
            "onward.last",
            "onward.target_id",
            "length + onward.length AS length",
        )
    )
