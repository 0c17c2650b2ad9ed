"""Community detection using a parallel variant of the Louvain method."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from postpulse.operators.graph.groups import (
    flatten_groupings,
    label_groups,
    map_nodes_to_groups,
    with_node_ids,
)
from postpulse.operators.graph.moves import AdjacencyBlocks
from postpulse.operators.graph.network import (
    distinct_account_ids,
    symmetrize_edges,
    weighted_edges,
)
from postpulse.operators.joins import salted_join
from postpulse.operators.rows import with_global_row_number
from postpulse.sources.scratch import Scratch

# Each sweep skips one in this many nodes; if all moved at once, neighbours would swap communities indefinitely.
_SKIP_ONE_IN = 4


def detect_communities(
    mentions: DataFrame, resolution: float = 1.0, tolerance: float = 0.005
) -> DataFrame:
    """Return `account_id, community_id, community_size` for every account in the undirected, weighted graph.

    Nodes move to the neighbouring community with the highest modularity gain until a sweep gains
    less than `tolerance`. Each community is then contracted to one node and the process repeats on
    the smaller graph, until a whole level gains less than `tolerance`. Final sweeps over all accounts
    refine early assignments. A higher `resolution` gives smaller communities. Nodes are numbered in
    account id order, so the result does not depend on how the input is partitioned.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    with Scratch(mentions.sparkSession) as scratch:
        nodes = scratch.save(
            with_global_row_number(distinct_account_ids(mentions), [col("id")], "node")
        )
        graph = _merge_parallel_edges(
            symmetrize_edges(
                with_node_ids(weighted_edges(mentions), nodes),
                "author_id",
                "target_id",
                "weight",
            )
        )
        graph, total_weight = scratch.save_measured(graph, F.sum("weight"))
        groupings = (
            [_CommunitySearch(scratch, total_weight, resolution, tolerance).run(graph)]
            if total_weight
            else []
        )
        return label_groups(nodes, groupings, "community", scratch)


def modularity(mentions: DataFrame, membership: DataFrame) -> float:
    """Return the fraction of edge weight within communities minus the expected fraction, or 0 if there are no edges."""
    grouping = membership.select(
        col("account_id").alias("node"), col("community_id").alias("group")
    )
    edges = map_nodes_to_groups(
        symmetrize_edges(weighted_edges(mentions), "author_id", "target_id", "weight"),
        grouping,
        "node",
        "other",
    )
    internal_weight = F.sum(
        when(col("node") == col("other"), col("weight")).otherwise(0)
    )
    group_weights = edges.groupBy("node").agg(
        internal_weight.alias("inside"),
        F.sum("weight").cast("double").alias("strength"),
    )
    total_weight = F.sum("strength")
    return (
        group_weights.agg(
            F.sum("inside") / total_weight
            - F.sum(col("strength") ** 2) / total_weight**2
        ).first()[0]
        or 0.0
    )


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("node != other")
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
    )


def _singleton_communities(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "strength", col("node").alias("group"))


class _CommunitySearch:
    """State of one Louvain run. A grouping is `node, strength, group`, where strength is the weighted degree."""

    def __init__(
        self, scratch: Scratch, total: float, resolution: float, tolerance: float
    ):
        self._scratch = scratch
        self._total = total
        self._resolution = resolution
        self._tolerance = tolerance
        self._seed = 0

    def run(self, graph: DataFrame) -> DataFrame:
        """Return the final community assignment for the nodes of `graph`."""
        nodes = graph.groupBy("node").agg(F.sum("weight").alias("strength"))
        original_edges = edges = self._scratch.save(salted_join(graph, nodes, ["node"]))
        levels, gain, num_edges = [], math.inf, 1
        while num_edges and gain >= self._tolerance:
            grouping, gain = self._settle(edges, _singleton_communities(nodes))
            levels.append(grouping)
            nodes = grouping.groupBy(col("group").alias("node")).agg(
                F.sum("strength").alias("strength")
            )
            graph, num_edges = self._scratch.save_counted(
                _merge_parallel_edges(
                    map_nodes_to_groups(edges, grouping, "node", "other")
                )
            )
            edges = self._scratch.save(salted_join(graph, nodes, ["node"]))
        return self._settle(original_edges, flatten_groupings(levels, self._scratch))[0]

    def _settle(self, edges: DataFrame, grouping: DataFrame) -> tuple[DataFrame, float]:
        """Run sweeps until convergence and return the best grouping and its modularity gain."""
        with AdjacencyBlocks(edges, grouping) as adjacency:
            proposal, initial_modularity = self._sweep(adjacency, grouping)
            best_modularity, gain, num_regressions = initial_modularity, math.inf, 0
            # Simultaneous moves can cancel each other's gains, so tolerate one drop in modularity.
            while gain >= self._tolerance or (gain < 0 and num_regressions == 1):
                next_proposal, proposal_modularity = self._sweep(adjacency, proposal)
                gain = proposal_modularity - best_modularity
                num_regressions += gain < 0
                if gain > 0:
                    grouping, best_modularity = proposal, proposal_modularity
                proposal = next_proposal
        return grouping, best_modularity - initial_modularity

    def _sweep(
        self, adjacency: AdjacencyBlocks, grouping: DataFrame
    ) -> tuple[DataFrame, float]:
        """Move nodes to their highest-gain group. Return the new grouping and the modularity before the moves."""
        self._seed += 1
        group_strengths = grouping.groupBy("group").agg(F.sum("strength").alias("mass"))
        assignments = salted_join(
            grouping, group_strengths.hint("shuffle_hash"), ["group"]
        )
        is_active = pmod(xxhash64(lit(self._seed), "node"), lit(_SKIP_ONE_IN)) != 0
        candidates = adjacency.candidates(
            assignments, is_active, self._resolution / self._total
        )
        candidates, total_surplus = self._scratch.save_measured(
            candidates, F.sum("surplus")
        )
        # Round away floating-point differences caused by summation order.
        return adjacency.grouping(candidates), round(total_surplus / self._total, 9)
