"""Connected components using randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, min_by, when, xxhash64

from postpulse.operators.graph.groups import (
    label_groups,
    assign_node_ids,
    map_nodes_to_groups,
)
from postpulse.operators.graph.network import symmetrize_edges
from postpulse.sources.scratch import Scratch


def connected_components(mentions: DataFrame) -> DataFrame:
    """Return `account_id, component_id, component_size`, using each component's lowest account id as its id."""
    with Scratch(mentions.sparkSession) as scratch:
        nodes, edges = assign_node_ids(
            mentions.select("author_id", "target_id"), scratch
        )
        return label_groups(
            nodes, compute_contractions(edges, scratch), "component", scratch
        )


def compute_contractions(edges: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Return groupings that, applied in order, contract each component to a single node.

    `edges` has two numeric columns. Each step merges every node into the nearby node with the lowest
    hash. The node count shrinks by a constant factor regardless of topology, so even a long chain
    takes a logarithmic number of steps, each on a smaller graph than the last.
    """
    remaining_edges, num_edges = scratch.save_counted(_links(edges, *edges.columns))
    contractions: list[DataFrame] = []
    while num_edges:
        parents = scratch.save(
            _min_hash_neighbour(remaining_edges, seed=len(contractions))
        )
        contractions.append(map_nodes_to_groups(parents, parents, "group"))
        remaining_edges, num_edges = scratch.save_counted(
            _links(
                map_nodes_to_groups(remaining_edges, contractions[-1], "low", "high"),
                "low",
                "high",
            )
        )
    return contractions


def _links(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.where(col(src_col) != col(dst_col))
    return non_loop_edges.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    ).distinct()


def _min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Return `node, group`, where `group` has the lowest hash among the node and its neighbours."""
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("node", "other")
    )
    min_hash_node = when(
        F.min(neighbour_hash) < node_hash, min_by("other", neighbour_hash)
    ).otherwise(col("node"))
    return (
        symmetrize_edges(edges, "low", "high")
        .groupBy("node")
        .agg(min_hash_node.alias("group"))
    )
