"""Shared helpers for iterative graph jobs: numeric node ids and groupings (`node, group` mapping tables)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, monotonically_increasing_id

from postpulse.operators.graph.network import distinct_account_ids
from postpulse.operators.joins import detect_hot_keys, salted_join
from postpulse.sources.scratch import Scratch, saved


def assign_node_ids(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Return an `id, node` mapping for every account in `edges`, and the edges rewritten to use the node ids.

    Numeric ids shuffle, hash and aggregate much faster than strings. They are materialized before
    use, so a retried task cannot generate different ids.
    """
    nodes = scratch.save(
        distinct_account_ids(edges).withColumn("node", monotonically_increasing_id())
    )
    return nodes, with_node_ids(edges, nodes)


def with_node_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their node ids from `nodes`, a materialized `id, node` table."""
    indexed_edges = edges
    for endpoint in ("author_id", "target_id"):
        joined = salted_join(
            indexed_edges,
            nodes.withColumnRenamed("id", endpoint),
            [endpoint],
            hot=detect_hot_keys(edges, [endpoint]),
        )
        indexed_edges = joined.withColumn(endpoint, col("node")).select(*edges.columns)
    return indexed_edges


def map_nodes_to_groups(df: DataFrame, grouping: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in `columns` with their groups. Nodes missing from `grouping` are left unchanged."""
    result = df
    for column in columns:
        groups = grouping.select(
            col("node").alias(column), col("group").alias("_group")
        )
        joined = salted_join(
            result, groups, [column], "left", detect_hot_keys(df, [column])
        )
        result = joined.withColumn(column, coalesce("_group", column)).select(
            *df.columns
        )
    return result


def flatten_groupings(groupings: Sequence[DataFrame], scratch: Scratch) -> DataFrame:
    """Map each row of the first grouping to its final group by applying all later groupings.

    Later groupings are progressively smaller, so they are resolved first.
    """
    result = groupings[-1]
    for grouping in reversed(groupings[:-1]):
        result = map_nodes_to_groups(grouping, result, "group")
    return scratch.save(result)


def label_groups(
    nodes: DataFrame, groupings: Sequence[DataFrame], prefix: str, scratch: Scratch
) -> DataFrame:
    """Apply all groupings and return `account_id, <prefix>_id, <prefix>_size`. A group's id is its lowest account id."""
    members = flatten_groupings(
        [nodes.select("id", col("node").alias("group")), *groupings], scratch
    )
    group_labels = members.groupBy("group").agg(
        F.min("id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    labelled = salted_join(members, group_labels, ["group"])
    return saved(
        labelled.select(col("id").alias("account_id"), f"{prefix}_id", f"{prefix}_size")
    )
