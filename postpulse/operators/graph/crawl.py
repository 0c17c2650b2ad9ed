"""Breadth-first crawl of incoming mentions, starting from the watched accounts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from postpulse.operators.graph.network import distinct_account_ids
from postpulse.operators.joins import prefilter_by_keys, salted_join
from postpulse.operators.profiles import get_profiles_by_id
from postpulse.operators.rows import top_k_per_key
from postpulse.sources.scratch import saved

# Number of most recent mentions that a lookup returns per account.
MENTIONS_PER_LOOKUP = 10

# Takes distinct `target_id`s and returns their mentions as `target_id, id, author_id` rows.
# The result may also include rows for other accounts.
Lookup = Callable[[DataFrame], DataFrame]


def get_latest_mentions(mentions: DataFrame, k: int = MENTIONS_PER_LOOKUP) -> DataFrame:
    """Return the `k` latest distinct mentions of each account, with their `recency_rank`."""
    deduplicated = mentions.select(
        "target_id", "id", "author_id", "created_ts"
    ).distinct()
    order_by = [desc_nulls_last(name) for name in ("created_ts", "id", "author_id")]
    return top_k_per_key(deduplicated, ["target_id"], order_by, k, "recency_rank")


def build_log_lookup(mentions: DataFrame, k: int = MENTIONS_PER_LOOKUP) -> Lookup:
    """Build a lookup backed by an ingested mention log.

    For a small set of accounts, only their mentions are ranked. Otherwise the full log is ranked once and cached.
    """
    rank_full_log = cache(lambda: saved(get_latest_mentions(mentions, k)))

    def lookup(target_ids: DataFrame) -> DataFrame:
        filtered_mentions = prefilter_by_keys(mentions, target_ids)
        return (
            rank_full_log()
            if filtered_mentions is mentions
            else get_latest_mentions(filtered_mentions, k)
        )

    return lookup


def lookup_mentions(frontier: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the mentions (`target_id, id, author_id`) for every frontier row, including duplicate rows."""
    mentions = lookup(frontier.select("target_id").distinct()).select(
        "target_id", "id", "author_id"
    )
    return salted_join(frontier, mentions, ["target_id"]).select(*mentions.columns)


def crawl(
    roots: DataFrame, lookup: Lookup, hops: int = 2, distinct_frontier: bool = False
) -> DataFrame:
    """Return `hop, author_id, target_id` for the mentions within `hops` of the root `id`s.

    The author of each mention is looked up in the next hop, so edges can be duplicated. With
    `distinct_frontier`, each author is looked up once per hop. Visited accounts are not skipped.
    """
    frontier = roots.select(col("id").alias("target_id"))
    edges_per_hop = []
    for hop in range(1, hops + 1):
        edges = lookup_mentions(frontier, lookup)
        if hop < hops:
            edges = saved(edges)
        edges_per_hop.append(
            edges.select(lit(hop).alias("hop"), "author_id", "target_id")
        )
        frontier = edges.select(col("author_id").alias("target_id")).dropna()
        if distinct_frontier:
            frontier = frontier.distinct()
    return reduce(DataFrame.unionByName, edges_per_hop)


def endpoint_profiles(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the user dimension for an edge table, with one profile per author or target account."""
    return get_profiles_by_id(distinct_account_ids(edges), accounts)
