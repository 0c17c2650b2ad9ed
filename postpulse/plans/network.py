"""Graph analytics jobs for the full mention network and reply threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import sketches
from postpulse.operators.graph import (
    communities,
    components,
    influence,
    network,
    reach,
    threads,
)
from postpulse.operators.messages import extract_reply_links
from postpulse.operators.posts import first_deliveries
from postpulse.plans.common import load_accounts, load_watched_accounts
from postpulse.sources.landed import read_landed, stream_landed
from postpulse.sources.tables import Warehouse
from postpulse.streaming.control import LARGE_STATE_SETTINGS, run_available_now
from postpulse.streaming.conversations import MentionGraph, ReplyCounts


def graph_endpoint_degrees(spark: SparkSession, data: str) -> DataFrame:
    """Compute in-degree, out-degree and mention counts for each account in the mention graph."""
    return network.compute_degrees(
        read_landed(spark, data, "mention_log"), load_accounts(spark, data)
    )


def named_mention_network(spark: SparkSession, data: str) -> DataFrame:
    """Build weighted mention edges with usernames and reverse edge weights, for graph visualisation."""
    return network.build_named_edges(
        read_landed(spark, data, "mention_log"), load_accounts(spark, data)
    )


def graph_reach_hops(spark: SparkSession, data: str) -> DataFrame:
    """Compute each reachable account's hop distance from the watched accounts, with no depth limit."""
    return reach.compute_reachability(
        load_watched_accounts(spark, data), read_landed(spark, data, "mention_log")
    )


def graph_influence_rank(spark: SparkSession, data: str) -> DataFrame:
    """Score each account's influence using PageRank on the mention graph."""
    return influence.compute_pagerank(read_landed(spark, data, "mention_log"))


def graph_components(spark: SparkSession, data: str) -> DataFrame:
    """Find the connected components of the mention graph."""
    return components.connected_components(read_landed(spark, data, "mention_log"))


def graph_communities(
    spark: SparkSession, data: str, *, resolution: float = 1.0, tolerance: float = 0.005
) -> DataFrame:
    """Detect communities in the mention graph, for colouring the graph visualisation."""
    return communities.detect_communities(
        read_landed(spark, data, "mention_log"), resolution, tolerance
    )


def approx_most_mentioned(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the most mentioned accounts per day, as candidates for the watchlist."""
    return sketches.estimate_most_mentioned(read_landed(spark, data, "mention_log"))


def approx_two_hop_audience(spark: SparkSession, data: str) -> DataFrame:
    """Estimate how many accounts an uncapped two-hop crawl would reach from each watched account."""
    return sketches.estimate_two_hop_audience(
        load_watched_accounts(spark, data), read_landed(spark, data, "mention_log")
    )


def reply_thread_roots(spark: SparkSession, data: str) -> DataFrame:
    """Find the thread root and reply depth of each post."""
    reply_links = extract_reply_links(
        read_landed(spark, data, "broker_messages", spread=True)
    )
    return threads.find_thread_roots(first_deliveries(reply_links.drop("created_at")))


def stream_reply_counts(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Join replies to their parent posts in the message stream and count the early replies to each post."""
    replies = ReplyCounts(Warehouse.at(spark, output))
    run_available_now(
        replies.writer(stream_landed(spark, data, "broker_messages", spread=True))
    )
    return replies.counts.read()


def stream_mention_edges(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update a weighted mention graph from the post stream, without crawling."""
    graph = MentionGraph(Warehouse.at(spark, output))
    posts = stream_landed(spark, data, "bronze_posts")
    profiles = read_landed(spark, data, "user_profiles")
    run_available_now(graph.mention_writer(posts, profiles))
    run_available_now(graph.edge_writer(), state=LARGE_STATE_SETTINGS)
    return graph.edges.read()
