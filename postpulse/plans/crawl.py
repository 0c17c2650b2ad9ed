"""Jobs that crawl mentions and build the user dimension from landed tables and API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse.operators import profiles, responses
from postpulse.operators.graph import crawl, network
from postpulse.plans.common import load_accounts, load_watched_accounts
from postpulse.schemas import PROFILE_SCHEMA, USER_RECORD_SCHEMA, extend_schema
from postpulse.sources.landed import read_landed
from postpulse.sources.layers import dim_users_table, user_mentions_table
from postpulse.sources.scratch import Scratch
from postpulse.sources.tables import Warehouse


def crawl_from_responses(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Run the full crawl on API responses, write `user_mentions` and `dim_users`, and return edges with usernames."""
    warehouse = Warehouse.at(spark, output)
    api_responses = read_landed(spark, data, "api_responses")
    edges_table = user_mentions_table(warehouse)
    users_table = dim_users_table(warehouse)
    with Scratch(spark) as scratch:
        latest_profiles = scratch.save(responses.extract_latest_profiles(api_responses))
        mentions = scratch.save(responses.extract_latest_mentions(api_responses))
        roots = profiles.filter_accounts_by_username(
            read_landed(spark, data, "watchlist"), latest_profiles
        )
        edges_table.replace(crawl.crawl(roots, lambda frontier: mentions))
        users_table.replace(
            crawl.endpoint_profiles(edges_table.read(), latest_profiles)
        )
    enriched_edges = profiles.with_usernames(edges_table.read(), users_table.read())
    return enriched_edges.select(
        "hop", "author_id", "target_id", "author_username", "target_username"
    )


def _run_crawl(spark: SparkSession, data: str, **options: int) -> DataFrame:
    lookup = crawl.build_log_lookup(read_landed(spark, data, "mention_log"))
    return crawl.crawl(load_watched_accounts(spark, data), lookup, **options)


def graph_two_hop_mentions(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    hops: int = 2,
    distinct_frontier: bool = False,
) -> DataFrame:
    """Rebuild `user_mentions` from mentions of the watched accounts and of the accounts that mentioned them."""
    edges_table = user_mentions_table(Warehouse.at(spark, output))
    edges_table.replace(
        _run_crawl(spark, data, hops=hops, distinct_frontier=distinct_frontier)
    )
    return edges_table.read()


def graph_dim_users(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild `dim_users` with the profile of every author and target in the crawled edges."""
    users_table = dim_users_table(Warehouse.at(spark, output))
    users_table.replace(
        crawl.endpoint_profiles(
            _run_crawl(spark, data, distinct_frontier=True), load_accounts(spark, data)
        )
    )
    return users_table.read()


def upsert_dim_users(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Upsert profiles from API responses into the dimension table, recording the `outcome` for each account."""
    dim_table = Warehouse.at(spark, output).table(
        "silver.dim_profiles", extend_schema(PROFILE_SCHEMA, "outcome")
    )
    if dim_table.read().isEmpty():
        dim_table.replace(load_accounts(spark, data))
    incoming_profiles = responses.extract_latest_profiles(
        read_landed(spark, data, "api_responses")
    )
    dim_table.replace(profiles.upsert_profiles(dim_table.snapshot(), incoming_profiles))
    return dim_table.read()


def crawl_retry_list(spark: SparkSession, data: str) -> DataFrame:
    """Return accounts whose mention lookups are still failing, which the crawl would silently skip."""
    return responses.find_failing_lookups(read_landed(spark, data, "api_responses"))


def source_mention_responses(spark: SparkSession, data: str) -> DataFrame:
    """Extract every record in the mention responses as an edge from its author to the requested account."""
    return responses.extract_mention_edges(
        read_landed(spark, data, "api_responses", spread=True)
    )


def source_api_records(spark: SparkSession, data: str) -> DataFrame:
    """Extract every record in the profile responses."""
    api_responses = read_landed(spark, data, "api_responses", spread=True)
    return responses.records(api_responses, "users", USER_RECORD_SCHEMA).drop("user_id")


def project_mention_edge(spark: SparkSession, data: str) -> DataFrame:
    """Return the edges from each account's latest mention response."""
    api_responses = read_landed(spark, data, "api_responses", spread=True)
    return responses.extract_latest_mentions(api_responses).select(
        "author_id", "target_id"
    )


def lookup_users_by_name(spark: SparkSession, data: str) -> DataFrame:
    """Resolve watchlist usernames to accounts; unmatched usernames have null profile columns."""
    watchlist = read_landed(spark, data, "watchlist")
    candidates = profiles.get_candidate_profiles(
        read_landed(spark, data, "user_profiles"), profiles.with_handle(watchlist)
    )
    return profiles.resolve_usernames(watchlist, candidates)


def lookup_users_by_id(spark: SparkSession, data: str) -> DataFrame:
    """Return the profile of every author in the mention log."""
    authors = read_landed(spark, data, "mention_log").select(
        col("author_id").alias("id")
    )
    return profiles.get_profiles_by_id(authors, load_accounts(spark, data))


def topk_mentions_per_user(
    spark: SparkSession, data: str, *, k: int = crawl.MENTIONS_PER_LOOKUP
) -> DataFrame:
    """Return the latest `k` mentions of each account (10 by default), as a lookup would."""
    latest_mentions = crawl.get_latest_mentions(
        read_landed(spark, data, "mention_log"), k
    )
    return latest_mentions.select(
        "target_id", "recency_rank", "id", "author_id", "created_ts"
    )


def join_frontier_mentions(spark: SparkSession, data: str) -> DataFrame:
    """Run one hop of the crawl, returning the latest 10 mentions of each watched account."""
    frontier = load_watched_accounts(spark, data).select(col("id").alias("target_id"))
    return crawl.lookup_mentions(
        frontier, crawl.build_log_lookup(read_landed(spark, data, "mention_log"))
    )


def distinct_endpoints(spark: SparkSession, data: str) -> DataFrame:
    """Return the distinct authors and the distinct targets in the mention log."""
    return network.endpoints(read_landed(spark, data, "mention_log"))


def union_all_edges(spark: SparkSession, data: str) -> DataFrame:
    """Union the edges from the mention log and the API responses, keeping duplicates."""
    log_edges = read_landed(spark, data, "mention_log").select("author_id", "target_id")
    return log_edges.unionByName(
        source_mention_responses(spark, data).select(*log_edges.columns)
    )


def union_distinct_users(spark: SparkSession, data: str) -> DataFrame:
    """Return one profile per account that is an author or a target in either crawl."""
    return crawl.endpoint_profiles(
        union_all_edges(spark, data), load_accounts(spark, data)
    )
