"""Subscription rules, stored as a table with one row per `from:<username>` term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    size,
    sort_array,
    struct,
)

from postpulse.functions.text import comma_list
from postpulse.operators.joins import lookup_join
from postpulse.operators.profiles import get_candidate_profiles, with_handle


def in_force(rules: DataFrame) -> DataFrame:
    """Return the active rule terms, excluding soft-deleted ones."""
    return rules.where(col("deleted_at").isNull())


def resolve_subscriptions(rules: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match rule terms to accounts by current username, returning each `author_id` with its `rules`."""
    term = struct("rule_id", "tag", "added_at", "deleted_at")
    terms = (
        with_handle(rules)
        .groupBy("handle")
        .agg(sort_array(collect_set(term)).alias("rules"))
    )
    candidate_profiles = with_handle(get_candidate_profiles(profiles, terms))
    return lookup_join(candidate_profiles, terms, ["handle"]).select(
        col("id").alias("author_id"), "rules"
    )


def match_active_rules(
    posts: DataFrame, rules: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per post whose author matches an active rule, with the matching `rules`."""
    return lookup_join(
        posts, resolve_subscriptions(in_force(rules), profiles), ["author_id"]
    )


def match_rules_on_arrival(
    posts: DataFrame, subscriptions: DataFrame, arrival_col: str
) -> DataFrame:
    """Join posts to the output of `resolve_subscriptions`, keeping matches on `rules` active at `arrival_col`."""
    arrival_ts = col(arrival_col)

    def is_active(rule: Column) -> Column:
        return (rule["added_at"] <= arrival_ts) & (
            rule["deleted_at"].isNull() | (rule["deleted_at"] > arrival_ts)
        )

    candidates = lookup_join(posts, subscriptions, ["author_id"])
    return candidates.withColumn("rules", F.filter("rules", is_active)).where(
        size("rules") > 0
    )


def with_rule_lists(posts: DataFrame) -> DataFrame:
    """Add comma-separated `rule_ids` and non-empty `tags` from the matching `rules`."""
    return posts.withColumns(
        {
            "rule_ids": comma_list(col("rules.rule_id")),
            "tags": comma_list(array_remove("rules.tag", "")),
        }
    )


def compute_rule_volumes(
    rules: DataFrame, profiles: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return each active rule's text with the number of accounts and distinct posts it matches."""
    terms = sort_array(collect_set(concat(lit("from:"), lower("username"))))
    rule_texts = (
        in_force(rules)
        .groupBy("rule_id")
        .agg(array_join(terms, " OR ").alias("rule_text"))
    )
    subscriptions = resolve_subscriptions(in_force(rules), profiles).select(
        "author_id", explode(array_distinct("rules.rule_id")).alias("rule_id")
    )
    account_counts = subscriptions.groupBy("rule_id").agg(count("*").alias("accounts"))
    matched_posts = lookup_join(
        posts.select("id", "author_id"), subscriptions, ["author_id"]
    )
    post_counts = matched_posts.groupBy("rule_id").agg(
        count_distinct("id").alias("posts")
    )
    return (
        rule_texts.join(account_counts, "rule_id", "left")
        .join(post_counts, "rule_id", "left")
        .fillna(0, ["accounts", "posts"])
    )
