"""Account profiles: current names, lookups and the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, struct, when

from postpulse.operators.joins import detect_hot_keys, prefilter_by_keys, salted_join
from postpulse.operators.rows import max_row_per_key
from postpulse.sources.scratch import saved


def get_current_profiles(profiles: DataFrame) -> DataFrame:
    """Return the most recently fetched profile for each account."""
    return max_row_per_key(profiles, ["id"], "fetched_at")


def with_handle(rows: DataFrame) -> DataFrame:
    """Drop rows without a username and add `handle`, the lowercased username used for matching."""
    return rows.where(col("username").isNotNull()).withColumn(
        "handle", lower("username")
    )


def get_candidate_profiles(profiles: DataFrame, handles: DataFrame) -> DataFrame:
    """Return current profiles for all accounts that ever used one of `handles`, and possibly others.

    For a short list, this scans the profiles twice to avoid a full shuffle.
    """
    historical_matches = prefilter_by_keys(
        with_handle(profiles), handles.select("handle").distinct()
    )
    return get_current_profiles(
        prefilter_by_keys(profiles, historical_matches.select("id"))
    )


def filter_accounts_by_username(usernames: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account that matches `usernames` once, with its `handle`. Matching is case-insensitive."""
    return salted_join(
        with_handle(accounts),
        with_handle(usernames).select("handle").distinct(),
        ["handle"],
    )


def resolve_usernames(usernames: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each distinct handle as `asked` with every matching account, or with nulls if unmatched."""
    matched = saved(filter_accounts_by_username(usernames, accounts))
    requested_handles = with_handle(usernames).select("handle").distinct()
    unmatched = requested_handles.join(
        matched.select("handle").distinct(), "handle", "left_anti"
    )
    combined = matched.unionByName(unmatched, allowMissingColumns=True)
    return combined.select(col("handle").alias("asked"), "id", "name", "username")


def get_profiles_by_id(ids: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return `id, name, username` for the accounts listed in `ids`, which may be of any size."""
    return accounts.join(ids.select("id").distinct(), "id", "left_semi").select(
        "id", "name", "username"
    )


def with_usernames(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `author_username` and `target_username` to edges; null for an account without a profile."""
    enriched = edges
    for role in ("author", "target"):
        join_key = f"{role}_id"
        usernames = accounts.select(
            col("id").alias(join_key), col("username").alias(f"{role}_username")
        )
        enriched = salted_join(
            enriched, usernames, [join_key], "left", detect_hot_keys(edges, [join_key])
        )
    return enriched


def upsert_profiles(dimension: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert new and strictly newer profiles into the dimension and add each account's `outcome`.

    Both inputs must have one row per `id`. The outcome is 'inserted', 'updated' (renamed), 'confirmed'
    (refetched, unchanged) or 'kept' (no newer profile).
    """
    profile = struct("name", "username", "fetched_at")
    old, new = col("old"), col("new")
    is_newer = new["fetched_at"] > old["fetched_at"]
    is_unchanged = old["name"].eqNullSafe(new["name"]) & old["username"].eqNullSafe(
        new["username"]
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(is_newer & is_unchanged, "confirmed")
        .when(is_newer, "updated")
        .otherwise("kept")
    )
    return (
        dimension.select("id", profile.alias("old"))
        .join(incoming.select("id", profile.alias("new")), "id", "full")
        .withColumn("winner", when(old.isNull() | is_newer, new).otherwise(old))
        .select("id", "winner.*", outcome.alias("outcome"))
    )
