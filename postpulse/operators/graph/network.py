"""Operators on the full mention graph. Edges are directed from `author_id` to the mentioned `target_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lower,
    posexplode,
    struct,
    when,
)

from postpulse.functions.text import handles
from postpulse.operators.joins import salted_join
from postpulse.operators.profiles import with_handle, with_usernames
from postpulse.sources.scratch import saved


def drop_self_mentions(mentions: DataFrame) -> DataFrame:
    """Drop self-mentions and mentions with a null author or target."""
    return mentions.where(col("author_id") != col("target_id"))


def weighted_edges(mentions: DataFrame) -> DataFrame:
    """Return one edge per author and target with its distinct post count (`weight`) and `last_ts`, excluding self-loops."""
    return (
        drop_self_mentions(mentions)
        .groupBy("author_id", "target_id")
        .agg(count_distinct("id").alias("weight"), F.max("created_ts").alias("last_ts"))
    )


def endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct `role, id` pairs in `edges`, where `role` is 'author' or 'target'."""
    endpoint_ids = edges.select(
        col("author_id").alias("author"), col("target_id").alias("target")
    )
    return (
        endpoint_ids.unpivot([], ["author", "target"], "role", "id").dropna().distinct()
    )


def distinct_account_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct `id` of every author and target in `edges`."""
    return (
        edges.select(explode(array("author_id", "target_id")).alias("id"))
        .dropna()
        .distinct()
    )


def symmetrize_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    """Return each edge in both directions as `node, other`, keeping `extra_cols`."""
    directions = [
        struct(col(a).alias("node"), col(b).alias("other"))
        for a, b in ((src_col, dst_col), (dst_col, src_col))
    ]
    return edges.select(inline(array(*directions)), *extra_cols)


def explode_handles(posts: DataFrame) -> DataFrame:
    """Explode posts into one row per lowercased `handle` in their text, and drop the `text` column."""
    exploded = posts.withColumn("handle", explode(handles(col("text")))).drop("text")
    return exploded.withColumn("handle", lower("handle"))


def resolve_handles(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Replace each row's `handle` with the `target_id` and `username` of every matching account."""
    handle_lookup = with_handle(accounts).select(
        "handle", col("id").alias("target_id"), "username"
    )
    return salted_join(df, handle_lookup, ["handle"]).drop("handle")


def compute_degrees(mentions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute mentions made, mentions received, out-degree and in-degree for each account."""
    pair_counts = mentions.groupBy("author_id", "target_id").agg(
        count_distinct("id").alias("mentions")
    )
    exploded = pair_counts.select(
        "*", posexplode(array("author_id", "target_id")).alias("end", "account_id")
    )
    is_author = col("end") == 0
    mention_count = col("mentions")
    degrees = (
        exploded.dropna(subset="account_id")
        .groupBy("account_id")
        .agg(
            F.sum(when(is_author, mention_count).otherwise(0)).alias("mentions_made"),
            F.sum(when(is_author, 0).otherwise(mention_count)).alias(
                "mentions_received"
            ),
            count_if(is_author).alias("out_degree"),
            count_if(~is_author & col("author_id").isNotNull()).alias("in_degree"),
        )
    )
    usernames = accounts.select(col("id").alias("account_id"), "username")
    return degrees.join(usernames, "account_id", "left").select(
        "account_id", "username", *degrees.columns[1:]
    )


def build_named_edges(mentions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return `weighted_edges` enriched with both usernames and the weight of the reverse edge."""
    # A pair of accounts has at most two edges, so window partitions stay small.
    pair_window = Window.partitionBy(
        least("author_id", "target_id"), greatest("author_id", "target_id")
    )
    edges = weighted_edges(mentions).withColumn(
        "reverse_weight", F.sum("weight").over(pair_window) - col("weight")
    )
    return with_usernames(saved(edges), accounts).select(
        "author_id",
        "target_id",
        "author_username",
        "target_username",
        "weight",
        "reverse_weight",
        "last_ts",
    )
