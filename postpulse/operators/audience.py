"""Audience metrics by language, client, place, author and mentioned account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping,
    when,
    zeroifnull,
)

from postpulse.operators.graph.network import (
    drop_self_mentions,
    explode_handles,
    resolve_handles,
)
from postpulse.operators.messages import with_place
from postpulse.operators.metrics import sentiment_count_aggs
from postpulse.operators.posts import filter_labelled
from postpulse.operators.rows import append_null_row
from postpulse.operators.trends import (
    count_labels,
    most_frequent_label,
    label_post_count,
)
from postpulse.schemas import EMOTION, LABELS, SENTIMENT, SENTIMENTS, TOPIC


def sentiment_breakdown(gold: DataFrame) -> DataFrame:
    """Roll up post, author and sentiment counts per language and client, per language, and overall."""
    per_author = gold.groupBy("lang", "source", "author_id").agg(
        count("*").alias("posts"), *sentiment_count_aggs()
    )
    grain = (
        when(grouping("lang") == 1, "all")
        .when(grouping("source") == 1, "lang")
        .otherwise("source")
    )
    return (
        append_null_row(per_author)
        .rollup("lang", "source")
        .agg(
            grain.alias("grain"),
            count_distinct("author_id").alias("authors"),
            *(zeroifnull(F.sum(name)).alias(name) for name in ("posts", *SENTIMENTS)),
        )
        .where((col("posts") > 0) | (col("grain") == "all"))
        .select("grain", "lang", "source", "posts", "authors", *SENTIMENTS)
    )


def place_sentiment(gold: DataFrame) -> DataFrame:
    """Compute the post count, sentiment counts and mean coordinates of geotagged posts per place."""
    geotagged = with_place(gold.where(col("geo") != "{}")).where(
        col("place_id").isNotNull()
    )
    has_coords = col("longitude").isNotNull() & col("latitude").isNotNull()
    mean_coords = [
        avg(when(has_coords, col(axis))).alias(axis)
        for axis in ("longitude", "latitude")
    ]
    return geotagged.groupBy("place_id").agg(
        count("*").alias("posts"), *sentiment_count_aggs(), *mean_coords
    )


def sentiment_toward_accounts(gold: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count the distinct posts that mention each account's handle by sentiment, excluding self-mentions."""
    labelled = gold.where(
        col("id").isNotNull() & col(SENTIMENT).isin(*SENTIMENTS.values())
    )
    return (
        resolve_handles(
            explode_handles(labelled.select("id", "author_id", SENTIMENT, "text")),
            accounts,
        )
        .where(~col("author_id").eqNullSafe(col("target_id")))
        .select(col("target_id").alias("account_id"), "username", "id", SENTIMENT)
        .distinct()
        .groupBy("account_id", "username")
        .agg(*sentiment_count_aggs())
    )


def author_scorecard(
    gold: DataFrame, accounts: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return one row per author with profile, post count, net sentiment, top labels and mention in-degree."""
    net_positive = label_post_count(
        SENTIMENT, SENTIMENTS["positive"]
    ) - label_post_count(SENTIMENT, SENTIMENTS["negative"])
    activity = (
        count_labels(filter_labelled(gold), "author_id", LABELS)
        .groupBy("author_id")
        .agg(
            label_post_count(SENTIMENT).alias("posts"),
            (net_positive / label_post_count(SENTIMENT)).alias("net_sentiment"),
            most_frequent_label(EMOTION).alias("top_emotion"),
            most_frequent_label(TOPIC).alias("top_topic"),
        )
    )
    in_degrees = (
        drop_self_mentions(mentions)
        .groupBy("target_id")
        .agg(count_distinct("author_id").alias("mentioned_by"))
    )
    return (
        activity.join(
            accounts.select(col("id").alias("author_id"), "name", "username"),
            "author_id",
            "left",
        )
        .join(
            in_degrees.withColumnRenamed("target_id", "author_id"), "author_id", "left"
        )
        .fillna(0, "mentioned_by")
        .select(
            "author_id",
            "name",
            "username",
            "posts",
            "net_sentiment",
            "top_emotion",
            "top_topic",
            "mentioned_by",
        )
    )
