"""Filtering, routing and deduplication of streaming posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when
from pyspark.sql.streaming import DataStreamWriter

from postpulse.functions.times import HOUR, floor_to, millis_between
from postpulse.operators.posts import (
    GOLD_LOOKBACK,
    is_late_arrival,
    filter_valid_event_time,
    with_event_time,
)
from postpulse.operators.rules import match_rules_on_arrival, with_rule_lists
from postpulse.sources.tables import Table
from postpulse.streaming.sinks import build_insert_writer
from postpulse.streaming.subscriptions import FollowedAccounts

_DEDUP_SALTS = 64


def rule_match_writer(
    posts: DataFrame, followed_accounts: FollowedAccounts, table: Table
) -> DataStreamWriter:
    """Build a writer that appends posts that matched a rule on arrival.

    Rules are reloaded for each micro-batch, so edits take effect without a restart.
    """

    def match_rules(batch_df: DataFrame) -> DataFrame:
        return with_rule_lists(
            match_rules_on_arrival(batch_df, followed_accounts(), "received_at")
        )

    return build_insert_writer(posts, table, ["message_id"], match_rules)


def with_route(posts: DataFrame, lookback: timedelta = GOLD_LOOKBACK) -> DataFrame:
    """Add a `route` column: 'no_time' (null event time), 'late' (outside `lookback`) or 'on_time'."""
    route = (
        when(col("created_ts").isNull(), "no_time")
        .when(is_late_arrival(lookback), "late")
        .otherwise("on_time")
    )
    return with_event_time(posts).withColumn("route", route)


def summarize_routes(routed_posts: DataFrame) -> DataFrame:
    """Return the row count and maximum lag per arrival hour and route."""
    return routed_posts.groupBy(
        floor_to("received_at", HOUR).alias("hour_start"), "route"
    ).agg(
        count("*").alias("posts"),
        F.max(millis_between("created_ts", "received_at")).alias("max_lag_ms"),
    )


def deduplicate_within_watermark(
    posts: DataFrame, watermark_delay: timedelta = GOLD_LOOKBACK
) -> DataFrame:
    """Deduplicate by post ID and event time. State behind the watermark is evicted and late posts are dropped.

    Streaming deduplication has no map-side aggregation, so a salted pass runs first to reduce
    the skew caused by a heavily redelivered post.
    """
    return (
        filter_valid_event_time(posts.dropna(subset="id"))
        .withWatermark("created_ts", f"{watermark_delay.total_seconds():.3f} seconds")
        .withColumn("_salt", pmod(F.hash("message_id"), lit(_DEDUP_SALTS)))
        .dropDuplicates(["id", "created_ts", "_salt"])
        .drop("_salt")
        .dropDuplicates(["id", "created_ts"])
    )
