"""Dashboard metrics. All use partial aggregation, so skew by author adds no extra cost."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, window

from postpulse.functions.times import MINUTE, floor_to, format_minute
from postpulse.operators.posts import (
    VOLUME_LOOKBACK,
    filter_by_author,
    filter_labelled,
    recent,
    filter_valid_event_time,
)
from postpulse.schemas import LABELS, SENTIMENT, SENTIMENTS


def sentiment_count_aggs() -> list[Column]:
    """Return the `positive`, `negative` and `neutral` count aggregates. Other labels are ignored."""
    return [
        count_if(col(SENTIMENT) == label).alias(name)
        for name, label in SENTIMENTS.items()
    ]


def count_author_sentiment(
    gold: DataFrame, author_id: str, sentiment: str
) -> DataFrame:
    """Return a single row with the count for an author and sentiment in `value`, 0 if nothing matches."""
    return filter_by_author(gold, author_id, sentiment).agg(count("*").alias("value"))


def summarize_sentiment(gold: DataFrame) -> DataFrame:
    """Count positive, negative and neutral rows per author."""
    return (
        gold.where(col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(*sentiment_count_aggs())
    )


def count_posts_by_label(gold: DataFrame, *label_cols: str) -> DataFrame:
    """Count labelled rows by author and `label_cols` (default: all three). Nulls form their own group."""
    return (
        filter_labelled(gold)
        .groupBy("author_id", *(label_cols or LABELS))
        .agg(count("*").alias("value"))
    )


def count_posts_per_minute(posts: DataFrame) -> DataFrame:
    """Count posts per minute, returning `value, created_at`."""
    counts = (
        filter_valid_event_time(posts)
        .groupBy(floor_to("created_ts", MINUTE).alias("minute"))
        .agg(count("*").alias("value"))
    )
    return counts.select("value", format_minute("minute").alias("created_at"))


def get_latest_minute_volume(
    posts: DataFrame, now: datetime | None = None, lookback: timedelta = VOLUME_LOOKBACK
) -> DataFrame:
    """Return the latest minute's count of recent posts, which may be partial. Empty if there are none."""
    return (
        count_posts_per_minute(recent(posts, now, lookback))
        .orderBy(desc("created_at"))
        .limit(1)
    )


def count_posts_per_sliding_window(
    posts: DataFrame,
    window_duration: str = "30 seconds",
    slide_duration: str = "20 seconds",
) -> DataFrame:
    """Count posts in each non-empty sliding window."""
    counts = (
        filter_valid_event_time(posts)
        .groupBy(window("created_ts", window_duration, slide_duration))
        .agg(count("*").alias("value"))
    )
    return counts.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "value",
    )


def count_sentiment_per_minute(posts: DataFrame, *group_cols: str) -> DataFrame:
    """Return sentiment counts by `minute_start` and any additional grouping columns."""
    return (
        filter_valid_event_time(posts)
        .groupBy(*group_cols, floor_to("created_ts", MINUTE).alias("minute_start"))
        .agg(*sentiment_count_aggs())
    )
