"""Reports on sentiment, topics, places and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import audience, sketches, trends
from postpulse.plans.common import load_accounts
from postpulse.sources.landed import read_landed


def sentiment_timeline(spark: SparkSession, data: str) -> DataFrame:
    """Compute net sentiment per minute and over a rolling 15-minute window."""
    return trends.build_sentiment_timeline(read_landed(spark, data, "labeled_posts"))


def top_topics_per_hour(spark: SparkSession, data: str, *, k: int = 3) -> DataFrame:
    """Return the top `k` topics per hour and rule tag, with their counts from the previous hour."""
    return trends.top_topics_per_hour(read_landed(spark, data, "labeled_posts"), k)


def volume_spikes(spark: SparkSession, data: str) -> DataFrame:
    """Return minutes with at least 3x the average volume of the prior 30 minutes, with their top topic and emotion."""
    return trends.detect_volume_spikes(read_landed(spark, data, "labeled_posts"))


def audience_sentiment_breakdown(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate sentiment by language and posting client, with rollup subtotals."""
    return audience.sentiment_breakdown(read_landed(spark, data, "labeled_posts"))


def place_sentiment(spark: SparkSession, data: str) -> DataFrame:
    """Compute post volume, sentiment and mean coordinates per place, for display on a map."""
    return audience.place_sentiment(read_landed(spark, data, "labeled_posts"))


def sentiment_toward_accounts(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate the sentiment of labelled posts by mentioned account, excluding self-mentions."""
    return audience.sentiment_toward_accounts(
        read_landed(spark, data, "labeled_posts"), load_accounts(spark, data)
    )


def author_scorecard(spark: SparkSession, data: str) -> DataFrame:
    """Build one summary row per author from gold, user profiles and the mention graph."""
    gold = read_landed(spark, data, "labeled_posts")
    mentions = read_landed(spark, data, "mention_log")
    return audience.author_scorecard(gold, load_accounts(spark, data), mentions)


def approx_active_authors(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct author counts per hour, per day and overall."""
    return sketches.estimate_active_authors(read_landed(spark, data, "bronze_posts"))


def approx_lag_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate hourly ingestion lag quantiles, to help choose a lookback window that misses few late posts."""
    return sketches.estimate_lag_quantiles(read_landed(spark, data, "bronze_posts"))
