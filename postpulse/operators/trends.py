"""Time-series aggregations over labelled posts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from postpulse.functions.times import HOUR, MINUTE, floor_to
from postpulse.operators.metrics import count_sentiment_per_minute
from postpulse.operators.posts import filter_valid_event_time
from postpulse.operators.rows import top_k_per_key
from postpulse.schemas import EMOTION, SENTIMENT, SENTIMENTS, TOPIC

_MINUTES_PER_DAY = 24 * 60


def with_trailing_sums(
    df: DataFrame,
    time_col: str,
    sums: Mapping[str, Column],
    minute_range: tuple[int, int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add rolling sums over `minute_range`: `(-14, 0)` covers the row's clock minute and the preceding 14.

    A window over the whole series would run in a single task, so the window is partitioned by day
    (or by the lookback, if longer). Rows at the end of a partition are replicated into the next.
    """
    bucket_minutes = max(_MINUTES_PER_DAY, -minute_range[0])
    epoch_minute = floor(unix_seconds(time_col) / 60)
    row_bucket = floor(epoch_minute / bucket_minutes)
    buckets = sequence(
        row_bucket, floor((epoch_minute - minute_range[0]) / bucket_minutes)
    )
    window = (
        Window.partitionBy("_block", *keys)
        .orderBy("_minute")
        .rangeBetween(*minute_range)
    )
    return (
        df.select("*", epoch_minute.alias("_minute"), explode(buckets).alias("_block"))
        .withColumns(
            {
                name: coalesce(F.sum(expr).over(window), lit(0))
                for name, expr in sums.items()
            }
        )
        .where(col("_block") == row_bucket)
        .drop("_block", "_minute")
    )


def count_labels(
    gold: DataFrame, key: Column | str, label_cols: Sequence[str]
) -> DataFrame:
    """Count `posts` per key, `model_name` and `label`, unpivoting the label columns to aggregate in one pass."""
    labels = array(
        *(
            struct(lit(name).alias("model_name"), col(name).alias("label"))
            for name in label_cols
        )
    )
    unpivoted_df = gold.select(key, inline(labels))
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(count("*").alias("posts"))


def most_frequent_label(model_name: str) -> Column:
    """Aggregate `count_labels` output to the most frequent non-null label, breaking ties by lowest label."""
    is_candidate = (col("model_name") == model_name) & col("label").isNotNull()
    return F.min(when(is_candidate, struct(-col("posts"), "label")))["label"]


def label_post_count(model_name: str, label: str | None = None) -> Column:
    """Aggregate `count_labels` output to the post count for `label`, or for all labels if omitted."""
    condition = col("model_name") == model_name
    if label is not None:
        condition &= col("label") == label
    return F.sum(when(condition, col("posts")).otherwise(0))


def build_sentiment_timeline(gold: DataFrame) -> DataFrame:
    """Return sentiment counts per minute, with per-minute and rolling 15-minute net sentiment."""
    minute_counts = count_sentiment_per_minute(
        gold.where(col(SENTIMENT).isin(*SENTIMENTS.values()))
    )
    net = col("positive") - col("negative")
    total = col("positive") + col("negative") + col("neutral")
    return with_trailing_sums(
        minute_counts, "minute_start", {"net": net, "total": total}, (-14, 0)
    ).select(
        *minute_counts.columns,
        (net / total).alias("net_sentiment"),
        (col("net") / col("total")).alias("net_sentiment_15m"),
    )


def detect_volume_spikes(
    gold: DataFrame, baseline_minutes: int = 30, factor: int = 3, min_posts: int = 5
) -> DataFrame:
    """Return minutes whose volume is at least `factor` times the trailing mean, with their top topic and emotion."""
    minute_counts = (
        count_labels(
            filter_valid_event_time(gold),
            floor_to("created_ts", MINUTE).alias("minute_start"),
            [TOPIC, EMOTION],
        )
        .groupBy("minute_start")
        .agg(
            label_post_count(TOPIC).alias("posts"),
            most_frequent_label(TOPIC).alias("top_topic"),
            most_frequent_label(EMOTION).alias("top_emotion"),
        )
    )
    post_count = col("posts")
    return (
        with_trailing_sums(
            minute_counts,
            "minute_start",
            {"previous_posts": post_count},
            (-baseline_minutes, -1),
        )
        .where(
            (post_count >= min_posts)
            & (post_count * baseline_minutes >= factor * col("previous_posts"))
        )
        .select("minute_start", "posts", "previous_posts", "top_topic", "top_emotion")
    )


def top_topics_per_hour(gold: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` topics per hour and rule tag, with their counts from the previous hour."""
    counts = (
        filter_valid_event_time(gold.dropna(subset=[SENTIMENT, TOPIC]))
        .groupBy(floor_to("created_ts", HOUR).alias("hour_start"), "tag", TOPIC)
        .agg(count("*").alias("posts"))
    )
    lagged_df = with_trailing_sums(
        counts,
        "hour_start",
        {"previous_posts": col("posts")},
        (-60, -60),
        ["tag", TOPIC],
    )
    top_topics = top_k_per_key(
        lagged_df, ["hour_start", "tag"], [desc("posts"), asc(TOPIC)], k, "topic_rank"
    )
    return top_topics.select(
        "hour_start", "tag", "topic_rank", TOPIC, "posts", "previous_posts"
    )
