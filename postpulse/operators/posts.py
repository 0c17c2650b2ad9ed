"""Post transformations: event time, lookback windows, deduplication and edit history."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    from_json,
    greatest,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from postpulse.functions.times import parse_instant, add_duration, utc_date
from postpulse.operators.rows import (
    max_row_per_key,
    with_global_row_number,
    with_column_computed_once,
)
from postpulse.schemas import SENTIMENT

# Lookback windows for the scheduled gold and volume refreshes.
GOLD_LOOKBACK = timedelta(seconds=60)
VOLUME_LOOKBACK = timedelta(seconds=30)

_MAX_UTC_OFFSET = timedelta(hours=18)
_STRING_ARRAY_PATTERN = (
    r'^\s*\[\s*"(?:[^"\\]++|\\.)*+"(?:\s*,\s*"(?:[^"\\]++|\\.)*+")*+\s*\]\s*\z'
)


def with_event_time(posts: DataFrame) -> DataFrame:
    """Add `created_ts`, the timestamp parsed from `created_at`, unless the column already exists."""
    if "created_ts" in posts.columns:
        return posts
    return with_column_computed_once(
        posts, "created_ts", parse_instant(col("created_at"))
    )


def filter_valid_event_time(posts: DataFrame) -> DataFrame:
    """Add `created_ts` and keep only posts with a valid event time."""
    return with_event_time(posts).where(col("created_ts").isNotNull())


def with_layer_columns(posts: DataFrame) -> DataFrame:
    """Add the event time and the date partition columns of the layer tables."""
    date_cols = {"created_date": utc_date("created_ts")}
    if "received_at" in posts.columns:
        date_cols["ingest_date"] = utc_date("received_at")
    return with_event_time(posts).withColumns(date_cols)


def recent(
    posts: DataFrame, now: datetime | None = None, lookback: timedelta = GOLD_LOOKBACK
) -> DataFrame:
    """Return posts created strictly after `now - lookback`, including future-dated ones.

    A coarse filter on a stored column is applied first, so predicate pushdown can skip old data.
    """
    cutoff = (now or datetime.now(UTC)).astimezone(UTC) - lookback
    if "created_date" in posts.columns:
        posts = posts.where(col("created_date") >= cutoff.date())
    elif "created_ts" not in posts.columns:
        posts = posts.where(
            col("created_at") >= (cutoff - _MAX_UTC_OFFSET).isoformat()[:16]
        )
    return with_event_time(posts).where(col("created_ts") > cutoff)


def is_late_arrival(lookback: timedelta = GOLD_LOOKBACK) -> Column:
    """Check whether a post was already outside the lookback window when it was received."""
    return col("received_at") >= add_duration("created_ts", lookback)


def filter_labelled(gold: DataFrame) -> DataFrame:
    """Keep rows with both an author and a sentiment, which are the ones the dashboards count."""
    return gold.where(col("author_id").isNotNull() & col(SENTIMENT).isNotNull())


def filter_by_author(
    gold: DataFrame, author_id: str, sentiment: str | None = None
) -> DataFrame:
    """Filter labelled rows by author and, optionally, by sentiment. Both are compared as strings."""
    author_posts = filter_labelled(gold).where(col("author_id") == str(author_id))
    return (
        author_posts
        if sentiment is None
        else author_posts.where(col(SENTIMENT) == sentiment)
    )


def newest_first(posts: DataFrame) -> DataFrame:
    """Add `row_position`, a global row number ordered by the `created_at` string, descending."""
    return with_global_row_number(
        posts, [desc_nulls_last("created_at"), asc("message_id")], "row_position"
    )


def first_deliveries(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by id, keeping the first delivery. Rows without an id are dropped."""
    return max_row_per_key(
        posts.where(col("id").isNotNull()), ["id"], bitwise_not("message_id")
    )


def get_latest_versions(posts: DataFrame) -> DataFrame:
    """Return the latest version of each original post and the number of `versions` seen.

    Originals reuse the partitioning from deduplication; only the few edits are shuffled again.
    """
    history_json = col("edit_history_tweet_ids")
    is_edited = (
        history_json != concat(lit('["'), "id", lit('"]'))
    ) & history_json.rlike(_STRING_ARRAY_PATTERN)
    history = coalesce(
        when(is_edited, from_json(history_json, "array<string>")), array("id")
    )
    # Versions are ordered by their first two fields: history length, then id as a tiebreaker.
    version = struct(
        size("history").alias("length"), "id", "author_id", "created_at", "text"
    )
    versions = first_deliveries(
        with_column_computed_once(posts, "history", history).select(
            "id",
            "message_id",
            col("history")[0].alias("original_id"),
            version.alias("version"),
        )
    )
    originals = versions.where("id = original_id").select(
        col("id").alias("original_id"), "version"
    )
    edits = versions.where("id != original_id").groupBy("original_id")
    edits = edits.agg(F.max("version").alias("edit"), count("*").alias("edits"))
    version_count = zeroifnull("edits") + col("version").isNotNull().cast("int")
    return (
        originals.join(edits, "original_id", "full")
        .select(
            "original_id",
            greatest("version", "edit").alias("newest"),
            version_count.alias("versions"),
        )
        .select("original_id", "newest.*", "versions")
        .drop("length")
    )
