"""Dashboard queries and the jobs that push their results.

Queries read the input tables by default, or the persisted layers when a `warehouse` path is given.
Lookback windows on persisted layers are relative to the current time unless `now` is given.

Push jobs accept a `sender`: a callable or comma-separated feed URLs. With or without a sender, each
job records delivered payloads in `<output>/dashboard` and returns the payloads from its own push.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from postpulse.functions.json_text import json_object
from postpulse.operators import metrics, posts
from postpulse.operators.payloads import push
from postpulse.operators.rows import max_row_per_key
from postpulse.plans.common import (
    DEFAULT_AUTHOR,
    DEFAULT_NOW,
    GOLD_COLUMNS,
    create_default_enricher,
    create_recording_sender,
)
from postpulse.schemas import (
    EMOTION,
    LANDED_SCHEMAS,
    LONG,
    SENTIMENT,
    TIMESTAMP,
    TOPIC,
    build_schema,
)
from postpulse.sources.landed import landed_path, read_landed, stream_landed
from postpulse.sources.layers import read_standard_table
from postpulse.sources.scratch import Scratch
from postpulse.sources.senders import Sender, explode_payloads, parse_payload_rows
from postpulse.sources.tables import Warehouse
from postpulse.streaming import feeds
from postpulse.streaming.control import SMALL_STATE_SETTINGS, run_available_now
from postpulse.streaming.layers import build_enriched_writer
from postpulse.streaming.sinks import build_upsert_writer

_VOLUME_SCHEMA = build_schema("created_at", value=LONG)
# Fallback input table for each layer when no warehouse is given.
_EXPORTS = {
    "bronze.posts": "bronze_posts",
    "silver.posts": "bronze_posts",
    "gold.posts": "labeled_posts",
}


def _read_layer(
    spark: SparkSession, data: str, warehouse: str | None, table: str = "gold.posts"
) -> DataFrame:
    if warehouse:
        return read_standard_table(Warehouse.at(spark, warehouse), table)
    return read_landed(spark, data, _EXPORTS[table])


def _read_catalog_table(
    spark: SparkSession, data: str, warehouse: str | None, table: str
) -> DataFrame:
    if warehouse:
        return _read_layer(spark, data, warehouse, table)
    name = _EXPORTS.get(table, table)
    if name not in LANDED_SCHEMAS:
        raise ValueError(
            f"There is no input table {table!r}; pass a warehouse to read a stored one"
        )
    return spark.table(
        Warehouse.at(spark).attach(
            f"landed.{name}", landed_path(data, name), LANDED_SCHEMAS[name]
        )
    )


def _resolve_reference_time(
    now: datetime | None, warehouse: str | None
) -> datetime | None:
    """Return the reference time for a lookback window; None means the current time."""
    return now or (None if warehouse else DEFAULT_NOW)


def _push_rows(
    rows: DataFrame, output: str | None, sender: Sender | str | None, feed: str
) -> DataFrame:
    """Push `rows` once and return the resulting payloads.

    The push ID combines the number of completed pushes with a hash of the rows, so a retry after a
    failure reuses the same IDs while any other push gets new ones.
    """
    warehouse = Warehouse.at(rows.sparkSession, output)
    recorder = create_recording_sender(warehouse, sender, feed)
    completed_pushes = warehouse.root / f"_pushes/{feed}"
    with Scratch(rows.sparkSession) as scratch:
        materialized_df, digest = scratch.save_measured(
            rows, bit_xor(xxhash64(json_object(*rows.columns)))
        )
        push_id = f"{len(completed_pushes.names()):012d}.{(digest or 0) % 2**64:016x}"
        push(materialized_df, recorder, feed, push_id)
    completed_pushes.mark(push_id)
    return recorder.payloads(rows.sparkSession, feed, push_id=push_id)


def scan_table(
    spark: SparkSession,
    data: str,
    *,
    table: str = "gold.posts",
    warehouse: str | None = None,
) -> DataFrame:
    """Register a table in the catalog and read it in full by name."""
    return _read_catalog_table(spark, data, warehouse, table)


def sort_newest_first(
    spark: SparkSession,
    data: str,
    *,
    table: str = "bronze.posts",
    warehouse: str | None = None,
) -> DataFrame:
    """Return all posts in a layer, sorted newest first, with row numbers."""
    return posts.newest_first(
        _read_catalog_table(spark, data, warehouse, table).drop("received_at")
    )


def filter_recent(
    spark: SparkSession,
    data: str,
    *,
    now: datetime | None = None,
    lookback: timedelta = posts.GOLD_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Return posts within the lookback window (60 seconds by default)."""
    recent_df = posts.recent(
        _read_layer(spark, data, warehouse, "silver.posts"),
        _resolve_reference_time(now, warehouse),
        lookback,
    )
    return recent_df.select(
        "message_id",
        "id",
        "author_id",
        "created_at",
        "created_ts",
        "lang",
        "source",
        "text",
    )


def filter_recent_gold(
    spark: SparkSession,
    data: str,
    *,
    now: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Return full gold rows from the last 60 seconds that have an author and a sentiment."""
    return posts.recent(
        posts.filter_labelled(_read_layer(spark, data, warehouse)),
        _resolve_reference_time(now, warehouse),
    ).drop("created_ts")


def filter_author_label(
    spark: SparkSession,
    data: str,
    *,
    author_id: str = DEFAULT_AUTHOR,
    sentiment: str = "NEG",
    warehouse: str | None = None,
) -> DataFrame:
    """Filter posts by author and sentiment to drill down into a dashboard count."""
    author_posts_df = posts.filter_by_author(
        _read_layer(spark, data, warehouse), author_id, sentiment
    )
    return author_posts_df.select(*GOLD_COLUMNS).drop("lang", "source")


def agg_sentiment_count(
    spark: SparkSession,
    data: str,
    *,
    author_id: str = DEFAULT_AUTHOR,
    sentiment: str = "POS",
    warehouse: str | None = None,
) -> DataFrame:
    """Count an author's posts with the given sentiment."""
    return metrics.count_author_sentiment(
        _read_layer(spark, data, warehouse), author_id, sentiment
    )


def agg_sentiment_summary(
    spark: SparkSession, data: str, *, warehouse: str | None = None
) -> DataFrame:
    """Count positive, negative and neutral gold posts per author."""
    return metrics.summarize_sentiment(_read_layer(spark, data, warehouse))


def agg_emotion_volume(
    spark: SparkSession, data: str, *, warehouse: str | None = None
) -> DataFrame:
    """Count gold posts by author and emotion."""
    return metrics.count_posts_by_label(_read_layer(spark, data, warehouse), EMOTION)


def agg_topic_volume(
    spark: SparkSession, data: str, *, warehouse: str | None = None
) -> DataFrame:
    """Count gold posts by author and topic."""
    return metrics.count_posts_by_label(_read_layer(spark, data, warehouse), TOPIC)


def agg_minute_volume(
    spark: SparkSession,
    data: str,
    *,
    now: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Count posts from the last 30 seconds, grouped by minute."""
    silver_df = _read_layer(spark, data, warehouse, "silver.posts")
    return metrics.count_posts_per_minute(
        posts.recent(
            silver_df, _resolve_reference_time(now, warehouse), posts.VOLUME_LOOKBACK
        )
    )


def latest_minute_volume(
    spark: SparkSession,
    data: str,
    *,
    now: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the latest minute's post count, considering only the last 30 seconds."""
    return metrics.get_latest_minute_volume(
        _read_layer(spark, data, warehouse, "silver.posts"),
        _resolve_reference_time(now, warehouse),
    )


def json_rows_payload(
    spark: SparkSession, data: str, *, warehouse: str | None = None
) -> DataFrame:
    """Serialize each author's emotion counts as JSON objects for the emotion feed."""
    counts_df = agg_emotion_volume(spark, data, warehouse=warehouse)
    return counts_df.select(
        "author_id", json_object("value", EMOTION).alias("json_row")
    )


def latest_minute_feed(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    sender: Sender | str | None = None,
    now: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run one scheduled volume refresh, pushing the latest minute's count only if there are recent posts."""
    latest_df = latest_minute_volume(spark, data, now=now, warehouse=warehouse)
    return parse_payload_rows(
        _push_rows(latest_df, output, sender, "latest_minute"), _VOLUME_SCHEMA
    ).drop("payload_id")


def recent_gold_feed(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    sender: Sender | str | None = None,
    now: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Push the last 60 seconds of labelled posts to a detail dashboard."""
    recent_df = filter_recent_gold(spark, data, now=now, warehouse=warehouse)
    return parse_payload_rows(
        _push_rows(recent_df, output, sender, "recent_posts"),
        build_schema(*GOLD_COLUMNS),
    ).drop("payload_id")


def sink_dashboard_push(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    sender: Sender | str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Push all authors' label counts in JSON arrays of at most 1,000 objects."""
    counts_df = metrics.count_posts_by_label(_read_layer(spark, data, warehouse))
    return explode_payloads(
        _push_rows(counts_df, output, sender, "label_counts")
    ).select("json_row", "payload_id")


def stream_author_feed(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    sender: Sender | str | None = None,
    author_id: str = DEFAULT_AUTHOR,
) -> DataFrame:
    """Stream gold posts, push an author's running sentiment, emotion and topic counts, and return the last push."""
    warehouse = Warehouse.at(spark, output)
    gold_stream = stream_landed(spark, data, "labeled_posts")
    recorder = create_recording_sender(warehouse, sender, *feeds.AUTHOR_FEEDS)
    feed_name = feeds.author_feed_name(author_id)
    run_available_now(
        feeds.author_feed_writer(
            gold_stream, author_id, recorder, warehouse.progress(feed_name)
        ),
        state=SMALL_STATE_SETTINGS,
    )
    payloads_df = recorder.payloads(spark, *feeds.AUTHOR_FEEDS, push_id=feed_name)
    return explode_payloads(
        max_row_per_key(payloads_df, ["feed"], "payload_id")
    ).select("feed", "json_row")


def stream_volume_feed(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    sender: Sender | str | None = None,
) -> DataFrame:
    """Stream posts, push per-minute counts as they change, and return the latest count for each minute."""
    warehouse = Warehouse.at(spark, output)
    posts_stream = stream_landed(spark, data, "bronze_posts")
    recorder = create_recording_sender(warehouse, sender, feeds.VOLUME_FEED)
    run_available_now(
        feeds.volume_feed_writer(
            posts_stream, recorder, warehouse.progress("volume_feed")
        ),
        state=SMALL_STATE_SETTINGS,
    )
    pushed_df = parse_payload_rows(
        recorder.payloads(spark, feeds.VOLUME_FEED), _VOLUME_SCHEMA
    )
    return max_row_per_key(pushed_df, ["created_at"], "payload_id").drop("payload_id")


def stream_sliding_volume(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Upsert post counts for 30-second windows sliding every 20 seconds and return the resulting table."""
    counts_stream = metrics.count_posts_per_sliding_window(
        stream_landed(spark, data, "bronze_posts")
    )
    table = Warehouse.at(spark, output).keyed_table(
        "gold.sliding_volume", counts_stream.schema, ["window_start"]
    )
    run_available_now(
        build_upsert_writer(counts_stream, table), state=SMALL_STATE_SETTINGS
    )
    return table.read()


def stream_live_sentiment(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Translate and label streaming posts, then upsert sentiment counts by rule tag and minute."""
    warehouse = Warehouse.at(spark, output)
    enricher = create_default_enricher(spark, data, [SENTIMENT])
    posts_stream = posts.filter_valid_event_time(
        stream_landed(spark, data, "bronze_posts", spread=True).dropna(subset="text")
    )
    if enricher.row_wise:
        labelled_stream = enricher(posts_stream)
    else:
        # Join-based models cannot run upstream of a streaming aggregation, so stage their labels first.
        staging_schema = build_schema(
            "tag", SENTIMENT, message_id=LONG, created_ts=TIMESTAMP
        )
        staging_table = warehouse.table("silver.post_sentiment", staging_schema)
        run_available_now(build_enriched_writer(posts_stream, staging_table, enricher))
        labelled_stream = staging_table.stream()
    counts_stream = metrics.count_sentiment_per_minute(labelled_stream, "tag")
    table = warehouse.keyed_table(
        "gold.live_sentiment", counts_stream.schema, ["tag", "minute_start"]
    )
    run_available_now(
        build_upsert_writer(counts_stream, table), state=SMALL_STATE_SETTINGS
    )
    return table.read()
