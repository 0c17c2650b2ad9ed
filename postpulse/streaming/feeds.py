"""Live dashboard feeds. Counts are kept in checkpointed state, so each refresh reads only new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, when
from pyspark.sql.streaming import DataStreamWriter

from postpulse.functions.json_text import json_object
from postpulse.operators.metrics import count_posts_per_minute
from postpulse.operators.payloads import json_array_agg, payload_id, push, send_payloads
from postpulse.operators.posts import filter_by_author
from postpulse.operators.trends import count_labels, label_post_count
from postpulse.schemas import EMOTION, LABELS, SENTIMENT, SENTIMENTS, TOPIC
from postpulse.sources.senders import Sender
from postpulse.sources.tables import Table
from postpulse.streaming.control import processing_time_trigger

AUTHOR_FEED_TRIGGER = processing_time_trigger(5)
VOLUME_FEED_TRIGGER = processing_time_trigger(20)
AUTHOR_FEEDS = ("sentiment", "emotion", "topic")
VOLUME_FEED = "volume"


def author_feed_name(author_id: str) -> str:
    """Return the name used in an author feed's checkpoint path and push IDs."""
    return f"author_{str(author_id).encode().hex()}"


def _build_push_id(feed_name: str, table_version: str, batch_id: int) -> str:
    """Build an ID that sorts in push order, so a receiver can identify the latest payload.

    Batch IDs reset when the source table is replaced, so `table_version` precedes the batch ID.
    """
    return f"{feed_name}-{table_version}{batch_id:012d}"


def build_author_payloads(counts: DataFrame, author_id: str, push_id: str) -> DataFrame:
    """Build the 'sentiment', 'emotion' and 'topic' payloads from one author's `count_labels` output.

    A single aggregation over one row per label produces all three, so they cover the same posts
    and are emitted even for empty input. The sentiment endpoint expects its counts as strings.
    """
    sentiment_cols = [
        coalesce(label_post_count(SENTIMENT, label), lit(0))
        .cast("string")
        .alias(name.capitalize())
        for name, label in SENTIMENTS.items()
    ]
    summary = json_object(lit(str(author_id)).alias("author_id"), *sentiment_cols)
    bodies = {"sentiment": format_string("[%s]", summary)}
    for feed, model_name in (("emotion", EMOTION), ("topic", TOPIC)):
        entry = json_object(col("posts").alias("value"), col("label").alias(model_name))
        bodies[feed] = json_array_agg(when(col("model_name") == model_name, entry))
    wide_df = counts.agg(*(body.alias(feed) for feed, body in bodies.items()))
    return wide_df.unpivot([], list(bodies), "feed", "body").withColumn(
        "payload_id", payload_id(push_id)
    )


def author_feed_writer(
    gold_df: DataFrame,
    author_id: str,
    sender: Sender,
    checkpoint_path: str,
    table_version: str = "",
) -> DataStreamWriter:
    """Build a writer that pushes an author's all-time sentiment, emotion and topic counts after each micro-batch."""

    def push_batch(counts: DataFrame, batch_id: int) -> None:
        send_payloads(
            build_author_payloads(
                counts,
                author_id,
                _build_push_id(author_feed_name(author_id), table_version, batch_id),
            ),
            sender,
        )

    counts = count_labels(filter_by_author(gold_df, author_id), "author_id", LABELS)
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(push_batch)
        .option("checkpointLocation", checkpoint_path)
    )


def volume_feed_writer(
    posts: DataFrame, sender: Sender, checkpoint_path: str, table_version: str = ""
) -> DataStreamWriter:
    """Build a writer that pushes the running count of each minute updated by a micro-batch.

    There is no watermark, so late posts are still counted. The state holds one row per minute.
    """

    def push_batch(updated_counts: DataFrame, batch_id: int) -> None:
        push(
            updated_counts,
            sender,
            VOLUME_FEED,
            _build_push_id(VOLUME_FEED, table_version, batch_id),
        )

    writer = count_posts_per_minute(posts).writeStream.outputMode("update")
    return writer.foreachBatch(push_batch).option("checkpointLocation", checkpoint_path)


def author_feed_writer_from_table(
    gold: Table, author_id: str, sender: Sender
) -> DataStreamWriter:
    """Build the author feed writer for a gold table. All posts are recounted after a relabel."""
    checkpoint_path = gold.progress(author_feed_name(author_id))
    return author_feed_writer(
        gold.bounded_stream(), author_id, sender, checkpoint_path, gold.location.name
    )


def push_zero_counts(gold: Table, author_id: str, sender: Sender) -> None:
    """Push zero counts for an empty gold table, which triggers no micro-batch.

    The push ID sorts before that of the feed's first batch.
    """
    counts = count_labels(gold.snapshot().limit(0), "author_id", LABELS)
    send_payloads(
        build_author_payloads(
            counts, author_id, f"{author_feed_name(author_id)}-{gold.location.name}"
        ),
        sender,
    )


def volume_feed_writer_from_table(silver: Table, sender: Sender) -> DataStreamWriter:
    """Build the volume feed writer for a silver table."""
    return volume_feed_writer(
        silver.bounded_stream(),
        sender,
        silver.progress("volume_feed"),
        silver.location.name,
    )
