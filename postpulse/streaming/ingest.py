"""Ingestion streams upstream of the medallion layers: the producer and the raw archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from postpulse.operators import messages as message_ops
from postpulse.operators.rules import match_rules_on_arrival
from postpulse.schemas import ARCHIVED_MESSAGE_SCHEMA
from postpulse.sources.tables import Table, Warehouse
from postpulse.sources.topics import Topic
from postpulse.streaming.sinks import build_foreach_batch_writer
from postpulse.streaming.subscriptions import FollowedAccounts


def raw_table(warehouse: Warehouse, name: str) -> Table:
    """Return a raw message table partitioned by ingest date. Bodies are binary, so any content is preserved."""
    return warehouse.table(f"raw.{name}", ARCHIVED_MESSAGE_SCHEMA, ["ingest_date"])


def archive_writer(messages: DataFrame, archive: Table) -> DataStreamWriter:
    """Build a writer that archives every message exactly once, unchanged."""
    return archive.appender(message_ops.with_ingest_date(messages))


def rebuild_bronze(
    archive: Table, bronze: Table, ingest_dates: Sequence[date | str] | None = None
) -> None:
    """Reparse the archived messages for `ingest_dates` (default: all) and overwrite only those bronze partitions."""
    messages = (
        archive.read()
        if ingest_dates is None
        else archive.read().where(col("ingest_date").isin(*map(str, ingest_dates)))
    )
    bronze.replace_partitions(message_ops.to_bronze(messages))


def producer_writer(
    frames: DataFrame,
    followed_accounts: FollowedAccounts,
    topic: Topic,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Build a writer that publishes followed authors' posts as strict JSON, with repaired text and matched rules.

    Each frame is matched against the rules active when it was enqueued, so edits take effect without a restart.
    """

    def to_messages(batch_df: DataFrame) -> DataFrame:
        posts = match_rules_on_arrival(
            message_ops.frames_to_posts(batch_df), followed_accounts(), "enqueued_at"
        )
        return message_ops.matched_posts_to_messages(posts)

    return build_foreach_batch_writer(
        frames,
        checkpoint_path,
        lambda messages, _: topic.publish(messages),
        to_messages,
    )


def producer_writers(
    frames: DataFrame,
    followed_accounts: FollowedAccounts,
    topic: Topic,
    warehouse: Warehouse,
) -> list[DataStreamWriter]:
    """Build the producer writer and the dead-letter writer that sends unparseable frames to `raw.unreadable`."""
    return [
        producer_writer(
            frames, followed_accounts, topic, warehouse.progress("producer")
        ),
        dead_letter_writer(frames, raw_table(warehouse, "unreadable")),
    ]


def dead_letter_writer(frames: DataFrame, table: Table) -> DataStreamWriter:
    """Build a writer that archives unparseable frames and reports their per-batch count as the `unreadable` metric."""
    malformed_frames = frames.where(~message_ops.is_parseable()).observe(
        "unreadable", count(lit(1)).alias("frames")
    )
    return archive_writer(malformed_frames, table)
