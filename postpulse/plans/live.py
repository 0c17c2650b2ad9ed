"""Long-running jobs: each function starts streaming queries that run until stopped.

The jobs exchange data through a shared warehouse, so each can run as a separate Spark application.
The producer writes to the post topic, the archive and layer jobs consume it, and the feeds read the layer tables.
"""

from __future__ import annotations

from postpulse.models.enrich import Enricher
from postpulse.plans.common import (
    DEFAULT_AUTHOR,
    create_default_enricher,
    load_followed_accounts,
    get_post_topic,
)
from postpulse.sources.landed import stream_landed
from postpulse.sources.layers import gold_table, silver_table
from postpulse.sources.senders import FolderSender, HttpSender, Sender
from postpulse.sources.tables import Warehouse
from postpulse.sources.topics import Topic, open_topic
from postpulse.streaming import feeds, ingest
from postpulse.streaming.control import (
    SMALL_STATE_SETTINGS,
    Streams,
    processing_time_trigger,
)
from postpulse.streaming.layers import start_layer_streams


def producer(warehouse: Warehouse, data: str, *, topic: str | None = None) -> Streams:
    """Publish subscribed authors' posts from the landed messages to the post topic, picking up rule changes."""
    messages = stream_landed(warehouse.spark, data, "broker_messages")
    followed_accounts = load_followed_accounts(warehouse, data)
    return Streams(
        *ingest.producer_writers(
            messages, followed_accounts, _resolve_topic(warehouse, topic), warehouse
        ),
        trigger=processing_time_trigger(1),
    )


def archive(warehouse: Warehouse, data: str, *, topic: str | None = None) -> Streams:
    """Archive all messages from the post topic on a one-minute trigger."""
    messages = _resolve_topic(warehouse, topic).stream(warehouse.spark)
    return Streams(
        ingest.archive_writer(messages, ingest.raw_table(warehouse, "messages")),
        trigger=processing_time_trigger(60),
    )


def layers(
    warehouse: Warehouse,
    data: str,
    *,
    topic: str | None = None,
    stable_times: bool = False,
    enricher: Enricher | None = None,
) -> Streams:
    """Stream messages from the post topic through bronze, silver and gold."""
    messages = _resolve_topic(warehouse, topic).stream(warehouse.spark)
    enricher = enricher or create_default_enricher(warehouse.spark, data)
    return start_layer_streams(
        messages, warehouse, enricher, stable_times=stable_times
    )[1]


def author_feed(
    warehouse: Warehouse,
    data: str,
    *,
    author_id: str = DEFAULT_AUTHOR,
    urls: tuple[str, ...] = (),
) -> Streams:
    """Push one author's label counts from gold to the sentiment, emotion and topic `urls` every 5 seconds."""
    writer = feeds.author_feed_writer_from_table(
        gold_table(warehouse),
        author_id,
        _create_sender(warehouse, feeds.AUTHOR_FEEDS, urls),
    )
    return Streams(
        writer, trigger=feeds.AUTHOR_FEED_TRIGGER, state=SMALL_STATE_SETTINGS
    )


def volume_feed(
    warehouse: Warehouse, data: str, *, urls: tuple[str, ...] = ()
) -> Streams:
    """Push per-minute post counts from silver to the single URL in `urls` every 20 seconds."""
    writer = feeds.volume_feed_writer_from_table(
        silver_table(warehouse), _create_sender(warehouse, (feeds.VOLUME_FEED,), urls)
    )
    return Streams(
        writer, trigger=feeds.VOLUME_FEED_TRIGGER, state=SMALL_STATE_SETTINGS
    )


def _resolve_topic(warehouse: Warehouse, address: str | None) -> Topic:
    return open_topic(address) if address else get_post_topic(warehouse)


def _create_sender(
    warehouse: Warehouse, names: tuple[str, ...], urls: tuple[str, ...]
) -> Sender:
    if not urls:
        return FolderSender((warehouse.root / "dashboard").path)
    return HttpSender(dict(zip(names, urls, strict=True)))
