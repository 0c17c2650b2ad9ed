"""End-to-end jobs: the pipeline from raw frames to dashboards, and queries across all persisted tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit

from postpulse.models.enrich import Enricher
from postpulse.operators.graph.crawl import endpoint_profiles
from postpulse.operators.rows import max_row_per_key, with_global_row_number
from postpulse.plans import crawl, layers
from postpulse.plans.common import (
    DEFAULT_AUTHOR,
    load_accounts,
    create_default_enricher,
    load_followed_accounts,
    get_post_topic,
    create_recording_sender,
)
from postpulse.schemas import (
    EMOTION,
    LONG,
    SENTIMENTS,
    TOPIC,
    conform_to_schema,
    extend_schema,
    build_schema,
)
from postpulse.sources.layers import Layers, dim_users_table, read_standard_table
from postpulse.sources.senders import FolderSender, Sender, parse_payload_rows
from postpulse.sources.tables import Warehouse
from postpulse.streaming import feeds, ingest
from postpulse.streaming.control import (
    SMALL_STATE_SETTINGS,
    Streams,
    processing_time_trigger,
)
from postpulse.streaming.layers import build_layer_writers
from postpulse.streaming.replay import ReplaySource

_LISTING_SCHEMA = extend_schema(
    build_schema("table_name", row_position=LONG),
    "id",
    "author_id",
    "created_at",
    "target_id",
)


def stream_frames_to_feeds(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    author_id: str = DEFAULT_AUTHOR,
    enricher: Enricher | None = None,
    sender: Sender | str | None = None,
) -> DataFrame:
    """Run the producer, archive, layer and feed streams concurrently and return each item's last pushed value.

    `sender` is a callable, or the URLs of the sentiment, emotion, topic and volume feeds.
    """
    warehouse = Warehouse.at(spark, output)
    enricher = enricher or create_default_enricher(spark, data)
    replay_source = ReplaySource(
        data, "broker_messages", ["message_id"], warehouse.root / "replay/producer"
    )
    topic = get_post_topic(warehouse)
    layer_tables = Layers.create(warehouse, enricher.classifiers)
    recorder = create_recording_sender(
        warehouse, sender, *feeds.AUTHOR_FEEDS, feeds.VOLUME_FEED
    )
    with Streams(
        *ingest.producer_writers(
            replay_source.stream(spread=True),
            load_followed_accounts(warehouse, data),
            topic,
            warehouse,
        ),
        ingest.archive_writer(
            topic.stream(spark), ingest.raw_table(warehouse, "messages")
        ),
        *build_layer_writers(
            topic.stream(spark), layer_tables, enricher, processing_time_trigger(0)
        ),
    ) as streams:
        streams.add(
            feeds.volume_feed_writer_from_table(layer_tables.silver, recorder),
            state=SMALL_STATE_SETTINGS,
        )
        streams.add(
            feeds.author_feed_writer_from_table(layer_tables.gold, author_id, recorder),
            state=SMALL_STATE_SETTINGS,
        )
        replay_source.play(streams.drain)
    if not layer_tables.gold.partitions():
        feeds.push_zero_counts(layer_tables.gold, author_id, recorder)
    return _get_last_pushed_values(spark, recorder, author_id)


def query_stored_tables(
    spark: SparkSession, data: str, *, output: str | None = None, build: bool = True
) -> DataFrame:
    """Return all rows from the five persisted tables, with bronze and silver rows numbered newest first.

    If `build` is true, first run the layer streams and the crawl to refresh the tables in `output`.
    """
    warehouse = Warehouse.at(spark, output)
    if build:
        layers.stream_all_layers(spark, data, output=warehouse.root.path)
        edges_df = crawl.graph_two_hop_mentions(spark, data, output=warehouse.root.path)
        dim_users_table(warehouse).replace(
            endpoint_profiles(edges_df, load_accounts(spark, data))
        )
    sort_columns = ("created_at", "id", "author_id")
    table_dfs = {
        layer: read_standard_table(warehouse, f"{layer}.posts").select(*sort_columns)
        for layer in Layers._fields
    }
    for layer in ("bronze", "silver"):
        table_dfs[layer] = with_global_row_number(
            table_dfs[layer],
            [desc_nulls_last(name) for name in sort_columns],
            "row_position",
        )
    table_dfs["user_mentions"] = read_standard_table(
        warehouse, "silver.user_mentions"
    ).select("author_id", "target_id")
    table_dfs["dim_users"] = read_standard_table(warehouse, "silver.dim_users").select(
        "id"
    )
    tagged_dfs = (
        df.withColumn("table_name", lit(name)) for name, df in table_dfs.items()
    )
    return reduce(
        DataFrame.union, (conform_to_schema(df, _LISTING_SCHEMA) for df in tagged_dfs)
    )


def _get_last_pushed_values(
    spark: SparkSession, recorder: FolderSender, author_id: str
) -> DataFrame:
    """Return the dashboard state after all pushes as `feed, item, value` rows."""

    def read_latest_payload(feed: str, *fields: str) -> DataFrame:
        payloads_df = recorder.payloads(
            spark, feed, push_id=feeds.author_feed_name(author_id)
        )
        return parse_payload_rows(
            max_row_per_key(payloads_df, ["feed"], "payload_id"), build_schema(*fields)
        ).select(*fields)

    minute_counts_df = parse_payload_rows(
        recorder.payloads(spark, feeds.VOLUME_FEED), build_schema("created_at", "value")
    )
    sentiments_df = read_latest_payload(
        "sentiment", *map(str.capitalize, SENTIMENTS)
    ).toDF(*SENTIMENTS.values())
    latest_by_feed = {
        feeds.VOLUME_FEED: max_row_per_key(
            minute_counts_df, ["created_at"], "payload_id"
        ).drop("payload_id"),
        "sentiment": sentiments_df.unpivot([], sentiments_df.columns, "item", "value"),
        "emotion": read_latest_payload("emotion", EMOTION, "value"),
        "topic": read_latest_payload("topic", TOPIC, "value"),
    }
    values_df = reduce(
        DataFrame.union,
        (df.select(lit(feed), "*") for feed, df in latest_by_feed.items()),
    )
    return values_df.toDF("feed", "item", "value").withColumn(
        "value", col("value").cast("long")
    )
