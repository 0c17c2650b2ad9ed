"""Medallion layer streams: messages to bronze, bronze to silver, and silver to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from postpulse.models.enrich import Enricher
from postpulse.models.translate import Translator
from postpulse.operators.merge import KeyRanges, insert_if_absent
from postpulse.operators.messages import to_bronze
from postpulse.operators.posts import first_deliveries, with_layer_columns
from postpulse.sources.layers import Layers
from postpulse.sources.tables import Table, Warehouse
from postpulse.streaming.control import Streams, Trigger, processing_time_trigger
from postpulse.streaming.sinks import build_insert_writer

GOLD_TRIGGER = processing_time_trigger(5)


def build_bronze_writer(messages: DataFrame, bronze: Table) -> DataStreamWriter:
    """Build a writer that appends one flattened row per message. Non-post messages yield nulls instead of errors."""
    return bronze.appender(to_bronze(messages))


def build_enriched_writer(
    posts: DataFrame, table: Table, enricher: Enricher
) -> DataStreamWriter:
    """Build a writer that enriches and appends every row. Models that need joins or requests run per micro-batch."""
    posts = with_layer_columns(posts)
    if enricher.row_wise:
        return table.appender(enricher(posts))
    return build_insert_writer(posts, table, ["message_id"], prepare=enricher)


def build_silver_writer(
    bronze_df: DataFrame, silver: Table, translator: Translator
) -> DataStreamWriter:
    """Build a writer that appends every bronze row to silver with its English translation."""
    return build_enriched_writer(bronze_df, silver, Enricher(translator))


def build_gold_writer(
    posts: DataFrame, gold: Table, enricher: Enricher, stable_times: bool = False
) -> DataStreamWriter:
    """Build a writer that labels and inserts the first delivery of each new post, however late it arrives.

    Posts are deduplicated against the gold table itself, so the stream is stateless and each post is
    classified once. Each micro-batch is checked against the date partitions whose ID ranges overlap its own.
    If every delivery of a post has the same `created_at`, set `stable_times` to prune the lookup further
    to the dates in the batch.
    """
    key_ranges = KeyRanges(gold, "id")
    pruning_cols = ["created_date"] if stable_times else []

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        source_df = with_layer_columns(batch_df)
        insert_if_absent(
            gold,
            source_df,
            ["id"],
            enricher,
            first_deliveries,
            pruning_cols,
            among=key_ranges.admit(source_df),
        )

    writer = posts.dropna(subset="id").writeStream.foreachBatch(merge_batch)
    return writer.option("checkpointLocation", gold.lasting_progress())


def build_layer_writers(
    messages: DataFrame,
    layers: Layers,
    enricher: Enricher,
    gold_trigger: Trigger,
    stable_times: bool = False,
) -> list[DataStreamWriter]:
    """Build the chained bronze, silver and gold writers. Bronze and silver trigger as soon as input is available."""
    return [
        build_bronze_writer(messages, layers.bronze),
        build_silver_writer(layers.bronze.stream(), layers.silver, enricher.translator),
        build_gold_writer(
            layers.silver.stream(), layers.gold, enricher, stable_times
        ).trigger(**gold_trigger),
    ]


def start_layer_streams(
    messages: DataFrame,
    warehouse: Warehouse,
    enricher: Enricher,
    gold_trigger: Trigger = GOLD_TRIGGER,
    stable_times: bool = False,
) -> tuple[Layers, Streams]:
    """Create any missing layer tables and start all three streams."""
    layers = Layers.create(warehouse, enricher.classifiers)
    return layers, Streams(
        *build_layer_writers(messages, layers, enricher, gold_trigger, stable_times)
    )
