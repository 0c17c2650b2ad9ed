"""Jobs that build and maintain the bronze, silver and gold layers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postpulse.models import enrich
from postpulse.models.classify import Classifiers, build_lexicon_models
from postpulse.models.enrich import Enricher
from postpulse.models.translate import Translator
from postpulse.operators import audits
from postpulse.operators.joins import estimate_num_partitions
from postpulse.operators.merge import AUTHOR_TIME_KEYS, insert_if_absent
from postpulse.operators.posts import get_latest_versions, with_layer_columns
from postpulse.plans.common import (
    DEFAULT_NOW,
    GOLD_COLUMNS,
    load_accounts,
    create_default_enricher,
    create_default_translator,
    get_or_seed_gold,
)
from postpulse.schemas import (
    GOLD_SCHEMA,
    LABELS,
    POST_FIELDS,
    SENTIMENT,
    conform_to_schema,
)
from postpulse.sources.landed import read_landed, stream_landed
from postpulse.sources.layers import (
    Layers,
    bronze_table,
    dim_users_table,
    gold_table,
    silver_table,
)
from postpulse.sources.tables import Warehouse
from postpulse.streaming import filters
from postpulse.streaming.control import (
    LARGE_STATE_SETTINGS,
    Streams,
    run_available_now,
    processing_time_trigger,
    state_partition_settings,
)
from postpulse.streaming.layers import (
    build_bronze_writer,
    build_gold_writer,
    build_silver_writer,
    start_layer_streams,
)
from postpulse.streaming.replay import ReplaySource


def stream_all_layers(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    enricher: Enricher | None = None,
) -> DataFrame:
    """Replay raw messages in delivery order through concurrent bronze, silver and gold streaming queries."""
    warehouse = Warehouse.at(spark, output)
    enricher = enricher or create_default_enricher(spark, data)
    message_source = ReplaySource(
        data, "broker_messages", ["message_id"], warehouse.root / "replay/layers"
    )
    layers, streams = start_layer_streams(
        message_source.stream(spread=True),
        warehouse,
        enricher,
        processing_time_trigger(0),
    )
    with streams:
        message_source.play(streams.drain)
    return layers.gold.read().select(*GOLD_COLUMNS)


def stream_bronze(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Parse the message stream into bronze, one flattened row per message, and return bronze."""
    bronze = bronze_table(Warehouse.at(spark, output))
    run_available_now(
        build_bronze_writer(
            stream_landed(spark, data, "broker_messages", spread=True), bronze
        )
    )
    return bronze.read().select("message_id", *POST_FIELDS, "id", "created_ts")


def stream_silver(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    translator: Translator | None = None,
) -> DataFrame:
    """Stream bronze into silver, adding each post's English translation, and return silver."""
    silver = silver_table(Warehouse.at(spark, output))
    posts = stream_landed(spark, data, "bronze_posts", spread=True)
    run_available_now(
        build_silver_writer(
            posts, silver, translator or create_default_translator(spark, data)
        )
    )
    return silver.read().select("message_id", *POST_FIELDS, "text_en", "id")


def stream_gold(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    enricher: Enricher | None = None,
) -> DataFrame:
    """Label and insert incoming posts that are not already in gold, and return the inserted rows."""
    enricher = enricher or create_default_enricher(spark, data)
    gold = get_or_seed_gold(spark, data, output, enricher.classifiers)
    post_source = ReplaySource(
        data, "bronze_posts", ["message_id"], gold.home / "_replay"
    )
    writer = build_gold_writer(post_source.stream(), gold, enricher)
    post_source.play(lambda: run_available_now(writer))
    return gold.read().dropna(subset="message_id").select(*GOLD_COLUMNS)


def gold_lookback_refresh(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
    enricher: Enricher | None = None,
) -> DataFrame:
    """Run one incremental refresh of gold with a one-minute lookback window.

    Labels and inserts posts whose (author, creation time) key is not in gold. Returns the inserted rows.
    """
    enricher = enricher or create_default_enricher(spark, data)
    gold = get_or_seed_gold(spark, data, output, enricher.classifiers)
    initial_snapshot = gold.snapshot()
    enrich.refresh_recent(gold, read_landed(spark, data, "bronze_posts"), enricher, now)
    return gold.added_since(initial_snapshot).select(*GOLD_COLUMNS).drop("text")


def backfill_gold(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    enricher: Enricher | None = None,
) -> DataFrame:
    """Translate and label the full post history in one batch, overwrite gold, and return it."""
    enricher = enricher or create_default_enricher(spark, data)
    gold = gold_table(Warehouse.at(spark, output), enricher.classifiers)
    enrich.backfill(gold, read_landed(spark, data, "bronze_posts"), enricher)
    return gold.read().select(*POST_FIELDS, "text_en", *LABELS, "id")


def merge_insert_only(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    keys: tuple[str, ...] = AUTHOR_TIME_KEYS,
) -> DataFrame:
    """Run an insert-only merge of all bronze rows into gold on `keys`, and return gold with an `inserted` flag."""
    gold = get_or_seed_gold(spark, data, output)
    initial_snapshot = gold.snapshot()
    insert_if_absent(
        gold,
        read_landed(spark, data, "bronze_posts"),
        keys,
        with_layer_columns,
        among=initial_snapshot,
    )
    output_columns = (
        "id",
        "author_id",
        "created_at",
        "lang",
        "source",
        "text",
        SENTIMENT,
    )
    inserted_rows = gold.added_since(initial_snapshot).select(
        *output_columns, lit(True).alias("inserted")
    )
    return inserted_rows.union(initial_snapshot.select(*output_columns, lit(False)))


def relabel_gold(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    classifiers: Classifiers | None = None,
) -> DataFrame:
    """Relabel all gold rows from their stored English text after a model change, and count label transitions."""
    classifiers = classifiers or build_lexicon_models(
        read_landed(spark, data, "lexicon")
    )
    gold = get_or_seed_gold(spark, data, output, classifiers)
    enrich.relabel(gold, classifiers)
    return audits.label_transitions(gold.read(), classifiers)


def gold_gap_audit(spark: SparkSession, data: str) -> DataFrame:
    """Return daily counts of posts in gold and posts excluded by the lookback window or a merge key collision."""
    return audits.gold_gaps(
        read_landed(spark, data, "bronze_posts"),
        read_landed(spark, data, "labeled_posts"),
    )


def latest_post_versions(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate edited and redelivered posts, keeping the latest version of each."""
    return get_latest_versions(read_landed(spark, data, "bronze_posts"))


def project_conform_gold(spark: SparkSession, data: str) -> DataFrame:
    """Conform externally labelled posts to the gold schema by column name."""
    conformed_posts = conform_to_schema(
        with_layer_columns(read_landed(spark, data, "labeled_posts")), GOLD_SCHEMA
    )
    return conformed_posts.select(*POST_FIELDS, "text_en", *LABELS, "id", "created_ts")


def reset_layer_tables(spark: SparkSession, data: str) -> DataFrame:
    """Simulate a reset in a new warehouse: create and load the layer tables, rerun creation, then reset them.

    Returns each layer's post columns and its row counts after the second creation and after the reset.
    """
    warehouse = Warehouse.at(spark)
    for table, source in zip(
        Layers.create(warehouse), ("bronze_posts", "labeled_posts", "labeled_posts")
    ):
        table.append(with_layer_columns(read_landed(spark, data, source, spread=True)))
    layers = Layers.create(warehouse)
    counts_before_reset = [table.read().count() for table in layers]
    layers.reset()
    report = []
    for layer, table, count_before_reset in zip(
        Layers._fields, layers, counts_before_reset
    ):
        columns = table.read().columns
        report.append(
            (
                layer,
                ",".join(columns[: columns.index("id")]),
                count_before_reset,
                table.read().count(),
            )
        )
    return spark.createDataFrame(
        report,
        "layer string, column_names string, rows_kept bigint, rows_after_reset bigint",
    )


def sink_stream_append(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Append a stream of parsed posts to bronze exactly once, and return bronze."""
    bronze = bronze_table(Warehouse.at(spark, output))
    run_available_now(
        bronze.appender(
            with_layer_columns(stream_landed(spark, data, "bronze_posts", spread=True))
        )
    )
    return bronze.read().select("message_id", "received_at", "id", *POST_FIELDS)


def sink_table_overwrite(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite the user dimension with each account's current profile, and return it."""
    dim_users = dim_users_table(Warehouse.at(spark, output))
    dim_users.replace(load_accounts(spark, data))
    return dim_users.read()


def source_table_stream(
    spark: SparkSession, data: str, *, purge_before: date = date(2023, 12, 31)
) -> DataFrame:
    """Simulate a purge in a new warehouse: stream bronze to a replica, drop old partitions, then resume the stream.

    Returns the replica. Purging the source does not remove or duplicate any of its rows.
    """
    warehouse = Warehouse.at(spark)
    bronze = bronze_table(warehouse)
    replica = warehouse.table("bronze.posts_copy", bronze.schema, bronze.partition_by)
    posts = with_layer_columns(read_landed(spark, data, "bronze_posts", spread=True))
    bronze.append(posts.where(col("ingest_date") < purge_before))
    run_available_now(replica.appender(bronze.stream()))
    bronze.drop_partitions(
        day for day in bronze.partitions() if day < purge_before.isoformat()
    )
    bronze.append(posts.where(col("ingest_date") >= purge_before))
    run_available_now(replica.appender(bronze.stream()))
    return replica.read().select(
        "message_id", "received_at", "id", "author_id", "created_at", "text"
    )


def stream_late_split(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Route on-time, late and undated posts to separate partitions, and count them by arrival hour."""
    posts = filters.with_route(stream_landed(spark, data, "bronze_posts", spread=True))
    routed_table = Warehouse.at(spark, output).table(
        "silver.routed_posts", posts.schema, ["route"]
    )
    run_available_now(routed_table.appender(posts))
    return filters.summarize_routes(routed_table.read())


def stream_dedup_bounded(
    spark: SparkSession, data: str, *, output: str | None = None, least_batches: int = 3
) -> DataFrame:
    """Replay posts in arrival order and deduplicate them within a 60-second watermark.

    On-disk state covers that window plus one micro-batch. Batch size is capped, so larger inputs use more batches.
    """
    warehouse = Warehouse.at(spark, output)
    post_source = ReplaySource(
        data,
        "bronze_posts",
        ["received_at", "message_id"],
        warehouse.root / "replay/unique_posts",
    )
    unique_posts = filters.deduplicate_within_watermark(post_source.stream()).select(
        "id", "created_ts", "message_id", "author_id", "text"
    )
    table = warehouse.table("silver.unique_posts", unique_posts.schema)
    state_settings = {
        **LARGE_STATE_SETTINGS,
        **state_partition_settings(
            estimate_num_partitions(read_landed(spark, data, "bronze_posts"))
        ),
    }
    with Streams(table.appender(unique_posts), state=state_settings) as stream:
        post_source.play(stream.drain, least_batches=least_batches)
    return table.read()
