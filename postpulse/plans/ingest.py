"""Ingestion jobs that publish, archive, parse and validate raw messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    sha2,
)

from postpulse.functions.text import repair_encoding
from postpulse.functions.times import format_minute
from postpulse.operators import messages
from postpulse.operators.posts import with_event_time
from postpulse.plans.common import load_followed_accounts, get_post_topic
from postpulse.schemas import (
    ARCHIVED_MESSAGE_SCHEMA,
    MESSAGE_SCHEMA,
    POST_DATA_SCHEMA,
    POST_FIELDS,
    extend_schema,
)
from postpulse.sources.landed import landed_path, read_landed, stream_landed
from postpulse.sources.layers import bronze_table
from postpulse.sources.scratch import Scratch
from postpulse.sources.tables import Warehouse
from postpulse.sources.topics import FolderTopic, open_topic
from postpulse.streaming import ingest
from postpulse.streaming.control import run_available_now

log = logging.getLogger(__name__)


def publish_subscribed_posts(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Extract subscribed authors' posts from raw frames, repair their text encoding and publish them.

    Unparseable frames are written to `raw.unreadable`. Returns the published messages as parsed for bronze.
    """
    warehouse = Warehouse.at(spark, output)
    topic = get_post_topic(warehouse)
    frames_stream = stream_landed(spark, data, "broker_messages", spread=True)
    run_available_now(
        *ingest.producer_writers(
            frames_stream, load_followed_accounts(warehouse, data), topic, warehouse
        )
    )
    dead_letter_table = ingest.raw_table(warehouse, "unreadable")
    log.info(
        "%d frames did not parse and are set aside in %s",
        dead_letter_table.read().count(),
        dead_letter_table.name,
    )
    published_df = messages.parse_published_posts(topic.read(spark))
    return published_df.select(
        "message_id",
        "id",
        "author_id",
        "created_at",
        "lang",
        "source",
        "text",
        "rule_ids",
    )


def sink_message_publish(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Publish each bronze row as a JSON message, then consume the messages and return their fields.

    `destination` is the topic address and defaults to a directory under `output`.
    """
    warehouse = Warehouse.at(spark, output)
    topic = open_topic(destination or (warehouse.root / "topics/republished").path)
    topic.publish(
        messages.bronze_to_messages(
            read_landed(spark, data, "bronze_posts", spread=True)
        )
    )
    posts_stream = messages.extract_posts(topic.stream(spark), "id", *POST_FIELDS).drop(
        "enqueued_at"
    )
    republished_table = warehouse.table("bronze.republished", posts_stream.schema)
    run_available_now(republished_table.appender(posts_stream))
    return republished_table.read()


def source_message_stream(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Consume a topic as a stream and return each message's enqueue time, size and SHA-256 digest."""
    consumed_table = Warehouse.at(spark, output).table("raw.consumed", MESSAGE_SCHEMA)
    run_available_now(
        consumed_table.appender(
            FolderTopic(landed_path(data, "broker_messages")).stream(spark)
        )
    )
    return _compute_fingerprints(consumed_table.read(), "enqueued_at")


def archive_raw_messages(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Archive raw messages partitioned by ingest date and return each archived message's size and digest."""
    archive_table = ingest.raw_table(Warehouse.at(spark, output), "messages")
    run_available_now(
        ingest.archive_writer(
            stream_landed(spark, data, "broker_messages"), archive_table
        )
    )
    return _compute_fingerprints(archive_table.read(), "ingest_date")


def _compute_fingerprints(messages_df: DataFrame, arrival_column: str) -> DataFrame:
    size_bytes = octet_length("body").cast("bigint")
    return messages_df.select(
        "message_id",
        arrival_column,
        size_bytes.alias("n_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def replay_archive_files(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Archive the messages, rebuild bronze from the archive alone, and return counts per ingest date.

    The latest partition is rebuilt again at the end because it may still have been receiving data.
    """
    warehouse = Warehouse.at(spark, output)
    archive_table = ingest.raw_table(warehouse, "messages")
    target_table = bronze_table(warehouse)
    run_available_now(
        ingest.archive_writer(
            stream_landed(spark, data, "broker_messages"), archive_table
        )
    )
    ingest.rebuild_bronze(archive_table, target_table)
    ingest.rebuild_bronze(archive_table, target_table, archive_table.partitions()[-1:])
    return (
        target_table.read()
        .groupBy("ingest_date")
        .agg(
            count("*").alias("bronze_rows"),
            count_if("is_post").alias("posts"),
            count_distinct("id").alias("distinct_ids"),
            count_distinct("author_id").alias("distinct_authors"),
        )
    )


def json_normalize(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Normalize frames to strict single-line JSON, writing unparseable frames unchanged to `raw.rejected`."""
    frames_df = read_landed(spark, data, "broker_messages", spread=True)
    rejected_df = messages.with_ingest_date(frames_df.where(~messages.is_parseable()))
    ingest.raw_table(Warehouse.at(spark, output), "rejected").replace(rejected_df)
    return messages.normalize_messages(frames_df).select(
        "message_id", "accepted", "normalized", "id", "text"
    )


def validate_messages(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Sort messages into `raw.clean` and `raw.quarantine`, and count the verdicts per day of arrival."""
    warehouse = Warehouse.at(spark, output)
    clean_table = ingest.raw_table(warehouse, "clean")
    quarantine_table = warehouse.table(
        "raw.quarantine",
        extend_schema(ARCHIVED_MESSAGE_SCHEMA, "verdict"),
        ["ingest_date"],
    )
    messages_df = messages.with_ingest_date(read_landed(spark, data, "broker_messages"))
    with Scratch(spark) as scratch:
        validation_df = scratch.save(
            messages.check_each(
                read_landed(spark, data, "broker_messages", spread=True)
            )
        )
        invalid_df = scratch.save(messages.find_invalid_messages(validation_df))
        clean_table.replace(messages_df.join(invalid_df, "message_id", "left_anti"))
        quarantine_table.replace(messages_df.join(invalid_df, "message_id"))
    results_df = quarantine_table.read().unionByName(
        clean_table.read().withColumn("verdict", lit("ok"))
    )
    return results_df.groupBy("ingest_date", "verdict").agg(
        count("*").alias("messages")
    )


def project_post_fields(spark: SparkSession, data: str) -> DataFrame:
    """Extract each post's requested fields as typed columns, including location and referenced posts."""
    return messages.extract_post_details(
        read_landed(spark, data, "broker_messages", spread=True)
    )


def json_parse_envelope(spark: SparkSession, data: str) -> DataFrame:
    """Parse each message into an `is_post` flag and a string column for each declared `data` field."""
    parsed_df = messages.with_envelope(
        read_landed(spark, data, "broker_messages", spread=True)
    )
    return parsed_df.select("message_id", "is_post", *POST_DATA_SCHEMA.names)


def project_flatten_payload(spark: SparkSession, data: str) -> DataFrame:
    """Flatten each message into the nine post columns in a single batch query, without persisting anything."""
    flattened_df = messages.to_bronze(
        read_landed(spark, data, "broker_messages", spread=True)
    )
    return flattened_df.select("message_id", *POST_FIELDS)


def text_repair_encoding(spark: SparkSession, data: str) -> DataFrame:
    """Repair one level of mojibake (UTF-8 decoded as Latin-1) in stored text and flag the changed rows."""
    repaired_df = read_landed(spark, data, "bronze_posts").withColumn(
        "text_fixed", repair_encoding(col("text"))
    )
    return repaired_df.select(
        "message_id",
        "text_fixed",
        (~col("text_fixed").eqNullSafe(col("text"))).alias("changed"),
    )


def time_parse_created_at(spark: SparkSession, data: str) -> DataFrame:
    """Parse each post's `created_at` as a timestamp; invalid ISO-8601 values yield null."""
    return with_event_time(read_landed(spark, data, "bronze_posts")).select(
        "message_id", "created_at", "created_ts"
    )


def time_minute_bucket(spark: SparkSession, data: str) -> DataFrame:
    """Return each post's UTC minute bucket, as used by the volume dashboard."""
    return time_parse_created_at(spark, data).select(
        "message_id", format_minute("created_ts").alias("minute")
    )
