"""Message topics. Every backend uses the same message schema: `message_id, enqueued_at, body`."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postpulse.schemas import MESSAGE_SCHEMA, conform_to_schema
from postpulse.sources.folders import Folder
from postpulse.sources.landed import stream_files

_MAX_KAFKA_PARTITIONS = 1 << 16
# Maximum micro-batch size when reading a backlog.
_BATCH_BYTES = 64 << 30
_BATCH_MESSAGES = 100_000_000


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages. On failure, the caller should retry the whole batch."""


@dataclass(frozen=True)
class FolderTopic:
    """A single-publisher topic backed by a folder of Parquet files. Each message id is published once."""

    path: str
    read_options: Mapping[str, object] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark,
            self.path,
            MESSAGE_SCHEMA,
            **{"maxBytesPerTrigger": _BATCH_BYTES, **self.read_options},
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages not already in the topic. Files become visible in message id order."""
        folder = Folder(messages.sparkSession, self.path).ensure()
        if (folder / "_spark_metadata").exists():
            raise RuntimeError(
                f"{folder} was written by a file sink; its readers would miss these messages"
            )
        min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
        published = self.read(messages.sparkSession).where(
            col("message_id").between(min_id, max_id)
        )
        new_messages = conform_to_schema(messages, MESSAGE_SCHEMA).join(
            published.select("message_id"), "message_id", "left_anti"
        )
        staging_folder = (folder / f"_staged-{uuid.uuid4().hex}").make()
        new_messages.repartitionByRange("message_id").write.mode("append").option(
            "maxRecordsPerFile", 0
        ).parquet(staging_folder.path)
        for file in staging_folder.parts():
            file.move_to(folder / file.name)
        staging_folder.remove()


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's Kafka connector.

    Delivery is at-least-once; the gold layer deduplicates by post id.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=_BATCH_MESSAGES,
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def _options(self, **defaults: object) -> dict[str, object]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def open_topic(address: str) -> Topic:
    """Open a Kafka topic for `kafka://<servers>/<name>`, or a folder topic for any other address."""
    if address.startswith("kafka://"):
        return KafkaTopic(*address.removeprefix("kafka://").split("/", 1))
    return FolderTopic(address)


def open_folder_topic(folder: Folder) -> FolderTopic:
    """Open a folder topic, creating the folder if needed."""
    return FolderTopic(folder.ensure().path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique ids that increase monotonically within a partition."""
    return records.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        col("timestamp").alias("enqueued_at"),
        col("value").alias("body"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records keyed by source message id."""
    return messages.select(
        col("message_id").cast("string").alias("key"), col("body").alias("value")
    )
