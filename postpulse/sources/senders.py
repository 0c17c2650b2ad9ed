"""Senders that deliver JSON payloads to a dashboard. They run on the executors."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    from_json,
    inline,
    regexp_replace,
    split,
)
from pyspark.sql.types import ArrayType, StructType

from postpulse.functions.json_text import array_items, literal_emoji
from postpulse.schemas import build_schema
from postpulse.sources.folders import Folder, open_file_system

# Called with a feed name, a payload id and the JSON body; raises if the payload was not accepted.
# A retried task resends its payloads with the same ids, so the receiver can deduplicate them.
Sender = Callable[[str, str, str], None]

PAYLOAD_SCHEMA = build_schema("feed", "payload_id", "body")


@dataclass(frozen=True)
class HttpSender:
    """POSTs each payload to its feed's URL, retrying throttled requests and transient failures."""

    urls: Mapping[str, str]
    attempts: int = 4
    backoff_seconds: float = 1.0
    timeout_seconds: float = 30.0

    def __call__(self, feed: str, payload_id: str, body: str) -> None:
        headers = {"Content-Type": "application/json", "Idempotency-Key": payload_id}
        request = urllib.request.Request(
            self.urls[feed], body.encode(), headers, method="POST"
        )
        for attempt in range(1, self.attempts + 1):
            try:
                urllib.request.urlopen(request, timeout=self.timeout_seconds).close()
                return
            except OSError as error:
                non_retryable = (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code < 500
                    and error.code != 429
                )
                if non_retryable or attempt == self.attempts:
                    raise
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))


@dataclass(frozen=True)
class FolderSender:
    """Writes each payload to `<path>/<feed>/<payload id>.json`, skipping duplicates.

    If `forward` is set, every payload, including duplicates, is first passed to that sender, whose receiver
    deduplicates them. On a cluster, `path` must be a URI: a bare path resolves to each executor's local disk.
    """

    path: str
    forward: Sender | None = None

    def __call__(self, feed: str, payload_id: str, body: str) -> None:
        file_system, root = open_file_system(self.path)
        final_path = f"{root}/{feed}/{payload_id}.json"
        temp_path = f"{root}/{feed}/.{uuid.uuid4().hex}"
        if self.forward:
            self.forward(feed, payload_id, body)
        if file_system.get_file_info(final_path).is_file:
            return
        file_system.create_dir(f"{root}/{feed}")
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(body.encode())
        file_system.move(temp_path, final_path)

    def payloads(
        self, spark: SparkSession, *feeds: str, push_id: str = "*"
    ) -> DataFrame:
        """Read the payloads sent to `feeds` as `feed, payload_id, body`, optionally filtered by `push_id`."""
        folders = [Folder(spark, self.path) / feed for feed in feeds]
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return spark.createDataFrame([], PAYLOAD_SCHEMA)
        path_segments = split("_metadata.file_path", "/")
        return spark.read.text(paths, pathGlobFilter=f"{push_id}-*.json").select(
            element_at(path_segments, -2).alias("feed"),
            regexp_replace(element_at(path_segments, -1), r"\.json$", "").alias(
                "payload_id"
            ),
            col("value").alias("body"),
        )


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """Explode payloads into one row per JSON object: `feed, payload_id, json_row`."""
    exploded_df = payloads.select(
        "feed", "payload_id", explode(array_items(col("body"))).alias("json_row")
    )
    return exploded_df.withColumn("json_row", literal_emoji(col("json_row")))


def parse_payload_rows(payloads: DataFrame, schema: StructType) -> DataFrame:
    """Parse payloads into one row per JSON object, with its `payload_id` and the fields in `schema`."""
    return payloads.select("payload_id", inline(from_json("body", ArrayType(schema))))
