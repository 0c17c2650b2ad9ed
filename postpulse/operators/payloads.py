"""Batch result rows into JSON arrays and send them from the executors."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    substring,
    xxhash64,
)

from postpulse.functions.json_text import json_object
from postpulse.sources.scratch import Scratch
from postpulse.sources.senders import Sender

ROWS_PER_PAYLOAD = 1_000
_PAYLOADS_PER_BUCKET = 20


def json_array_agg(json_row: Column | str) -> Column:
    """Aggregate a group's JSON strings into one JSON array, sorted so that retries are deterministic."""
    return concat(
        lit("["), array_join(sort_array(collect_list(json_row)), ","), lit("]")
    )


def payload_id(push_id: str, *position_cols: str) -> Column:
    """Build an id from `push_id`, the payload's position in the push and a hash of its `body`."""
    return concat_ws(
        "-", lit(push_id), *position_cols, substring(sha2("body", 256), 1, 16)
    )


def build_payloads(
    rows: DataFrame, scratch: Scratch, push_id: str, max_rows: int = ROWS_PER_PAYLOAD
) -> DataFrame:
    """Return `payload_id, body`, batching rows into JSON arrays of 1 to `max_rows` objects without null fields.

    Rows are hashed into buckets of a few payloads each, then sorted and chunked, so the same rows
    always produce the same payloads and ids regardless of input partitioning. Heavily duplicated
    rows are spread across buckets to avoid skew.
    """
    row_counts = rows.groupBy(json_object(*rows.columns).alias("json_row")).count()
    row_counts, total_rows = scratch.save_measured(row_counts, F.sum("count"))
    num_buckets = math.ceil((total_rows or 1) / (max_rows * _PAYLOADS_PER_BUCKET))
    copy_offsets = sequence(lit(0), col("count") - 1, lit(max_rows))
    num_copies = least(col("count") - col("first_copy"), lit(max_rows)).cast("int")
    row_index = row_number().over(Window.partitionBy("lane").orderBy("json_row")) - 1
    return (
        row_counts.withColumn("first_copy", explode(copy_offsets))
        .withColumn("lane", pmod(xxhash64("json_row", "first_copy"), lit(num_buckets)))
        .repartition("lane")
        .select("lane", explode(array_repeat("json_row", num_copies)).alias("json_row"))
        .withColumn("chunk", floor(row_index / max_rows))
        .groupBy("lane", "chunk")
        .agg(json_array_agg("json_row").alias("body"))
        .select(payload_id(push_id, "lane", "chunk").alias("payload_id"), "body")
    )


def send_payloads(payloads: DataFrame, sender: Sender) -> None:
    """Send each `feed, payload_id, body` row with `sender`. A failed delivery fails the job."""

    def send_partition(partition: Iterator[Row]) -> None:
        for payload in partition:
            sender(payload.feed, payload.payload_id, payload.body)

    payloads.foreachPartition(send_partition)


def push(
    rows: DataFrame,
    sender: Sender,
    feed: str,
    push_id: str,
    max_rows: int = ROWS_PER_PAYLOAD,
) -> None:
    """Send `rows` to a feed in batches of up to `max_rows`. Empty input sends nothing. Reuse `push_id` to resend."""
    with Scratch(rows.sparkSession) as scratch:
        send_payloads(
            build_payloads(rows, scratch, push_id, max_rows).withColumn(
                "feed", lit(feed)
            ),
            sender,
        )
