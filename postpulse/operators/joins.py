"""Skew-resistant joins using key salting and broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from postpulse.operators.rows import unique_column_name

# Upper limits on data that is broadcast or sent to Python workers.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20
# Inputs below this size fit in one task regardless of skew and are not worth an extra scan.
LARGE_INPUT_BYTES = 16 << 20
_SMALL_INPUT_BYTES = 32 << 20
_PARTITION_BYTES = 16 << 20
# The size Spark reports for a source without size statistics.
_UNKNOWN_BYTES = (1 << 63) - 1
_STREAM_SALTS = 32


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    row_bytes = lit(8 * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += zeroifnull(octet_length(to_json(field.name)))
    return row_bytes


def within_broadcast_limits(rows: DataFrame) -> Column:
    """Return an aggregate expression that checks whether `rows` fits the broadcast limits."""
    return (F.count(lit(1)) <= BROADCAST_ROWS) & (
        zeroifnull(F.sum(estimate_row_bytes(rows))) <= BROADCAST_BYTES
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether `rows` can be broadcast. Runs on the executors; each task emits only a count and a size."""
    return rows.agg(within_broadcast_limits(rows)).collect()[0][0]


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect `rows` as an Arrow table, or return None if it exceeds the broadcast limits."""
    return rows.toArrow() if is_broadcastable(rows) else None


def broadcast_if_small(rows: DataFrame) -> DataFrame | None:
    """Return a broadcast copy of `rows`, or None if it exceeds the broadcast limits."""
    arrow_table = collect_if_small(rows)
    return (
        None
        if arrow_table is None
        else broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of `rows` from file sizes alone. Unknown sizes are treated as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def detect_hot_keys(
    rows: DataFrame, join_keys: Sequence[str], however_small: bool = False
) -> list[int]:
    """Return the hashes of keys that would each fill over half of an average shuffle partition.

    A fixed-size sample is enough to detect such skew. Sampling affects only the join strategy, not the result.
    Small inputs are skipped unless `however_small` is set, which is advisable for very narrow rows.
    """
    input_bytes = estimate_input_bytes(rows)
    if input_bytes < LARGE_INPUT_BYTES and not however_small:
        return []
    max_hot_keys = 2 * get_shuffle_partitions(rows)
    fraction = (
        1.0
        if input_bytes >= _UNKNOWN_BYTES
        else _SMALL_INPUT_BYTES / max(input_bytes, _SMALL_INPUT_BYTES)
    )
    sampled_keys = (
        rows.select(*join_keys)
        .sample(fraction, seed=0)
        .select(xxhash64(*join_keys).alias("key"))
    )
    counts = dict(
        sampled_keys.rollup("key").count().orderBy(desc("count")).take(max_hot_keys + 1)
    )
    total = counts.pop(None, 0)
    return [key for key, count in counts.items() if count * max_hot_keys > total]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot: list[int] | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join to a table of any size with few rows per key.

    Rows with a hot key in `left` are spread across all partitions, and the matching rows in `right`
    are replicated to each. Adaptive query execution (AQE) cannot do this when a side comes directly
    from an aggregation. The salt is the input partition id, so duplicate rows are spread too and
    task retries assign the same salts. Pass `hot` to reuse the result of `detect_hot_keys`.
    For streaming input, every key is treated as hot.
    """
    join_keys = list(join_keys)
    if left.isStreaming:
        num_salts = lit(_STREAM_SALTS)
    else:
        hot = detect_hot_keys(left, join_keys) if hot is None else hot
        if not hot:
            return left.join(right, join_keys, how)
        is_hot = expr(
            f"xxhash64({', '.join(join_keys)}) IN ({', '.join(f'{key}L' for key in hot)})"
        )
        num_salts = when(is_hot, get_shuffle_partitions(left)).otherwise(1)
    salt_col = unique_column_name(left, "salt")
    salted_left = left.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated_right = right.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*join_keys, salt_col], how).drop(
        salt_col
    )


def lookup_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join to a lookup table, falling back to `salted_join` if it is too large."""
    broadcast_right = broadcast_if_small(right)
    return (
        salted_join(left, right, join_keys, how)
        if broadcast_right is None
        else left.join(broadcast_right, list(join_keys), how)
    )


def prefilter_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter a large table to the keys in `filter_keys`, if a broadcast semi join is possible.

    Otherwise return `rows` unchanged. Use this only as an optimization before a join on the same key.
    """
    broadcast_keys = (
        broadcast_if_small(filter_keys)
        if estimate_input_bytes(rows) >= LARGE_INPUT_BYTES
        else None
    )
    return (
        rows
        if broadcast_keys is None
        else rows.join(broadcast_keys, filter_keys.columns, "left_semi").select(
            rows.columns
        )
    )


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return a partition count for a shuffle AQE cannot coalesce: the session setting, or fewer for a small input."""
    max_partitions = get_shuffle_partitions(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        max_partitions, max(parallelism, estimate_input_bytes(rows) // _PARTITION_BYTES)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
