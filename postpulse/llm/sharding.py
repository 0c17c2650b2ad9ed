"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

A record's key is hashed to one score per shard, and the record goes to the highest-scoring shard. A
shard's scores are independent of the other shards, so adding, removing or reweighting one shard only
moves records into or out of that shard, and no more than the change in its share requires.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    create_map,
    lit,
    ln,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from postpulse.operators.rows import with_global_row_number, unique_column_name

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
Shards = int | Mapping[int, float]

_DRAW_BITS = 52


def shard_for_key(key: Column | str, shards: Shards) -> Column:
    """Return the shard id for a key. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so widening the key type does not change the assignment. Null keys are
    hashed like any other. Ties go to the higher shard id.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive"
        )
    key_hash = xxhash64((col(key) if isinstance(key, str) else key).cast("string"))

    def score_shard(shard: int) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, lit(shard)), 64 - _DRAW_BITS) + 0.5
        ) / 2**_DRAW_BITS
        return struct(
            (ln(uniform) / weights[shard]).alias("draw"), lit(shard).alias("shard")
        )

    return array_max(array(*map(score_shard, weights)))["shard"]


def assign_shards(df: DataFrame, key: str, shards: Shards) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, the row's zero-based position within its shard.

    Slots are ordered by key hash, which shuffles each shard deterministically. They are computed with a
    range-partitioned sort, so a shard does not have to fit in one task. Rows with equal keys, including
    nulls, get consecutive slots in the same shard, but are still spread across tasks by input partition id.
    """
    sort_col = unique_column_name(df, "order")
    row_num_col = unique_column_name(df, "number")
    key_str = col(key).cast("string")
    sharded_df = df.withColumns(
        {
            sort_col: struct(xxhash64(key_str), key_str, spark_partition_id()),
            "shard": shard_for_key(key, shards),
        }
    )
    numbered_df = with_global_row_number(
        sharded_df, [col("shard"), col(sort_col)], row_num_col
    )
    shard_starts = numbered_df.groupBy("shard").agg(F.min(row_num_col)).collect()
    start_map = create_map(*(lit(value) for row in shard_starts for value in row)).cast(
        "map<int,bigint>"
    )
    return numbered_df.withColumn(
        "slot", col(row_num_col) - start_map[col("shard")]
    ).drop(sort_col, row_num_col)


def find_moved_rows(df: DataFrame, key: str, old: Shards, new: Shards) -> DataFrame:
    """Return the rows that move when resharding from `old` to `new`, with `from_shard` and `to_shard`."""
    assignments_df = df.withColumns(
        {"from_shard": shard_for_key(key, old), "to_shard": shard_for_key(key, new)}
    )
    return assignments_df.where(col("from_shard") != col("to_shard"))


def write_shards(df: DataFrame, key: str, shards: Shards, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file holding an ascending range of slots."""
    assign_shards(df, key, shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
