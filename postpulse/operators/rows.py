"""Generic DataFrame helpers for row selection, ranking and ordering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from postpulse.sources.folders import get_shared_folder

# `monotonically_increasing_id` stores the row offset in its lower bits and the partition ID in its upper bits.
_ROW_OFFSET_BITS = 33


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters read it instead of re-evaluating `expr`."""
    return df.withColumn(name, explode(array(expr)))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the row with the greatest `order` for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    max_rows = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_row")
    )
    return max_rows.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows for each key, with a 1-based rank in `rank_col`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit
    in every task before the shuffle, so a hot key shuffles at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup produces a grand total even for empty input."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number following the total ordering `order`, without a single-partition shuffle.

    The sorted data is checkpointed to fix the range partition boundaries. Each row number is then
    the row's position in its partition plus the row counts of all preceding partitions.
    """
    get_shared_folder(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .select(monotonically_increasing_id().alias(name), "*")
        .checkpoint()
    )
    partition_id = shiftright(name, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    return sorted_df.withColumn(
        name, partition_offset + col(name) % (1 << _ROW_OFFSET_BITS)
    )
