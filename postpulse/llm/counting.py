"""Aggregate any number of rows into a fixed-size counter array."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_CELLS = 1 << 26
_BLOCK_CELLS = 1 << 13
_BLOCK_SCHEMA = "block long, places binary, counts binary"


def aggregate_counts(
    df: DataFrame,
    num_cells: int,
    count_batch: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Return `num_cells` counters, accumulated by calling `count_batch(batch, counters)` on every batch of `df`.

    Each task counts locally and emits only its non-zero counters. These are summed by block on
    the executors, so the driver receives a single array regardless of the number of tasks.
    """
    if num_cells > MAX_CELLS:
        raise ValueError(
            f"A table of {num_cells:,} counters is beyond the bound of {MAX_CELLS:,}"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_cells, np.int64)
        for batch in batches:
            count_batch(batch, counters)
        return _serialize_blocks(
            (start, counters[start : start + _BLOCK_CELLS])
            for start in range(0, num_cells, _BLOCK_CELLS)
        )

    summed_df = (
        df.mapInArrow(count_partition, _BLOCK_SCHEMA)
        .repartition("block")
        .mapInArrow(_sum_blocks, _BLOCK_SCHEMA)
    )
    totals = np.zeros(num_cells, np.int64)
    for block_offset, indices, counts in _deserialize_blocks(
        summed_df.toArrow().to_batches()
    ):
        totals[block_offset:][indices] = counts
    return totals


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(_BLOCK_CELLS, np.int64))
    for block_offset, indices, counts in _deserialize_blocks(batches):
        sums[block_offset][indices] += counts
    return _serialize_blocks(sums.items())


def _serialize_blocks(
    blocks: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    rows = [
        {
            "block": block_offset,
            "places": indices.astype(np.uint16).tobytes(),
            "counts": counters[indices].tobytes(),
        }
        for block_offset, counters in blocks
        if len(indices := np.flatnonzero(counters))
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["block"], np.frombuffer(row["places"], np.uint16), np.frombuffer(
                row["counts"], np.int64
            )
