"""Insert-only merges into Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count

from postpulse.operators import joins
from postpulse.sources.tables import Table

# The merge key that the scheduled refresh uses to insert posts into gold.
AUTHOR_TIME_KEYS = ("author_id", "created_at")

Transform = Callable[[DataFrame], DataFrame]


def insert_if_absent(
    table: Table,
    batch: DataFrame,
    merge_keys: Sequence[str] = AUTHOR_TIME_KEYS,
    transform: Transform | None = None,
    deduplicate: Transform | None = None,
    implied: Sequence[str] = (),
    among: DataFrame | None = None,
) -> None:
    """Append rows whose key is not in the table, without updating any. An empty batch writes nothing.

    Keys containing a null never match. New rows with the same key are all inserted, unless
    `deduplicate` reduces them to one per key. `transform` runs only on new rows, which avoids model
    inference on posts that are already stored.

    Only the table's key columns are read, within the key range of `batch`. This skips old files, since
    ids and timestamps increase. `implied` lists columns that are functionally dependent on the keys;
    including the partition column enables partition pruning. `among` is a subset of the table that must
    contain every possible match. Small batches use a broadcast join, which also avoids shuffling the table.
    """
    merge_keys, range_cols = list(merge_keys), [*merge_keys, *implied]
    range_aggs = (array(F.min(name), F.max(name)) for name in range_cols)
    row_count, can_broadcast, *bounds = batch.agg(
        count("*"), joins.within_broadcast_limits(batch.select(merge_keys)), *range_aggs
    ).first()
    if row_count == 0:
        return
    existing = table.snapshot() if among is None else among
    for name, (min_value, max_value) in zip(range_cols, bounds):
        in_range = col(name).between(min_value, max_value)
        existing = existing.where(
            in_range if name in merge_keys else in_range | col(name).isNull()
        )
    existing_keys = existing.select(merge_keys)
    candidates = deduplicate(batch) if deduplicate else batch
    if can_broadcast:
        matched_keys = existing_keys.join(
            broadcast(batch.select(merge_keys)), merge_keys, "left_semi"
        ).distinct()
        new_rows = candidates.join(broadcast(matched_keys), merge_keys, "left_anti")
    else:
        # There are no hot keys after `deduplicate`, and an unsalted join reuses its shuffle.
        new_rows = joins.salted_join(
            candidates,
            existing_keys.distinct(),
            merge_keys,
            "left_anti",
            hot=[] if deduplicate else None,
        )
    table.append(transform(new_rows) if transform else new_rows)


class KeyRanges:
    """Tracks the min and max `key` in each date partition of a table. Assumes a single writer.

    Ranges are loaded from the table once and extended with each batch. Ids increase over time, so a batch
    overlaps few partitions, even with late-arriving posts, and files in the others are never listed.
    """

    def __init__(self, table: Table, key: str):
        self._table, self._key = table, key
        self._location: str | None = None
        self._ranges: dict[str | None, tuple[str, str]] = {}

    def admit(self, batch: DataFrame) -> DataFrame:
        """Extend the ranges to cover `batch` and return the existing partitions that may contain its keys."""
        if self._location != self._table.location.path:
            self._ranges, self._location = (
                self._per_day(self._table.snapshot()),
                self._table.location.path,
            )
        batch_ranges = self._per_day(batch)
        overlapping_days = [
            day
            for day, (min_key, max_key) in self._ranges.items()
            if any(
                batch_min <= max_key and min_key <= batch_max
                for batch_min, batch_max in batch_ranges.values()
            )
        ]
        for day, bounds in batch_ranges.items():
            bounds += self._ranges.get(day, ())
            self._ranges[day] = min(bounds), max(bounds)
        return self._table.days(overlapping_days)

    def _per_day(self, rows: DataFrame) -> dict[str | None, tuple[str, str]]:
        by_day = rows.dropna(subset=self._key).groupBy(
            col(self._table.partition_by[0]).cast("string")
        )
        return {
            day: (min_key, max_key)
            for day, min_key, max_key in by_day.agg(
                F.min(self._key), F.max(self._key)
            ).collect()
        }
