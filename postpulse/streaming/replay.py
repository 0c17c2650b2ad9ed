"""Replay a stored backlog as a stream, in delivery order and in batches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from postpulse.operators.joins import estimate_input_bytes
from postpulse.schemas import LANDED_SCHEMAS
from postpulse.sources.folders import Folder
from postpulse.sources.landed import (
    landed_path,
    read_landed,
    repartition_small_file,
    stream_files,
)
from postpulse.streaming.control import run_available_now

BATCH_BYTES = 64 << 30
_TARGET_FILE_BYTES = 32 << 20
_SORTED = "_SORTED"


class ReplaySource:
    """Streaming source that replays the input table `name` by ascending `order`, regardless of file layout.

    Rows that have landed since the last run are range-partitioned into staging files under `folder`. The files
    are then released in ascending order by moving them into the stream's source directory. The stream therefore
    always sees a prefix of the ordered data, without relying on modification times or atomic renames. A batch
    is released only after the previous one is processed, so an interruption loses at most one batch of work.
    """

    def __init__(self, data: str, name: str, order: Sequence[str], folder: Folder):
        self._data = data
        self._name = name
        self._order = list(order)
        self._folder = folder
        self._released = (folder / "released").ensure()

    def stream(self, *, spread: bool = False) -> DataFrame:
        """Stream the rows released by `play`. Set `spread` to repartition small input before expensive per-row work."""
        stream_df = stream_files(
            self._folder.spark, self._released.path, LANDED_SCHEMAS[self._name]
        )
        return (
            repartition_small_file(stream_df, landed_path(self._data, self._name))
            if spread
            else stream_df
        )

    def play(
        self,
        process_available: Callable[[], None],
        *,
        least_batches: int = 1,
        leg: Column | None = None,
        enter: Callable[[int], None] = lambda _: None,
    ) -> None:
        """Release all landed rows in batches, calling `process_available` to let the streams consume each one.

        `leg` is a segment ID that is non-decreasing in the replay order. A batch never spans two segments,
        and `enter` is called with the segment ID before each batch is released.
        """
        is_resuming = bool(self._released.names())
        self._sort_new_rows(least_batches, lit(0) if leg is None else leg)
        batches = list(self._waiting(least_batches))
        if is_resuming or not batches:
            process_available()
        for segment_id, files in batches:
            enter(segment_id)
            for file in files:
                file.move_to(self._released / f"{segment_id}-{file.name}")
            process_available()

    def _sort_new_rows(self, min_files: int, leg: Column) -> None:
        spark = self._folder.spark
        table_bytes = estimate_input_bytes(read_landed(spark, self._data, self._name))

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            attempts = self._folder / f"waiting/{batch_id:012d}"
            if _find_completed_attempt(attempts) is None:
                attempt_dir = (attempts / str(len(attempts.names()))).make()
                num_files = max(
                    min_files,
                    math.ceil(
                        min(table_bytes, estimate_input_bytes(batch_df))
                        / min(_TARGET_FILE_BYTES, BATCH_BYTES)
                    ),
                )
                partitioned_df = batch_df.repartitionByRange(
                    num_files, *self._order
                ).withColumn("leg", leg)
                partitioned_df.write.mode("append").option(
                    "maxRecordsPerFile", 0
                ).partitionBy("leg").parquet(attempt_dir.path)
                attempt_dir.mark(_SORTED)

        landed_df = stream_files(
            spark, landed_path(self._data, self._name), LANDED_SCHEMAS[self._name]
        )
        run_available_now(
            landed_df.writeStream.foreachBatch(stage_batch).option(
                "checkpointLocation", f"{self._folder.path}/_progress"
            )
        )

    def _waiting(self, least_batches: int) -> Iterator[tuple[int, tuple[Folder, ...]]]:
        """Yield the segment ID and files of each pending batch."""
        staging_dir = self._folder / "waiting"
        for attempt_dir in filter(
            None,
            (
                _find_completed_attempt(staging_dir / name)
                for name in staging_dir.names()
            ),
        ):
            for segment_id in sorted(
                int(name.removeprefix("leg="))
                for name in attempt_dir.names()
                if name.startswith("leg=")
            ):
                files = (attempt_dir / f"leg={segment_id}").parts()
                for batch in batched(
                    files,
                    max(
                        1,
                        min(
                            BATCH_BYTES // _TARGET_FILE_BYTES,
                            len(files) // least_batches,
                        ),
                    ),
                ):
                    yield segment_id, batch


def _find_completed_attempt(attempts: Folder) -> Folder | None:
    return next(
        (
            attempts / name
            for name in attempts.names()
            if (attempts / name / _SORTED).exists()
        ),
        None,
    )
