"""Idempotent stream writers: reprocessing a micro-batch after a restart leaves the output unchanged."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from postpulse.operators.merge import Transform, insert_if_absent
from postpulse.sources.scratch import Scratch
from postpulse.sources.tables import KeyedTable, Table


def build_foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, int], None],
    transform: Transform | None = None,
) -> DataStreamWriter:
    """Build a writer that applies `transform` to each micro-batch and passes the result and batch ID to `handler`.

    Empty results are skipped. The result is materialized for the duration of the call, so `handler`
    can read it repeatedly without recomputing it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            materialized_df, row_count = scratch.save_counted(
                transform(batch_df) if transform else batch_df
            )
            if row_count:
                handler(materialized_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def build_insert_writer(
    stream_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    transform: Transform | None = None,
    prepare: Transform | None = None,
) -> DataStreamWriter:
    """Build a writer that inserts rows whose key is not already in the table.

    `transform` is applied to each micro-batch, and `prepare` to the new rows before they are inserted.
    """
    return build_foreach_batch_writer(
        stream_df,
        table.progress(),
        lambda batch_df, _: insert_if_absent(table, batch_df, keys, prepare),
        transform,
    )


def build_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregation into a table, writing only the groups that changed."""
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return writer.option("checkpointLocation", table.progress)
