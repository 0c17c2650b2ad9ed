"""Materialize intermediate results in the shared folder.

Materializing truncates lineage, survives executor loss, and gives the planner accurate size statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from postpulse.sources.folders import create_temp_folder

# These tables are short-lived and hold mostly keys. Dictionary encoding would slow the write and make
# the file size understate the data size when Spark decides whether to broadcast.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


class Scratch:
    """Temporary storage for a job's intermediate tables. As a context manager, deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = create_temp_folder(spark)
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder.path}/{len(self._tables)}"
        df.write.options(**_WRITE_OPTIONS).parquet(path)
        self._tables.append(df.sparkSession.read.schema(df.schema).parquet(path))
        return self._tables[-1]

    def save_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Materialize `df` and compute an aggregate metric in the same pass."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, metric.alias("value")))
        return saved_df, observation.get["value"]

    def save_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize `df` and count its rows in the same pass."""
        return self.save_measured(df, count(lit(1)))

    def release(self, table: DataFrame) -> None:
        """Delete the files of a materialized table that will not be read again."""
        (
            self._folder
            / str([id(saved_df) for saved_df in self._tables].index(id(table)))
        ).remove()

    def union(self, tables: Sequence[DataFrame]) -> DataFrame:
        """Union materialized tables with the same schema in a single scan to keep the query plan small."""
        table_ids = {id(table) for table in tables}
        paths = [
            f"{self._folder.path}/{index}"
            for index, table in enumerate(self._tables)
            if id(table) in table_ids
        ]
        return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*paths)


def saved(df: DataFrame) -> DataFrame:
    """Materialize `df` for repeated or later reads.

    The files are deleted when the enclosing `cleaning_up` block, if any, exits.
    """
    scratch = Scratch(df.sparkSession)
    if cleanup := _cleanup.get():
        cleanup.push(scratch)
    return scratch.save(df)


@contextmanager
def cleaning_up() -> Iterator[None]:
    """On exit, delete the tables `saved` in this block. Build the job and write its output inside the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in this block as soon as the action completes.

    Otherwise they remain until garbage collection triggers cleanup, and accumulate across iterations.
    The setting applies to the whole session until the block exits.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
