"""Readers for the input tables at `<folder>/<name>.parquet`, each a single file or a folder of files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse.schemas import LANDED_SCHEMAS
from postpulse.sources.folders import Folder

_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 2 << 20
_BATCH_BYTES = 64 << 30


def landed_path(folder: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{name}.parquet"


def read_landed(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set `spread` to repartition a small file before expensive per-row processing.
    """
    path = landed_path(folder, name)
    df = spark.read.schema(LANDED_SCHEMAS[name]).parquet(path)
    return repartition_small_file(df, path) if spread else df


def stream_landed(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table as a stream that picks up files as they land.

    A large backlog is split into micro-batches to limit reprocessing after a restart. Jobs that need
    rows in delivery order should use `streaming.replay` instead.
    """
    path = landed_path(folder, name)
    df = stream_files(spark, path, LANDED_SCHEMAS[name], **batch_limit_options())
    return repartition_small_file(df, path) if spread else df


def batch_limit_options() -> dict[str, object]:
    """Return the file source options that limit micro-batch size."""
    return {"maxBytesPerTrigger": _BATCH_BYTES}


def stream_files(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    if Folder(spark, path).file_size() is not None:
        # The file source only accepts folders and globs, so convert a single file's path to a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    return spark.readStream.schema(schema).options(**options).parquet(path)


def repartition_small_file(rows: DataFrame, path: str) -> DataFrame:
    """Repartition a single file too small to have multiple row groups. Large tables are never shuffled."""
    spark = rows.sparkSession
    size_bytes = Folder(spark, path).file_size()
    if size_bytes is None or size_bytes > _ROW_GROUP_BYTES:
        return rows
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return rows.repartition(num_partitions) if num_partitions > 1 else rows
