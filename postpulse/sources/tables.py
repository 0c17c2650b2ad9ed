"""External Parquet tables registered in the catalog."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from postpulse.operators.joins import estimate_input_bytes
from postpulse.schemas import LONG, conform_to_schema, extend_schema
from postpulse.sources.folders import (
    Folder,
    with_isolated_staging,
    resolve_output_folder,
)
from postpulse.sources.landed import batch_limit_options, stream_files

log = logging.getLogger(__name__)

_COMPLETE = "_COMPLETE"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Estimated cost of opening a file, expressed as the equivalent number of bytes scanned.
_FILE_COST_BYTES = 4 << 20


class Table:
    """An external table stored in versioned folders under `home`.

    An overwrite writes the next version in full before switching the table location. Readers never
    see partial data, an interrupted write loses nothing, and a table can be overwritten from itself.
    Concurrent writers are not supported. With `sort_by`, a batch write produces a small number of
    files per partition, each sorted by those columns.
    """

    def __init__(
        self,
        name: str,
        home: Folder,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = home.spark
        self.name = name
        self.home = home
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)

    @property
    def location(self) -> Folder:
        """The folder of the current table version."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(
                f"Table {self.name} has not been created under {self.home}"
            )
        return current

    def create(self) -> Table:
        """Create the table if it does not exist and register it, preserving existing data."""
        if self._current() is None:
            self._next_folder().mark(_COMPLETE)
        self._register()
        return self

    def read(self) -> DataFrame:
        """Refresh the table and read it from the catalog."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def snapshot(self) -> DataFrame:
        """Return a point-in-time snapshot that excludes later appends."""
        return self.spark.read.schema(self.schema).parquet(self.location.path)

    def days(self, days: Iterable[str | None]) -> DataFrame:
        """Return a snapshot of the given date partitions without listing files in other partitions."""
        location = self.location
        folders = (
            location / f"{self.partition_by[0]}={day or _NULL_PARTITION}"
            for day in days
        )
        return self._rows_in([folder.path for folder in folders if folder.exists()])

    def added_since(self, snapshot: DataFrame) -> DataFrame:
        """Read the files appended since `snapshot` was taken."""
        return self._rows_in(
            sorted(
                map(
                    unquote,
                    set(self.snapshot().inputFiles()) - set(snapshot.inputFiles()),
                )
            )
        )

    def stream(self, **options: object) -> DataFrame:
        """Stream rows as they are appended. Purged files neither fail the stream nor retract rows."""
        return stream_files(
            self.spark,
            self.location.path,
            self.schema,
            ignoreMissingFiles=True,
            **options,
        )

    def bounded_stream(self) -> DataFrame:
        """Stream rows with a micro-batch size limit. One append may span batches, which is safe for counts."""
        return self.stream(**batch_limit_options())

    def progress(self, stream_name: str = "writer") -> str:
        """Return the checkpoint location for a stream tied to the current table version."""
        return f"{self.location.path}/_progress/{stream_name}"

    def lasting_progress(self) -> str:
        """Return the checkpoint location for a streaming merge. It survives `replace` but not `reset`."""
        return self._epoch().ensure().path

    def append(self, rows: DataFrame) -> None:
        """Append rows, resolving columns by name."""
        location = self._batch_location()
        existing_names = set(location.names())
        self._writer(rows).mode("append").parquet(location.path)
        self._refresh(
            new_partitions=any(
                "=" in name for name in set(location.names()) - existing_names
            )
        )

    def appender(self, rows: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once, even across restarts."""
        return (
            conform_to_schema(rows, self.schema)
            .writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .options(path=self.location.path, checkpointLocation=self.progress())
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table, retaining the previous version for in-flight queries."""
        previous_version = self.location
        new_version = self._next_folder()
        self._writer(rows).mode("append").parquet(new_version.path)
        new_version.mark(_COMPLETE)
        self._register()
        self._retire(keep=[previous_version, new_version])

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`.

        Unlike Spark's dynamic partition overwrite, this never deletes data from an earlier run. Those
        partitions are moved to `_replaced`, which readers ignore.
        """
        location = self._batch_location()
        write_id = uuid.uuid4().hex
        staging_folder = (location / f"_staged/{write_id}").make()
        self._writer(rows).mode("append").parquet(staging_folder.path)
        for name in (name for name in staging_folder.names() if "=" in name):
            partition = location / name
            if partition.made_here:
                partition.remove()
            elif partition.exists():
                partition.move_to(location / f"_replaced/{write_id}/{name}")
            (staging_folder / name).move_to(partition)
        staging_folder.remove()
        self._refresh()

    def partitions(self) -> list[str]:
        """Return the sorted values of the first partition column, as encoded in the folder names."""
        prefix = f"{self.partition_by[0]}="
        return [
            name.removeprefix(prefix)
            for name in self.location.names()
            if name.startswith(prefix)
        ]

    def drop_partitions(self, values: Iterable[str]) -> None:
        """Drop partitions from a table created by this run."""
        location = self._batch_location()
        for value in values:
            (location / f"{self.partition_by[0]}={value}").remove()
        self._refresh()

    def reset(self) -> list[str]:
        """Drop the table, including its files and checkpoints, and recreate it empty.

        Folders from earlier runs are detached rather than deleted. Their paths are returned for manual cleanup.
        """
        self._unregister()
        checkpoint = self._epoch()
        new_version = self._next_folder()
        (self.home / f"_merging/{new_version.name}").make()
        new_version.mark(_COMPLETE)
        orphaned_paths = self._retire(keep=[new_version]) + self._discard(
            [checkpoint] if checkpoint.exists() else []
        )
        self._register()
        return orphaned_paths

    def _epoch(self) -> Folder:
        """Return the merge checkpoint folder, named after the version created by the last reset."""
        checkpoint_root = self.home / "_merging"
        return checkpoint_root / max(checkpoint_root.names(), default="v")

    def _rows_in(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return conform_to_schema(self.spark.range(0), self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.location.path)
            .parquet(*paths)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = conform_to_schema(rows, self.schema)
        if self.sort_by:
            rows = rows.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        return with_isolated_staging(rows.write).partitionBy(*self.partition_by)

    def _batch_location(self) -> Folder:
        if self._streamed():
            raise RuntimeError(
                f"{self.name} is written by a stream; readers would miss a batch change"
            )
        return self.location

    def _streamed(self) -> bool:
        """Return whether an `appender` writes the table. If so, readers use its metadata log, not file listings."""
        return (self.location / "_spark_metadata").exists()

    def _folder_names(self) -> list[str]:
        return [name for name in self.home.names() if re.fullmatch(r"v\d{8}", name)]

    def _current(self) -> Folder | None:
        versions_desc = (self.home / name for name in reversed(self._folder_names()))
        return next(
            (folder for folder in versions_desc if (folder / _COMPLETE).exists()), None
        )

    def _next_folder(self) -> Folder:
        latest_version = max(
            (int(name[1:]) for name in self._folder_names()), default=0
        )
        return (self.home / f"v{latest_version + 1:08d}").make()

    def _retire(self, keep: Sequence[Folder]) -> list[str]:
        retained_names = {folder.name for folder in keep}
        return self._discard(
            [
                self.home / name
                for name in self._folder_names()
                if name not in retained_names
            ]
        )

    def _discard(self, folders: Sequence[Folder]) -> list[str]:
        """Delete the folders created by this run and return the paths of the rest."""
        orphaned_paths = [folder.path for folder in folders if not folder.made_here]
        for folder in folders:
            if folder.path in orphaned_paths:
                log.warning(
                    "%s no longer uses %s, which an earlier run wrote; it is left in place",
                    self.name,
                    folder,
                )
            else:
                folder.remove()
        return orphaned_paths

    def _register(self) -> None:
        """Register the current location and schema in the catalog, recreating the entry only if it is stale."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        ddl = f"({self.schema.toDDL()}) USING parquet {partition_clause} LOCATION {_quote_sql_string(self.location.path)}"
        ddl_hash = _short_digest(ddl)
        table_exists = self.spark.catalog.tableExists(self.name)
        if (
            table_exists
            and self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('stamp')")
            .first()
            .value
            != ddl_hash
        ):
            self._unregister()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {ddl} TBLPROPERTIES ('stamp' = '{ddl_hash}')"
        )
        self._refresh()

    def _unregister(self) -> None:
        # Dropping an external table only removes its catalog entry; dropping a managed one would delete its files.
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise RuntimeError(
                f"The catalog has another table named {self.name}; give the warehouse a prefix"
            )
        self.spark.sql(f"DROP TABLE {self.name}")

    def _refresh(self, new_partitions: bool = True) -> None:
        if new_partitions and self.partition_by and not self._streamed():
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        else:
            self.spark.catalog.refreshTable(self.name)


class KeyedTable:
    """A merge-on-read table for streaming upserts, with write cost proportional to the changed rows.

    Changes are appended to `<name>_changes` with their batch id, and the view `<name>` returns the latest
    row per key. Every `compact_every` batches, compaction drops superseded rows if the read cost has at least
    doubled since the last compaction, so a large table is only rewritten after substantial changes.
    """

    def __init__(
        self,
        name: str,
        home: Folder,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 100,
    ):
        self.name = name
        self.progress = f"{home.path}/_progress"
        self._changes = Table(
            f"{name}_changes", home, extend_schema(schema, batch_id=LONG)
        ).create()
        self._compact_every = compact_every
        self._compacted_bytes = 0
        select_exprs = [
            col if col in keys else f"max_by({col}, batch_id) AS {col}"
            for col in schema.names
        ]
        home.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS "
            f"SELECT {', '.join(select_exprs)} FROM {self._changes.name} GROUP BY {', '.join(keys)}"
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. Replaying a batch is idempotent."""
        self._changes.append(rows.withColumn("batch_id", lit(batch_id)))
        if (
            batch_id + 1
        ) % self._compact_every == 0 and self._reading_cost() >= 2 * self._compacted_bytes:
            self._changes.replace(self.read().withColumn("batch_id", lit(batch_id)))
            self._compacted_bytes = estimate_input_bytes(self._changes.snapshot())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._changes.spark.table(self.name)

    def _reading_cost(self) -> int:
        changes = self._changes.snapshot()
        return estimate_input_bytes(changes) + _FILE_COST_BYTES * len(
            changes.inputFiles()
        )


class Warehouse:
    """A set of tables under one root folder, e.g. `gold.posts` is stored in `<root>/gold/posts`.

    `prefix` is prepended to database names so that multiple warehouses can share a catalog.
    """

    def __init__(self, root: Folder, prefix: str = ""):
        self.spark = root.spark
        self.root = root
        self.prefix = prefix

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> Warehouse:
        """Open the warehouse at `path`, or in a new folder, with a database prefix unique to that location."""
        root = resolve_output_folder(spark, path)
        return cls(root, f"w{_short_digest(root.path)}_")

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Open `database.table`, creating the database and table if needed."""
        return Table(*self._place(name), schema, partition_by, sort_by).create()

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str], **options: int
    ) -> KeyedTable:
        """Open `database.table` as a target for streaming upserts, creating the database and table if needed."""
        return KeyedTable(*self._place(name), schema, keys, **options)

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that does not write to a table."""
        return f"{self.root.path}/_progress/{stream_name}"

    def attach(self, name: str, path: str, schema: StructType) -> str:
        """Register existing Parquet files as `database.table` without copying them. Returns the qualified name."""
        full_name, _ = self._place(name)
        if not self.spark.catalog.tableExists(full_name):
            self.spark.catalog.createTable(
                full_name, Folder(self.spark, path).path, "parquet", schema
            )
        return full_name

    def _place(self, name: str) -> tuple[str, Folder]:
        if not re.fullmatch(r"\w+\.\w+", self.prefix + name, re.ASCII):
            raise ValueError(
                f"Expected a name like gold.posts, got {self.prefix + name!r}"
            )
        database, table = name.split(".")
        folder = self.root / database
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{database} LOCATION {_quote_sql_string(folder.path)}"
        )
        return self.prefix + name, folder / table


def _short_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
