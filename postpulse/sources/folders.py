"""Folder operations on the cluster's shared file system (HDFS, an object store, or local disk in tests)."""

from __future__ import annotations

import copy
import tempfile
import uuid
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import DataFrameWriter, SparkSession

# Folders created by this process. Deletion is restricted to these folders and their contents.
_made_here: set[str] = set()


class Folder:
    """A path on a Hadoop file system. `folder / "name"` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child._path = self._to_path(f"{self.path}/{name}")
        child.path = child._path.toString()
        return child

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def file_size(self) -> int | None:
        """Return the size in bytes, or None if this path is not a file."""
        return (
            self._fs.getFileStatus(self._path).getLen()
            if self._fs.isFile(self._path)
            else None
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def parts(self) -> list[Folder]:
        """Return the top-level part files of a single Spark write, ordered by partition index."""
        part_names = (name for name in self.names() if name.startswith("part-"))
        return [
            self / name
            for name in sorted(part_names, key=lambda name: int(name.split("-")[1]))
        ]

    def ensure(self) -> Folder:
        """Create the folder if it does not exist."""
        return self if self.exists() else self.make()

    def make(self) -> Folder:
        """Create the folder, raising FileExistsError if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._path)
        _made_here.add(self.path)
        return self

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._fs.create((self / name)._path).close()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    @property
    def made_here(self) -> bool:
        """Whether this process created the folder or one of its ancestors."""
        segments = self.path.split("/")
        return any(
            "/".join(segments[: end + 1]) in _made_here for end in range(len(segments))
        )

    def remove(self) -> None:
        """Recursively delete a folder created by this process. Raise PermissionError for any other folder."""
        if not self.made_here:
            raise PermissionError(
                f"{self.path} was not created by this run, so it is not removed"
            )
        self._fs.delete(self._path, True)
        _made_here.discard(self.path)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors reach: `spark.checkpoint.dir`.

    A session on one machine may leave the setting out and gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="postpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_temp_folder(spark: SparkSession) -> Folder:
    """Create an empty, uniquely named folder under the shared folder."""
    return (get_shared_folder(spark) / f"postpulse-{uuid.uuid4().hex}").make()


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder for a job's tables and checkpoints: `path` to resume, or a new one for a one-off run."""
    return Folder(spark, path) if path else create_temp_folder(spark)


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a PyArrow file system and path, for executor code that has no SparkSession."""
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path.replace("s3a:", "s3:", 1), safe=":/@"))


def with_isolated_staging(writer: DataFrameWriter) -> DataFrameWriter:
    """Use a unique staging directory when writing to an existing folder.

    By default, all jobs writing to a folder share one staging directory, so a job would also commit
    the completed task output of a previously killed job and duplicate its rows.
    """
    return writer.option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % (1 << 31)
    )
