"""Folder operations on any Spark-supported file system, and shared scratch space for intermediate tables."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import takewhile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64
# Write options for multi-megabyte rows, where Parquet must not buffer many rows before flushing a row group.
LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

_log = logging.getLogger(__name__)
_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("made_in_block")


class Folder:
    """A directory containing one Parquet table, a few small files or subfolders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        fs, path = _get_fs_and_path(self)
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        fs, path = _get_fs_and_path(self)
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(filter(_is_visible, names))

    def size_in_bytes(self) -> int:
        fs, path = _get_fs_and_path(self)
        return fs.getContentSummary(path).getLength()

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry, keyed by name."""
        fs, path = _get_fs_and_path(self)
        entries = {
            (entry := status.getPath()).getName(): entry
            for status in fs.listStatus(path)
        }
        return {
            name: fs.getContentSummary(child).getLength()
            for name, child in entries.items()
            if _is_visible(name)
        }

    def is_same(self, other: Folder) -> bool:
        """Return whether both folders resolve to the same fully qualified path."""
        return (
            len(
                {
                    fs.makeQualified(path).toString()
                    for fs, path in map(_get_fs_and_path, (self, other))
                }
            )
            == 1
        )

    def depth(self) -> int:
        """Count the segments of the absolute path before the first one containing a glob wildcard."""
        fs, path = _get_fs_and_path(self)
        segments = fs.makeQualified(path).toUri().getPath().strip("/").split("/")
        return len(list(takewhile(set("*?[{").isdisjoint, segments)))

    def is_finished(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
        return (self / "_SUCCESS").exists()

    def mark_finished(self) -> None:
        """Add a ``_SUCCESS`` marker, as Spark does after writing a table."""
        if not self.is_finished():
            self.put("_SUCCESS", b"")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return an overwrite-mode writer after checking that the folder contains only table data."""
        unexpected = [
            name
            for name in self.names()
            if not name.startswith("part-") and "=" not in name
        ]
        if unexpected:
            raise FileExistsError(
                f"{self.path} is not a table of an earlier run: it holds {unexpected[:3]}"
            )
        return df.write.mode("overwrite").option("partitionOverwriteMode", "static")

    def put_table(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> None:
        """Write ``df`` as Parquet, overwriting any table from a previous run."""
        self._writer(df).options(**options).parquet(
            self.path, partitionBy=list(partition_by)
        )
        _log.info("wrote %s", self.path)

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Write ``df`` with :meth:`put_table` and return a DataFrame that reads it back."""
        self.put_table(df, partition_by, **options)
        stored_df = self.spark.read.schema(df.schema).parquet(self.path)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def write_csv(self, df: DataFrame) -> None:
        self._writer(df).csv(self.path, header=True)

    def write_once(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, building and writing it only if no previous attempt completed."""
        if not self.is_finished():
            return self.write(build())
        _log.info("kept %s from an earlier attempt", self.path)
        return self.read()

    def put(self, name: str, content: bytes) -> None:
        """Write a small file atomically."""
        fs, temp_path = _get_fs_and_path(self / f".{name}.{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, _get_fs_and_path(self / name)[1]):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def claim(self, purpose: str, **metadata: object) -> None:
        """Record the folder's lineage metadata, raising if a previous run recorded different values."""
        name = f"{purpose}.json"
        payload = json.dumps(metadata).encode()
        if not (self / name).exists():
            self.put(name, payload)
        elif (existing := self.get(name)) != payload:
            raise ValueError(
                f"{self.path} belongs to another {purpose}: {existing.decode()}"
            )

    def get(self, name: str) -> bytes:
        """Read the contents of a small file."""
        fs, path = _get_fs_and_path(self / name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


def _is_visible(name: str) -> bool:
    return not name.startswith((".", "_"))


def _get_fs_and_path(folder: Folder):
    sc = folder.spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(folder.path)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="stationcast-")


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_scratch_root()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder under the session's checkpoint directory that is deleted when the application exits."""
    folder = Folder(spark, _scratch_root(spark)) / f"stationcast-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    created_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for fs, path in map(_get_fs_and_path, created_folders):
            fs.delete(path, True)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers inside the block, so tasks do not sort their rows by output partition.

    Spark falls back to sorting once a task has ``OPEN_FILES`` files open. An existing session setting takes precedence.
    """
    if was_unset := spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(OPEN_FILES_SETTING)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space so that it is computed once and survives executor loss."""
    return (create_scratch_folder(df.sparkSession) / "rows").write(df)


def output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return a job's output folder, or a new scratch folder if ``output`` is ``None``."""
    return create_scratch_folder(spark) if output is None else Folder(spark, output)
