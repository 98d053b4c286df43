"""Output folders on any Hadoop-compatible file system.

Existing data is never overwritten. Each table is written to a hidden staging path and renamed
when complete, so writes are atomic and a rerun reuses completed tables. Like streaming
checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from glyphmeans.errors import FolderInUseError
from glyphmeans.session import is_local, preferred_settings

log = logging.getLogger(__name__)

_MANIFEST_FILE = "_job.json"
_SMALL_TABLE_FILE = "part-00000.parquet"

# Let each task keep one file open per output partition, to avoid sorting wide rows first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class Folder:
    """A Hadoop path wrapper with the file operations that jobs need."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the folder does not exist."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def partitions(self, column: str) -> list[str]:
        """Return the partition values from the ``column=value`` subfolders."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._files.makeQualified(self._location).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._location).depth()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def fingerprint(self) -> dict[str, Any]:
        """Return a digest of file paths, sizes and modification times to detect input changes."""
        if not self.exists():
            raise FileNotFoundError(f"The input {self.path} does not exist")
        status = self._files.getFileStatus(self._location)
        if status.isFile():
            return {
                "path": self.uri(),
                "state": [status.getLen(), status.getModificationTime()],
            }
        # Spark lists large folders in parallel, and does not open files for these metadata columns.
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        state = reader.load(_escape_glob(self.path)).agg(count("*"), digest).first()
        return {"path": self.uri(), "state": list(state)}

    def read(
        self, schema: StructType | str | None = None, matching: str = ""
    ) -> DataFrame:
        """Read the Parquet table at this path, or in the subfolders ``matching`` a glob pattern.

        If a schema is given, a missing table is read as an empty DataFrame.
        """
        if schema is None:
            return self.spark.read.parquet(_escape_glob(self.path))
        pattern = Folder(self.spark, f"{_escape_glob(self.path)}/{matching}")._location
        matched_paths = [
            status.getPath().toString()
            for status in self._files.globStatus(pattern) or []
        ]
        if not matched_paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*map(_escape_glob, matched_paths))

    def write_once(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Atomically write ``df`` to this path, unless the path already exists."""
        if not self.exists():
            with self._staging() as staging:
                staging._write(df, partition_by)
                staging._move_to(self)

    def write_routed(
        self, df: DataFrame, target_table: Column, partition_by: Sequence[str] = ()
    ) -> None:
        """Write each row to the subfolder named by ``target_table``, atomically and in one pass."""
        if not self.exists():
            with self._staging() as staging:
                staging._write(
                    df.withColumn("table", target_table), ["table", *partition_by]
                )
                for name in staging.partitions("table"):
                    (staging / f"table={name}")._move_to(staging / name)
                staging._move_to(self)

    def add_partitions(self, df: DataFrame, column: str) -> None:
        """Add the partitions of ``df`` missing from the table, committing each atomically."""
        with self._staging() as staging:
            staging._write(df, [column])
            for name in set(staging.names()) - set(self.names()):
                (staging / name)._move_to(self / name)

    def write_small(self, table: pa.Table) -> None:
        """Write an in-memory Arrow table like ``write_once``, without running a Spark job."""
        if not self.exists():
            with self._staging() as staging:
                (staging / _SMALL_TABLE_FILE)._write_bytes(_to_parquet_bytes(table))
                staging._move_to(self)

    def append_small(self, table: pa.Table) -> None:
        """Atomically append an in-memory Arrow table to the table at this path."""
        (self / f"part-{uuid.uuid4().hex}.parquet")._publish_bytes(
            _to_parquet_bytes(table)
        )

    def read_small(self) -> pa.Table:
        """Read the table written by ``write_small``."""
        return pq.read_table(pa.BufferReader((self / _SMALL_TABLE_FILE)._read_bytes()))

    def read_file(self, max_bytes: int) -> bytes:
        """Read the file at this path, which must not be larger than ``max_bytes``."""
        if not self.is_file():
            raise FileNotFoundError(f"There is no file {self.path}")
        if self._files.getFileStatus(self._location).getLen() > max_bytes:
            raise ValueError(f"{self.path} is larger than {max_bytes} bytes")
        return self._read_bytes()

    def claim(self, job_metadata: dict[str, Any]) -> None:
        """Reserve the folder by writing a job manifest, or check that the existing one matches."""
        manifest = self / _MANIFEST_FILE
        content = json.dumps(
            job_metadata, indent=2, sort_keys=True, default=sorted
        ).encode()
        if manifest.exists():
            if manifest._read_bytes() != content:
                raise FolderInUseError(
                    f"{self.path} holds results of other input or settings (see {_MANIFEST_FILE}); "
                    "choose a new output folder"
                )
        elif self.names():
            raise FolderInUseError(
                f"{self.path} is not empty; choose a new output folder"
            )
        else:
            manifest._publish_bytes(content)

    def retire(self) -> None:
        """Delete the table, but only if this instance wrote it."""
        if self._made_here:
            self._files.delete(self._location, True)

    def retire_at_exit(self) -> None:
        """Delete the table on application exit, but only if this instance wrote it."""
        if self._made_here:
            self._files.deleteOnExit(self._location)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _parent(self) -> Folder:
        return Folder(self.spark, posixpath.dirname(self.path) or ".")

    @contextmanager
    def _staging(self) -> Iterator[Folder]:
        """Yield a unique, hidden sibling path for staging, and clean it up on exit."""
        staging = self._parent() / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            self._files.delete(staging._location, True)

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        with preferred_settings(
            df.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}
        ):
            df.write.partitionBy(*partition_by).parquet(self.path)

    def _move_to(self, target: Folder) -> None:
        self._files.mkdirs(target._parent()._location)
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(
                f"Could not publish {target.path}; is another job writing there?"
            )
        target._made_here = True

    def _publish_bytes(self, content: bytes) -> None:
        with self._staging() as staging:
            staging._write_bytes(content)
            staging._move_to(self)

    def _write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _read_bytes(self) -> bytes:
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir() or ""
    path = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not path:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="glyphmeans-")
    checkpoint_folder = Folder(spark, path)
    if not f"{current_checkpoint_dir}/".startswith(f"{checkpoint_folder.uri()}/"):
        sc.setCheckpointDir(path)
    return checkpoint_folder


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives cache eviction and executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def prepare_job_folder(
    spark: SparkSession,
    output: str | None,
    job: str,
    inputs: Sequence[str] = (),
    **settings: Any,
) -> Folder:
    """Return the job's output folder: ``output``, or a new one under the checkpoint folder.

    A manifest records the job, inputs and settings on first use. Runs that do not match it are
    rejected, so resuming never mixes results or returns stale ones.
    """
    if output is None:
        folder = get_checkpoint_folder(spark) / f"{job}-{uuid.uuid4().hex}"
    else:
        folder = Folder(spark, output)
    fingerprints = [Folder(spark, path).fingerprint() for path in inputs]
    folder.claim({"job": job, "inputs": fingerprints, "settings": settings})
    log.info("%s saves its results in %s", job, folder.path)
    return folder


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _to_parquet_bytes(table: pa.Table) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    return buffer.getvalue().to_pybytes()
