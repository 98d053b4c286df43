"""Streaming source for scans and utilities shared by all streaming jobs."""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from glyphmeans.session import SMALL_ARROW_BATCH_SETTINGS, is_local, preferred_settings
from glyphmeans.sources.folders import Folder, prepare_job_folder
from glyphmeans.sources.tables import SCHEMAS, get_table_path

# Cap the micro-batch size so that a failure does not force the whole backlog to be reprocessed.
DEFAULT_FILES_PER_BATCH = 10_000

# Deduplication state (scan ids) never expires, so store it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Retain recent snapshots, since concurrent readers may still be using superseded ones.
SNAPSHOTS_KEPT = 20

_SECONDS_PER_DAY = 24 * 60 * 60


def build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Build a file stream reader that does not skip files with old modification times."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_scans(
    spark: SparkSession, data_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Read ``digit_scans`` as a stream from a Parquet directory or a single file."""
    path = get_table_path(data_dir, "digit_scans")
    if Folder(spark, path).is_file():
        # The file source only accepts a single file when it is given as a glob pattern.
        path = get_table_path(data_dir, "{digit_scans}")
    return (
        build_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["digit_scans"])
        .parquet(path)
    )


def prepare_stream_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    job_name: str,
    static_inputs: Sequence[str] = (),
    **settings: Any,
) -> Folder:
    """Prepare the job folder for a scan stream. The feed may grow; static inputs may not."""
    feed_uri = Folder(spark, data_dir).uri()
    return prepare_job_folder(
        spark, output, job_name, static_inputs, feed=feed_uri, **settings
    )


def deduplicate_scans(scans: DataFrame) -> DataFrame:
    """Deduplicate by ``scan_id``. No watermark is used, as duplicates can arrive arbitrarily late.

    This step shuffles the stream, so select only the required columns first. Before the shuffle,
    each task drops duplicates seen in the current or previous Arrow batch, so that a hot key
    cannot overload one reducer.
    """

    def deduplicate_locally(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_ids = np.empty(0, np.int64)
        for batch in batches:
            ids, first_indices = np.unique(
                batch["scan_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices[~np.isin(ids, previous_ids)])
            previous_ids = ids

    return scans.mapInArrow(deduplicate_locally, scans.schema).dropDuplicates(
        ["scan_id"]
    )


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def start(
    writer: DataStreamWriter, folder: Folder, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query that checkpoints to ``folder``.

    With a trigger ``interval`` such as '1 minute' the query runs indefinitely; otherwise it stops
    after processing all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", (folder / "progress").path
    )
    spark = folder.spark
    settings = _ROCKSDB_STATE_SETTINGS | SMALL_ARROW_BATCH_SETTINGS
    if is_local(spark):
        # State partitions are never coalesced, and each adds file and thread overhead per batch.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with preferred_settings(spark, settings):
        return writer.start()


def drain_batch(batch_df: DataFrame) -> None:
    """Send a replayed, already written batch to the noop sink so that its state is recommitted."""
    batch_df.write.format("noop").mode("append").save()


class MicroBatchTable:
    """A table with one ``batch=<id>`` partition per micro-batch.

    Each partition is written atomically and only once, so replays after a restart are idempotent.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def __getitem__(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def ids(self) -> list[int]:
        """Return the ids of the written batches in ascending order."""
        return sorted(map(int, self.folder.partitions("batch")))

    def latest(self) -> Folder:
        """Return the latest batch folder, for tables where each batch replaces the previous one."""
        return self[max(self.ids(), default=0)]


class SnapshotTable(MicroBatchTable):
    """A small table with a full snapshot per batch. Each run expires only its own old snapshots."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._published: deque[Folder] = deque()

    def publish(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the latest snapshot, unless one already exists for this batch."""
        self._published.append(self[batch_id])
        self._published[-1].write_once(df)
        if len(self._published) > SNAPSHOTS_KEPT:
            self._published.popleft().retire()
