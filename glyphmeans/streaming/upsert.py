"""Streaming upserts into a merge-on-read table that keeps the latest scan of each image.

Rewriting the table for every batch would have a cost proportional to its size. Instead, ``base``
holds a snapshot as of some batch, later batches append their rows to ``changes``, and reads merge
the two. Once the change log exceeds a fixed fraction of the base size, both are compacted into a
new base, which bounds write amplification by a constant factor.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from glyphmeans.functions.checksums import checksums
from glyphmeans.layout import DIGIT_IMAGES
from glyphmeans.operators.select import filter_valid_points
from glyphmeans.sources.folders import Folder
from glyphmeans.sources.tables import read_table, get_table_path
from glyphmeans.streaming.feed import (
    MicroBatchTable,
    prepare_stream_folder,
    read_scans,
    start,
)

DEFAULT_COMPACTION_RATIO = 0.5

_VALUE_COLUMNS = (
    "scan_id",
    "scanned_at",
    "label",
    "writer_id",
    "features",
    "ink",
    "moment",
)
_TABLE_SCHEMA = (
    "image_id bigint, scan_id bigint, scanned_at timestamp, label int, writer_id bigint, "
    "features array<double>, ink double, moment double"
)
_NO_BATCH_ID = -1


def stream_upsert_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert scans into a copy of the training images and return the result with checksums."""
    train_path = get_table_path(data_dir, "digits_train")
    folder = prepare_stream_folder(
        spark, data_dir, output, "stream_upsert_points", [train_path]
    )
    create_table(read_table(spark, data_dir, "digits_train"), folder)
    start_upsert_stream(read_scans(spark, data_dir), folder).awaitTermination()
    return read_images(folder).select("image_id", "scan_id", "label", "ink", "moment")


def create_table(images: DataFrame, folder: Folder) -> None:
    """Create the table from the valid rows of ``images`` if it does not already exist."""
    base_snapshots = MicroBatchTable(folder / "base")
    if not base_snapshots.ids():
        initial_df = images.withColumns(
            {
                "scan_id": lit(None).cast("bigint"),
                "scanned_at": lit(None).cast("timestamp"),
            }
        )
        base_snapshots[_NO_BATCH_ID].write_once(_to_table_schema(initial_df))


def start_upsert_stream(
    scans: DataFrame,
    folder: Folder,
    interval: str | None = None,
    change_share: float = DEFAULT_COMPACTION_RATIO,
) -> StreamingQuery:
    """Append each micro-batch's valid scans to the change log, with no state, sort or shuffle.

    A run deletes the data it wrote once two newer bases exist, giving readers time to finish.
    """
    base_snapshots = MicroBatchTable(folder / "base")
    active_folders: list[Folder] = []
    superseded_folders: list[Folder] = []

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal active_folders, superseded_folders
        base_batch_id = max(base_snapshots.ids())
        if batch_id <= base_batch_id:
            return
        change_log = _get_change_log(folder, base_batch_id)
        active_folders.append(change_log[batch_id])
        active_folders[-1].write_once(batch_df)
        if (
            change_log.folder.size()
            > change_share * base_snapshots[base_batch_id].size()
        ):
            new_base = base_snapshots[batch_id]
            new_base.write_once(read_images(folder))
            for expired_folder in superseded_folders:
                expired_folder.retire()
            active_folders, superseded_folders = [new_base], active_folders

    return start(
        _to_table_schema(scans).writeStream.foreachBatch(upsert_batch), folder, interval
    )


def read_images(folder: Folder) -> DataFrame:
    """Merge the base with the change log and return the latest row for each ``image_id``.

    The latest rows are selected using only ids and timestamps, before their vectors are read.
    """
    base_snapshots = MicroBatchTable(folder / "base")
    base_batch_id = max(base_snapshots.ids())
    base_df = base_snapshots[base_batch_id].read(_TABLE_SCHEMA)
    changes_df = _get_change_log(folder, base_batch_id).folder.read(_TABLE_SCHEMA)
    if not changes_df.inputFiles():
        return base_df
    row_location = struct("_metadata.file_path", "_metadata.row_index").alias("place")
    changes_df = changes_df.select(*base_df.columns, row_location)
    latest_changes = changes_df.groupBy(col("image_id").alias("changed_id")).agg(
        F.max(struct(_version_key().alias("version"), "place")).alias("newest")
    )
    same_image = col("image_id") == col("changed_id")
    is_newer = col("newest.version") > _version_key()
    unchanged_df = base_df.join(latest_changes, same_image & is_newer, "left_anti")
    upsert_keys = latest_changes.join(
        base_df.filter(isnotnull("scan_id")), same_image & ~is_newer, "left_anti"
    )
    upserts_df = changes_df.join(
        upsert_keys, col("place") == col("newest.place"), "left_semi"
    )
    return unchanged_df.unionByName(upserts_df.drop("place"))


def _get_change_log(folder: Folder, base_batch_id: int) -> MicroBatchTable:
    return MicroBatchTable(folder / f"changes/since={base_batch_id}")


def _version_key() -> Column:
    """Return the version sort key. Nulls sort first, so any scan supersedes an initial row."""
    return struct("scanned_at", "scan_id")


def _to_table_schema(df: DataFrame) -> DataFrame:
    valid_df = filter_valid_points(df, DIGIT_IMAGES)
    return valid_df.withColumns(checksums("features")).select(
        "image_id", *_VALUE_COLUMNS
    )
