"""Exactly-once ingestion of LIBSVM text files from a landing directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from glyphmeans.layout import ALL_DIGITS, DIGIT_IMAGES, VectorSpec
from glyphmeans.sources.folders import Folder, prepare_job_folder
from glyphmeans.sources.libsvm import SKIPPED, parse_lines, read_text_files, to_points
from glyphmeans.sources.store import (
    LOADED_DIR,
    POINTS_TABLE,
    QUARANTINE_TABLE,
    store_points,
)
from glyphmeans.streaming.feed import (
    DEFAULT_FILES_PER_BATCH,
    MicroBatchTable,
    SnapshotTable,
    start,
    build_stream_reader,
)

# Sentinel label used to count malformed lines.
NO_LABEL = -1

_COUNTS_SCHEMA = "split string, label int, n bigint, ink double"


def ingest_text_files(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    dims: int = DIGIT_IMAGES.dims,
    low: float = DIGIT_IMAGES.low,
    high: float = DIGIT_IMAGES.high,
    labels: Sequence[int] = ALL_DIGITS,
) -> DataFrame:
    """Ingest new files from the split directories of ``landing`` and return the running counts."""
    source = Folder(spark, landing)
    line_format = [dims, low, high, labels]
    folder = prepare_job_folder(
        spark, output, "ingest_text_files", landing=source.uri(), lines=line_format
    )
    lines = read_text_files(build_stream_reader(spark, files_per_batch), source)
    start_ingest_stream(
        lines, folder, None, VectorSpec(dims, low, high), labels
    ).awaitTermination()
    return read_counts(folder)


def start_ingest_stream(
    lines: DataFrame,
    folder: Folder,
    interval: str | None = None,
    spec: VectorSpec = DIGIT_IMAGES,
    labels: Sequence[int] = ALL_DIGITS,
) -> StreamingQuery:
    """Append valid lines to the points table, quarantine malformed ones, and count both."""
    loaded_table = MicroBatchTable(folder / LOADED_DIR)
    counts_table = SnapshotTable(folder / "counts")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = store_points(
            to_points(parse_lines(batch_df, spec, labels), spec), loaded_table[batch_id]
        )
        increments = stored_df.filter(col("status") != SKIPPED).select(
            "split",
            coalesce("label", lit(NO_LABEL)).alias("label"),
            lit(1).alias("n"),
            "ink",
        )
        grouped = increments.unionByName(read_counts(folder)).groupBy("split", "label")
        counts_table.publish(
            batch_id, grouped.agg(F.sum("n").alias("n"), F.sum("ink").alias("ink"))
        )

    return start(lines.writeStream.foreachBatch(ingest_batch), folder, interval)


def read_counts(folder: Folder) -> DataFrame:
    """Read the cumulative line count ``n`` and pixel sum ``ink`` per split and label."""
    return SnapshotTable(folder / "counts").latest().read(_COUNTS_SCHEMA)


def read_ingested(folder: Folder) -> DataFrame:
    """Read all valid ingested records as ``label``, ``features`` and ``split``."""
    return _read_all_batches(
        folder, POINTS_TABLE, "label int, features array<double>, split string"
    )


def read_quarantine(folder: Folder) -> DataFrame:
    """Read all quarantined lines with their source file and rejection reason."""
    return _read_all_batches(
        folder,
        QUARANTINE_TABLE,
        "split string, file string, line string, reason string",
    )


def _read_all_batches(folder: Folder, table: str, schema: str) -> DataFrame:
    return (folder / LOADED_DIR).read(schema, matching=f"batch=*/{table}")
