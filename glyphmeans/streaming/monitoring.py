"""Monitoring streams for the scan feed: cluster assignments, per-label statistics and daily drift.

Each stream counts a scan exactly once, even with duplicate or late delivery, and resumes after a
restart. ``start_`` functions start a query; ``stream_`` jobs process all available data and return
the result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    inline_outer,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from glyphmeans.functions.counts import share_within
from glyphmeans.functions.distances import membership_matrix
from glyphmeans.functions.matrices import iter_blocks
from glyphmeans.functions.vectors import STATUS_OK, sparse_sum, nnz, norm
from glyphmeans.layout import DIGIT_IMAGES
from glyphmeans.operators.assign import nearest_centres
from glyphmeans.operators.model import Model
from glyphmeans.operators.moments import moment_terms
from glyphmeans.operators.select import (
    packed,
    filter_valid_points,
    with_validation_status,
)
from glyphmeans.operators.sums import KeyedVectors, sum_vectors
from glyphmeans.plans.inputs import get_centres_path, load_given_model
from glyphmeans.sources.folders import Folder
from glyphmeans.streaming.feed import (
    SnapshotTable,
    prepare_stream_folder,
    deduplicate_scans,
    drain_batch,
    read_scans,
    start,
    to_utc_date,
)

_ASSIGNMENTS_SCHEMA = "scan_id bigint, image_id bigint, cluster int, sq_dist double"
_PROFILE_SCHEMA = (
    "label int, n_scans bigint, n_invalid bigint, mean_ink double, mean_nnz double"
)
_DRIFT_KEY_SCHEMA = "day date, cluster int"
_DRIFT_SCHEMA = f"{_DRIFT_KEY_SCHEMA}, n bigint, share double, mean_sq_dist double, centre_shift double"


def stream_assign(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    task: str = "ten",
    k: int = 10,
    centres: str | None = None,
) -> DataFrame:
    """Append every scan to ``assignments`` exactly once. Invalid scans get a null cluster."""
    folder = _folder(spark, data_dir, output, "stream_assign", task, k, centres)
    model = load_given_model(spark, data_dir, task, k, centres)
    start_assignment_stream(
        read_scans(spark, data_dir), model, folder
    ).awaitTermination()
    return read_assignments(folder)


def start_assignment_stream(
    scans: DataFrame, model: Model, folder: Folder, interval: str | None = None
) -> StreamingQuery:
    """Assign scans to clusters, deduplicating afterwards to avoid shuffling the vectors."""
    assigned_df = _nullify_invalid_vectors(scans).select(
        "*", inline_outer(nearest_centres(model))
    )
    deduplicated_df = deduplicate_scans(
        assigned_df.select("scan_id", "image_id", "cluster", "sq_dist")
    )
    table_path = (folder / "assignments").path
    return start(
        deduplicated_df.writeStream.format("parquet").option("path", table_path),
        folder,
        interval,
    )


def read_assignments(folder: Folder) -> DataFrame:
    """Read all processed scans with their cluster and squared distance to its centre."""
    return (folder / "assignments").read(_ASSIGNMENTS_SCHEMA)


def stream_class_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain per-label scan and invalid vector counts, mean pixel sum and mean nonzero count."""
    folder = prepare_stream_folder(spark, data_dir, output, "stream_class_profile")
    start_profile_stream(read_scans(spark, data_dir), folder).awaitTermination()
    return read_profile(folder)


def start_profile_stream(
    scans: DataFrame, folder: Folder, interval: str | None = None
) -> StreamingQuery:
    """Publish a full ``profile`` snapshot after each micro-batch."""
    scan_metrics = _nullify_invalid_vectors(scans).select(
        "scan_id",
        "label",
        sparse_sum("features").alias("ink"),
        nnz("features").alias("nnz"),
    )
    profile = (
        deduplicate_scans(scan_metrics)
        .groupBy("label")
        .agg(
            count("*").alias("n_scans"),
            count_if(isnull("ink")).alias("n_invalid"),
            avg("ink").alias("mean_ink"),
            avg("nnz").alias("mean_nnz"),
        )
    )
    snapshots = SnapshotTable(folder / "profile")

    def publish_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        if snapshots[batch_id].exists():
            drain_batch(batch_df)
        else:
            snapshots.publish(batch_id, batch_df)

    return start(
        profile.writeStream.outputMode("complete").foreachBatch(publish_snapshot),
        folder,
        interval,
    )


def read_profile(folder: Folder) -> DataFrame:
    """Read the latest snapshot of per-label statistics."""
    return SnapshotTable(folder / "profile").latest().read(_PROFILE_SCHEMA)


def stream_daily_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    task: str = "ten",
    k: int = 10,
    centres: str | None = None,
) -> DataFrame:
    """Compute drift metrics for each cluster by UTC scan date.

    A rising ``mean_sq_dist`` or ``centre_shift`` indicates that the centres need refitting.
    """
    folder = _folder(spark, data_dir, output, "stream_daily_drift", task, k, centres)
    model = load_given_model(spark, data_dir, task, k, centres)
    start_drift_stream(read_scans(spark, data_dir), model, folder).awaitTermination()
    return read_drift(folder)


def start_drift_stream(
    scans: DataFrame, model: Model, folder: Folder, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch's sums into ``drift``, so late scans update their event date."""
    valid_scans = filter_valid_points(
        scans.filter(isnotnull("scanned_at")), DIGIT_IMAGES
    ).select("scan_id", "features", to_utc_date("scanned_at").alias("day"))
    snapshots = SnapshotTable(folder / "drift")

    def publish_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        if snapshots[batch_id].exists():
            drain_batch(batch_df)
        else:
            previous_sums = snapshots.latest().read(
                f"{_DRIFT_KEY_SCHEMA}, total array<double>"
            )
            snapshots.publish(
                batch_id,
                _with_drift_metrics(
                    _aggregate_offset_moments(batch_df, model, previous_sums)
                ),
            )

    writer = deduplicate_scans(packed(valid_scans)).writeStream.foreachBatch(
        publish_snapshot
    )
    return start(writer, folder, interval)


def read_drift(folder: Folder) -> DataFrame:
    """Read the latest snapshot of drift metrics per day and cluster."""
    return SnapshotTable(folder / "drift").latest().read(_DRIFT_SCHEMA)


def _aggregate_offset_moments(
    scans: DataFrame, model: Model, previous_sums: DataFrame
) -> DataFrame:
    """Add the moments of the scan-to-centre offsets to ``previous_sums``, by day and cluster."""

    def compute_partial_sums(batch: pa.RecordBatch) -> KeyedVectors:
        for (day,), _, vectors in iter_blocks(*batch.columns):
            for key, centre_indices in model.place((), vectors).items():
                centres = model.sets[key]
                terms = np.column_stack(
                    moment_terms(vectors - centres.vectors[centre_indices])
                )
                totals = membership_matrix(centre_indices, len(centres)) @ terms
                for index in np.unique(centre_indices):
                    yield (day, centres.numbers[index]), totals[index]

    return sum_vectors(
        scans.select("features", "day"),
        compute_partial_sums,
        _DRIFT_KEY_SCHEMA,
        onto=previous_sums,
    )


def _with_drift_metrics(sums: DataFrame) -> DataFrame:
    total, n = col("total"), col("n")
    return sums.withColumn("n", total[0].cast("bigint")).withColumns(
        {
            "share": share_within("day"),
            "mean_sq_dist": total[1] / n,
            "centre_shift": norm(F.slice(total, 3, array_size(total))) / n,
        }
    )


def _nullify_invalid_vectors(scans: DataFrame) -> DataFrame:
    features_or_null = when(col("status") == STATUS_OK, col("features"))
    return with_validation_status(scans, DIGIT_IMAGES).withColumn(
        "features", features_or_null
    )


def _folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    job: str,
    task: str,
    k: int,
    centres: str | None,
) -> Folder:
    static_inputs = [get_centres_path(data_dir, centres)]
    return prepare_stream_folder(
        spark, data_dir, output, job, static_inputs, task=task, k=k
    )
