"""Streaming k-means that updates the centres one day at a time.

Each day's scans are assigned to the centres as of the start of that day. Each centre is then
updated to the mean of all scans ever assigned to it, computed from running sums without rereading
earlier scans. ``centres/day=<date>/batch=<id>`` stores a day's result as of a given batch.

Scans are first staged in ``scans``, packed and partitioned by day, and the whole backlog is staged
before any day is processed. Staged scans are reread only when late data arrives for a day that
later days depend on; those days are then recomputed, so results are independent of arrival order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from glyphmeans.functions.matrices import to_lists, to_matrix
from glyphmeans.functions.vectors import sparse_sum
from glyphmeans.layout import DIGIT_IMAGES
from glyphmeans.operators.kmeans import update_centres
from glyphmeans.operators.model import Model
from glyphmeans.operators.moments import Moments, measure
from glyphmeans.operators.select import packed, filter_valid_points
from glyphmeans.plans.inputs import get_centres_path, load_given_model
from glyphmeans.session import SMALL_ARROW_BATCH_SETTINGS, preferred_settings
from glyphmeans.sources.folders import Folder
from glyphmeans.streaming.feed import (
    MicroBatchTable,
    prepare_stream_folder,
    deduplicate_scans,
    drain_batch,
    read_scans,
    start,
    to_utc_date,
)

_DAILY_CENTRES_SCHEMA = "day date, batch bigint, cluster int, centre array<double>, n bigint, n_total bigint"
_NO_BATCH_ID = -1


def stream_kmeans_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    task: str = "ten",
    k: int = 10,
    centres: str | None = None,
) -> DataFrame:
    """Update the supplied centres by UTC arrival date and return a daily summary per centre."""
    static_inputs = [get_centres_path(data_dir, centres)]
    folder = prepare_stream_folder(
        spark, data_dir, output, "stream_kmeans_update", static_inputs, task=task, k=k
    )
    model = load_given_model(spark, data_dir, task, k, centres)
    if model.sets:
        start_training_stream(
            read_scans(spark, data_dir), model, folder
        ).awaitTermination()
    return read_daily_centres(folder).select(
        "day", "cluster", "n", "n_total", sparse_sum("centre").alias("ink")
    )


def start_training_stream(
    scans: DataFrame, initial: Model, folder: Folder, interval: str | None = None
) -> StreamingQuery:
    """Train on a stream of scans, starting from a model with exactly one set of centres.

    Blocks until the backlog is processed. If ``interval`` is set, the stream then keeps running.
    """
    if len(initial.sets) != 1:
        raise ValueError("Learning starts from exactly one set of centres")
    valid_scans = filter_valid_points(scans, DIGIT_IMAGES).select(
        "scan_id", "features", to_utc_date("received_at").alias("day")
    )
    writer = deduplicate_scans(packed(valid_scans)).writeStream
    trainer = _StreamingKMeansTrainer(initial, folder)
    backlog_query = start(writer.foreachBatch(trainer.store), folder)
    backlog_query.awaitTermination()
    with preferred_settings(folder.spark, SMALL_ARROW_BATCH_SETTINGS):
        trainer.apply_stored()
    return (
        start(writer.foreachBatch(trainer.learn), folder, interval)
        if interval
        else backlog_query
    )


def read_daily_centres(folder: Folder) -> DataFrame:
    """Read each end-of-day ``centre`` with its daily ``n`` and cumulative ``n_total`` scans."""
    return (
        (folder / "centres")
        .read(_DAILY_CENTRES_SCHEMA)
        .withColumn("last_batch", F.max("batch").over(Window.partitionBy("day")))
        .filter(col("batch") == col("last_batch"))
        .drop("batch", "last_batch")
    )


class _StreamingKMeansTrainer:
    """Incremental trainer that persists all state in its folder, so every step is idempotent."""

    def __init__(self, initial: Model, folder: Folder):
        self.initial = initial
        self.folder = folder
        self.scans = MicroBatchTable(folder / "scans")
        self._batches_of_day: dict[str, list[int]] = defaultdict(list)
        self._listed_up_to = _NO_BATCH_ID

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)
        self.apply_stored()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch of scans, partitioned by day."""
        if self.scans[batch_id].exists():
            drain_batch(batch_df)
        else:
            self.scans[batch_id].write_once(batch_df, partition_by=["day"])

    def apply_stored(self) -> None:
        """Apply the staged scans in date order, with one pass per stale day."""
        for batch_id in self.scans.ids():
            if batch_id > self._listed_up_to:
                for day in self.scans[batch_id].partitions("day"):
                    self._batches_of_day[day].append(batch_id)
                self._listed_up_to = batch_id
        previous_day = None
        previous_day_batch_id = _NO_BATCH_ID
        for day, batch_ids in sorted(self._batches_of_day.items()):
            saved_batch_id = max(self._outcomes(day).ids(), default=_NO_BATCH_ID)
            target_batch_id = max(previous_day_batch_id, batch_ids[-1])
            if saved_batch_id < target_batch_id:
                start_moments = running_moments = (
                    self._saved(previous_day) if previous_day else self._nothing()
                )
                if saved_batch_id >= previous_day_batch_id:
                    # The start-of-day state is unchanged, so only the new scans need to be added.
                    running_moments = self._saved(day) or start_moments
                    batch_ids = [
                        batch_id for batch_id in batch_ids if batch_id > saved_batch_id
                    ]
                end_moments = running_moments + self._assign(
                    day, batch_ids, start_moments
                )
                self._outcomes(day)[target_batch_id].write_small(
                    self._outcome(start_moments, end_moments)
                )
            previous_day = day
            previous_day_batch_id = target_batch_id

    def _outcomes(self, day: str) -> MicroBatchTable:
        return MicroBatchTable(self.folder / f"centres/day={day}")

    def _saved(self, day: str) -> Moments | None:
        latest = self._outcomes(day).latest()
        if not latest.exists():
            return None
        return Moments(to_matrix(latest.read_small()["moments"].combine_chunks()))

    def _nothing(self) -> Moments:
        (centres,) = self.initial.sets.values()
        return Moments.empty(*centres.vectors.shape)

    def _model(self, moments: Moments) -> Model:
        ((key, centres),) = self.initial.sets.items()
        return self.initial.with_sets({key: update_centres(centres, moments)})

    def _assign(
        self, day: str, batch_ids: Sequence[int], start_moments: Moments
    ) -> Moments:
        joined_ids = ",".join(map(str, batch_ids))
        scans = self.scans.folder.read(
            "features binary", f"batch={{{joined_ids}}}/day={day}"
        )
        (new_moments,) = measure(scans, self._model(start_moments)).moments.values()
        return new_moments

    def _outcome(self, start_moments: Moments, end_moments: Moments) -> pa.Table:
        return (
            self._model(end_moments)
            .to_table()
            .append_column("n", pa.array(end_moments.counts - start_moments.counts))
            .append_column("n_total", pa.array(end_moments.counts))
            .append_column("moments", to_lists(end_moments.totals))
        )
