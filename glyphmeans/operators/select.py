"""Filter input points and cache them for repeated passes."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    desc,
    explode,
    isnotnull,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from glyphmeans.functions.matrices import pack_batch
from glyphmeans.functions.vectors import is_valid, vector_status
from glyphmeans.layout import ClassSets, VectorSpec
from glyphmeans.session import SMALL_ARROW_BATCH_SETTINGS, preferred_settings

# Spark only estimates a cache's size every few batches. At the default 10,000 rows per batch,
# vectors can exhaust the heap before anything spills to disk.
_SMALL_CACHE_BATCH_SETTINGS = {"spark.sql.inMemoryColumnarStorage.batchSize": "256"}


def with_validation_status(points: DataFrame, spec: VectorSpec) -> DataFrame:
    """Add each vector's length ``n_dims`` and its ``status``: 'ok' or the failure reason."""
    return _materialise_vectors(points).withColumns(
        {"n_dims": array_size("features"), "status": vector_status("features", spec)}
    )


def filter_valid_points(points: DataFrame, spec: VectorSpec) -> DataFrame:
    """Return the points whose vector satisfies ``spec``."""
    return _materialise_vectors(points).filter(is_valid("features", spec))


def infer_vector_length(points: DataFrame) -> int | None:
    """Return the most frequent length of the non-empty vectors, preferring the smaller on ties."""
    lengths_df = points.groupBy(array_size("features").alias("n_dims")).count()
    top_row = (
        lengths_df.filter(col("n_dims") > 0).orderBy(desc("count"), "n_dims").first()
    )
    return top_row["n_dims"] if top_row else None


def filter_labels(points: DataFrame, labels: Iterable[int]) -> DataFrame:
    """Return the points with the given labels. The filter is pushed down to the Parquet scan."""
    return points.filter(col("label").isin(list(labels)))


def get_task_label_union(tasks: ClassSets) -> list[int]:
    """Return the sorted labels used by at least one task."""
    return sorted(set().union(*tasks.values()))


def explode_by_task(points: DataFrame, tasks: ClassSets) -> DataFrame:
    """Return each point once per ``task`` that includes its label, so tasks share one scan."""
    names = [
        when(col("label").isin(list(labels)), name) for name, labels in tasks.items()
    ]
    filtered_df = filter_labels(points, get_task_label_union(tasks))
    return filtered_df.withColumn("task", explode(array(names))).filter(
        isnotnull("task")
    )


def drop_label(points: DataFrame) -> DataFrame:
    """Drop the label column so that it cannot leak into a fit."""
    return points.drop("label")


def is_packed(points: DataFrame) -> bool:
    """Return whether the features are stored as packed binary rather than arrays."""
    return isinstance(points.schema["features"].dataType, BinaryType)


def packed(points: DataFrame) -> DataFrame:
    """Losslessly pack the features, which must be valid or null, into a binary column."""
    features_idx = points.columns.index("features")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                features_idx, "features", pack_batch(batch["features"])
            )

    fields = list(points.schema)
    fields[features_idx] = StructField("features", BinaryType())
    return points.mapInArrow(pack_partition, StructType(fields))


@contextmanager
def cached(points: DataFrame) -> Iterator[DataFrame]:
    """Persist the points, with packed features, in memory or on disk until the context exits.

    Partitions on a lost executor are recomputed from the source. Points derived from a
    ``cached`` DataFrame are passed through unchanged, so operators can be nested freely.
    """
    if is_packed(points):
        yield points
        return
    with preferred_settings(points.sparkSession, _SMALL_CACHE_BATCH_SETTINGS):
        cached_df = packed(points).persist()
    try:
        # Any action in the block may populate the cache, using the settings active at that time.
        with preferred_settings(points.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
            yield cached_df
    finally:
        cached_df.unpersist()


def _materialise_vectors(points: DataFrame) -> DataFrame:
    """Copy each vector out of its Parquet column into a flat array, leaving values unchanged.

    Validating and using a vector reads it four times, which is a third faster after one copy.
    Exploding a single-element array stops Spark from repeating the copy in each condition.
    """
    return points.withColumn("features", explode(array(concat("features"))))
