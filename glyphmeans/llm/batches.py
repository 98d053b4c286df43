"""Helpers for running NumPy on size-bounded slices of Arrow batches.

Sequences of strings or lists are represented as one flat array plus *offsets*: item ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns (Arrow, NumPy or plain lists)."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batch slices containing about ``limit`` bytes of ``column``."""
    return map_partitions(
        df, lambda batches: map(kernel, slice_batches(batches, column, limit)), schema
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object together with its class, since executors may lack this package."""

    class PickleByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(PickleByValue())


def slice_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches evenly into slices of about ``limit`` bytes or list elements of ``column``.

    Each slice has at least one row, even if that row exceeds the limit.
    """
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy() + 64)
        split_points = np.linspace(
            0, offsets[-1], ceil(offsets[-1] / (1.1 * limit)) + 1
        )
        for start, stop in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        ):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into bytes and offsets. The input must not contain nulls."""
    large_binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into code points and offsets. The input must not contain nulls."""
    utf32_bytes = flatten_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists into elements and offsets. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def time_major_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute a time-major ordering for processing variable-length sequences in lockstep.

    Returns each element's sequence index and time step, plus the step offsets. Within a step,
    sequences are sorted by descending length, so those that remain active always form a prefix.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = lengths_to_offsets(n_active)
    return (
        longest_first[concat_ranges(np.zeros_like(n_active), n_active)],
        parent_indices(offsets),
        offsets,
    )
