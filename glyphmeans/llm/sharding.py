"""Size-balanced sharding with sample-based range partitioning.

Each record's key is a hash of its text followed by a hash of its id. Keys are sampled in
proportion to record size, and the sample quantiles split the key space into ranges. Exact range
sizes are then computed, and oversized ranges are resampled and split again. A shard is a run of
consecutive ranges. Only samples and range totals are collected to the driver; their number
depends on the shard count rather than the data volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from glyphmeans.llm.batches import run_start_mask, lengths_to_offsets
from glyphmeans.llm.corpus import text_or_empty
from glyphmeans.sources.folders import Folder
from glyphmeans.sources.scratch import ScratchScope

RECORD_OVERHEAD = 16
MAX_SHARDS = 50_000

_ID_BITS = 24
_RANGES_PER_SHARD = 8
_MAX_PARTS = 32
_SAMPLES_PER_PART = 8


@dataclass(frozen=True)
class _KeyRanges:
    """Sorted non-empty key ranges, with the min key, max key, byte size and row count of each."""

    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    rows: np.ndarray


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.005,
    carried: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Assign rows to shards of approximately equal byte size.

    Returns ``row`` (the ``carried`` columns), ``size``, ``shard``, and ``slot``, a contiguous
    zero-based row index within the shard. A row's size is the UTF-8 byte length of its text (zero
    if null) plus ``RECORD_OVERHEAD``. Identical texts share a shard unless their total size exceeds
    the target shard size, in which case they are distributed by id. A shard deviates from the
    target by at most the fraction ``tolerance``, or by the largest row or unsplit group of
    identical texts. Null ids are treated as equal, and rows with the same id and text get adjacent
    slots. Input partitioning does not affect the result.
    """
    return _assign_shard_slots(docs, n_shards, tolerance, carried).select(
        "row", "size", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, n_shards: int, output_path: str, tolerance: float = 0.005
) -> None:
    """Write the ``assign_shards`` result to a new folder ``output_path``, partitioned by shard."""
    folder = Folder(docs.sparkSession, output_path)
    if folder.exists():
        raise FileExistsError(f"{output_path} exists; choose a new folder")
    sharded_df = _assign_shard_slots(
        docs, n_shards, tolerance, ["*"], neighbours_together=True
    )
    folder.write_once(
        sharded_df.select("row", "size", "shard", "slot").sortWithinPartitions(
            "shard", "slot"
        ),
        ["shard"],
    )


def _assign_shard_slots(
    docs: DataFrame,
    n_shards: int,
    tolerance: float,
    carried: Sequence[Column | str],
    neighbours_together: bool = False,
) -> DataFrame:
    if not 1 <= n_shards <= MAX_SHARDS or tolerance <= 0:
        raise ValueError(
            f"shards must be from 1 to {MAX_SHARDS}, and tolerance above 0"
        )
    key_prefix = shiftleft(
        shiftrightunsigned(xxhash64(text_or_empty()), _ID_BITS + 2), _ID_BITS
    )
    records_df = docs.select(
        struct(*carried).alias("row"),
        (key_prefix + pmod(xxhash64("doc_id"), lit(1 << _ID_BITS))).alias("key"),
        (octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        xxhash64("doc_id", "text").alias("tie"),
    )
    with ScratchScope() as scratch:
        ranges = _split_key_ranges(
            scratch.save(records_df.select("key", "size")), n_shards, tolerance
        )

    byte_offsets = lengths_to_offsets(ranges.size)
    row_offsets = lengths_to_offsets(ranges.rows)[:-1]
    midpoints = (byte_offsets[:-1] + ranges.size / 2) / max(byte_offsets[-1], 1)
    shard_ids = (midpoints * n_shards).astype(np.int64)
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    records_df = records_df.withColumns(
        {
            "range": _lookup_by_range(ranges.low, np.arange(len(shard_ids))),
            "shard": _lookup_by_range(ranges.low, shard_ids).cast("int"),
            "first_slot": _lookup_by_range(ranges.low, first_slot),
        }
    )
    if neighbours_together:
        records_df = records_df.repartitionByRange("range")
    window = Window.partitionBy("range").orderBy("key", "tie")
    return records_df.withColumn(
        "slot", col("first_slot") + row_number().over(window) - 1
    )


def _split_key_ranges(
    records_df: DataFrame, n_shards: int, tolerance: float
) -> _KeyRanges:
    """Iteratively split oversized key ranges, with a tighter size limit at shard boundaries."""
    ranges = _compute_range_stats(records_df, np.zeros(1, np.int64))
    target_size = ranges.size.sum() / n_shards
    hot_hashes = np.empty(0, np.int64)
    while len(ranges.low):
        text_hashes = ranges.low >> _ID_BITS
        is_single_text = text_hashes == ranges.high >> _ID_BITS
        hot_hashes = np.union1d(
            hot_hashes, text_hashes[is_single_text & (ranges.size > target_size)]
        )
        can_split = ~is_single_text | (
            np.isin(text_hashes, hot_hashes) & (ranges.low < ranges.high)
        )
        on_boundary = (
            np.diff(
                np.minimum(lengths_to_offsets(ranges.size) // target_size, n_shards - 1)
            )
            > 0
        )
        size_limit = target_size * np.where(
            on_boundary, tolerance, 4 / _RANGES_PER_SHARD
        )
        needs_split = can_split & (ranges.size > size_limit)
        if not needs_split.any():
            break
        max_parts = np.maximum(
            _MAX_PARTS, _RANGES_PER_SHARD * ranges.size / target_size
        )
        n_parts = (
            np.ceil(np.minimum(4 * ranges.size / size_limit, max_parts)).astype(
                np.int64
            )
            * needs_split
        )
        ranges = _compute_range_stats(
            records_df,
            np.union1d(ranges.low, _find_split_keys(records_df, ranges, n_parts)),
        )
    return ranges


def _find_split_keys(
    records_df: DataFrame, ranges: _KeyRanges, n_parts: np.ndarray
) -> np.ndarray:
    """Return keys that split each range into roughly ``n_parts`` subranges of equal byte size."""
    stride = np.where(
        n_parts, ranges.size // np.maximum(n_parts * _SAMPLES_PER_PART, 1) + 1, 0
    )
    sample_hash = pmod(xxhash64("key", "stride"), greatest("stride", lit(1)))
    sample = (
        records_df.withColumn("stride", _lookup_by_range(ranges.low, stride))
        .filter((col("stride") > 0) & (sample_hash < col("size")))
        .groupBy("key")
        .agg(F.sum(greatest("size", "stride")).alias("weight"))
        .toArrow()
        .sort_by("key")
    )
    keys = sample["key"].to_numpy()
    cum_weights = lengths_to_offsets(sample["weight"].to_numpy())
    split_keys = []
    for i in np.flatnonzero(n_parts):
        low, high = ranges.low[i], ranges.high[i]
        start, stop = cum_weights[np.searchsorted(keys, [low, high + 1])]
        quantiles = np.linspace(
            start, stop, n_parts[i] if stop > start else 0, endpoint=False
        )
        # Always split at the max key to guarantee progress even with an unrepresentative sample.
        bounds = np.append(
            keys[np.searchsorted(cum_weights, quantiles, "right") - 1], high
        )
        if low >> _ID_BITS != high >> _ID_BITS:
            text_hashes = bounds >> _ID_BITS
            # Isolate any text that spans multiple quantiles in its own range.
            bounds = (
                np.append(text_hashes, text_hashes[~run_start_mask(text_hashes)] + 1)
                << _ID_BITS
            )
        split_keys.append(bounds)
    return np.concatenate(split_keys)


def _compute_range_stats(records_df: DataFrame, starts: np.ndarray) -> _KeyRanges:
    stats = (
        records_df.groupBy(_lookup_by_range(starts, starts).alias("start"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
        .toArrow()
        .sort_by("start")
    )
    return _KeyRanges(*(column.to_numpy() for column in stats.columns[1:]))


def _lookup_by_range(starts: np.ndarray, values: np.ndarray) -> Column:
    """Map the ``key`` column to the value of its enclosing range using binary search."""
    if len(values) <= 1:
        return lit(int(values.sum())).cast("bigint")

    @arrow_udf("bigint")
    def lookup_values(keys: pa.Array) -> pa.Array:
        return pa.array(values[np.searchsorted(starts, keys.to_numpy(), "right") - 1])

    return lookup_values("key")
