"""Exact substring deduplication with difference-cover suffix arrays.

A *window* is the first ``length`` bytes of a suffix. Only suffixes with equal windows need to be
adjacent, so the corpus suffix array is built in independent buckets. Suffixes are bucketed by
their window's *anchor* (minimizer), the minimum hash over the window's fixed-size substrings.
Consecutive suffixes usually share an anchor and are shuffled as one text *fragment*; text for
single-suffix buckets is never shuffled. Each task sorts its buckets with the difference-cover
algorithm and compares adjacent prefixes byte by byte, so hashes only affect partitioning.

Skewed buckets are salted. Each sub-bucket then emits one copy of every distinct window, and these
are repartitioned by longer anchors, and finally by the whole window.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from glyphmeans.llm.batches import (
    Batches,
    as_binary,
    as_lists,
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    map_partitions,
    map_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
)
from glyphmeans.llm.corpus import DOC_KEY_SCHEMA, evaluate_once, select_keyed_texts
from glyphmeans.llm.suffix_array import difference_cover_sort
from glyphmeans.llm.words import GOLDEN_RATIO_64
from glyphmeans.sources.scratch import ScratchScope, materialise

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

# Hashing and sorting are fastest on blocks that roughly fit in the CPU cache.
_CACHE_BLOCK_BYTES = 96 << 10
_COMPARE_BATCH_BYTES = 512 << 10
_PIECE_BYTES = 128 << 10


def remove_repeats(
    docs: DataFrame, length: int = 400, bucket_fragments: int = 1024
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Text is processed as UTF-8, with null treated as empty. All occurrences are removed, including
    overlapping ones and those within a single document; matches never span document boundaries.
    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (end-exclusive),
    the ``kept`` bytes, and their decoded ``text``, in which a truncated character becomes U+FFFD.
    Duplicate rows count as repeats of each other, ids may be null, and other columns are ignored.
    ``bucket_fragments`` is the size threshold for salting a bucket; it does not affect the result.
    """
    if length < 1 or bucket_fragments < 4:
        raise ValueError("length must be at least 1, and bucket_fragments at least 4")
    texts_df = select_keyed_texts(docs).select(
        "doc", col("text").cast("binary").alias("data")
    )
    # Split long texts into overlapping chunks so that each window falls in exactly one chunk.
    start = explode(sequence(lit(0), octet_length("data"), lit(_PIECE_BYTES)))
    chunk = substring("data", col("start") + 1, _PIECE_BYTES + length - 1).alias("data")
    chunks_df = texts_df.withColumn("start", start).select(
        "doc", col("start").cast("bigint"), chunk
    )
    result_dfs = []
    with ScratchScope() as scratch:
        for anchor in chain([(length + 3) // 4, length - length // 12], repeat(length)):
            result_dfs.append(
                _sort_buckets(chunks_df, length, anchor, bucket_fragments, scratch)
            )
            chunks_df = result_dfs[-1].filter(col("data").isNotNull()).drop("end")
            if chunks_df.isEmpty():
                break
        repeats_df = reduce(DataFrame.union, result_dfs).filter(col("data").isNull())
        spans_df = materialise(
            repeats_df.groupBy("doc").agg(
                collect_set(struct("start", "end")).alias("spans")
            )
        )
    schema = f"doc_id bigint, n_bytes bigint, spans {_SPANS_SCHEMA}, kept binary"
    deduped_df = map_slices(
        texts_df.join(spans_df, "doc", "left"), _remove_spans, schema, "data"
    )
    return deduped_df.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _sort_buckets(
    chunks_df: DataFrame,
    length: int,
    anchor: int,
    bucket_fragments: int,
    scratch: ScratchScope,
) -> DataFrame:
    """Return repeated spans (null ``data``) and chunks needing another pass (non-null ``data``)."""
    runs_df = scratch.save(
        map_partitions(
            chunks_df.filter(octet_length("data") >= length),
            partial(_find_anchor_runs, length, anchor),
            f"{DOC_KEY_SCHEMA}, start bigint, key bigint, at int, size int, anchors int",
        )
    )
    buckets_df = scratch.save(
        runs_df.groupBy("key")
        .agg(
            F.sum("anchors").alias("anchors"),
            ceil(count("*") / bucket_fragments).alias("parts"),
        )
        .filter(col("anchors") > 1)
        .drop("anchors")
    )
    runs_by_chunk = runs_df.join(buckets_df, "key").groupBy("doc", "start")
    candidates_df = runs_by_chunk.agg(
        collect_set(struct("key", "parts", "at", "size")).alias("runs")
    )

    def build_fragment(data: Column, run: Column) -> Column:
        return struct(
            run["key"].alias("key"),
            (run["parts"] > 1).alias("crowded"),
            pmod(xxhash64("doc", "start", run["at"]), run["parts"]).alias("salt"),
            (col("start") + run["at"]).alias("start"),
            substring(data, run["at"] + 1, run["size"]).alias("data"),
        )

    fragments = evaluate_once(
        col("data"),
        lambda data: transform("runs", lambda run: build_fragment(data, run)),
    )
    fragments_df = chunks_df.join(candidates_df, ["doc", "start"]).select(
        "doc", inline(fragments)
    )
    result_df = scratch.save(
        map_partitions(
            fragments_df.repartition("key", "salt").sortWithinPartitions("key"),
            partial(_search_buckets, length),
            f"{DOC_KEY_SCHEMA}, start bigint, end bigint, data binary",
        )
    )
    scratch.drop(runs_df, buckets_df)
    return result_df


def _find_anchor_runs(length: int, anchor: int, batches: Batches) -> Iterator[list]:
    """Yield the hash, byte range and anchor count of each run of windows sharing an anchor."""
    hashes_per_window = length - anchor + 1
    powers = inverse_powers = np.empty(0, np.uint64)
    for batch in slice_batches(batches, "data", _CACHE_BLOCK_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        if len(powers) < len(data):
            powers = np.cumprod(np.full(len(data), GOLDEN_RATIO_64))
            inverse_powers = np.cumprod(
                np.full(len(data), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * inverse_powers[: len(data)], out=prefix_sums[1:])
        hashes = (
            (prefix_sums[anchor:] - prefix_sums[:-anchor])
            * powers[anchor - 1 : len(data)]
            * GOLDEN_RATIO_64
        )
        # Pack the position into the low 32 bits so that ties go to the leftmost substring.
        packed = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed, hashes_per_window)

        chunk_stops = offsets[1:] - length + 1
        is_boundary = np.append(run_start_mask(minimizers), True)
        is_boundary[offsets[:-1]] = is_boundary[chunk_stops] = True
        bounds = np.flatnonzero(is_boundary)
        chunk_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_chunk = bounds[:-1] < chunk_stops[chunk_idx]
        start = bounds[:-1][in_chunk]
        stop = bounds[1:][in_chunk]
        chunk_idx = chunk_idx[in_chunk]
        key = hashes[minimizers[start].astype(np.uint32)].view(np.int64)
        pos = start - offsets[chunk_idx]
        # Merge consecutive runs with the same anchor, which occur in periodic text.
        group_starts = np.flatnonzero(
            run_start_mask(key)
            | run_start_mask(chunk_idx)
            | run_start_mask(pos // hashes_per_window)
        )
        size = np.add.reduceat(stop - start, group_starts) + length - 1
        chunk_keys = (
            batch.select(["doc", "start"]).take(chunk_idx[group_starts]).columns
        )
        yield [
            *chunk_keys,
            key[group_starts],
            pos[group_starts],
            size,
            np.diff(group_starts, append=len(key)),
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _search_buckets(length: int, batches: Batches) -> Iterator[list]:
    """Find repeats a few buckets at a time. Only salted buckets may be split across batches."""
    block_bytes = max(_CACHE_BLOCK_BYTES, 16 * length)
    pending = []
    for batch in slice_batches(batches, "data", block_bytes):
        keys = batch["key"].to_numpy()
        n_ready = (
            len(keys)
            if batch["crowded"][-1].as_py()
            else np.searchsorted(keys, keys[-1])
        )
        if n_ready or (pending and pending[-1]["key"][-1].as_py() != keys[0]):
            yield from _find_repeated_windows(
                length, pa.concat_batches([*pending, batch.slice(0, n_ready)])
            )
            pending = []
        if n_ready < len(keys):
            pending.append(batch.slice(n_ready))
    if pending:
        yield from _find_repeated_windows(length, pa.concat_batches(pending))


def _find_repeated_windows(length: int, fragments: pa.RecordBatch) -> Iterator[list]:
    """Suffix-sort the distinct fragments and yield the spans of duplicate windows."""
    encoded = fragments["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    data, offsets = flatten_bytes(encoded.dictionary)
    parent_idx = parent_indices(offsets)
    suffixes = difference_cover_sort(data.astype(np.int64) + 1)
    windows = suffixes[
        (np.arange(length, len(data) + length) <= offsets[1:][parent_idx])[suffixes]
    ]
    group_starts = np.flatnonzero(_differs_from_previous(data, windows, length))
    window_counts = np.add.reduceat(
        np.bincount(codes)[parent_idx[windows]], group_starts
    )
    shift = fragments["start"].to_numpy() - offsets[codes]

    run_start, run_stop = _find_consecutive_runs(
        windows[
            np.repeat(window_counts > 1, np.diff(group_starts, append=len(windows)))
        ],
        parent_idx,
    )
    run_offsets = np.searchsorted(run_start, offsets)
    run_counts = np.diff(run_offsets)[codes]
    row = parent_indices(lengths_to_offsets(run_counts))
    run_idx = concat_ranges(run_offsets[codes], run_counts)
    start = run_start[run_idx] + shift[row]
    end = run_stop[run_idx] + shift[row] + length - 1
    yield [fragments["doc"].take(row), start, end, pa.nulls(len(row), pa.binary())]

    is_salted = fragments["crowded"].to_numpy(zero_copy_only=False)
    if is_salted.any():
        first_row = np.unique(codes, return_index=True)[1]
        distinct = np.minimum.reduceat(windows, group_starts)
        run_start, run_stop = _find_consecutive_runs(
            distinct[is_salted[first_row[parent_idx[distinct]]]], parent_idx
        )
        row = first_row[parent_idx[run_start]]
        size = run_stop - run_start + length - 1
        next_chunks = as_binary(
            data[concat_ranges(run_start, size)], lengths_to_offsets(size)
        )
        yield [
            fragments["doc"].take(row),
            run_start + shift[row],
            run_start + shift[row] + size,
            next_chunks,
        ]


def _differs_from_previous(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    windows = sliding_window_view(data, length)
    dtype = np.uint8 if length % 8 else np.uint64
    differs = np.ones(len(starts), bool)
    step = _COMPARE_BATCH_BYTES // length + 1
    for i in range(1, len(starts), step):
        block = windows[starts[i - 1 : i + step]].view(dtype)
        differs[i : i + step] = (block[1:] != block[:-1]).any(axis=1)
    return differs


def _find_consecutive_runs(
    positions: np.ndarray, parent_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of consecutive positions in a fragment."""
    positions = np.sort(positions)
    is_start = run_start_mask(positions - np.arange(len(positions))) | run_start_mask(
        parent_idx[positions]
    )
    return positions[is_start], positions[np.roll(is_start, -1)] + 1


def _remove_spans(batch: pa.RecordBatch) -> list:
    """Merge each document's overlapping or adjacent spans and remove the bytes they cover."""
    data, offsets = flatten_bytes(batch["data"])
    spans, span_offsets = flatten_lists(batch["spans"])
    row = parent_indices(span_offsets)
    start, end = (
        spans.field(name).to_numpy() + offsets[row] for name in ("start", "end")
    )
    order = np.argsort(start)
    start = start[order]
    end = np.maximum.accumulate(end[order])
    is_start = run_start_mask(row) | (start > np.roll(end, 1))
    start, end, row = start[is_start], end[np.roll(is_start, -1)], row[is_start]

    bounds = np.concatenate([[0], np.column_stack([start, end]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    merged = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    kept_bytes = as_binary(
        data[keep_mask], offsets - lengths_to_offsets(end - start)[span_offsets]
    )
    return [
        batch["doc"].field("doc_id"),
        np.diff(offsets),
        as_lists(merged, span_offsets),
        kept_bytes,
    ]
