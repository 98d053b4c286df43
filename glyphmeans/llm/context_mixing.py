"""A byte-level language model using PAQ-style online context mixing of bit predictors.

Each predictor hashes one type of context and stores how often each bit followed it in the training
text. During scoring, the predictors' log-odds are combined with weights that are selected by a gate
and updated by gradient descent, and an adaptive probability map (APM) refines the result. Every
text starts from the same state, so its score is independent of the rest of the batch. Based on
Mahoney, "Adaptive weighing of context models for lossless data compression", 2005.

A *cell* is a (predictor context, next byte) pair. Training only needs cell counts, and each cell
provides the eight bit predictions for its byte. Its key packs a 54-bit context hash, the predictor
index and the byte, so sorting groups cells by context. The model is a table of all observed cells,
bucketed by key, and grows with the corpus.

Because text is repetitive, each batch builds and looks up cells only for its distinct *n-grams* (a
byte plus the longest fixed-order context before it) and for the bytes of its distinct words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmeans.llm.batches import (
    Batches,
    as_binary,
    as_lists,
    run_start_mask,
    flatten_bytes,
    time_major_order,
    map_partitions,
    map_slices,
    lengths_to_offsets,
    slice_batches,
)
from glyphmeans.llm.corpus import text_or_empty
from glyphmeans.llm.words import GOLDEN_RATIO_64, split_words

# Lengths in bytes of the fixed-order contexts. One extra predictor uses the current word.
ORDERS = (2, 4)
NUM_PREDICTORS = len(ORDERS) + 1

_HISTORY_BYTES = 8
_GRAM_SHIFT = np.uint64(8 * (_HISTORY_BYTES - 1 - max(ORDERS)))
_END_MARKER = "\n"
_CONTEXT_MASK = ~np.uint64(0x3FF)
_COUNTS_SCHEMA = "bucket bigint, cells binary, counts binary"
_COUNT_SLICE_BYTES = 4 << 20
_COUNTED_CELLS = 1 << 22
_PSEUDO_COUNT = 0.4
_LOG_ODDS_UNIT = 1 / 12

# The gate selects a weight set by word depth: the number of bytes read of the current word.
_GATE_DEPTH_RANGES = tuple(pairwise((0, 1, 3, 6, _HISTORY_BYTES)))
_INITIAL_WEIGHTS = (0.2, 0.45, 0.4)
_UPDATE_BYTES = 64
_MIXER_LEARNING_RATE = 0.002
_APM_LEARNING_RATE = 0.001
# Knots of the piecewise-linear APM, in log-odds.
_APM_KNOTS = (1, 3)
_MAX_LOG_ODDS = 15
# Small enough for the working arrays to fit in the CPU cache.
_LANES_PER_BATCH = 96
_CELLS_PER_BATCH = 1 << 14


class PredictionTable:
    """Lookup table from scrambled cell keys to eight packed log-odds, indexed by key prefix."""

    def __init__(self, predictions: pa.Table):
        keys = _scramble_keys(_unpack_64bit_values(predictions["cells"]))
        order = np.argsort(keys)
        # No cell has the maximum key, so it is a sentinel that terminates every search.
        keys = np.append(keys[order], ~np.uint64(0))
        log_odds = np.append(
            _unpack_64bit_values(predictions["odds"])[order], np.uint64(0)
        )
        # Interleave keys and log-odds so that one memory access fetches both.
        self.entries = np.column_stack([keys, log_odds])
        prefix_bits = len(order).bit_length() + 1
        self.shift = np.uint64(64 - prefix_bits)
        self.starts = np.full(1 << prefix_bits, len(order), np.int32)
        prefixes = keys >> self.shift
        run_starts = np.flatnonzero(run_start_mask(prefixes))
        self.starts[prefixes[run_starts]] = run_starts

    def find(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds of the given cells and the indices of those not in the table."""
        return self._find_scattered(_scramble_keys(cells))

    def lacking(self, texts: pa.Array) -> bytes:
        """Return the sorted cells missing from the table for texts from ``build_model_input``."""
        # Sort the keys into table order so that the lookup reads memory sequentially.
        keys = _scramble_keys(_Tally.of(texts).cells())
        keys.sort()
        keys = keys.compress(run_start_mask(keys))
        return np.sort(
            _unscramble_keys(keys.take(self._find_scattered(keys)[1]))
        ).tobytes()

    def _find_scattered(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        log_odds = np.empty_like(keys)
        is_missing = np.empty(len(keys), bool)
        for start in range(0, len(keys), _CELLS_PER_BATCH):
            selection = slice(start, start + _CELLS_PER_BATCH)
            query_keys = keys[selection]
            slots = self.starts.take((query_keys >> self.shift).view(np.int64))
            query_indices = np.arange(start, start + len(query_keys))
            while len(slots):
                stored_keys, log_odds[selection] = self.entries.take(slots, axis=0).T
                is_missing[selection] = stored_keys != query_keys
                pending = np.flatnonzero(stored_keys < query_keys)
                slots = slots.take(pending) + 1
                query_keys = query_keys.take(pending)
                selection = query_indices = query_indices.take(pending)
        return log_odds, np.flatnonzero(is_missing)


def train_predictors(texts: DataFrame, buckets: int) -> DataFrame:
    """Count every byte of the ``text`` column in all its contexts. Return one row per bucket."""

    def merge_bucket(table: pa.Table) -> pa.Table:
        cells, counts = _merge_counts(
            [
                (
                    _unpack_64bit_values(table["cells"]),
                    _unpack_64bit_values(table["counts"]),
                )
            ]
        )
        return pa.table(_split_by_bucket(buckets, cells, counts), table.column_names)

    partial_counts = map_partitions(
        texts.select(text_or_empty()), partial(_count_cells, buckets), _COUNTS_SCHEMA
    )
    return partial_counts.groupBy("bucket").applyInArrow(merge_bucket, _COUNTS_SCHEMA)


def collect_common_predictions(model: DataFrame, limit: int) -> PredictionTable:
    """Collect predictions for at most ``limit`` of the model's most frequent cells."""

    def compute_histogram(batch: pa.RecordBatch) -> tuple:
        return np.unique(
            _unpack_64bit_values(batch["counts"]).view(np.int64), return_counts=True
        )

    histogram = map_slices(
        model.select("counts"), compute_histogram, "n bigint, cells bigint", "counts"
    )
    histogram = histogram.groupBy("n").agg(F.sum("cells").alias("cells")).toArrow()
    histogram = histogram.sort_by([("n", "descending")])
    cutoff = int(
        histogram["n"]
        .to_numpy()[histogram["cells"].to_numpy().cumsum() > limit]
        .max(initial=0)
    )

    def predict_frequent_cells(batch: pa.RecordBatch) -> list:
        cells = _unpack_64bit_values(batch["cells"])
        counts = _unpack_64bit_values(batch["counts"])
        indices = np.flatnonzero(counts > cutoff)
        return [
            [cells[indices].tobytes()],
            [_log_odds(cells, counts, indices).tobytes()],
        ]

    return PredictionTable(
        map_slices(
            model, predict_frequent_cells, "cells binary, odds binary", "cells"
        ).toArrow()
    )


def lookup_predictions(model: DataFrame, buckets: int, wanted: DataFrame) -> DataFrame:
    """Look up ``odds`` for the missing ``cells`` of each ``chunk``, split into rows by bucket."""

    def split_requests(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for i, chunk in enumerate(batch["chunk"].to_pylist()):
                bucket_ids, cells = _split_by_bucket(
                    buckets, _unpack_64bit_values(batch["cells"].slice(i, 1))
                )
                yield [bucket_ids, np.full(len(bucket_ids), chunk), cells]

    def lookup_bucket(request_rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        # Unseen cells still get predictions, derived from other cells with the same context.
        keys = _unpack_64bit_values(request_rows["cells"])
        observed = _unpack_64bit_values(model_rows["cells"]), _unpack_64bit_values(
            model_rows["counts"]
        )
        cells, counts = _merge_counts([observed, (np.sort(keys), np.zeros_like(keys))])
        log_odds = _log_odds(cells, counts, np.searchsorted(cells, keys))
        odds_column = as_binary(
            log_odds, flatten_bytes(request_rows["cells"].combine_chunks())[1]
        )
        return request_rows.select(["chunk", "cells"]).append_column(
            "odds", odds_column
        )

    requests = map_partitions(
        wanted, split_requests, "bucket bigint, chunk bigint, cells binary"
    )
    cogrouped = requests.groupBy("bucket").cogroup(model.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lookup_bucket, "chunk bigint, cells binary, odds binary"
    )


def build_model_input(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each text's words with single spaces and append the end marker."""
    joined = pc.binary_join(as_lists(words.cast(pa.string()), offsets), " ")
    return pc.binary_join_element_wise(joined, "", _END_MARKER)


def compute_code_lengths(
    common_table: PredictionTable, rare_table: PredictionTable, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte count and code length in bits of each text from ``build_model_input``.

    ``rare_table`` must contain every cell of the texts that is missing from ``common_table``.
    """

    def lookup_log_odds(cells: np.ndarray) -> np.ndarray:
        log_odds, missing = common_table.find(cells)
        log_odds[missing], unresolved = rare_table.find(cells[missing])
        if len(unresolved):
            raise ValueError("The predictions do not cover these texts")
        return log_odds

    data, offsets = flatten_bytes(texts)
    ngrams = pa.array(_pack_ngrams(data, offsets)).dictionary_encode()
    odds_by_ngram = np.column_stack(
        [*map(lookup_log_odds, _ngram_cell_keys(ngrams.dictionary.to_numpy()))]
    )
    vocabulary, token_ids = _build_vocabulary(data)
    vocab_odds = lookup_log_odds(_word_cell_keys(vocabulary))
    vocab_positions = _vocabulary_positions(vocabulary, token_ids)

    # Each (text, gate) pair is a lane: its bytes share weights, updated independently of other lanes.
    n_texts = len(texts)
    depths = _word_depths(data)
    lane_offsets = np.zeros(1, np.int64)
    ngram_ids = np.zeros(len(data) + _UPDATE_BYTES, np.int32)
    word_odds = np.zeros(len(ngram_ids), np.uint64)
    for low, high in _GATE_DEPTH_RANGES:
        byte_indices = np.flatnonzero((depths >= low) & (depths < high))
        gate_slice = slice(lane_offsets[-1], lane_offsets[-1] + len(byte_indices))
        ngrams.indices.to_numpy().take(
            byte_indices, out=ngram_ids[gate_slice], mode="clip"
        )
        vocab_odds.take(
            vocab_positions.take(byte_indices), out=word_odds[gate_slice], mode="clip"
        )
        lane_offsets = np.append(
            lane_offsets, lane_offsets[-1] + np.searchsorted(byte_indices, offsets[1:])
        )
    ngram_blocks = sliding_window_view(ngram_ids, _UPDATE_BYTES)
    word_blocks = sliding_window_view(word_odds, _UPDATE_BYTES)
    lane_ids, time_steps, step_offsets = time_major_order(
        -(-np.diff(lane_offsets) // _UPDATE_BYTES)
    )

    mixer = _Mixer(step_offsets[1])
    nats = np.zeros(step_offsets[1])
    length_masks = np.tri(_UPDATE_BYTES + 1, _UPDATE_BYTES, -1, np.float32).repeat(
        4, axis=1
    )
    for start, stop in pairwise(step_offsets.tolist()):
        for batch_start in range(0, stop - start, _LANES_PER_BATCH):
            batch_slice = slice(
                batch_start, min(batch_start + _LANES_PER_BATCH, stop - start)
            )
            block_starts = (
                lane_offsets[lane_ids[batch_slice]] + time_steps[start] * _UPDATE_BYTES
            )
            inputs = np.empty(
                (2, len(block_starts), NUM_PREDICTORS, _UPDATE_BYTES), np.uint32
            )
            ngram_odds = odds_by_ngram.take(
                ngram_blocks[block_starts], axis=0, mode="clip"
            ).transpose(2, 0, 1)
            for predictor, log_odds in enumerate(
                (*ngram_odds, word_blocks[block_starts])
            ):
                inputs[:, :, predictor] = (
                    log_odds[..., None].view(np.uint32).transpose(2, 0, 1)
                )
            losses = mixer.code(batch_slice, inputs.view(np.int8).astype(np.float32))
            # A lane's last block is padded with unrelated bytes, so mask them out of the loss.
            valid_mask = length_masks.take(
                lane_offsets[lane_ids[batch_slice] + 1] - block_starts,
                axis=0,
                mode="clip",
            )
            nats[batch_slice] += np.einsum("lb,lb->l", losses, valid_mask)
    return np.diff(offsets), np.bincount(
        lane_ids[: step_offsets[1]] % n_texts, nats, n_texts
    ) / np.log(2)


class _Mixer:
    """Per-lane mixer state: one weight set per nibble and an APM that refines the weighted sum."""

    def __init__(self, n_lanes: int):
        self.weights = np.empty((2, n_lanes, 1, NUM_PREDICTORS), np.float32)
        self.weights[:] = np.array(_INITIAL_WEIGHTS) * _LOG_ODDS_UNIT
        self.maps = np.zeros((len(_APM_KNOTS), n_lanes, 1), np.float32)

    def code(self, lanes: slice, inputs: np.ndarray) -> np.ndarray:
        """Compute the log loss in nats of one block per lane, then update the weights and APM.

        ``inputs`` holds the log-odds of each observed bit, indexed by (nibble, lane, predictor, bit).
        """
        weights = self.weights[:, lanes]
        apm_slopes = self.maps[:, lanes]
        logits = (weights @ inputs)[:, :, 0]
        # The APM is an odd function, so the probabilities of 0 and 1 still sum to one.
        ramps = [logits.clip(-knot, knot) for knot in _APM_KNOTS]
        for ramp, slope in zip(ramps, apm_slopes):
            logits += ramp * slope
        logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS, out=logits)
        inv_probs = np.exp(np.negative(logits, out=logits), out=logits)
        inv_probs += 1
        losses = np.log(inv_probs[0] * inv_probs[1])
        errors = np.subtract(1, np.divide(1, inv_probs, out=inv_probs), out=inv_probs)
        weights[:, :, 0] += (inputs @ errors[..., None])[..., 0] * (
            _MIXER_LEARNING_RATE * _LOG_ODDS_UNIT**2
        )
        for ramp, slope in zip(ramps, apm_slopes):
            slope[:, 0] += _APM_LEARNING_RATE * np.einsum("nlb,nlb->l", ramp, errors)
        return losses


def _byte_histories(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack the eight bytes before each byte into one integer. ``offsets`` delimits the texts."""
    padded = np.concatenate([np.full(_HISTORY_BYTES, ord(_END_MARKER), np.uint8), data])
    history = np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()
    for position in range(_HISTORY_BYTES):
        # Left-pad each text's history with spaces so that the previous text does not leak into it.
        indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        history.view(np.uint8).reshape(-1, _HISTORY_BYTES)[
            indices, : _HISTORY_BYTES - position
        ] = ord(" ")
    return history


def _is_word_end(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord(_END_MARKER))


def _word_depths(data: np.ndarray) -> np.ndarray:
    """Return each byte's offset within its word, capped at seven."""
    in_word = np.concatenate([np.zeros(_HISTORY_BYTES, bool), ~_is_word_end(data)])
    depths = np.zeros(len(data), np.uint8)
    same_word = np.ones(len(data), bool)
    for lag in range(1, _HISTORY_BYTES):
        same_word &= in_word[_HISTORY_BYTES - lag : -lag]
        depths += same_word.view(np.uint8)
    return depths


def _pack_ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack the n-gram ending at each byte into an integer, with that byte in the low eight bits."""
    ngrams = _byte_histories(data, offsets)
    ngrams >>= _GRAM_SHIFT
    ngrams.view(np.uint8)[::_HISTORY_BYTES] = data
    return ngrams


def _build_vocabulary(data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words, including their trailing delimiter, and the text as token IDs."""
    words = as_binary(
        data, np.append(0, np.flatnonzero(_is_word_end(data)) + 1)
    ).dictionary_encode()
    return words.dictionary, words.indices.to_numpy()


def _vocabulary_positions(vocabulary: pa.Array, token_ids: np.ndarray) -> np.ndarray:
    """Map each byte of the text to its position in the flattened vocabulary."""
    offsets = flatten_bytes(vocabulary)[1].astype(np.int32)
    starts = offsets.take(token_ids)
    stops = offsets[1:].take(token_ids)
    token_offsets = lengths_to_offsets(stops - starts)
    deltas = np.ones(token_offsets[-1], np.int32)
    deltas[token_offsets[:-1]] = starts - np.append(0, stops[:-1] - 1)
    return np.cumsum(deltas, out=deltas)


def _ngram_cell_keys(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the cell keys of all n-grams for each order in ``ORDERS``."""
    next_bytes = ngrams.astype(np.uint8)
    history = ngrams << _GRAM_SHIFT
    for predictor, order in enumerate(ORDERS):
        yield _build_cell_keys(predictor, next_bytes, history, np.uint8(order))


def _word_cell_keys(vocabulary: pa.Array) -> np.ndarray:
    """Return the word predictor's cell key for every byte of the vocabulary."""
    data, offsets = flatten_bytes(vocabulary)
    # A word's context includes the preceding space, so normalise every delimiter to a space.
    normalised = data.copy()
    normalised[offsets[1:] - 1] = ord(" ")
    return _build_cell_keys(
        len(ORDERS),
        data,
        _byte_histories(normalised, offsets[[0, -1]]),
        _word_depths(data) + 1,
    )


def _build_cell_keys(
    predictor: int, next_bytes: np.ndarray, history: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Build each byte's cell key, using the last ``order`` bytes of history as its context."""
    # Inverted UTF-8 bytes are never zero, so contexts of different lengths remain distinct.
    cells = ~history
    cells >>= 8 * (_HISTORY_BYTES - order)
    cells *= GOLDEN_RATIO_64
    cells &= _CONTEXT_MASK
    cells |= np.uint64(predictor << 8)
    cells |= next_bytes
    return cells


def _scramble_keys(cells: np.ndarray) -> np.ndarray:
    """Apply an invertible hash that spreads out each context's cells and preserves the maximum key."""
    return cells * GOLDEN_RATIO_64 + (GOLDEN_RATIO_64 - np.uint64(1))


def _unscramble_keys(keys: np.ndarray) -> np.ndarray:
    return (keys - (GOLDEN_RATIO_64 - np.uint64(1))) * np.uint64(
        pow(int(GOLDEN_RATIO_64), -1, 1 << 64)
    )


class _Tally(NamedTuple):
    """The sorted n-grams and the vocabulary of a set of texts, with their counts."""

    grams: np.ndarray
    gram_counts: np.ndarray
    words: pa.Array
    word_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tally":
        """Count the n-grams and words in texts from ``build_model_input``."""
        data, offsets = flatten_bytes(texts)
        words, token_ids = _build_vocabulary(data)
        return cls(
            *_count_unique(_pack_ngrams(data, offsets)), words, np.bincount(token_ids)
        )

    def plus(self, other: "_Tally") -> "_Tally":
        words = pa.concat_arrays([self.words, other.words]).dictionary_encode()
        word_counts = np.bincount(
            words.indices.to_numpy(), np.append(self.word_counts, other.word_counts)
        )
        return _Tally(
            *_merge_counts([self[:2], other[:2]]),
            words.dictionary,
            word_counts.astype(np.int64)
        )

    def n_cells(self) -> int:
        return len(ORDERS) * len(self.grams) + self.words.total_values_length

    def cells(self) -> np.ndarray:
        """Return all cell keys, with duplicates where several n-grams or words share a cell."""
        return np.concatenate(
            [*_ngram_cell_keys(self.grams), _word_cell_keys(self.words)]
        )

    def counted_cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct cell keys in ascending order, and their counts."""
        # Most words occur once, so handle them separately: sorting without counts is much faster.
        is_singleton = self.word_counts == 1
        repeated_words = self.words.filter(~is_singleton)
        repeated_counts = self.word_counts[~is_singleton].repeat(
            pc.binary_length(repeated_words).to_numpy()
        )
        partial_counts = [
            (cells, self.gram_counts) for cells in _ngram_cell_keys(self.grams)
        ]
        weighted = _merge_counts(
            [*partial_counts, (_word_cell_keys(repeated_words), repeated_counts)],
            "quicksort",
        )
        cells, counts = _merge_counts(
            [weighted, _count_unique(_word_cell_keys(self.words.filter(is_singleton)))]
        )
        return cells, counts.view(np.uint64)


def _count_cells(buckets: int, batches: Batches) -> Iterator[list]:
    """Yield a task's partial cell counts by bucket, flushing periodically to bound memory use."""
    buffer = []
    for batch in slice_batches(batches, limit=_COUNT_SLICE_BYTES):
        batch_counts = _Tally.of(build_model_input(*split_words(batch["text"])))
        buffer = [buffer[0].plus(batch_counts) if buffer else batch_counts]
        if buffer[0].n_cells() > _COUNTED_CELLS:
            yield _split_by_bucket(buckets, *buffer.pop().counted_cells())
    if buffer:
        yield _split_by_bucket(buckets, *buffer.pop().counted_cells())
    pa.default_memory_pool().release_unused()


def _count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``keys`` in place and return the distinct keys with their counts."""
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys.take(run_starts), np.diff(run_starts, append=len(keys))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]], sort_kind: str = "stable"
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (cells, counts) pairs into sorted, distinct cells and their summed counts.

    The stable sort is faster only if each input is already sorted.
    """
    cells, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(cells, kind=sort_kind)
    cells = cells.take(order)
    run_starts = np.flatnonzero(run_start_mask(cells))
    return cells.take(run_starts), np.add.reduceat(counts.take(order), run_starts)


def _split_by_bucket(
    buckets: int, cells: np.ndarray, *value_arrays: np.ndarray
) -> list:
    """Split sorted cells and aligned arrays by bucket. Return bucket IDs and a column per array."""
    shift = np.uint64(32)
    bucket_ids = ((cells >> shift) * np.uint64(buckets) >> shift).view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(run_starts, len(cells)) * cells.itemsize
    return [
        bucket_ids[run_starts],
        *(as_binary(values, offsets) for values in (cells, *value_arrays)),
    ]


def _log_odds(cells: np.ndarray, counts: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the quantised log-odds of each bit of the byte for the cells at ``indices``."""
    quantised = np.empty((len(indices), 8), np.int8)
    bit_counts = counts[indices]
    for bit in reversed(range(8)):
        is_run_start = run_start_mask(cells >> np.uint64(8 - bit))
        prefix_counts = np.add.reduceat(counts, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start)[indices] - 1
        ]
        log_odds = np.log(bit_counts + _PSEUDO_COUNT) - np.log(
            prefix_counts - bit_counts + _PSEUDO_COUNT
        )
        quantised[:, bit], bit_counts = (
            np.rint(log_odds / _LOG_ODDS_UNIT).clip(-127, 127),
            prefix_counts,
        )
    return quantised


def _unpack_64bit_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all values of a binary column into a single uint64 array."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)
