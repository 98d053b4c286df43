"""SentencePiece encoding via suffix-array matching, and decoding.

The distinct words in a batch are concatenated and their suffixes sorted. A binary search for each
vocabulary piece gives the range of its occurrences, and each occurrence is an edge in the lattice.
Edges are sorted by position and relaxed from left to right, vectorized across all words.

Unigram models select the highest-scoring path. BPE models select an edge if the merge rules would
keep it separate from the preceding piece: exactly one path has that property at every step, and it
is the one BPE produces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from glyphmeans.llm.batches import (
    Batches,
    as_binary,
    as_lists,
    broadcast_model,
    flatten_bytes,
    flatten_code_points,
    flatten_lists,
    map_partitions,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from glyphmeans.llm.corpus import text_or_empty
from glyphmeans.llm.piece_model import (
    NO_MERGE_RANK,
    SPACE_MARK,
    Merges,
    PieceModel,
    parse_model,
)
from glyphmeans.llm.suffix_array import prefix_sort
from glyphmeans.sources.folders import Folder

MAX_MODEL_BYTES = 64 << 20

_BATCH_BYTES = 8 << 20
_INDEX_SLICE_BYTES = 1 << 20
_PAIR_CACHE_SIZE = 2_097_143


class PieceCodec:
    """Encode and decode columns with a SentencePiece model that is read once and broadcast."""

    def __init__(self, spark: SparkSession, model_path: str):
        model_bytes = Folder(spark, model_path).read_file(MAX_MODEL_BYTES)
        self._model = broadcast_model(spark, parse_model(model_bytes))

    def encode(self, text: Column | str) -> Column:
        """Encode text as SentencePiece ids. Null or empty text yields an empty array."""
        model = self._model

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(model.value)
            for texts in batches:
                yield _convert_in_slices(encoder.encode, texts, _BATCH_BYTES)

        return encode_pieces(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text. Null arrays and ids decode as empty; invalid UTF-8 becomes U+FFFD."""
        model = self._model

        @arrow_udf("binary")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _Decoder(model.value)
            for id_lists in batches:
                yield _convert_in_slices(decoder.decode, id_lists, _BATCH_BYTES // 4)

        return make_valid_utf8(decode_pieces(ids).cast("string"))

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row and return ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``.

        Text round-trips unless it contains U+2581, which SentencePiece treats as a space.
        Null text is treated as empty and yields no ids. Rows are encoded independently, regardless
        of ``doc_id``; other columns are ignored.
        """
        model = self._model

        def encode_and_verify(batches: Batches) -> Iterator[list]:
            encoder = _Encoder(model.value)
            decoder = _Decoder(model.value)
            for batch in slice_batches(batches, limit=_BATCH_BYTES):
                ids = encoder.encode(batch["text"])
                round_trip_ok = pc.equal(
                    decoder.decode(ids), batch["text"].cast(pa.binary())
                )
                yield [batch["doc_id"], pc.list_value_length(ids), ids, round_trip_ok]

        texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty())
        schema = "doc_id bigint, n_tokens bigint, ids array<int>, round_trip boolean"
        return map_partitions(texts_df, encode_and_verify, schema)


def _convert_in_slices(convert, values: pa.Array, limit: int) -> pa.Array:
    batches = slice_batches(
        iter([pa.record_batch([values], ["values"])]), "values", limit
    )
    return pa.concat_arrays([convert(batch["values"]) for batch in batches])


class _Decoder:
    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces, pa.binary())
        # Only the leading space of a normal piece can be the dummy prefix added during encoding.
        self.opens_with_dummy = np.zeros(len(model.surfaces), bool)
        prefixed_ids = [
            piece_id for text, piece_id in model.pieces.items() if text.startswith(" ")
        ]
        self.opens_with_dummy[prefixed_ids] = model.dummy_prefix

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        data, byte_offsets = flatten_bytes(self.surfaces.take(ids).fill_null(b""))
        texts = as_binary(data, byte_offsets[offsets])
        trim_mask = np.diff(byte_offsets[offsets]) > 0
        first_idx = (
            np.searchsorted(
                byte_offsets, byte_offsets[offsets[:-1][trim_mask]], "right"
            )
            - 1
        )
        trim_mask[trim_mask] = self.opens_with_dummy[ids.take(first_idx).to_numpy()]
        return pc.if_else(trim_mask, pc.binary_replace_slice(texts, 0, 1, b""), texts)


class _Encoder:
    """Per-task encoder holding the vocabulary search keys and a piece-pair compatibility cache."""

    def __init__(self, model: PieceModel):
        self.model = model
        vocab = sorted(model.pieces)
        self.ids = np.array([model.pieces[piece] for piece in vocab], np.int32)
        self.by_words = not any(" " in piece.lstrip(" ") for piece in vocab)
        code_points, offsets = flatten_code_points(pa.array(vocab))
        # The last entry represents an out-of-vocabulary character.
        self.lengths = np.ones(len(model.scores) + 1, np.int32)
        self.lengths[self.ids] = np.diff(offsets)
        self.depth = int(self.lengths.max())

        # Symbol 1 marks a word end or an unknown character. Big-endian symbols compare bytewise.
        alphabet = np.unique(code_points)
        self.symbol_type = np.dtype(">u2" if len(alphabet) < 65_000 else ">u4")
        self.symbols = np.ones(0x110000, np.int32)
        self.symbols[alphabet] = np.arange(2, len(alphabet) + 2)
        keys = np.zeros((2, len(vocab), self.depth), self.symbol_type)
        keys[1] = np.iinfo(self.symbol_type).max
        keys[:, np.arange(self.depth) < np.diff(offsets)[:, None]] = self.symbols[
            code_points
        ]
        self.bounds = keys.view(f"S{self.depth * keys.itemsize}")[..., 0]
        self.judged = np.full(_PAIR_CACHE_SIZE, -2, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(
            texts.fill_null("").cast(pa.string()), SPACE_MARK, " "
        )
        if self.model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = flatten_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        if self.by_words:
            is_word_start[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        if not len(data):
            return as_lists(np.empty(0, np.int32), offsets)
        words = as_binary(data, word_offsets).view(pa.string()).dictionary_encode()
        encoded_words = _convert_in_slices(
            self._spell, words.dictionary, _INDEX_SLICE_BYTES
        )
        ids, id_offsets = flatten_lists(encoded_words.take(words.indices))
        return as_lists(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _spell(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of piece ids."""
        code_points, offsets = flatten_code_points(words)
        padded_offsets = offsets + np.arange(len(offsets))
        char_idx = concat_ranges(padded_offsets[:-1], np.diff(offsets))
        text = np.ones(padded_offsets[-1], np.int32)
        text[char_idx] = self.symbols[code_points]

        start, piece_ids = self._occurrences(text)
        end = start + self.lengths[piece_ids]
        # All paths pass through any position that no edge spans, so relaxation restarts there.
        span_deltas = np.bincount(start + 1, minlength=len(text) + 1)
        span_deltas -= np.bincount(end, minlength=len(text) + 1)
        is_cut = np.cumsum(span_deltas) == 0
        cut_points = np.flatnonzero(is_cut)
        step = (
            end
            - np.repeat(cut_points[:-1], np.diff(cut_points)).astype(np.int32)[start]
        )
        order = np.argsort(
            step.astype(np.min_scalar_type(step.max(initial=0))), kind="stable"
        )
        relax = self._relax_by_merges if self.model.merges else self._relax_by_score
        steps = (
            order[a:b]
            for a, b in pairwise(lengths_to_offsets(np.bincount(step)).tolist())
        )
        last_piece = relax(
            ((start[idx], end[idx], piece_ids[idx]) for idx in steps), is_cut
        )

        on_path = np.zeros(len(last_piece), bool)
        positions = cut_points[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self.lengths[last_piece[positions]]
            positions = positions[~is_cut[positions]]
        return self._with_byte_fallback(
            words, last_piece[char_idx + 1], on_path[char_idx + 1]
        )

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and id of every piece occurrence in the text."""
        suffixes = prefix_sort(text, self.depth)
        padded = np.pad(text, (0, self.depth)).astype(self.symbol_type)
        windows = np.ndarray(
            len(text), self.bounds.dtype, padded, strides=padded.strides
        )
        prefixes = windows[suffixes]
        low = np.searchsorted(prefixes, self.bounds[0], "left")
        counts = np.searchsorted(prefixes, self.bounds[1], "right") - low
        return suffixes.astype(np.int32)[concat_ranges(low, counts)], np.repeat(
            self.ids, counts
        )

    def _relax_by_score(self, steps: Iterator[tuple], is_cut: np.ndarray) -> np.ndarray:
        """Return the last piece on the best path to each position. Ties go to the longer piece."""
        best_score = np.where(is_cut, 0.0, -np.inf)
        last_piece = np.full(len(is_cut), -1, np.int32)
        for start, end, piece_ids in steps:
            score = best_score[start] + self.model.scores[piece_ids]
            order = np.lexsort([-start, score, end])
            best_idx = order[
                np.append(end[order][1:] != end[order][:-1], True)[: len(order)]
            ]
            last_piece[end[best_idx]], best_score[end[best_idx]] = (
                piece_ids[best_idx],
                score[best_idx],
            )
            best_score[end[is_cut[end]]] = 0.0
        return last_piece

    def _relax_by_merges(
        self, steps: Iterator[tuple], is_cut: np.ndarray
    ) -> np.ndarray:
        """Return the last piece in the BPE encoding of each prefix of the text."""
        last_piece = np.full(len(is_cut), -1, np.int32)
        vocab_size = np.int64(len(self.model.scores))
        for start, end, piece_ids in steps:
            is_selected = is_cut[start]
            inner_edges = np.flatnonzero(~is_selected)
            pairs = last_piece[start[inner_edges]] * vocab_size + piece_ids[inner_edges]
            entries = self.judged[pairs % _PAIR_CACHE_SIZE]
            if len(misses := np.flatnonzero(entries >> 1 != pairs)):
                new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
                computed = 2 * new_pairs + _is_compatible_pair(
                    self.model.merges, *np.divmod(new_pairs, vocab_size)
                )
                entries[misses], self.judged[new_pairs % _PAIR_CACHE_SIZE] = (
                    computed[inverse],
                    computed,
                )
            is_selected[inner_edges] = entries & 1
            last_piece[end[is_selected]] = piece_ids[is_selected]
        return last_piece

    def _with_byte_fallback(
        self, words: pa.Array, last_piece: np.ndarray, is_piece_end: np.ndarray
    ) -> pa.Array:
        """Build id lists from per-character pieces, with byte fallback for unknown characters."""
        data, offsets = flatten_bytes(words)
        is_lead_byte = data & 0xC0 != 0x80
        char_idx = np.cumsum(is_lead_byte) - 1
        piece_ids = last_piece[char_idx]
        emit_mask = (piece_ids < 0) | (is_lead_byte & is_piece_end[char_idx])
        ids = np.where(piece_ids < 0, self.model.byte_ids[data], piece_ids)
        return as_lists(ids[emit_mask], lengths_to_offsets(emit_mask)[offsets])


def _is_compatible_pair(
    merges: Merges, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check whether BPE builds both pieces of each pair before any merge crosses their boundary."""
    vocab_size, depth = merges.rank.shape
    is_compatible = np.zeros(len(left), bool)
    active_idx = np.arange(len(left))
    left, right = left * depth, right * depth
    while len(active_idx):
        left_rank = merges.rank.take(left)
        right_rank = merges.rank.take(right)
        boundary_pair = merges.last.take(left) * np.int64(
            vocab_size
        ) + merges.first.take(right)
        idx = np.searchsorted(merges.pairs, boundary_pair)
        boundary_rank = np.where(
            merges.pairs[idx] == boundary_pair, merges.pair_rank[idx], NO_MERGE_RANK
        )
        # Rank ties go to the leftmost merge.
        is_separate = (boundary_rank >= left_rank) | (boundary_rank > right_rank)
        is_finished = np.minimum(left_rank, right_rank) == NO_MERGE_RANK
        is_compatible[active_idx[is_separate & is_finished]] = True
        pending = is_separate & ~is_finished
        left_first = left_rank <= right_rank
        active_idx = active_idx[pending]
        left = (left + left_first)[pending]
        right = (right + ~left_first)[pending]
    return is_compatible
