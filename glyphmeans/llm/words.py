"""Word tokenisation and shingle hashing for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from glyphmeans.llm.batches import (
    run_start_mask,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)

# An odd multiplier with good bit mixing: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the words and per-text offsets."""
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(is_nonempty), lengths_to_offsets(is_nonempty)[offsets]


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each ``width``-word shingle, in order, and per-text offsets.

    A text shorter than ``width`` words forms a single shingle. A text with no words has none.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    n_words = np.diff(offsets)
    padded_offsets = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return hashes[concat_ranges(padded_offsets[:-1], counts)].view(
        np.int64
    ), lengths_to_offsets(counts)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingle_hashes``, but sort and deduplicate the hashes within each text."""
    hashes, offsets = shingle_hashes(texts, width)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[offsets[offsets < len(hashes)]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
