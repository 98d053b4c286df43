"""NumPy suffix array construction for the text of a single partition."""

import numpy as np

from glyphmeans.llm.batches import run_start_mask


def difference_cover_sort(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of positive integers using DC3 (difference cover {1, 2} modulo 3).

    Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    base = int(symbols.max()) + 1
    text = np.zeros(n + 5, np.int64)
    text[:n] = symbols
    pairs = text[:-1] * base + text[1:]
    if base * base * max(base, n + 2) >= 1 << 63:
        pairs = sort_and_rank(pairs)[1]

    # Sort the sampled triples. The first half may end with an empty suffix as a separator.
    sampled = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    order, triple_ranks = sort_and_rank(pairs[sampled] * base + text[2:][sampled])
    if triple_ranks[order[-1]] < len(sampled):
        order = difference_cover_sort(triple_ranks)
    sampled = sampled[order[int(n % 3 == 1) :]]
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)

    # Merge: an unsampled and a sampled suffix both reach a ranked suffix after one or two symbols.
    one_symbol_keys = text[:n] * (n + 2) + rank[1 : n + 1]
    two_symbol_keys = pairs[:n] * (n + 2) + rank[2 : n + 2]
    unsampled = 3 * _fast_argsort(one_symbol_keys[::3])
    is_mod1 = order[int(n % 3 == 1) :] < len(unsampled)
    positions = np.arange(len(unsampled))
    positions += np.searchsorted(
        one_symbol_keys[sampled[is_mod1]], one_symbol_keys[unsampled]
    )
    positions += np.searchsorted(
        two_symbol_keys[sampled[~is_mod1]], two_symbol_keys[unsampled]
    )
    merged = np.empty(n, np.int64)
    sampled_mask = np.ones(n, bool)
    sampled_mask[positions] = False
    merged[positions], merged[sampled_mask] = unsampled, sampled
    return merged


def prefix_sort(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of a positive integer array by at least their first ``depth`` symbols."""
    keys, prefix_length = symbols.astype(np.int64), 1
    while prefix_length < min(depth, len(keys)):
        if keys.max() >= 1 << 31:
            keys = sort_and_rank(keys)[1]
        doubled_keys = keys * (keys.max() + 1)
        doubled_keys[:-prefix_length] += keys[prefix_length:]
        keys = doubled_keys
        prefix_length = 2 * prefix_length
    return _fast_argsort(keys)


def sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and 1-based dense ranks of non-negative keys."""
    order = _fast_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order]))
    return order, ranks


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort several times faster by packing indices into the keys' spare bits, if they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys)
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)
