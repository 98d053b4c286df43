"""Weighted k-means on the few cells that summarise the points, to find starting centres."""

from typing import NamedTuple

import numpy as np

from glyphmeans.functions.distances import membership_matrix, sq_distances
from glyphmeans.operators.moments import Moments

SWAPS = 30


class _Grouping(NamedTuple):
    cost: float
    centres: np.ndarray
    positions: np.ndarray


def cluster_cells(cells: Moments, k: int, random: np.random.Generator) -> np.ndarray:
    """Each cell's cluster, of at most k.

    It starts by k-means++ (Arthur and Vassilvitskii 2007). To get out of local optima, it then
    swaps one centre at a time for a new one and keeps what lowers the cost (Fränti 2018).
    """
    if len(cells) <= k:
        return np.arange(len(cells))
    # A rotation that keeps all distances but needs no more coordinates than there are cells.
    means = np.linalg.qr((cells.means - cells.united().means).T, mode="r").T
    weights = cells.counts

    def filled_up(centres: np.ndarray, count: int) -> np.ndarray:
        while len(centres) < count and (odds := weights * _gaps(means, centres)).any():
            centres = np.vstack([centres, random.choice(means, p=odds / odds.sum())])
        return centres

    first = random.choice(means, 1, p=weights / weights.sum())
    best = _settle(means, weights, filled_up(first, k))
    for _ in range(min(SWAPS, 3 * len(cells))):
        centres = filled_up(best.centres, k + 1)
        if len(centres) > k:
            centres = np.delete(centres, random.integers(k), axis=0)
        best = min(
            best, _settle(means, weights, centres), key=lambda grouping: grouping.cost
        )
    return best.positions


def _gaps(means: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sq_distances(means, centres).min(axis=0)


def _settle(means: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> _Grouping:
    """Move the centres for as long as that lowers the cost."""
    best = _Grouping(np.inf, centres, None)
    distances = sq_distances(means, centres)
    while True:
        _, nearest = np.unique(distances.argmin(axis=0), return_inverse=True)
        if np.array_equal(nearest, best.positions):
            return best
        members = membership_matrix(nearest, nearest.max() + 1) * weights
        centres = members @ means / members.sum(axis=1, keepdims=True)
        distances = sq_distances(means, centres)
        moved = _Grouping(weights @ distances.min(axis=0), centres, nearest)
        if moved.cost >= best.cost:
            return best
        best = moved
