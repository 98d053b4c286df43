"""Squared Euclidean distances between a block of vectors and a few anchor points, such as centroids.

Distance matrices have one row per anchor and one column per vector.
"""

from collections.abc import Sequence

import numpy as np

# Upper bound on the rounding error of |x|^2 - 2 x.c + |c|^2, relative to |x|^2 + |c|^2.
ROUNDING_TOLERANCE = 1e-12

# Results below this fraction of |x|^2 + |c|^2 lose too much precision to catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-6

# Squared distances below this fraction of the squared norms are rounding error from computing a mean.
_RESOLUTION = 1e-26


def sq_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the squared L2 norm of each row. Each result is independent of the other rows."""
    return np.einsum("ij,ij->i", vectors, vectors)


def sq_distances(vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product.

    Falls back to direct differences where cancellation loses precision.
    """
    distances, sq_norm_sums = _estimate_sq_distances(vectors, anchors)
    is_imprecise = distances <= CANCELLATION_THRESHOLD * sq_norm_sums
    for anchor_idx in np.flatnonzero(is_imprecise.any(axis=1)):
        mask = is_imprecise[anchor_idx]
        exact = sq_norms(vectors[mask] - anchors[anchor_idx])
        distances[anchor_idx, mask] = np.where(
            exact > _RESOLUTION * sq_norm_sums[anchor_idx, mask], exact, 0
        )
    return distances


def find_nearest_per_set(
    vectors: np.ndarray, centroid_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return each vector's nearest centroid index in each set, breaking ties by lowest index.

    All sets share one matrix product. Distances that tie within rounding error are recomputed
    from direct differences, so the result does not depend on how the rows were batched.
    """
    if not centroid_sets:
        return []
    distances, sq_norm_sums = _estimate_sq_distances(vectors, np.vstack(centroid_sets))
    tolerance = ROUNDING_TOLERANCE * sq_norm_sums
    offsets = np.cumsum([len(centroids) for centroids in centroid_sets])[:-1]
    return [
        _resolve_nearest(vectors, *args)
        for args in zip(
            centroid_sets,
            np.split(distances, offsets),
            np.split(tolerance, offsets),
            strict=True,
        )
    ]


def membership_matrix(assignments: np.ndarray, n_clusters: int) -> np.ndarray:
    """Build a one-hot matrix whose product with a block sums the block's rows by cluster."""
    return (np.arange(n_clusters)[:, None] == assignments).astype(np.float64)


def _estimate_sq_distances(
    vectors: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_norm_sums = sq_norms(anchors)[:, None] + sq_norms(vectors)
    return sq_norm_sums - 2.0 * (anchors @ vectors.T), sq_norm_sums


def _resolve_nearest(
    vectors: np.ndarray,
    centroids: np.ndarray,
    distances: np.ndarray,
    tolerance: np.ndarray,
) -> np.ndarray:
    is_candidate = distances - tolerance <= (distances + tolerance).min(axis=0)
    is_candidate &= _is_first_occurrence(centroids)[:, None]
    nearest = is_candidate.argmax(axis=0)
    ambiguous_indices = np.flatnonzero(is_candidate.sum(axis=0) > 1)
    if len(ambiguous_indices):
        candidate_indices = np.flatnonzero(
            is_candidate[:, ambiguous_indices].any(axis=1)
        )
        exact = [
            sq_norms(vectors[ambiguous_indices] - centroids[i])
            for i in candidate_indices
        ]
        nearest[ambiguous_indices] = candidate_indices[np.argmin(exact, axis=0)]
    return nearest


def _is_first_occurrence(centroids: np.ndarray) -> np.ndarray:
    first_indices: dict[bytes, int] = {}
    return np.array(
        [
            first_indices.setdefault(row.tobytes(), i) == i
            for i, row in enumerate(centroids)
        ]
    )
