"""Brute-force NumPy reference implementations used to verify the library's results."""

from collections import Counter
from math import comb

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

TASK_FOUR_LABELS = (0, 8, 7, 1)


def read(data_dir: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def filter_valid_rows(df: pd.DataFrame, column: str = "features") -> pd.DataFrame:
    def is_valid(vector) -> bool:
        return (
            vector is not None
            and len(vector) == 784
            and all((vector >= 0) & (vector <= 255))
        )

    return df[df[column].map(is_valid)].reset_index(drop=True)


def load_images(
    data_dir: str, splits=("train",), labels=None
) -> tuple[pd.DataFrame, np.ndarray]:
    """Load the valid images as a DataFrame and a feature matrix."""
    df = pd.concat(
        [read(data_dir, f"digits_{split}").assign(split=split) for split in splits]
    )
    df = filter_valid_rows(df if labels is None else df[df.label.isin(labels)])
    return df, np.stack(df.features)


def load_given_centres(
    data_dir: str, task: str
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Load the cluster ids and vectors of a task's valid centres, keyed by k."""
    df = filter_valid_rows(read(data_dir, "given_centres"), "centre").sort_values(
        "cluster"
    )
    groups = df[df.task == task].groupby("k")
    return {
        k: (group.cluster.to_numpy(), np.stack(group.centre)) for k, group in groups
    }


def sq_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.column_stack([((vectors - other) ** 2).sum(axis=1) for other in others])


def pairwise_sq_distances(vectors: np.ndarray) -> np.ndarray:
    """Compute all pairwise squared distances. The distance between duplicates is exactly 0."""
    distinct, inverse = np.unique(vectors, axis=0, return_inverse=True)
    gram = distinct @ distinct.T
    sq_norms = np.diag(gram)
    return np.maximum(sq_norms[:, None] + sq_norms - 2 * gram, 0)[
        np.ix_(inverse, inverse)
    ]


def nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = sq_distances(vectors, centres)
    return distances.argmin(axis=1), distances.min(axis=1)


def update_centres(
    vectors: np.ndarray, clusters: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    members = (vectors[clusters == i] for i in range(len(centres)))
    pairs = zip(members, centres, strict=True)
    return np.stack(
        [points.mean(axis=0) if len(points) else centre for points, centre in pairs]
    )


def means(vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            vectors[clusters == cluster_id].mean(axis=0)
            for cluster_id in np.unique(clusters)
        ]
    )


def scatter(vectors: np.ndarray, clusters: np.ndarray) -> float:
    _, cluster_indices = np.unique(clusters, return_inverse=True)
    return ((vectors - means(vectors, clusters)[cluster_indices]) ** 2).sum()


def cost_after_next_iteration(vectors: np.ndarray, clusters: np.ndarray) -> float:
    return scatter(vectors, nearest(vectors, means(vectors, clusters))[0])


def best_cost(vectors: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest cost over ``n_init`` k-means++ runs."""
    return best_fit(vectors, k, n_init, k)[0]


def best_fit(
    vectors: np.ndarray, k: int, n_init: int, seed: int
) -> tuple[float, np.ndarray]:
    """Return the cost and cluster assignments of the best of ``n_init`` k-means++ runs."""
    rng = np.random.default_rng(seed)
    sq_norms = (vectors**2).sum(axis=1)
    results = []

    def sq_distances_to(centres: np.ndarray) -> np.ndarray:
        return np.maximum(
            sq_norms[:, None] - 2 * vectors @ centres.T + (centres**2).sum(axis=1), 0
        )

    for _ in range(n_init):
        centres = vectors[rng.integers(len(vectors), size=1)]
        while (
            len(centres) < k
            and (min_sq_dists := sq_distances_to(centres).min(axis=1)).any()
        ):
            centres = np.vstack(
                [centres, rng.choice(vectors, p=min_sq_dists / min_sq_dists.sum())]
            )
        for _ in range(15):
            centres = means(vectors, sq_distances_to(centres).argmin(axis=1))
        results.append(
            (
                sq_distances_to(centres).min(axis=1).sum(),
                sq_distances_to(centres).argmin(axis=1),
            )
        )
    return min(results, key=lambda result: result[0])


def silhouette(distances: np.ndarray, clusters: np.ndarray) -> float:
    """The mean silhouette from a matrix of all distances; NaN with a single cluster."""
    cluster_ids, cluster_indices, sizes = np.unique(
        clusters, return_inverse=True, return_counts=True
    )
    if len(cluster_ids) < 2:
        return np.nan
    totals = distances @ np.eye(len(cluster_ids))[cluster_indices]
    scores = []
    for total, index in zip(totals, cluster_indices, strict=True):
        a = total[index] / max(sizes[index] - 1, 1)
        b = np.delete(total / sizes, index).min()
        scores.append(0.0 if sizes[index] == 1 or a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def majority_label(labels) -> tuple[int, float]:
    """Return the most frequent label and its proportion, breaking ties by the lowest label."""
    label, count = min(Counter(labels).items(), key=lambda item: (-item[1], item[0]))
    return label, count / len(labels)


def adjusted_rand_index(labels_a, labels_b) -> float:
    def count_pairs(values) -> int:
        return sum(comb(count, 2) for count in Counter(values).values())

    expected_index = (
        count_pairs(labels_a) * count_pairs(labels_b) / comb(len(labels_a), 2)
    )
    max_index = (count_pairs(labels_a) + count_pairs(labels_b)) / 2
    return (count_pairs(zip(labels_a, labels_b, strict=True)) - expected_index) / (
        max_index - expected_index
    )


def log_densities(vectors, weights, centres, variances) -> np.ndarray:
    return np.column_stack(
        [
            np.log(weight)
            - ((vectors - mean) ** 2 / var + np.log(2 * np.pi * var)).sum(axis=1) / 2
            for weight, mean, var in zip(weights, centres, variances, strict=True)
        ]
    )


def log_likelihood_from_responsibilities(
    vectors: np.ndarray, resp: np.ndarray, min_variance: float
) -> float:
    """Return the mean log-likelihood of the Gaussian mixture fitted to these responsibilities."""
    return np.logaddexp.reduce(
        log_densities_from_responsibilities(vectors, resp, min_variance), axis=1
    ).mean()


def mixture_log_likelihood(
    vectors: np.ndarray, k: int, min_variance: float, seed: int
) -> float:
    """Return the mean log-likelihood after a few EM iterations initialised with k-means."""
    resp = np.eye(k)[best_fit(vectors, k, 1, seed)[1]]
    for _ in range(6):
        log_probs = log_densities_from_responsibilities(
            vectors, resp + 1e-99, min_variance
        )
        resp = np.exp(log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True))
    return log_likelihood_from_responsibilities(vectors, resp + 1e-99, min_variance)


def log_densities_from_responsibilities(
    vectors: np.ndarray, resp: np.ndarray, min_variance: float
):
    centres = [np.average(vectors, axis=0, weights=weights) for weights in resp.T]
    variances = [
        np.maximum(
            np.average((vectors - centre) ** 2, axis=0, weights=weights), min_variance
        )
        for centre, weights in zip(centres, resp.T, strict=True)
    ]
    return log_densities(vectors, resp.mean(axis=0), centres, variances)
