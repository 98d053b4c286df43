"""Linear-time estimation of the standard silhouette score with Euclidean distances.

Mean Euclidean distance has no closed form, but the root mean squared distance approximates it.
A *proxy* silhouette based on that approximation is averaged exactly over all points. Exact
silhouettes are then computed for a random sample by comparing it with every point, and the mean
residual (exact minus proxy) corrects the bias. The residuals have low variance, so a small
sample is enough; it grows until the standard error meets the tolerance.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, sqrt

from glyphmeans.functions.distances import sq_distances
from glyphmeans.functions.matrices import to_matrix
from glyphmeans.functions.vectors import deterministic_uniform
from glyphmeans.layout import DEFAULT_SEED
from glyphmeans.operators.model import ModelKey, Model
from glyphmeans.operators.moments import (
    Fit,
    collect_sums_by_set,
    measure,
    sum_by_cluster,
)
from glyphmeans.operators.select import cached
from glyphmeans.operators.silhouette import (
    aggregate_silhouettes,
    compute_silhouette_terms,
    compute_point_silhouettes,
    silhouette,
)
from glyphmeans.operators.sums import collect_bounded, create_dataframe
from glyphmeans.sources.folders import checkpoint_dataframe

SAMPLES_PER_PASS = 512

# The number of standard errors of the estimate that must fit within the tolerance.
CONFIDENCE_Z_SCORE = 4


def euclidean_silhouettes(
    points: DataFrame, model: Model, tolerance: float = 0.01, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return exact ``n`` and ``n_clusters``, and ``silhouette`` within tolerance, for each set."""
    if model.by:
        raise ValueError("Estimate the groups of a model one at a time")
    with cached(points) as points:
        fit = measure(points, model)
        biases = _estimate_proxy_bias(points, fit, tolerance, seed)
        corrections = create_dataframe(
            points.sparkSession,
            [(*key, bias) for key, bias in biases.items()],
            f"{model.key_schema}, gap double",
        )
        proxy_scores = compute_point_silhouettes(points, fit).withColumn(
            "silhouette", silhouette(sqrt("a"), sqrt("b"))
        )
        return checkpoint_dataframe(
            aggregate_silhouettes(proxy_scores, fit)
            .join(broadcast(corrections), model.key_columns, "left")
            .withColumn("silhouette", col("silhouette") + col("gap"))
            .drop("wssse", "gap")
        )


def _estimate_proxy_bias(
    points: DataFrame, fit: Fit, tolerance: float, seed: int
) -> dict[ModelKey, float]:
    """Estimate the mean residual (exact minus proxy) of each set whose silhouette is defined."""
    model = fit.model.only(
        key for key, moments in fit.moments.items() if moments.filled.sum() > 1
    )
    if not model.sets:
        return {}
    step = SAMPLES_PER_PASS / fit.moments[next(iter(model.sets))].counts.sum()
    sample_key, fraction = deterministic_uniform(seed), 0.0
    residuals: dict[ModelKey, list[float]] = defaultdict(list)
    while model.sets and fraction < 1:
        sample = points.filter(
            (sample_key >= fraction) & (sample_key < fraction + step)
        ).select("features")
        table = collect_bounded(sample, 4 * SAMPLES_PER_PASS)
        fraction += step
        if table.num_rows:
            vectors = to_matrix(table["features"].combine_chunks()).astype(np.float64)
            for key, values in _compute_sample_residuals(
                points, model, fit, model.space.embed(vectors)
            ):
                residuals[key].extend(values)
            model = model.only(
                key
                for key in model.sets
                if _margin_of_error(residuals[key], fraction) > tolerance
            )
    return {key: np.mean(values) for key, values in residuals.items()}


def _margin_of_error(residuals: list[float], fraction: float) -> float:
    return (
        CONFIDENCE_Z_SCORE
        * np.std(residuals)
        * np.sqrt(max(1 - fraction, 0) / len(residuals))
    )


def _compute_sample_residuals(
    points: DataFrame, model: Model, fit: Fit, samples: np.ndarray
) -> Iterator[tuple[ModelKey, np.ndarray]]:
    """Yield each sample's exact minus proxy silhouette, for all centre sets in a single pass."""
    sums = sum_by_cluster(
        points, model, lambda vectors, _: [np.sqrt(sq_distances(samples, vectors))]
    )
    assignments = model.place((), samples)
    for key, distance_sums in collect_sums_by_set(sums, model).items():
        moments = fit.moments[key]
        counts = moments.counts
        mean_distances = np.where(
            counts > 0, distance_sums.T / np.maximum(counts, 1), np.inf
        ).T
        a, b, _ = compute_silhouette_terms(mean_distances, assignments[key], counts)
        sq_a, sq_b, _ = compute_silhouette_terms(
            moments.mean_sq_distances(samples), assignments[key], counts
        )
        yield key, _silhouette_coefficient(a, b) - _silhouette_coefficient(
            np.sqrt(sq_a), np.sqrt(sq_b)
        )


def _silhouette_coefficient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        return np.nan_to_num((b - a) / np.maximum(a, b))
