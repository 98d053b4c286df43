"""Diagonal-covariance Gaussian mixtures, fitted by expectation-maximisation (EM).

Spark ML's mixture keeps a full covariance matrix for each component, which is singular for
images, whose border pixels never vary. Here each dimension has its own variance with a floor.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from glyphmeans.functions.matrices import iter_blocks
from glyphmeans.operators.model import CentreSet, ModelKey, Model, CentresByKey
from glyphmeans.operators.moments import (
    Fit,
    Moments,
    list_cluster_keys,
    collect_sums_by_set,
)
from glyphmeans.operators.select import cached
from glyphmeans.operators.sums import KeyedVectors, create_dataframe, sum_vectors

# A fit converges when an iteration improves the mean log-likelihood per point by less than this.
DEFAULT_TOLERANCE = 1.0

# Lower bound on log responsibilities, so that no component weight ever reaches zero.
_MIN_LOG_RESPONSIBILITY = -200.0


@dataclass(frozen=True)
class Components:
    """The parameters of one mixture, with one row per component."""

    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray


@dataclass(frozen=True)
class Mixture(Model):
    """A model with one mixture per key. Points are assigned to their most probable component."""

    components: Mapping[ModelKey, Components] = field(default_factory=dict)

    @classmethod
    def of(cls, components: Mapping[ModelKey, Components], template: Model) -> Mixture:
        """Build a model from mixture parameters, using the grouping column of ``template``."""
        centre_sets = {
            key: CentreSet.of(params.means) for key, params in components.items()
        }
        return cls(centre_sets, template.by, components=dict(components))

    def log_densities(
        self, group: tuple, vectors: np.ndarray
    ) -> dict[ModelKey, np.ndarray]:
        """Compute ``log(weight * density)`` for each component (row) and vector (column)."""
        mixtures = {key: self.components[key] for key in self.keys_of(group)}
        weights = np.concatenate([params.weights for params in mixtures.values()])
        means = np.vstack([params.means for params in mixtures.values()])
        variances = np.vstack([params.variances for params in mixtures.values()])
        constant_term = (
            np.log(weights)
            - (np.log(2 * np.pi * variances) + means**2 / variances).sum(1) / 2
        )
        data_term = (means / variances) @ vectors.T - (0.5 / variances) @ (vectors**2).T
        split_indices = np.cumsum(
            [len(params.weights) for params in mixtures.values()]
        )[:-1]
        return dict(
            zip(
                mixtures,
                np.split(constant_term[:, None] + data_term, split_indices),
                strict=True,
            )
        )

    def place(self, group: tuple, vectors: np.ndarray) -> CentresByKey:
        log_densities = self.log_densities(group, vectors)
        return {
            key: log_density.argmax(axis=0)
            for key, log_density in log_densities.items()
        }


@dataclass(frozen=True)
class EStepStats:
    """Sufficient statistics from one E-step of a mixture, with one row of ``totals`` per component.

    The columns are the hard assignment count, followed by responsibility-weighted sums of 1,
    the log density, the vector and the squared vector.
    """

    totals: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return self.totals[:, 0].astype(np.int64)

    @property
    def log_likelihood(self) -> float:
        """The mean log-likelihood per point."""
        return self.totals[:, 2].sum() / self.counts.sum()

    def maximise(self, min_variance: float) -> Components:
        """Run the M-step: return the maximum-likelihood parameters for these statistics."""
        soft_counts = self.totals[:, 1]
        means, mean_squares = np.hsplit(self.totals[:, 3:] / soft_counts[:, None], 2)
        variances = np.maximum(mean_squares - means**2, min_variance)
        return Components(soft_counts / soft_counts.sum(), means, variances)


@dataclass(frozen=True)
class MixtureFit:
    """Fitted mixtures and the E-step statistics computed with those exact parameters."""

    model: Mixture
    measured: Mapping[ModelKey, EStepStats]

    def components(self, spark: SparkSession) -> DataFrame:
        """Return each component's parameters and size, with its mixture's size and log-likelihood."""
        rows = []
        for key, stats in self.measured.items():
            params, totals = self.model.components[key], (
                stats.counts.sum(),
                stats.log_likelihood,
            )
            component_rows = zip(
                params.weights,
                params.means,
                params.variances,
                stats.counts,
                strict=True,
            )
            rows += [
                (*key, cluster_id, *values, *totals)
                for cluster_id, values in enumerate(component_rows)
            ]
        schema = (
            f"{self.model.key_schema}, cluster int, weight double, means array<double>, "
            "variances array<double>, n bigint, n_images bigint, log_likelihood double"
        )
        return create_dataframe(spark, rows, schema)


def fit_mixture(
    points: DataFrame,
    kmeans_fit: Fit,
    min_variance: float,
    tolerance: float = DEFAULT_TOLERANCE,
) -> MixtureFit:
    """Fit a mixture of k Gaussians from each k-means centre set, sharing passes over the data.

    The variance floor bounds the likelihood, so every fit converges.
    """
    if min_variance <= 0 or tolerance <= 0:
        raise ValueError("min_variance and tolerance must be above 0")
    candidates = {
        key: _initialise_components(moments, key[-1], min_variance)
        for key, moments in kmeans_fit.moments.items()
    }
    accepted: dict[ModelKey, Components] = {}
    stats_by_key: dict[ModelKey, EStepStats] = {}
    with cached(points) as points:
        while candidates:
            for key, stats in _run_e_step(
                points, Mixture.of(candidates, kmeans_fit.model)
            ).items():
                prev_log_likelihood = (
                    stats_by_key[key].log_likelihood if key in stats_by_key else -np.inf
                )
                if stats.log_likelihood - prev_log_likelihood < tolerance:
                    # Keep the previous parameters, which are now known to have converged.
                    del candidates[key]
                else:
                    accepted[key], stats_by_key[key] = candidates[key], stats
                    candidates[key] = stats.maximise(min_variance)
    return MixtureFit(Mixture.of(accepted, kmeans_fit.model), stats_by_key)


def _initialise_components(moments: Moments, k: int, min_variance: float) -> Components:
    """Initialise spherical Gaussians from k-means clusters, padding to k with lower-weight copies."""
    moments = moments[moments.filled]
    copy_indices, cluster_indices = np.divmod(np.arange(k), len(moments))
    weights = moments.counts[cluster_indices] / (copy_indices + 1)
    means = moments.means[cluster_indices]
    variance = moments.scatter.sum() / moments.counts.sum() / means.shape[1]
    variances = np.full_like(means, max(variance, min_variance))
    return Components(weights / weights.sum(), means, variances)


def _run_e_step(points: DataFrame, mixture: Mixture) -> dict[ModelKey, EStepStats]:
    def compute_partial_sums(batch: pa.RecordBatch) -> KeyedVectors:
        for group, _, vectors in iter_blocks(*batch.columns):
            if keys := mixture.keys_of(group):
                results = map(
                    _compute_responsibilities,
                    mixture.log_densities(group, vectors).values(),
                )
                responsibilities, scalar_stats = map(
                    np.vstack, zip(*results, strict=True)
                )
                totals = np.hstack(
                    [
                        scalar_stats,
                        responsibilities @ vectors,
                        responsibilities @ vectors**2,
                    ]
                )
                yield from zip(list_cluster_keys(mixture, keys), totals, strict=True)

    inputs = points.select(mixture.input_columns)
    sums = sum_vectors(
        inputs, compute_partial_sums, f"{mixture.key_schema}, cluster int"
    )
    return {
        key: EStepStats(totals)
        for key, totals in collect_sums_by_set(sums, mixture).items()
    }


def _compute_responsibilities(
    log_densities: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the responsibility matrix and the first three columns of ``EStepStats.totals``."""
    log_likelihoods = np.logaddexp.reduce(log_densities, axis=0)
    responsibilities = np.exp(
        np.maximum(log_densities - log_likelihoods, _MIN_LOG_RESPONSIBILITY)
    )
    counts = np.bincount(log_densities.argmax(axis=0), minlength=len(responsibilities))
    return responsibilities, np.column_stack(
        [counts, responsibilities.sum(axis=1), responsibilities @ log_likelihoods]
    )
