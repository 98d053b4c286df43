"""Per-cluster count, sum and sum of squares, used to derive means, costs and variances."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from glyphmeans.errors import EmptyInputError
from glyphmeans.functions.distances import (
    CANCELLATION_THRESHOLD,
    ROUNDING_TOLERANCE,
    membership_matrix,
    sq_distances,
    sq_norms,
)
from glyphmeans.functions.matrices import INVALID_VECTORS_MESSAGE, iter_blocks
from glyphmeans.operators.model import (
    MAX_MODEL_VALUES,
    CentreSet,
    ModelKey,
    Model,
    CentresByKey,
)
from glyphmeans.operators.sums import (
    KeyedVectors,
    collect_sums,
    create_dataframe,
    sum_vectors,
)


@dataclass(frozen=True)
class Moments:
    """Cluster statistics. Each ``totals`` row holds a count, sum of squared norms and vector sum.

    Sums are relative to the cluster's row of ``origins``, which defaults to zero.
    """

    totals: np.ndarray
    origins: np.ndarray | float = 0.0

    @classmethod
    def empty(cls, n_clusters: int, dims: int) -> Moments:
        """Create moments for ``n_clusters`` empty clusters."""
        return cls(np.zeros((n_clusters, 2 + dims)))

    @classmethod
    def stack(cls, parts: Iterable[Moments]) -> Moments:
        """Concatenate the clusters of all parts, in order."""
        totals, origins = zip(
            *((part.totals, part._origin_rows) for part in parts), strict=True
        )
        return cls(np.vstack(totals), np.vstack(origins))

    def __len__(self) -> int:
        return len(self.totals)

    def __getitem__(self, clusters: np.ndarray | list[int]) -> Moments:
        return Moments(self.totals[clusters], self._origin_rows[clusters])

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.totals + other._measured_from(self.origins), self.origins)

    @property
    def counts(self) -> np.ndarray:
        return self.totals[:, 0].astype(np.int64)

    @property
    def filled(self) -> np.ndarray:
        """Boolean mask of the non-empty clusters."""
        return self.counts > 0

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, or its origin if the cluster is empty."""
        return self.origins + self.totals[:, 2:] / np.maximum(self.counts, 1)[:, None]

    @property
    def scatter(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its mean."""
        sum_squares = self.totals[:, 1]
        scatter = sum_squares - sq_norms(self.totals[:, 2:]) / np.maximum(
            self.counts, 1
        )
        return np.where(scatter > ROUNDING_TOLERANCE * sum_squares, scatter, 0.0)

    @property
    def blurred(self) -> bool:
        """Whether points lie so far from their origins that cancellation corrupts the scatter."""
        return (
            self.scatter.sum()
            < CANCELLATION_THRESHOLD * self.totals[self.counts > 1, 1].sum()
        )

    def cost(self, centres: np.ndarray) -> np.ndarray:
        """Return each cluster's sum of squared distances to its row of ``centres``."""
        return self.scatter + self.counts * sq_norms(self.means - centres)

    def mean_sq_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's mean squared distance to the members of each cluster.

        This equals the squared distance to the cluster mean plus the cluster variance, which
        avoids pairwise comparisons. The distance to an empty cluster is infinite.
        """
        variance = np.where(
            self.filled, self.scatter / np.maximum(self.counts, 1), np.inf
        )
        return sq_distances(vectors, self.means) + variance[:, None]

    def merged(self, target_indices: np.ndarray) -> Moments:
        """Return the moments after merging clusters that share a target index."""
        membership = membership_matrix(target_indices, target_indices.max() + 1)
        origins = self._origin_rows[(membership * self.counts).argmax(axis=1)]
        return Moments(
            membership @ self._measured_from(origins[target_indices]), origins
        )

    def united(self) -> Moments:
        """Return the moments after merging all clusters into one."""
        return self.merged(np.zeros(len(self), dtype=int))

    @property
    def _origin_rows(self) -> np.ndarray:
        return np.broadcast_to(self.origins, self.totals[:, 2:].shape)

    def _measured_from(self, origins: np.ndarray | float) -> np.ndarray:
        shift = self._origin_rows - origins
        sums = self.totals[:, 2:]
        shifted_sums = sums + self.counts[:, None] * shift
        sum_squares = self.totals[:, 1] + np.einsum(
            "ij,ij->i", shift, sums + shifted_sums
        )
        return np.column_stack([self.counts, sum_squares, shifted_sums])


@dataclass(frozen=True)
class Fit:
    """A model and its cluster moments. Centre sets whose group is empty have no moments."""

    model: Model
    moments: Mapping[ModelKey, Moments]
    rounds: Mapping[ModelKey, int] = field(default_factory=dict)

    def require_points(self) -> Fit:
        """Return this fit, or raise ``EmptyInputError`` if its input had no points."""
        if not self.moments:
            raise EmptyInputError(
                "The input is empty: no valid vector has one of the labels"
            )
        return self

    def costs(self, key: ModelKey) -> np.ndarray:
        """Return each cluster's sum of squared distances to its centre, in feature units."""
        return (
            self.moments[key].cost(self.model.sets[key].vectors)
            / self.model.space.scale**2
        )

    def wssse(self, key: ModelKey) -> float:
        """Return the total cost of a centre set, bitwise identical for any cluster order."""
        return math.fsum(self.costs(key))

    def totals(self, spark: SparkSession) -> DataFrame:
        """Return the point count ``n``, non-empty ``n_clusters`` and ``wssse`` per centre set."""
        rows = [
            (*key, moments.counts.sum(), moments.filled.sum(), self.wssse(key))
            for key, moments in self.moments.items()
        ]
        schema = f"{self.model.key_schema}, n bigint, n_clusters int, wssse double"
        return create_dataframe(spark, rows, schema)

    def clusters(self, spark: SparkSession, include_empty: bool = False) -> DataFrame:
        """Return each cluster's ``centre``, ``n`` and ``sq_dist_sum``, with its set's totals."""
        rows = []
        for key, moments in self.moments.items():
            ids, counts, costs = (
                self.model.sets[key].numbers,
                moments.counts,
                self.costs(key),
            )
            centres = self.model.sets[key].vectors / self.model.space.scale
            set_totals = (counts.sum(), self.wssse(key))
            rows += [
                (*key, ids[i], centres[i], counts[i], costs[i], *set_totals)
                for i in np.flatnonzero(moments.filled | include_empty)
            ]
        schema = (
            f"{self.model.key_schema}, cluster int, centre array<double>, n bigint, "
            "sq_dist_sum double, n_images bigint, wssse double"
        )
        return create_dataframe(spark, rows, schema)

    def changes_from(self, spark: SparkSession, start: Model) -> DataFrame:
        """Return ``rounds``, ``n``, ``sq_dist_sum`` and distance ``moved`` per initial centre."""
        rows = []
        for key, centres in self.model.sets.items():
            shifts = np.sqrt(sq_norms(centres.vectors - start.sets[key].vectors))
            moments = self.moments.get(key) or Moments.empty(*centres.vectors.shape)
            metrics = zip(
                moments.counts, moments.cost(centres.vectors), shifts, strict=True
            )
            rows += [
                (*key, cluster_id, self.rounds[key], *values)
                for cluster_id, values in zip(centres.numbers, metrics, strict=True)
            ]
        schema = "cluster int, rounds int, n bigint, sq_dist_sum double, moved double"
        return create_dataframe(spark, rows, f"{self.model.key_schema}, {schema}")


def moment_terms(
    vectors: np.ndarray, placement: CentresByKey | None = None
) -> list[np.ndarray]:
    """Return each vector's contribution to the ``Moments`` of its cluster."""
    return [np.ones(len(vectors)), sq_norms(vectors), vectors]


def count_and_vector(vectors: np.ndarray, placement: CentresByKey) -> list[np.ndarray]:
    """Return the count and vector terms needed to compute cluster means."""
    return [np.ones(len(vectors)), vectors]


def sum_by_cluster(
    points: DataFrame,
    model: Model,
    terms_fn: Callable[[np.ndarray, CentresByKey], list[np.ndarray]] = moment_terms,
    whole_numbers: bool = False,
) -> DataFrame:
    """Assign points under every centre set and sum ``terms_fn`` output by cluster, in one pass."""

    def aggregate_batch(batch: pa.RecordBatch) -> KeyedVectors:
        for _, vectors, assignments in model.walk(*batch.columns):
            membership = np.vstack(
                [
                    membership_matrix(idx, len(model.sets[key]))
                    for key, idx in assignments.items()
                ]
            )
            totals = np.column_stack(
                [membership @ term for term in terms_fn(vectors, assignments)]
            )
            keys = list_cluster_keys(model, assignments)
            yield from zip(
                keys, totals.astype(np.int64) if whole_numbers else totals, strict=True
            )

    return sum_vectors(
        points.select(model.input_columns),
        aggregate_batch,
        f"{model.key_schema}, cluster int",
        "bigint" if whole_numbers else "double",
    )


def list_cluster_keys(model: Model, keys: Iterable[ModelKey]) -> list[tuple]:
    """Return ``(*key, cluster_id)`` for every cluster in the given centre sets."""
    return [
        (*key, cluster_id)
        for key in keys
        for cluster_id in model.sets[key].numbers.tolist()
    ]


def collect_sums_by_set(sums_df: DataFrame, model: Model) -> dict[ModelKey, np.ndarray]:
    """Collect per-cluster sums into one matrix for each centre set that was assigned points."""
    totals = collect_sums(sums_df)
    seen_keys = {cluster_key[:-1] for cluster_key in totals}
    return {
        key: np.stack(
            [totals[cluster_key] for cluster_key in list_cluster_keys(model, [key])]
        )
        for key in model.sets
        if key in seen_keys
    }


def measure(points: DataFrame, model: Model) -> Fit:
    """Assign the points to the clusters of ``model`` and compute the cluster moments.

    All centre sets share one pass of raw sums, which are exact for integers. Sets that lose
    precision to cancellation need a second pass, which centres each point on its cluster mean.
    """
    totals = (
        collect_sums_by_set(sum_by_cluster(points, model), model) if model.sets else {}
    )
    raw_moments = {key: Moments(matrix) for key, matrix in totals.items()}
    return Fit(model, _refine_moments(points, model, raw_moments))


def sum_vectors_by_cluster(points: DataFrame, model: Model) -> DataFrame:
    """Return the size ``n`` and element-wise ``vector_sum`` of each non-empty cluster."""
    total = col("total")
    return (
        sum_by_cluster(points, model, count_and_vector)
        .withColumns(
            {
                "n": total[0].cast("bigint"),
                "vector_sum": F.slice(total, 2, array_size(total)),
            }
        )
        .filter(col("n") > 0)
        .drop("total")
    )


def group_moments(points: DataFrame, template: Model) -> dict[tuple, Moments]:
    """The moments of each group as a single cluster. Fails on a vector that is not valid."""

    def aggregate_batch(batch: pa.RecordBatch) -> KeyedVectors:
        if batch["features"].null_count:
            raise ValueError(INVALID_VECTORS_MESSAGE)
        for group, _, vectors in iter_blocks(*batch.columns):
            terms = moment_terms(template.space.embed(vectors))
            yield (*group, vectors.shape[1]), np.hstack(
                [term.sum(axis=0) for term in terms]
            )

    key_schema = replace(template, set_column="n_dims").key_schema
    sums_df = sum_vectors(
        points.select(template.input_columns), aggregate_batch, key_schema
    )
    totals = collect_sums(sums_df, MAX_MODEL_VALUES)
    lengths = {key[-1] for key in totals}
    if len(lengths) > 1 or not all(
        np.isfinite(total).all() for total in totals.values()
    ):
        raise ValueError(INVALID_VECTORS_MESSAGE)
    raw_moments = {key: Moments(total[None]) for key, total in totals.items()}
    mean_model = template.with_sets(
        {key: CentreSet.of(m.means) for key, m in raw_moments.items()}
    )
    return {
        key[:-1]: m
        for key, m in _refine_moments(points, mean_model, raw_moments).items()
    }


def _refine_moments(
    points: DataFrame, model: Model, raw_moments: dict[ModelKey, Moments]
) -> dict[ModelKey, Moments]:
    means = {
        key: moments.means for key, moments in raw_moments.items() if moments.blurred
    }
    if not means:
        return raw_moments
    submodel = model.only(means)

    def aggregate_batch(batch: pa.RecordBatch) -> KeyedVectors:
        for _, vectors, assignments in submodel.walk(*batch.columns):
            for key, cluster_indices in assignments.items():
                terms = np.column_stack(
                    moment_terms(vectors - means[key][cluster_indices])
                )
                totals = membership_matrix(cluster_indices, len(means[key])) @ terms
                yield from zip(list_cluster_keys(submodel, [key]), totals, strict=True)

    input_df = points.select(model.input_columns)
    sums_df = sum_vectors(input_df, aggregate_batch, f"{model.key_schema}, cluster int")
    centred_sums = collect_sums_by_set(sums_df, submodel)
    return raw_moments | {
        key: Moments(totals, means[key]) for key, totals in centred_sums.items()
    }
