"""Sweep over values of k and select the best by silhouette score."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from glyphmeans.errors import NoScoreError
from glyphmeans.functions.counts import row_count
from glyphmeans.operators.evaluate import mark_best
from glyphmeans.operators.interpret import purity
from glyphmeans.operators.kmeans import fit_kmeans
from glyphmeans.operators.moments import Fit
from glyphmeans.operators.reproducible import FIXED_POINT_SPACE, fit_reproducibly
from glyphmeans.operators.select import cached, drop_label
from glyphmeans.operators.silhouette import compute_point_silhouettes
from glyphmeans.operators.spaces import UNSCALED_SPACE, FeatureSpace
from glyphmeans.operators.spark_ml import fit_with_spark_ml
from glyphmeans.sources.folders import checkpoint_dataframe


@dataclass(frozen=True)
class FitMethod:
    """A k-means fit function and the feature space in which its centres are applied."""

    fit: Callable[..., Fit]
    space: FeatureSpace = UNSCALED_SPACE


METHODS = {
    "shared": FitMethod(fit_kmeans),
    "reproducible": FitMethod(fit_reproducibly, FIXED_POINT_SPACE),
    "spark_ml": FitMethod(fit_with_spark_ml),
}
DEFAULT_METHOD = "shared"


@dataclass(frozen=True)
class Sweep:
    """A scored fit whose lineage no longer depends on the input points.

    ``counts`` holds the point count ``n`` per centre set, cluster and label, along with the set's
    ``silhouette`` and an ``is_best`` flag marking the best set in each group.
    """

    fit: Fit
    counts: DataFrame

    def require_score(self) -> "Sweep":
        """Return this sweep, or raise if it has no points or no k has a silhouette score."""
        if all(
            moments.filled.sum() < 2
            for moments in self.fit.require_points().moments.values()
        ):
            raise NoScoreError(
                "No k has a silhouette: all vectors fall into a single cluster"
            )
        return self

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Join each row to the ``silhouette`` and ``is_best`` of its centre set."""
        keys = self.fit.model.key_columns
        scores_df = self.counts.select(*keys, "silhouette", "is_best").distinct()
        return df.join(broadcast(scores_df), keys)

    def scores(self) -> DataFrame:
        """Return ``n``, ``n_clusters``, ``wssse``, ``silhouette`` and ``is_best`` per centre set."""
        return self.with_scores(self.fit.totals(self.counts.sparkSession))

    def clusters(self) -> DataFrame:
        """Return each nonempty cluster's centre, size and purity, with its centre set's scores."""
        keys = self.fit.model.key_columns
        geometry_df = self.fit.clusters(self.counts.sparkSession).drop("n")
        purity_df = purity(self.counts, [*keys, "silhouette", "is_best"])
        return purity_df.join(broadcast(geometry_df), [*keys, "cluster"])


def get_fit_method(name: str) -> FitMethod:
    """Look up a fit method in ``METHODS`` by name."""
    if name not in METHODS:
        raise ValueError(f"method must be one of {sorted(METHODS)}, not {name!r}")
    return METHODS[name]


def run_k_sweep(
    points: DataFrame,
    ks: Iterable[int],
    by: str | None = None,
    method: str = DEFAULT_METHOD,
    **options,
) -> Sweep:
    """Fit each k on valid points with the label column dropped, then score the fits."""
    fit_fn = get_fit_method(method).fit
    with cached(points) as points:
        return score(points, fit_fn(drop_label(points), ks, by, **options))


def score(points: DataFrame, fit: Fit) -> Sweep:
    """Compute silhouettes for all centre sets in one pass, with label counts if labels exist."""
    keys = fit.model.key_columns
    label_columns = (
        ["label"] if "label" in points.columns and "label" not in keys else []
    )
    set_window = Window.partitionBy(keys)
    counts_df = (
        compute_point_silhouettes(points, fit)
        .groupBy(*keys, "cluster", *label_columns)
        .agg(row_count(), F.sum("silhouette").alias("silhouette"))
        .withColumn(
            "silhouette",
            F.sum("silhouette").over(set_window) / F.sum("n").over(set_window),
        )
    )
    return Sweep(
        fit, checkpoint_dataframe(mark_best(counts_df, fit.model.group_columns))
    )
