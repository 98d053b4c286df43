"""Silhouette scores (Rousseeuw 1987) using squared Euclidean distance, as defined by Spark ML.

For each point, ``a`` is the mean squared distance to the other members of its cluster and ``b``
is the smallest mean squared distance to another cluster. Both derive from the cluster moments, so
the exact score needs one pass for the moments and one for the points, with no pairwise distances.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from glyphmeans.functions.matrices import map_vectors
from glyphmeans.layout import ClassSets
from glyphmeans.operators.assign import memberships
from glyphmeans.operators.model import Model, CentresByKey
from glyphmeans.operators.moments import Fit, Moments, group_moments
from glyphmeans.operators.select import filter_labels, get_task_label_union
from glyphmeans.operators.sums import create_dataframe


def silhouette(a: Column, b: Column) -> Column:
    """Return (b - a) / max(a, b): 0 for a singleton cluster or a = b = 0, null if b is null."""
    return when(b.isNotNull(), coalesce(try_divide(b - a, greatest(a, b)), lit(0.0)))


def compute_silhouette_terms(
    mean_distances: np.ndarray, cluster_indices: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``a``, ``b`` and the nearest other cluster's index from mean distances to clusters.

    ``a`` is NaN for a point in a singleton cluster, and ``b`` is NaN if there is no other cluster.
    """
    own_index = (cluster_indices, np.arange(len(cluster_indices)))
    sizes = counts[cluster_indices]
    a = mean_distances[own_index] * sizes / np.where(sizes > 1, sizes - 1, np.nan)
    other_distances = mean_distances.copy()
    other_distances[own_index] = np.inf
    b = other_distances.min(axis=0)
    return a, np.where(np.isinf(b), np.nan, b), other_distances.argmin(axis=0)


def compute_point_silhouettes(points: DataFrame, fit: Fit) -> DataFrame:
    """Compute ``cluster``, ``neighbour``, ``a``, ``b`` and ``silhouette`` per point and centre set.

    The moments in ``fit`` must have been computed from the same points.
    """

    def compute_terms(
        vectors: np.ndarray, assignments: CentresByKey
    ) -> Iterable[Sequence[np.ndarray]]:
        set_moments = [fit.moments[key] for key in assignments]
        offsets = np.cumsum([len(moments) for moments in set_moments])[:-1]
        distances_by_set = np.split(
            Moments.stack(set_moments).mean_sq_distances(vectors), offsets
        )
        for (key, indices), distances in zip(
            assignments.items(), distances_by_set, strict=True
        ):
            a, b, nearest = compute_silhouette_terms(
                distances, indices, fit.moments[key].counts
            )
            yield np.where(
                np.isnan(b), np.nan, fit.model.sets[key].numbers[nearest]
            ), a, b

    memberships_col = memberships(
        fit.model, ["neighbour int", "a double", "b double"], compute_terms
    )
    return points.select("*", inline(memberships_col)).withColumn(
        "silhouette", silhouette(col("a"), col("b"))
    )


def compute_silhouette_scores(points: DataFrame, fit: Fit) -> DataFrame:
    """Return ``n``, ``n_clusters``, ``wssse`` and the mean ``silhouette`` for each centre set."""
    return aggregate_silhouettes(compute_point_silhouettes(points, fit), fit)


def aggregate_silhouettes(scored_df: DataFrame, fit: Fit) -> DataFrame:
    """Aggregate per-point ``silhouette`` values into the ``compute_silhouette_scores`` result."""
    keys = fit.model.key_columns
    means_df = scored_df.groupBy(keys).agg(avg("silhouette").alias("silhouette"))
    totals_df = fit.totals(scored_df.sparkSession)
    return means_df.join(broadcast(totals_df), keys).select(
        *totals_df.columns, "silhouette"
    )


def compute_cluster_silhouettes(points: DataFrame, fit: Fit) -> DataFrame:
    """Return the mean and minimum silhouette and the negative count for each scored cluster."""
    score = col("silhouette")
    return (
        compute_point_silhouettes(points, fit)
        .filter(isnotnull("b"))
        .groupBy(*fit.model.key_columns, "cluster")
        .agg(
            count("*").alias("n"),
            avg(score).alias("mean_silhouette"),
            F.min(score).alias("min_silhouette"),
            count_if(score < 0).alias("n_negative"),
        )
    )


def compute_class_silhouettes(points: DataFrame, tasks: ClassSets) -> DataFrame:
    """Return ``n``, ``n_classes`` and ``silhouette`` per task, treating labels as clusters."""
    classes, _, scored_df = _compute_class_distances(
        filter_labels(points, get_task_label_union(tasks))
    )
    own_index = col("own")

    def summarise_task(task: str, labels: Sequence[int]) -> Column:
        class_indices = [i for i, label in enumerate(classes) if label in labels]
        b = array_min(
            F.filter("distances", lambda _, i: i.isin(class_indices) & (i != own_index))
        )
        in_task = own_index.isin(class_indices)
        return struct(
            lit(task).alias("task"),
            count_if(in_task).alias("n"),
            lit(len(class_indices)).alias("n_classes"),
            avg(when(in_task, silhouette(col("a"), b))).alias("silhouette"),
        )

    summaries = array([summarise_task(task, labels) for task, labels in tasks.items()])
    return scored_df.agg(summaries.alias("tasks")).select(inline("tasks"))


def compute_class_pair_silhouettes(points: DataFrame) -> DataFrame:
    """Return ``n``, ``mean_distance`` (between class means) and ``silhouette`` per class pair.

    Each point is scored against all other classes in a single pass.
    """
    classes, means, scored_df = _compute_class_distances(
        points.filter(isnotnull("label"))
    )
    pairs = combinations(zip(classes, means, strict=True), 2)
    distances_df = create_dataframe(
        points.sparkSession,
        [(a, b, np.linalg.norm(mean_a - mean_b)) for (a, mean_a), (b, mean_b) in pairs],
        "label_a int, label_b int, mean_distance double",
    )
    other_label = get(lit(np.array(classes, dtype=np.int32)), "position")
    # A non-outer explode would make Spark filter on the array first, evaluating it twice.
    return (
        scored_df.select(
            "label", "a", posexplode_outer("distances").alias("position", "b")
        )
        .filter(col("label") != other_label)
        .groupBy(
            least("label", other_label).alias("label_a"),
            greatest("label", other_label).alias("label_b"),
        )
        .agg(
            count("*").alias("n"),
            avg(silhouette(col("a"), col("b"))).alias("silhouette"),
        )
        .join(broadcast(distances_df), ["label_a", "label_b"])
        .select("label_a", "label_b", "n", "mean_distance", "silhouette")
    )


def _compute_class_distances(
    points: DataFrame,
) -> tuple[list[int], np.ndarray, DataFrame]:
    """Return the distinct labels, the class means and the point-to-class distances.

    Each row has the mean squared ``distances`` to all classes, its ``own`` class index and ``a``.
    """
    moments_by_label = group_moments(points, Model.blank(points, "label"))
    if not moments_by_label:
        schema = "label int, distances array<double>, own int, a double"
        return [], np.empty((0, 0)), create_dataframe(points.sparkSession, [], schema)
    classes = sorted(label for (label,) in moments_by_label)
    moments = Moments.stack(moments_by_label[(label,)] for label in classes)

    own_index = (array_position(lit(np.array(classes)), col("label")) - 1).cast("int")
    class_size = get(lit(moments.counts.astype(float)), "own")
    distances = map_vectors(
        "features", lambda vectors: moments.mean_sq_distances(vectors).T
    )
    scored_df = points.select(
        "label", distances.alias("distances"), own_index.alias("own")
    ).withColumn("a", try_divide(get("distances", "own") * class_size, class_size - 1))
    return classes, moments.means, scored_df
