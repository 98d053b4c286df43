"""Choosing k, and measures of a grouping beside the silhouette."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode_outer,
    inline,
    isnotnull,
    lag,
    lit,
    log,
    map_from_entries,
    row_number,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from glyphmeans.functions.distances import sq_distances, sq_norms
from glyphmeans.operators.assign import memberships, nearest_centres
from glyphmeans.operators.interpret import label_counts
from glyphmeans.operators.model import Model
from glyphmeans.operators.moments import Fit
from glyphmeans.operators.sums import create_dataframe

# Scores that agree to this many decimals are tied; beyond it lies the noise of summation order.
SCORE_DECIMALS = 9


def silhouette_rank(within: Sequence[str] = ()) -> Column:
    """The place, from 1, of a row's k by descending ``silhouette``; ties go to the lower k.

    It is null for a k without a score. Use it on aggregated tables only.
    """
    ranking = Window.partitionBy(*within).orderBy(
        F.round("silhouette", SCORE_DECIMALS).desc(), "k"
    )
    return when(isnotnull("silhouette"), dense_rank().over(ranking))


def mark_best(scores: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``is_best``, which is true for the k with the highest silhouette."""
    return scores.withColumn("is_best", silhouette_rank(within).eqNullSafe(1))


def best_and_runner_up(scores: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The best ``k`` and its ``silhouette``, with ``next_k`` and ``next_silhouette``."""

    def at(place: int, column: str) -> Column:
        return F.max(when(col("place") == place, col(column)))

    return (
        scores.withColumn("place", silhouette_rank(within))
        .groupBy(*within)
        .agg(
            at(1, "k").alias("k"),
            at(1, "silhouette").alias("silhouette"),
            at(2, "k").alias("next_k"),
            at(2, "silhouette").alias("next_silhouette"),
        )
        .filter(isnotnull("k"))
    )


def elbow_curve(assigned: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """For each k: ``n``, the cost ``wssse`` and its ``relative_drop`` from the k before."""
    previous = lag("wssse").over(Window.partitionBy(*within).orderBy("k"))
    return (
        assigned.groupBy(*within, "k")
        .agg(count("*").alias("n"), F.sum("sq_dist").alias("wssse"))
        .withColumn("relative_drop", try_divide(previous - col("wssse"), previous))
    )


def dispersion_indices(points: DataFrame, fit: Fit) -> DataFrame:
    """The Calinski-Harabasz index (higher is better) and Davies-Bouldin index of each set."""
    keys = fit.model.key_columns
    means = {key: moments.means for key, moments in fit.moments.items()}
    clusters = (
        points.select(
            *fit.model.group_columns, inline(nearest_centres(fit.model, means))
        )
        .groupBy(*keys, "cluster")
        .agg(
            count("*").alias("size"),
            F.sum("sq_dist").alias("within"),
            avg(sqrt("sq_dist")).alias("spread"),
        )
        .join(broadcast(_compute_separation(points, fit)), [*keys, "cluster"])
    )
    whole_set = (
        Window.partitionBy(keys)
        .orderBy("cluster")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # A cluster's gap to itself is 0, which makes that ratio null and leaves it out.
    ratios = zip_with(
        "spreads", "gaps", lambda spread, gap: try_divide(col("spread") + spread, gap)
    )
    n, n_clusters = F.sum("size"), count("*")
    between = try_divide(F.sum("between"), n_clusters - 1)
    within = try_divide(F.sum("within"), n - n_clusters)
    return (
        clusters.withColumn("spreads", collect_list("spread").over(whole_set))
        .groupBy(keys)
        .agg(
            n.alias("n"),
            n_clusters.cast("int").alias("n_clusters"),
            try_divide(between, within).alias("calinski_harabasz"),
            avg(array_max(ratios)).alias("davies_bouldin"),
        )
    )


def agreement(counts: DataFrame, keys: Sequence[str] = ("k",)) -> DataFrame:
    """``purity``, ``ari`` and ``nmi`` from counts ``n`` by ``cluster`` and ``label``.

    ``ari`` is the adjusted Rand index and ``nmi`` the mutual information over the mean of the
    two entropies. Each is 1 where its formula would divide by zero.
    """
    # Doubles, because the number of pairs overflows 64 bits at a few billion points.
    n = col("n").cast("double")
    cells = counts.withColumns(
        {
            "total": F.sum(n).over(Window.partitionBy(*keys)),
            "in_cluster": F.sum(n).over(Window.partitionBy(*keys, "cluster")),
            "in_label": F.sum(n).over(Window.partitionBy(*keys, "label")),
            "place": row_number().over(
                Window.partitionBy(*keys, "cluster").orderBy(desc("n"))
            ),
        }
    )
    total = col("total")
    in_cluster = col("in_cluster")
    in_label = col("in_label")

    def pairs(size: Column) -> Column:
        return F.sum(n * (size - 1) / 2)

    def entropy(size: Column) -> Column:
        return F.sum(n / total * log(total / size))

    every = pairs(total)
    clustered = pairs(in_cluster)
    labelled = pairs(in_label)
    ari = try_divide(
        2 * (every * pairs(n) - clustered * labelled),
        clustered * (every - labelled) + labelled * (every - clustered),
    )
    information = F.sum(n / total * log(n * total / (in_cluster * in_label)))
    nmi = try_divide(2 * information, entropy(in_cluster) + entropy(in_label))
    return cells.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        (F.sum(when(col("place") == 1, n)) / F.sum(n)).alias("purity"),
        coalesce(ari, lit(1.0)).alias("ari"),
        coalesce(nmi, lit(1.0)).alias("nmi"),
    )


def agreement_with(points: DataFrame, model: Model, chosen: int) -> DataFrame:
    """The ``agreement`` of every set with the chosen one, whose clusters stand in for labels."""
    groups = model.group_columns
    placed = points.select(
        *groups, map_from_entries(memberships(model)).alias("cluster_in")
    )
    compared = placed.select(
        *groups,
        explode_outer("cluster_in").alias(model.set_column, "cluster"),
        col("cluster_in")[chosen].alias("label"),
    )
    return agreement(label_counts(compared, model.key_columns), model.key_columns)


def _compute_separation(points: DataFrame, fit: Fit) -> DataFrame:
    """Each nonempty cluster's term of the between-cluster scatter, and ``gaps`` to all means."""
    rows = []
    for key, moments in fit.moments.items():
        numbers, filled = (
            fit.model.sets[key].numbers[moments.filled],
            moments[moments.filled],
        )
        overall = np.average(filled.means, axis=0, weights=filled.counts)
        between = filled.counts * sq_norms(filled.means - overall)
        gaps = np.sqrt(sq_distances(filled.means, filled.means))
        rows += [
            (*key, *cluster) for cluster in zip(numbers, between, gaps, strict=True)
        ]
    schema = (
        f"{fit.model.key_schema}, cluster int, `between` double, gaps array<double>"
    )
    return create_dataframe(points.sparkSession, rows, schema)
