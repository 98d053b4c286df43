"""Cluster profiling by label, membership and pixel values.

Window functions run over aggregates or keep only the top N rows, and broadcast tables have only a
few rows per centre. No step shuffles all members of a cluster into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    regexp_extract_all,
    row_number,
    sqrt,
    stddev,
    struct,
    transform,
    try_divide,
    when,
)

from glyphmeans.functions.counts import most_frequent, row_count, share_within
from glyphmeans.functions.vectors import grid_position
from glyphmeans.layout import VectorSpec
from glyphmeans.operators.assign import assign, memberships
from glyphmeans.operators.model import Model
from glyphmeans.operators.moments import sum_vectors_by_cluster
from glyphmeans.operators.sums import broadcast_if_small
from glyphmeans.sources.folders import checkpoint_dataframe

# Predicted label for a cluster with no training points.
UNKNOWN_LABEL = -1

# Differences in pixel means are rounded to this many decimals, so near-equal values rank as ties.
CONTRAST_DECIMALS = 6

# ASCII art characters, from lowest to highest pixel intensity.
SHADES = " .:-=+*#%@"


def sizes(assignments: DataFrame, keys: Sequence[str] = ("k",)) -> DataFrame:
    """Return the size ``n`` of each nonempty cluster and its ``share`` of the points."""
    counts = assignments.groupBy(*keys, "cluster").agg(row_count())
    return counts.withColumn("share", share_within(*keys))


def label_counts(assignments: DataFrame, keys: Sequence[str] = ("k",)) -> DataFrame:
    """Return the point count ``n`` for each observed (cluster, label) pair."""
    return assignments.groupBy(*keys, "cluster", "label").agg(row_count())


def with_label_shares(counts: DataFrame, keys: Sequence[str] = ("k",)) -> DataFrame:
    """Add ``share_of_cluster`` and ``share_of_label`` columns to the output of ``label_counts``."""
    return counts.withColumns(
        {
            "share_of_cluster": share_within(*keys, "cluster"),
            "share_of_label": share_within(*keys, "label"),
        }
    )


def purity(counts: DataFrame, keys: Sequence[str] = ("k",)) -> DataFrame:
    """Compute each cluster's size, majority label and purity from the output of ``label_counts``."""
    return (
        counts.groupBy(*keys, "cluster")
        .agg(
            F.sum("n").alias("n"),
            most_frequent("label").alias("majority_label"),
            F.max(when(isnotnull("label"), col("n"))).alias("n_majority"),
        )
        .withColumn("purity", col("n_majority") / col("n"))
    )


def minority_members(points: DataFrame, model: Model) -> DataFrame:
    """Return the points whose label differs from their cluster's ``majority_label``."""
    keys = model.key_columns
    assignments = _materialise_memberships(points, model)
    majority_labels = purity(label_counts(assignments, keys), keys).select(
        *keys, "cluster", "majority_label"
    )
    joined = assignments.join(broadcast(majority_labels), [*keys, "cluster"])
    return joined.filter(col("label") != col("majority_label"))


def find_outliers(points: DataFrame, model: Model, min_z_score: float) -> DataFrame:
    """Return the points whose ``distance`` to their centre has a ``z_score`` above ``min_z_score``."""
    return find_outliers_from_assignments(
        _materialise_memberships(points, model), min_z_score, model.key_columns
    )


def find_outliers_from_assignments(
    assignments: DataFrame, min_z_score: float, keys: Sequence[str] = ("k",)
) -> DataFrame:
    """Like ``find_outliers``, but for materialised assignments. The input is read twice."""
    cluster_keys = [*keys, "cluster"]
    distance = col("distance")
    members = assignments.withColumn("distance", sqrt("sq_dist"))
    # Detect constant distances with min/max, since rounding can leave their stddev slightly above 0.
    distance_stats = members.groupBy(cluster_keys).agg(
        avg(distance).alias("mean"),
        when(F.max(distance) > F.min(distance), stddev(distance)).alias("deviation"),
    )
    return (
        members.join(broadcast(distance_stats), cluster_keys)
        .withColumn("z_score", try_divide(distance - col("mean"), "deviation"))
        .filter(col("z_score") > min_z_score)
        .drop("mean", "deviation")
    )


def find_exemplars(
    assignments: DataFrame,
    top_n: int,
    keys: Sequence[str] = ("k",),
    by: str = "sq_dist",
) -> DataFrame:
    """Return each cluster's ``top_n`` nearest and farthest members, with ``kind`` and rank ``place``.

    Each task keeps only its first ``top_n`` rows per cluster and kind before the shuffle.
    """
    sort_key = when(col("kind") == "nearest", col(by)).otherwise(-col(by))
    rank_window = Window.partitionBy(*keys, "cluster", "kind").orderBy(sort_key, "id")
    return (
        assignments.withColumn("kind", explode(lit(["nearest", "farthest"])))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*keys, "cluster", "kind", "place", "id", "label", by)
    )


def radius_quantiles(
    assignments: DataFrame,
    percentiles: Sequence[int],
    relative_error: float,
    keys: Sequence[str] = ("k",),
) -> DataFrame:
    """Compute approximate percentiles (e.g. ``p50``) of the distance to each cluster's centre.

    The rank error is at most ``relative_error``. The size ``n`` and ``max_distance`` are exact.
    """
    distance = sqrt("sq_dist")
    probabilities = [percentile / 100 for percentile in percentiles]
    distance_stats = assignments.groupBy(*keys, "cluster").agg(
        row_count(),
        percentile_approx(distance, probabilities, round(1 / relative_error)).alias(
            "radii"
        ),
        F.max(distance).alias("max_distance"),
    )
    percentile_cols = [
        col("radii")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return distance_stats.select(
        *keys, "cluster", "n", *percentile_cols, "max_distance"
    )


def transitions(points: DataFrame, model: Model) -> DataFrame:
    """Return the count and ``share`` of points moving from each cluster at k to each one at k + 1.

    A point's assignments for all k are held in one row, which avoids a self-join.
    """
    group_cols = model.group_columns

    def to_transition(entry: Column) -> Column:
        to_cluster = map_from_entries("clusters")[entry["k"] + 1]
        return struct(entry["k"], entry["cluster"], to_cluster)

    transition_cols = inline(transform("clusters", to_transition)).alias(
        "k", "from_cluster", "to_cluster"
    )
    return (
        points.select(*group_cols, memberships(model).alias("clusters"))
        .select(*group_cols, transition_cols)
        .filter(isnotnull("to_cluster"))
        .groupBy(*group_cols, "k", "from_cluster", "to_cluster")
        .agg(row_count())
        .withColumn("share", share_within(*group_cols, "k", "from_cluster"))
    )


def cluster_distribution(points: DataFrame, model: Model, source_col: str) -> DataFrame:
    """Summarise the distribution of points across clusters for each source (e.g. writer) and label.

    ``main_share`` is the fraction of those points in their most frequent cluster, ``main_cluster``.
    ``overall_share`` is the fraction of that label in the same cluster across all sources.
    Map-side aggregation prevents high-volume sources from causing skew.
    """
    keys = [*model.key_columns, "label"]
    assignments = assign(points.filter(isnotnull(source_col)), model, distances=False)
    counts = checkpoint_dataframe(
        assignments.groupBy(*keys, source_col, "cluster").agg(row_count())
    )
    overall_shares = (
        counts.groupBy(*keys, col("cluster").alias("main_cluster"))
        .agg(F.sum("n").alias("n"))
        .select(*keys, "main_cluster", share_within(*keys).alias("overall_share"))
    )
    source_stats = counts.groupBy(*keys, source_col).agg(
        F.sum("n").alias("n"),
        count("*").cast("int").alias("n_clusters"),
        most_frequent("cluster").alias("main_cluster"),
        (F.max("n") / F.sum("n")).alias("main_share"),
    )
    return source_stats.join(
        broadcast_if_small(overall_shares), [*keys, "main_cluster"]
    )


def holdout_accuracy(assignments: DataFrame, keys: Sequence[str] = ("k",)) -> DataFrame:
    """Count test points matching the majority training label, for each cluster with training points."""
    is_train = col("split") == "train"
    is_test = col("split") == "test"

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        _holdout_counts(assignments, keys)
        .groupBy(*keys, "cluster")
        .agg(
            count_where(is_train).alias("n_train"),
            count_where(is_test).alias("n_test"),
            F.max("predicted").alias("majority_label"),
            count_where(is_test & (col("label") == col("predicted"))).alias(
                "n_test_correct"
            ),
        )
        .withColumn("total_train", F.sum("n_train").over(Window.partitionBy(*keys)))
        .withColumn("total_test", F.sum("n_test").over(Window.partitionBy(*keys)))
        .filter(col("n_train") > 0)
    )


def confusion_matrix(assignments: DataFrame, keys: Sequence[str] = ("k",)) -> DataFrame:
    """Return the count ``n`` and ``share`` of test points for each true and ``predicted`` label."""
    return (
        _holdout_counts(assignments, keys)
        .filter(col("split") == "test")
        .groupBy(*keys, "label", "predicted")
        .agg(F.sum("n").alias("n"))
        .withColumn("share", share_within(*keys, "label"))
    )


def pixel_grid(images: DataFrame, width: int, **vector_cols: str) -> DataFrame:
    """Explode images into one row per pixel. Keyword arguments map output columns to vector columns.

    The first vector determines the number of pixels; the others may be null.
    """
    passthrough_cols = [
        column for column in images.columns if column not in vector_cols.values()
    ]
    (first_name, first_col), *other_cols = vector_cols.items()
    return images.select("*", posexplode(first_col).alias("dim", first_name)).select(
        *passthrough_cols,
        *grid_position("dim", width),
        first_name,
        *[get(vector_col, "dim").alias(name) for name, vector_col in other_cols],
    )


def render_ascii_art(images: DataFrame, vector_col: str, spec: VectorSpec) -> DataFrame:
    """Render each non-null image as ASCII art, with one line of ``text`` per ``grid_row``."""

    def pixel_to_char(value: Column) -> Column:
        intensity = (value - spec.low) / (spec.high - spec.low)
        return get(
            lit(list(SHADES)), F.round(intensity * (len(SHADES) - 1)).cast("int")
        )

    characters = array_join(transform(vector_col, pixel_to_char), "")
    lines = regexp_extract_all(characters, lit(f".{{{spec.width}}}"), 0)
    return images.select("*", posexplode(lines).alias("grid_row", "text")).drop(
        vector_col
    )


def centres_and_means(points: DataFrame, model: Model) -> DataFrame:
    """Return each ``centre`` with the ``mean`` of its members, which is null for empty clusters."""
    cluster_keys = [*model.key_columns, "cluster"]
    mean = transform("vector_sum", lambda total: total / col("n"))
    means = sum_vectors_by_cluster(points, model).select(
        *cluster_keys, mean.alias("mean")
    )
    return means.join(model.to_frame(points.sparkSession), cluster_keys, "right")


def top_contrast_dimensions(points: DataFrame, model: Model, top_n: int) -> DataFrame:
    """Return the ``top_n`` dimensions where the means inside and outside each cluster differ most."""
    keys = model.key_columns
    n = col("n")
    total = col("total")
    dim_window = Window.partitionBy(*keys, "dim")
    outside_mean = try_divide(
        F.sum(total).over(dim_window) - total, F.sum(n).over(dim_window) - n
    )
    contrast = F.round(
        F.abs(col("inside_mean") - col("outside_mean")), CONTRAST_DECIMALS
    )
    rank_window = Window.partitionBy(*keys, "cluster").orderBy(contrast.desc(), "dim")
    return (
        sum_vectors_by_cluster(points, model)
        .select(*keys, "cluster", "n", posexplode("vector_sum").alias("dim", "total"))
        .withColumns({"inside_mean": total / n, "outside_mean": outside_mean})
        .filter(isnotnull("outside_mean"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*keys, "cluster", "place", "dim", "inside_mean", "outside_mean")
    )


def _holdout_counts(assignments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``label_counts`` by split, with the cluster's majority training label as ``predicted``."""
    majority_label = most_frequent("label", among=col("split") == "train")
    predicted = coalesce(
        majority_label.over(Window.partitionBy(*keys, "cluster")), lit(UNKNOWN_LABEL)
    )
    return label_counts(assignments, [*keys, "split"]).withColumn(
        "predicted", predicted
    )


def _materialise_memberships(points: DataFrame, model: Model) -> DataFrame:
    """Checkpoint the assignments without the vectors, so that reusing them does not rescan the input."""
    columns = ["id", "label", *model.key_columns, "cluster", "sq_dist"]
    return checkpoint_dataframe(
        assign(points, model).select(list(dict.fromkeys(columns)))
    )
