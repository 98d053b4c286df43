"""Jobs that interpret the clusters defined by supplied or saved ``centres``.

Unless stated otherwise, each job uses the valid training images of a task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from glyphmeans.layout import ALL_DIGITS, DIGIT_IMAGES
from glyphmeans.operators import interpret
from glyphmeans.operators.assign import assign, memberships
from glyphmeans.operators.projection import project_onto_principal_axes
from glyphmeans.plans.inputs import (
    load_all_task_inputs,
    load_digit_points,
    load_given_model,
    load_task_inputs,
)


def cluster_sizes(
    spark: SparkSession, data_dir: str, task: str = "four", centres: str | None = None
) -> DataFrame:
    """Compute the size and share of each non-empty cluster for every k, to detect imbalance."""
    points, model = load_task_inputs(spark, data_dir, task, centres=centres)
    return interpret.sizes(assign(points, model, distances=False))


def contingency(
    spark: SparkSession, data_dir: str, task: str = "four", centres: str | None = None
) -> DataFrame:
    """Build the cluster-by-label contingency table for each k, with cluster and label shares."""
    assignments = assign(
        *load_task_inputs(spark, data_dir, task, centres=centres), distances=False
    )
    return interpret.with_label_shares(interpret.label_counts(assignments))


def cluster_purity(
    spark: SparkSession, data_dir: str, centres: str | None = None
) -> DataFrame:
    """Compute each cluster's majority label and purity, for every task and k."""
    points, model = load_all_task_inputs(spark, data_dir, centres)
    counts = interpret.label_counts(
        assign(points, model, distances=False), model.key_columns
    )
    return interpret.purity(counts, model.key_columns)


def centre_grid(
    spark: SparkSession,
    data_dir: str,
    task: str = "four",
    k: int = 4,
    centres: str | None = None,
) -> DataFrame:
    """Return each cluster's centre and mean image as a pixel grid for plotting."""
    images = interpret.centres_and_means(
        *load_task_inputs(spark, data_dir, task, k, centres)
    ).drop("k")
    return interpret.pixel_grid(
        images, DIGIT_IMAGES.width, centre_value="centre", mean_value="mean"
    )


def cluster_sketches(
    spark: SparkSession,
    data_dir: str,
    task: str = "four",
    k: int = 4,
    centres: str | None = None,
) -> DataFrame:
    """Render the mean image of each non-empty cluster as ASCII art for terminal display."""
    means = interpret.centres_and_means(
        *load_task_inputs(spark, data_dir, task, k, centres)
    )
    ascii_art = interpret.render_ascii_art(
        means.select("cluster", "mean"), "mean", DIGIT_IMAGES
    )
    return ascii_art.orderBy("cluster", "grid_row")


def cluster_exemplars(
    spark: SparkSession,
    data_dir: str,
    task: str = "four",
    count: int = 5,
    centres: str | None = None,
) -> DataFrame:
    """Return each cluster's images nearest to and farthest from its centre, for every k."""
    assignments = assign(*load_task_inputs(spark, data_dir, task, centres=centres))
    return interpret.find_exemplars(assignments, count).withColumnRenamed(
        "id", "image_id"
    )


def cluster_outliers(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    min_z_score: float = 2.0,
    centres: str | None = None,
) -> DataFrame:
    """Find outliers among all training images by z-score of distance to their ten-digit centre."""
    points = load_digit_points(spark, data_dir, "train")
    model = load_given_model(spark, data_dir, "ten", k, centres)
    return interpret.find_outliers(points, model, min_z_score).select(
        col("id").alias("image_id"), "label", "cluster", "distance", "z_score"
    )


def cluster_minority_images(
    spark: SparkSession,
    data_dir: str,
    task: str = "four",
    k: int = 4,
    centres: str | None = None,
) -> DataFrame:
    """Return the images whose label differs from their cluster's majority label."""
    return interpret.minority_members(
        *load_task_inputs(spark, data_dir, task, k, centres)
    ).select(
        col("id").alias("image_id"), "label", "cluster", "majority_label", "sq_dist"
    )


def cluster_radius_quantiles(
    spark: SparkSession,
    data_dir: str,
    task: str = "four",
    error: float = 0.002,
    centres: str | None = None,
) -> DataFrame:
    """Estimate each cluster's 50th, 90th and 99th percentiles of distance to its centre."""
    assignments = assign(*load_task_inputs(spark, data_dir, task, centres=centres))
    return interpret.radius_quantiles(assignments, (50, 90, 99), error)


def cluster_transitions(
    spark: SparkSession, data_dir: str, task: str = "four", centres: str | None = None
) -> DataFrame:
    """Count transitions from each k to the next, to show which clusters split, merge or persist."""
    return interpret.transitions(
        *load_task_inputs(spark, data_dir, task, centres=centres)
    )


def distinguishing_pixels(
    spark: SparkSession,
    data_dir: str,
    task: str = "four",
    k: int = 4,
    count: int = 10,
    centres: str | None = None,
) -> DataFrame:
    """Return the pixels whose means differ most between each cluster and all other images."""
    return interpret.top_contrast_dimensions(
        *load_task_inputs(spark, data_dir, task, k, centres), count
    ).drop("k")


def writer_cluster_mix(
    spark: SparkSession,
    data_dir: str,
    task: str = "four",
    k: int = 10,
    centres: str | None = None,
) -> DataFrame:
    """Summarise assignments per writer and digit, to check if clusters reflect handwriting."""
    points, model = load_task_inputs(spark, data_dir, task, k, centres)
    return interpret.cluster_distribution(points, model, "writer_id").select(
        "writer_id",
        "label",
        "n",
        "n_clusters",
        "main_cluster",
        "main_share",
        "overall_share",
    )


def holdout_confusion(
    spark: SparkSession, data_dir: str, k: int = 10, centres: str | None = None
) -> DataFrame:
    """Build the ten-digit test confusion matrix, predicting each cluster's majority train label."""
    points = load_digit_points(spark, data_dir, labels=ALL_DIGITS)
    assignments = assign(
        points, load_given_model(spark, data_dir, "ten", k, centres), distances=False
    )
    return interpret.confusion_matrix(assignments).drop("k")


def cluster_map_2d(
    spark: SparkSession,
    data_dir: str,
    task: str = "four",
    k: int = 4,
    centres: str | None = None,
) -> DataFrame:
    """Return each image's cluster and its projection onto the first two principal components."""
    points, model = load_task_inputs(spark, data_dir, task, k, centres)
    projected_points = points.withColumns(
        {
            "place": project_onto_principal_axes(points, DIGIT_IMAGES.dims),
            "clusters": memberships(model),
        }
    )
    return projected_points.select(
        col("id").alias("image_id"),
        "label",
        get("clusters", 0)["cluster"].alias("cluster"),
        col("place")[0].alias("x"),
        col("place")[1].alias("y"),
    )
