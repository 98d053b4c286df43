"""Jobs that evaluate supplied or saved ``centres``, with the ground-truth classes as a baseline.

Unless stated otherwise, each job uses the valid training images of a task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from glyphmeans.layout import ALL_DIGITS, ALL_TASKS, SPLITS
from glyphmeans.operators import evaluate, silhouette
from glyphmeans.operators.assign import assign
from glyphmeans.operators.euclidean_silhouette import euclidean_silhouettes
from glyphmeans.operators.interpret import label_counts
from glyphmeans.operators.model import Model
from glyphmeans.operators.moments import measure
from glyphmeans.plans.inputs import (
    load_all_task_inputs,
    load_digit_points,
    load_given_model,
    load_task_inputs,
    get_task_labels,
)


def assign_nearest_centre(
    spark: SparkSession, data_dir: str, task: str = "ten", centres: str | None = None
) -> DataFrame:
    """Assign every valid train and test image to its nearest centre in each centre set."""
    model = load_given_model(spark, data_dir, task, centres=centres)
    assignments = assign(load_digit_points(spark, data_dir), model)
    return assignments.select(
        "k", "split", col("id").alias("image_id"), "label", "cluster", "sq_dist"
    )


def silhouette_by_k(
    spark: SparkSession, data_dir: str, centres: str | None = None
) -> DataFrame:
    """Compute the mean silhouette per task and k; null if only one cluster is non-empty."""
    points, model = load_all_task_inputs(spark, data_dir, centres)
    return silhouette.compute_silhouette_scores(points, measure(points, model)).drop(
        "wssse"
    )


def best_k(spark: SparkSession, data_dir: str, centres: str | None = None) -> DataFrame:
    """Return each task's best k by silhouette, with the runner-up to show the margin."""
    return evaluate.best_and_runner_up(
        silhouette_by_k(spark, data_dir, centres), ["task"]
    )


def silhouette_per_image(
    spark: SparkSession,
    data_dir: str,
    task: str = "four",
    k: int = 4,
    centres: str | None = None,
) -> DataFrame:
    """Compute each image's silhouette coefficient and nearest neighbouring cluster."""
    points, model = load_task_inputs(spark, data_dir, task, k, centres)
    return silhouette.compute_point_silhouettes(points, measure(points, model)).select(
        col("id").alias("image_id"),
        "label",
        "cluster",
        "neighbour",
        "a",
        "b",
        "silhouette",
    )


def silhouette_per_cluster(
    spark: SparkSession, data_dir: str, task: str = "four", centres: str | None = None
) -> DataFrame:
    """Compute per-cluster silhouettes for each k, to identify poorly separated clusters."""
    points, model = load_task_inputs(spark, data_dir, task, centres=centres)
    return silhouette.compute_cluster_silhouettes(points, measure(points, model))


def silhouette_of_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground-truth silhouette for each task and all ten digits, on train and test."""
    points = load_digit_points(spark, data_dir, labels=ALL_DIGITS)
    return silhouette.compute_class_silhouettes(points, ALL_TASKS)


def silhouette_euclidean(
    spark: SparkSession,
    data_dir: str,
    task: str = "four",
    tolerance: float = 0.01,
    centres: str | None = None,
) -> DataFrame:
    """Estimate each k's silhouette using unsquared Euclidean distance, within ``tolerance``."""
    return euclidean_silhouettes(
        *load_task_inputs(spark, data_dir, task, centres=centres), tolerance
    )


def wssse_by_k(
    spark: SparkSession, data_dir: str, task: str = "four", centres: str | None = None
) -> DataFrame:
    """Compute the elbow curve: each k's WSSSE and its relative drop from the previous k."""
    return evaluate.elbow_curve(
        assign(*load_task_inputs(spark, data_dir, task, centres=centres))
    )


def validity_indices(
    spark: SparkSession, data_dir: str, task: str = "four", centres: str | None = None
) -> DataFrame:
    """Compute Calinski-Harabasz and Davies-Bouldin indices per k, to cross-check the silhouette."""
    points, model = load_task_inputs(spark, data_dir, task, centres=centres)
    return evaluate.dispersion_indices(points, measure(points, model))


def label_agreement(
    spark: SparkSession, data_dir: str, task: str = "four", centres: str | None = None
) -> DataFrame:
    """Compute purity, ARI and NMI against the ground-truth labels for each k."""
    assignments = assign(
        *load_task_inputs(spark, data_dir, task, centres=centres), distances=False
    )
    return evaluate.agreement(label_counts(assignments))


def train_test_scores(
    spark: SparkSession, data_dir: str, task: str = "four", centres: str | None = None
) -> DataFrame:
    """Score the same centres on train and test separately, to check if both favour the same k."""
    points = load_digit_points(spark, data_dir, labels=get_task_labels(task))
    centre_sets = load_given_model(spark, data_dir, task, centres=centres).sets
    split_model = Model.blank(points, by="split").with_sets(
        {
            (split, *key): centres
            for split in SPLITS
            for key, centres in centre_sets.items()
        }
    )
    scores = silhouette.compute_silhouette_scores(points, measure(points, split_model))
    mean_sq_dist = (col("wssse") / col("n")).alias("mean_sq_dist")
    return evaluate.mark_best(scores, ["split"]).select(
        "k", "split", "n", mean_sq_dist, "silhouette", "is_best"
    )
