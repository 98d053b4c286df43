"""Jobs that cluster the images with alternative algorithms and compare them with k-means."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, isnotnull, lit, rank, when

from glyphmeans.layout import (
    DEFAULT_KS,
    DEFAULT_SEED,
    FOUR_CLASSES,
    TASKS,
    TWO_CLASSES,
    ClassSets,
)
from glyphmeans.operators.assign import assign
from glyphmeans.operators.bisecting import fit_hierarchy
from glyphmeans.operators.evaluate import SCORE_DECIMALS, agreement
from glyphmeans.operators.graph_cut import cut_graph
from glyphmeans.operators.interpret import label_counts, purity
from glyphmeans.operators.kmeans import (
    DEFAULT_MIN_GAIN,
    validate_ks,
    fit_kmeans,
    refine,
    initialise_centres,
)
from glyphmeans.operators.mixture import fit_mixture
from glyphmeans.operators.model import Model
from glyphmeans.operators.moments import Fit, Moments, measure
from glyphmeans.operators.neighbours import find_nearest_neighbours
from glyphmeans.operators.seeding import build_coresets
from glyphmeans.operators.select import (
    cached,
    drop_label,
    get_task_label_union,
    explode_by_task,
)
from glyphmeans.operators.sweep import score, run_k_sweep
from glyphmeans.plans.inputs import load_digit_points
from glyphmeans.session import run_concurrently
from glyphmeans.sources.folders import checkpoint_dataframe, prepare_job_folder
from glyphmeans.sources.scratch import ScratchScope
from glyphmeans.sources.tables import get_digit_paths

# Many pixels are constant within a class, so floor the standard deviation at 10 intensity levels.
MIN_PIXEL_VARIANCE = 100.0


def bisecting_kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[int] = FOUR_CLASSES,
    ks: Sequence[int] = DEFAULT_KS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each training image's cluster per hierarchy level, with scores and the best level."""
    with cached(load_digit_points(spark, data_dir, "train", labels)) as points:
        sweep = score(points, fit_hierarchy(drop_label(points), ks, seed))
        assigned_points = assign(points, sweep.fit.model, distances=False)
        assignments_df = assigned_points.select(
            "k", col("id").alias("image_id"), "label", "cluster"
        )
        return sweep.with_scores(checkpoint_dataframe(assignments_df))


def gaussian_mixture(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[int] = FOUR_CLASSES,
    k: int = 4,
    min_variance: float = MIN_PIXEL_VARIANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a Gaussian mixture to the training images, with per-component weights and variances."""
    with cached(
        drop_label(load_digit_points(spark, data_dir, "train", labels))
    ) as points:
        mixture = fit_mixture(points, fit_kmeans(points, [k], seed=seed), min_variance)
    return mixture.components(spark).drop("k")


def neighbour_graph_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labels: Sequence[int] = FOUR_CLASSES,
    k: int = 4,
    count: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a nearest-neighbour graph of the training images and partition it into k clusters.

    Chains of similar images stay together even where k-means would split them. Returns each
    image's ``neighbours`` and cluster, and saves them with ``contingency`` and ``purity`` tables.
    """
    input_paths = get_digit_paths(data_dir, "train")
    settings = {"labels": labels, "k": k, "count": count, "seed": seed}
    folder = prepare_job_folder(
        spark, output, "neighbour_graph_clusters", input_paths, **settings
    )
    if not (folder / "neighbours").exists():
        with ScratchScope() as scratch:
            points = load_digit_points(spark, data_dir, "train", labels).select(
                "id", "label", "features"
            )
            (folder / "neighbours").write_once(
                find_nearest_neighbours(points, count, scratch, seed=seed)
            )
    if not (folder / "members").exists():
        with ScratchScope() as scratch:
            neighbours_df = (folder / "neighbours").read()
            edges_df = neighbours_df.select("id", explode("neighbours").alias("other"))
            clusters_df = cut_graph(edges_df, k, scratch, seed=seed)
            (folder / "members").write_once(
                neighbours_df.join(clusters_df, "id", "left").fillna(0, "cluster")
            )
    assignments_df = (folder / "members").read()
    (folder / "contingency").write_once(label_counts(assignments_df, []))
    (folder / "purity").write_once(purity((folder / "contingency").read(), []))
    return assignments_df.select(
        col("id").alias("image_id"), "label", "neighbours", "cluster"
    )


def spark_ml_sweep(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[int] = TWO_CLASSES,
    ks: Sequence[int] = DEFAULT_KS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit Spark ML's ``KMeans`` for each k and return its cost and silhouette score."""
    points = drop_label(load_digit_points(spark, data_dir, labels=labels))
    return run_k_sweep(points, ks, method="spark_ml", seed=seed).scores()


def compare_algorithms(
    spark: SparkSession,
    data_dir: str,
    tasks: ClassSets = TASKS,
    ks: Sequence[int] = DEFAULT_KS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means, bisecting k-means and a Gaussian mixture for each k, and rank them per task.

    Returns one row per task, algorithm and k with its cost, silhouette and agreement with
    the labels. ``is_best`` marks each algorithm's best k by silhouette, while
    ``silhouette_rank`` and ``agreement_rank`` (by adjusted Rand index) rank all rows of a task.
    """
    ks = validate_ks(ks)
    with cached(
        load_digit_points(spark, data_dir, labels=get_task_label_union(tasks))
    ) as images_df:
        points = explode_by_task(images_df, tasks)
        empty_model = Model.blank(points, "task")
        # This materialises the cache. All three algorithms are initialised from these coresets.
        coresets = build_coresets(drop_label(points), empty_model, max(ks), seed)
        jobs = [
            partial(
                _score_kmeans_and_mixture,
                points,
                initialise_centres(coresets, empty_model, ks, seed),
            )
        ]
        for (task, _), coreset in coresets.items():
            jobs.append(
                partial(_score_bisecting_kmeans, points, task, coreset, ks, seed)
            )
        scores_df = reduce(DataFrame.unionByName, run_concurrently(spark, *jobs))

    def rank_by(column: str) -> Column:
        order = F.round(column, SCORE_DECIMALS).desc()
        return when(
            isnotnull(column), rank().over(Window.partitionBy("task").orderBy(order))
        )

    return scores_df.withColumns(
        {"silhouette_rank": rank_by("silhouette"), "agreement_rank": rank_by("ari")}
    )


def _score_kmeans_and_mixture(points: DataFrame, start: Model) -> DataFrame:
    unlabelled_df = drop_label(points)
    kmeans_fit = refine(unlabelled_df, start, min_gain=DEFAULT_MIN_GAIN)

    def score_mixture() -> DataFrame:
        mixture_model = fit_mixture(unlabelled_df, kmeans_fit, MIN_PIXEL_VARIANCE).model
        return _scores("gaussian_mixture", points, measure(points, mixture_model))

    score_kmeans = partial(_scores, "kmeans", points, kmeans_fit)
    return DataFrame.unionByName(
        *run_concurrently(points.sparkSession, score_kmeans, score_mixture)
    )


def _score_bisecting_kmeans(
    points: DataFrame, task: str, cells: Moments, ks: list[int], seed: int
) -> DataFrame:
    task_points = points.filter(col("task") == task)
    fit = fit_hierarchy(drop_label(task_points), ks, seed, cells)
    return _scores("bisecting_kmeans", task_points, fit).withColumn("task", lit(task))


def _scores(algorithm: str, points: DataFrame, fit: Fit) -> DataFrame:
    sweep = score(points, fit)
    keys = fit.model.key_columns
    group_columns = fit.model.group_columns
    metrics_df = sweep.scores().join(
        broadcast(agreement(sweep.counts, keys).drop("n")), keys
    )
    algorithm_col = lit(algorithm).alias("algorithm")
    return checkpoint_dataframe(
        metrics_df.select(
            *group_columns, algorithm_col, *metrics_df.drop(*group_columns).columns
        )
    )
