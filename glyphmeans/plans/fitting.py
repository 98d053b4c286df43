"""Jobs that fit k-means on the valid images. Labels are never used as features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, broadcast, col, posexplode

from glyphmeans.layout import (
    ALL_DIGITS,
    DEFAULT_KS,
    DEFAULT_SEED,
    DIGIT_IMAGES,
    FOUR_CLASSES,
)
from glyphmeans.operators.assign import assign
from glyphmeans.operators.convergence import track_convergence
from glyphmeans.operators.evaluate import agreement_with
from glyphmeans.operators.interpret import holdout_accuracy, label_counts, purity
from glyphmeans.operators.kmeans import (
    DEFAULT_MAX_ROUNDS,
    validate_ks,
    fit_in_few_passes,
    fit_kmeans,
    fit_restarts,
    refine,
)
from glyphmeans.operators.reproducible import fit_reproducibly
from glyphmeans.operators.saved import load_model, save_model
from glyphmeans.operators.select import cached, drop_label
from glyphmeans.operators.silhouette import compute_silhouette_scores
from glyphmeans.operators.spaces import UnitNormSpace
from glyphmeans.operators.sweep import run_k_sweep
from glyphmeans.plans.inputs import (
    get_centres_path,
    load_digit_points,
    load_given_model,
    load_task_inputs,
)
from glyphmeans.sources.folders import checkpoint_dataframe, prepare_job_folder
from glyphmeans.sources.tables import get_digit_paths

CENTRES_TABLE = "centres"


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labels: Sequence[int] = FOUR_CLASSES,
    k: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means for one k on train and test, and save the ``centres`` and assignments."""
    validate_ks([k])
    settings = {"labels": labels, "k": k, "seed": seed}
    folder = prepare_job_folder(
        spark, output, "kmeans_fit", get_digit_paths(data_dir), **settings
    )
    with cached(load_digit_points(spark, data_dir, labels=labels)) as points:
        if not (folder / CENTRES_TABLE).exists():
            fit = fit_kmeans(drop_label(points), [k], seed=seed)
            save_model(fit.require_points().model, folder / CENTRES_TABLE)
        assigned_points = assign(
            points, load_model(folder / CENTRES_TABLE, DIGIT_IMAGES), distances=False
        )
        assignments = assigned_points.select(
            "split", col("id").alias("image_id"), "label", "cluster"
        )
        (folder / "assignments").write_once(assignments)
    return (folder / "assignments").read(assignments.schema)


def sweep_k(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = (5, 10, 15, 20),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit each k in ``ks`` on all images, labelled or not, and flag the best by silhouette."""
    sweep = run_k_sweep(drop_label(load_digit_points(spark, data_dir)), ks, seed=seed)
    return sweep.with_scores(sweep.fit.clusters(spark).drop("sq_dist_sum"))


def kmeans_reproducible(
    spark: SparkSession, data_dir: str, labels: Sequence[int] = FOUR_CLASSES, k: int = 4
) -> DataFrame:
    """Fit deterministic, order-independent centres on train; return a row per cluster and pixel."""
    fit = fit_reproducibly(
        drop_label(load_digit_points(spark, data_dir, "train", labels)), [k]
    )
    return fit.clusters(spark, include_empty=True).select(
        "cluster", posexplode("centre").alias("dim", "value"), "n"
    )


def sweep_k_reproducible(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labels: Sequence[int] = FOUR_CLASSES,
    ks: Sequence[int] = DEFAULT_KS,
) -> DataFrame:
    """Run a deterministic k sweep on the training images that can be resumed or extended.

    The centres and scores for each k are committed together, as one partition of the ``fits``
    table. A rerun with the same ``output`` fits only the missing values of k.
    """
    ks = validate_ks(ks)
    input_paths = get_digit_paths(data_dir, "train")
    fits_table = (
        prepare_job_folder(
            spark, output, "sweep_k_reproducible", input_paths, labels=labels
        )
        / "fits"
    )
    if missing_ks := set(ks) - set(map(int, fits_table.partitions("k"))):
        with cached(
            drop_label(load_digit_points(spark, data_dir, "train", labels))
        ) as points:
            fit = fit_reproducibly(points, missing_ks)
            scores = compute_silhouette_scores(points, fit).drop("n", "wssse")
            centres = broadcast(fit.clusters(spark, include_empty=True))
            fits_table.add_partitions(scores.join(centres, "k"), "k")
    saved_fits = fits_table.read(
        "k int, n_clusters int, wssse double, silhouette double"
    )
    scores = saved_fits.select("k", "n_clusters", "wssse", "silhouette")
    return scores.filter(col("k").isin(ks)).distinct()


def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    task: str = "four",
    max_shift: float = 1e-4,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    centres: str | None = None,
) -> DataFrame:
    """Warm-start k-means on train from each of a task's centre sets, and save the ``centres``.

    Returns a row per initial centre with its set's iteration count (``rounds``), its final cluster
    size and cost, and its displacement (``moved``).
    """
    input_paths = [
        *get_digit_paths(data_dir, "train"),
        get_centres_path(data_dir, centres),
    ]
    settings = {"task": task, "max_shift": max_shift, "max_rounds": max_rounds}
    folder = prepare_job_folder(
        spark, output, "kmeans_warm_start", input_paths, **settings
    )
    points, initial_model = load_task_inputs(spark, data_dir, task, centres=centres)
    fit = refine(drop_label(points), initial_model, max_rounds, max_shift=max_shift)
    save_model(fit.model, folder / CENTRES_TABLE)
    return fit.changes_from(spark, initial_model)


def kmeans_convergence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 10,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    centres: str | None = None,
) -> DataFrame:
    """Track convergence on all training images, to see how many iterations a fit needs.

    The centres are checkpointed to ``rounds`` after each iteration. A rerun with the same
    ``output`` resumes from the latest checkpoint and may use a higher ``max_rounds``.
    """
    input_paths = [
        *get_digit_paths(data_dir, "train"),
        get_centres_path(data_dir, centres),
    ]
    folder = prepare_job_folder(spark, output, "kmeans_convergence", input_paths, k=k)
    points = drop_label(load_digit_points(spark, data_dir, "train"))
    initial_model = load_given_model(spark, data_dir, "ten", k, centres)
    return track_convergence(points, initial_model, folder / "rounds", max_rounds)


def kmeans_per_class(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster each digit's training images into k writing styles, sharing passes over the data."""
    points = load_digit_points(spark, data_dir, "train", ALL_DIGITS)
    return (
        fit_kmeans(points, [k], by="label", seed=seed)
        .clusters(spark)
        .drop("k", "sq_dist_sum")
    )


def kmeans_restarts(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[int] = FOUR_CLASSES,
    k: int = 4,
    runs: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means on train from several random initialisations, to assess cluster stability.

    ``is_best`` flags the run with the lowest cost, and ``agreement`` is the adjusted Rand index
    between each run's assignments and those of the best run.
    """
    with cached(
        drop_label(load_digit_points(spark, data_dir, "train", labels))
    ) as points:
        fit = fit_restarts(points, k, runs, seed)
        (best_run,) = min(
            fit.moments, key=lambda run_key: (fit.wssse(run_key), run_key), default=(1,)
        )
        stability = checkpoint_dataframe(agreement_with(points, fit.model, best_run))
    return (
        fit.clusters(spark)
        .drop("sq_dist_sum")
        .withColumn("is_best", col("run") == best_run)
        .join(broadcast(stability.select("run", col("ari").alias("agreement"))), "run")
    )


def kmeans_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labels: Sequence[int] = FOUR_CLASSES,
    k: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit on train, save and reload the ``centres``, and evaluate them on the test split."""
    input_paths = get_digit_paths(data_dir, "train")
    settings = {"labels": labels, "k": k, "seed": seed}
    centres_table = (
        prepare_job_folder(spark, output, "kmeans_holdout", input_paths, **settings)
        / CENTRES_TABLE
    )
    with cached(load_digit_points(spark, data_dir, labels=labels)) as points:
        if not centres_table.exists():
            train_points = drop_label(points.filter(col("split") == "train"))
            save_model(fit_kmeans(train_points, [k], seed=seed).model, centres_table)
        model = load_model(centres_table, DIGIT_IMAGES)
        holdout_metrics = checkpoint_dataframe(
            holdout_accuracy(assign(points, model, distances=False))
        )
    return holdout_metrics.join(
        broadcast(model.to_frame(spark)), ["k", "cluster"]
    ).select("cluster", "centre", *holdout_metrics.drop("k", "cluster").columns)


def kmeans_approximate(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit k-means on a summary of all images built in a few passes, and compute the exact cost."""
    fit = fit_in_few_passes(drop_label(load_digit_points(spark, data_dir)), k, seed)
    return fit.clusters(spark).drop("k", "wssse")


def kmeans_cosine(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[int] = FOUR_CLASSES,
    k: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the training images by cosine distance, to group by shape rather than intensity."""
    nonzero_points = load_digit_points(spark, data_dir, "train", labels).filter(
        array_max("features") > 0
    )
    with cached(nonzero_points) as points:
        fit = fit_kmeans(drop_label(points), [k], space=UnitNormSpace(), seed=seed)
        majority_labels = checkpoint_dataframe(
            purity(label_counts(assign(points, fit.model, distances=False)))
        )
    cost = (col("wssse") / 2).alias("cost")
    return majority_labels.join(
        broadcast(fit.clusters(spark).drop("n")), ["k", "cluster"]
    ).select("cluster", "centre", "n", "majority_label", "purity", "n_images", cost)
