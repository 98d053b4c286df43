"""Build a report for a saved model. The following tables are written to the job folder:

``members``
    Every image with its label, cluster, distance and 2D PCA coordinates (``x``, ``y``).
``scores``, ``contingency``, ``clusters``
    The model's cost and silhouette, its cluster-by-label counts, and a summary of each cluster.
``exemplars``, ``outliers``
    Each cluster's nearest and farthest members, and its outliers by distance from the centre.
``centre_grid``, ``sketches``
    Each cluster's centre and mean image as pixels, and the mean image as ASCII art.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    sort_array,
    sqrt,
    struct,
    when,
)

from glyphmeans.layout import DEFAULT_SEED, DIGIT_IMAGES
from glyphmeans.operators import interpret
from glyphmeans.operators.assign import assign
from glyphmeans.operators.kmeans import fit_kmeans
from glyphmeans.operators.moments import Fit, measure
from glyphmeans.operators.projection import project_onto_principal_axes
from glyphmeans.operators.saved import save_model
from glyphmeans.operators.select import cached, drop_label
from glyphmeans.operators.silhouette import compute_silhouette_scores
from glyphmeans.operators.sums import create_dataframe
from glyphmeans.plans.inputs import load_digit_points, load_given_model, get_task_labels
from glyphmeans.session import run_concurrently
from glyphmeans.sources.folders import Folder, prepare_job_folder
from glyphmeans.sources.tables import get_digit_paths

# Distances that are equal when rounded to this many decimal places are treated as ties.
DISTANCE_DECIMALS = 6


def interpret_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    centres: str | None = None,
    task: str = "four",
    k: int = 4,
    count: int = 5,
    min_z_score: float = 2.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report a model's majority labels, exemplars, outliers, ASCII art and 2D projection.

    Uses the train split. If ``centres`` is omitted, a model is fitted and saved first. Returns
    one row per nonempty cluster.
    """
    inputs = get_digit_paths(data_dir, "train") + ([centres] if centres else [])
    settings = {
        "task": task,
        "k": k,
        "count": count,
        "min_z_score": min_z_score,
        "seed": seed,
    }
    folder = prepare_job_folder(
        spark, output, "interpret_saved_model", inputs, **settings
    )
    if not (folder / "clusters").exists():
        with cached(
            load_digit_points(spark, data_dir, "train", get_task_labels(task))
        ) as points_df:
            model_folder = folder / "centres"
            if not centres and not model_folder.exists():
                fit = fit_kmeans(drop_label(points_df), [k], seed=seed)
                save_model(fit.require_points().model, model_folder)
            model = load_given_model(
                spark, data_dir, task, k, centres or model_folder.path
            )
            _report(
                points_df,
                measure(points_df, model).require_points(),
                folder,
                count,
                min_z_score,
            )
    return (folder / "clusters").read()


def _report(
    points_df: DataFrame, fit: Fit, folder: Folder, count: int, min_z_score: float
) -> None:
    """Write the report tables.

    Vectors are scanned only for the projection and the silhouette; downstream tables are
    derived from the saved ``members`` table.
    """

    def write_and_reload(**tables: DataFrame) -> Sequence[DataFrame]:
        writes = [
            partial((folder / name).write_once, df) for name, df in tables.items()
        ]
        run_concurrently(folder.spark, *writes)
        return [(folder / name).read(df.schema) for name, df in tables.items()]

    projected_df = points_df.withColumn(
        "place", project_onto_principal_axes(points_df, DIGIT_IMAGES.dims)
    )
    distance = F.round(sqrt("sq_dist"), DISTANCE_DECIMALS).alias("distance")
    x = col("place")[0].alias("x")
    y = col("place")[1].alias("y")
    cluster_images_df = _build_centres_and_means_df(folder.spark, fit)
    members_df, *_ = write_and_reload(
        members=assign(projected_df, fit.model).select(
            "id", "label", "k", "cluster", "sq_dist", distance, x, y
        ),
        scores=compute_silhouette_scores(points_df, fit),
        centre_grid=interpret.pixel_grid(
            cluster_images_df,
            DIGIT_IMAGES.width,
            centre_value="centre",
            mean_value="mean",
        ),
        sketches=interpret.render_ascii_art(
            cluster_images_df.drop("centre"), "mean", DIGIT_IMAGES
        ),
    )
    contingency_df, exemplars_df, outliers_df = write_and_reload(
        contingency=interpret.with_label_shares(interpret.label_counts(members_df)),
        exemplars=interpret.find_exemplars(members_df, count, by="distance"),
        outliers=interpret.find_outliers_from_assignments(members_df, min_z_score).drop(
            "sq_dist"
        ),
    )

    def collect_ranked_ids(kind: str) -> Column:
        rank_id_pairs = collect_list(when(col("kind") == kind, struct("place", "id")))
        return sort_array(rank_id_pairs)["id"].alias(f"{kind}_ids")

    clusters_df = (
        interpret.purity(contingency_df)
        .join(broadcast(fit.clusters(folder.spark).drop("n")), ["k", "cluster"])
        .join(
            exemplars_df.groupBy("cluster").agg(
                collect_ranked_ids("nearest"), collect_ranked_ids("farthest")
            ),
            "cluster",
        )
        .join(
            outliers_df.groupBy("cluster").agg(F.count("*").alias("n_outliers")),
            "cluster",
            "left",
        )
        .fillna(0, "n_outliers")
    )
    cluster_columns = ("cluster", "centre", "n", "n_images")
    label_columns = ("majority_label", "purity")
    write_and_reload(
        clusters=clusters_df.select(
            *cluster_columns,
            *label_columns,
            "nearest_ids",
            "farthest_ids",
            "n_outliers",
        )
    )


def _build_centres_and_means_df(spark: SparkSession, fit: Fit) -> DataFrame:
    ((key, moments),) = fit.moments.items()
    columns = fit.model.sets[key].numbers, fit.model.sets[key].vectors, moments.means
    rows = zip(*(column[moments.filled] for column in columns), strict=True)
    return create_dataframe(
        spark, rows, "cluster int, centre array<double>, mean array<double>"
    )
