"""End-to-end analysis jobs, from ingestion to reporting.

Each job returns its main table and writes the others, listed in ``operators.study``, to ``output``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from glyphmeans.functions.counts import row_count
from glyphmeans.layout import (
    ALL_DIGITS,
    DEFAULT_KS,
    DIGIT_IMAGES,
    FOUR_CLASSES,
    TASKS,
    ClassSets,
    VectorSpec,
    build_vector_spec,
)
from glyphmeans.operators.study import AnalysisConfig, read_scored_assignments
from glyphmeans.operators.sweep import DEFAULT_METHOD
from glyphmeans.plans.loading import ingest_lines
from glyphmeans.session import run_concurrently
from glyphmeans.sources.folders import prepare_job_folder
from glyphmeans.sources.libsvm import resolve_line_paths
from glyphmeans.sources.store import LOADED_DIR, read_points
from glyphmeans.sources.tables import (
    as_points,
    get_digit_paths,
    resolve_table_path,
    read_digits,
    resolve_splits,
)


def analyse_two_classes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: str = "all",
    ks: Sequence[int] = DEFAULT_KS,
    method: str = DEFAULT_METHOD,
) -> DataFrame:
    """Analyse the digits 0 and 1. Returns the clusters for each k, with the best k flagged."""
    return _analyse_task(spark, data_dir, "two", output, split, ks, method)


def analyse_four_classes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: str = "all",
    ks: Sequence[int] = DEFAULT_KS,
    method: str = DEFAULT_METHOD,
) -> DataFrame:
    """Analyse the digits 0, 8, 7 and 1. Returns the clusters for each k, with the best k flagged."""
    return _analyse_task(spark, data_dir, "four", output, split, ks, method)


def analyse_text_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    split: str = "all",
    tasks: ClassSets = TASKS,
    ks: Sequence[int] = DEFAULT_KS,
    method: str = DEFAULT_METHOD,
    test_file: str | None = None,
    dims: int = DIGIT_IMAGES.dims,
    low: float = DIGIT_IMAGES.low,
    high: float = DIGIT_IMAGES.high,
    labels: Sequence[int] = ALL_DIGITS,
) -> DataFrame:
    """Load LIBSVM lines once and analyse every task. Returns each image's cluster for each k.

    See ``load_libsvm`` for the supported sources and line format. Malformed lines are
    quarantined and counted in ``line_counts``. Rerunning an interrupted job with the same
    ``output`` reuses the loaded data and completed fits.
    """
    config = AnalysisConfig(
        build_vector_spec(dims, low, high),
        tasks,
        ks,
        method,
        assignments=True,
        all_valid=True,
    )
    input_paths = resolve_line_paths(spark, source, test_file)
    settings = config.settings() | {
        "splits": resolve_splits(split),
        "lines": [low, high, labels],
    }
    folder = prepare_job_folder(
        spark, output, "analyse_text_files", input_paths, **settings
    )
    ingested_df = ingest_lines(input_paths, folder, config.spec, labels)
    line_counts_df = ingested_df.groupBy("split", "status", "reason").agg(row_count())
    run_concurrently(
        spark,
        partial(config.run, read_points(folder / LOADED_DIR, split), folder),
        partial((folder / "line_counts").write_once, line_counts_df),
    )
    return (
        read_scored_assignments(folder).drop("split").withColumnRenamed("id", "line_id")
    )


def analyse_reproducible(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tasks: ClassSets = TASKS,
    ks: Sequence[int] = DEFAULT_KS,
) -> DataFrame:
    """Analyse the training images deterministically. Returns the clusters of each task's best k."""
    config = AnalysisConfig(DIGIT_IMAGES, tasks, ks, "reproducible")
    input_paths = get_digit_paths(data_dir, "train")
    folder = prepare_job_folder(
        spark, output, "analyse_reproducible", input_paths, **config.settings()
    )
    config.run(read_digits(spark, data_dir, "train"), folder)
    best_clusters_df = (folder / "best_clusters").read()
    return best_clusters_df.select(
        "task", "cluster", "k", "silhouette", "n", "majority_label", "purity"
    )


def analyse_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "embeddings",
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    dims: int = 64,
    labels: Sequence[int] = FOUR_CLASSES,
    ks: Sequence[int] = DEFAULT_KS,
    method: str = DEFAULT_METHOD,
) -> DataFrame:
    """Analyse any table of labelled vectors. Returns each vector's cluster for each k."""
    config = AnalysisConfig(
        VectorSpec(dims), {"chosen": labels}, ks, method, assignments=True
    )
    path = resolve_table_path(spark, data_dir, table)
    columns = (id_column, label_column, vector_column)
    settings = config.settings() | {"columns": columns}
    folder = prepare_job_folder(spark, output, "analyse_embeddings", [path], **settings)
    config.run(as_points(spark.read.parquet(path), *columns), folder)
    return (
        read_scored_assignments(folder)
        .drop("task", "split")
        .withColumnRenamed("id", id_column)
    )


def _analyse_task(
    spark: SparkSession,
    data_dir: str,
    task: str,
    output: str | None,
    split: str,
    ks: Sequence[int],
    method: str,
) -> DataFrame:
    config = AnalysisConfig(
        DIGIT_IMAGES, {task: TASKS[task]}, ks, method, feature_stats=True, strict=True
    )
    input_paths = get_digit_paths(data_dir, split)
    folder = prepare_job_folder(
        spark, output, f"analyse_{task}_classes", input_paths, **config.settings()
    )
    config.run(read_digits(spark, data_dir, split), folder)
    cluster_columns = ("k", "cluster", "centre", "n", "majority_label", "purity")
    score_columns = ("n_images", "wssse", "silhouette", "is_best")
    return (folder / "clusters").read().select(*cluster_columns, *score_columns)
