"""Jobs that load points, quarantine invalid rows, and prepare the input for each task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, posexplode, when

from glyphmeans.functions.checksums import checksums
from glyphmeans.functions.vectors import STATUS_OK, norm
from glyphmeans.layout import (
    ALL_DIGITS,
    DIGIT_IMAGES,
    SPLITS,
    TASKS,
    TWO_CLASSES,
    ClassSets,
    VectorSpec,
    build_vector_spec,
)
from glyphmeans.operators import select
from glyphmeans.plans.inputs import load_digit_points
from glyphmeans.sources.folders import Folder, prepare_job_folder
from glyphmeans.sources.libsvm import (
    MAX_INDEX,
    resolve_line_paths,
    parse_lines,
    read_lines,
    to_points,
    to_sparse_points,
    drop_blank_and_comment_lines,
)
from glyphmeans.sources.store import LOADED_DIR, store_points
from glyphmeans.sources.tables import (
    as_points,
    get_digit_paths,
    resolve_table_path,
    read_digits,
)


def load_points(
    spark: SparkSession, data_dir: str, output: str | None = None, split: str = "all"
) -> DataFrame:
    """Union the train and test images, write valid rows to one table and quarantine the rest.

    Returns every row with its ``status``, plus vector checksums for 'ok' rows.
    """
    folder = prepare_job_folder(
        spark, output, "load_points", get_digit_paths(data_dir, split)
    )
    valid_features = when(col("status") == STATUS_OK, col("features"))
    validated_df = (
        select.with_validation_status(read_digits(spark, data_dir, split), DIGIT_IMAGES)
        .select("id", "label", "features", "split", "status")
        .withColumns(checksums(valid_features))
    )
    return store_points(
        validated_df, folder / LOADED_DIR, partition_by=["split"]
    ).select(
        "split", col("id").alias("image_id"), "label", "status", "nnz", "ink", "moment"
    )


def load_libsvm(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_file: str | None = None,
    dims: int = DIGIT_IMAGES.dims,
    low: float = DIGIT_IMAGES.low,
    high: float = DIGIT_IMAGES.high,
    labels: Sequence[int] = ALL_DIGITS,
) -> DataFrame:
    """Parse LIBSVM lines into a table of dense vectors, and quarantine malformed lines.

    ``source`` is a data folder with ``digit_lines``, a folder of train and test text files, or
    the train file paired with ``test_file``. Signed numbers are allowed only if ``low`` is
    negative. Returns every line with its ``status``, plus checksums for 'ok' lines.
    """
    paths = resolve_line_paths(spark, source, test_file)
    spec = build_vector_spec(dims, low, high)
    folder = prepare_job_folder(
        spark, output, "load_libsvm", paths, lines=[dims, low, high, labels]
    )
    return ingest_lines(paths, folder, spec, labels).select(
        col("id").alias("line_id"), "split", "status", "label", "nnz", "ink", "moment"
    )


def ingest_lines(
    paths: Sequence[str], folder: Folder, spec: VectorSpec, labels: Sequence[int]
) -> DataFrame:
    """Parse the lines at ``paths`` and write them to the job folder, unless already written."""
    parsed_df = parse_lines(read_lines(folder.spark, *paths), spec, labels)
    return store_points(to_points(parsed_df, spec), folder / LOADED_DIR)


def load_libsvm_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_file: str | None = None,
    dims: int | None = None,
    low: float = VectorSpec.low,
    high: float = VectorSpec.high,
    labels: Sequence[int] | None = None,
) -> DataFrame:
    """Load the train and test lines of any labelled LIBSVM dataset as sparse vectors.

    See ``load_libsvm`` for ``source``. If ``dims`` is omitted, the vector length ``n_dims`` is
    inferred from the highest index in the valid lines of both splits. ``loaded/points`` can be
    passed to ``analyse_embeddings``, and ``loaded/quarantine`` holds the malformed lines with a
    rejection reason. Returns both valid and malformed lines; blank lines and comments are dropped.
    """
    paths = resolve_line_paths(spark, source, test_file)
    settings = {"lines": [dims, low, high, labels]}
    folder = prepare_job_folder(spark, output, "load_libsvm_dataset", paths, **settings)
    lines_df = drop_blank_and_comment_lines(read_lines(spark, *paths)).filter(
        col("split").isin(*SPLITS)
    )
    parsed_df = parse_lines(
        lines_df, VectorSpec(dims or MAX_INDEX, low, high), labels, signed=True
    )
    if not dims and not (folder / LOADED_DIR).exists():
        dims = parsed_df.agg(F.max(array_max("indices"))).first()[0]
    points_df = to_sparse_points(parsed_df, dims or 0).withColumn(
        "n_dims", lit(dims or 0)
    )
    saved_df = store_points(points_df, folder / LOADED_DIR)
    return saved_df.withColumnsRenamed({"id": "line_id", "ink": "total"}).select(
        "line_id", "split", "status", "n_dims", "label", "nnz", "total", "moment"
    )


def load_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "embeddings",
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """Load any table of labelled vectors into the points schema, with a 6:1 train/test split.

    The expected vector length ``n_dims`` is the most frequent one. Valid rows are written as
    points; every row is returned, with ``is_valid`` and its Euclidean ``norm``.
    """
    path = resolve_table_path(spark, data_dir, table)
    columns = (id_column, label_column, vector_column)
    folder = prepare_job_folder(
        spark, output, "load_embeddings", [path], columns=columns
    )
    points_df = as_points(spark.read.parquet(path), *columns)
    n_dims = select.infer_vector_length(points_df)
    is_valid = col("status") == STATUS_OK
    validated_df = select.with_validation_status(
        points_df, VectorSpec(n_dims or 1)
    ).withColumn("norm", norm(when(is_valid, col("features"))))
    return store_points(
        validated_df, folder / LOADED_DIR, partition_by=["split"]
    ).select(
        "id",
        "label",
        "split",
        lit(n_dims).cast("int").alias("n_dims"),
        is_valid.alias("is_valid"),
        "norm",
    )


def filter_labels(
    spark: SparkSession, data_dir: str, tasks: ClassSets = TASKS
) -> DataFrame:
    """Return the rows matching each task's labels, without reading the vector column."""
    return select.explode_by_task(read_digits(spark, data_dir), tasks).select(
        "task", "split", col("id").alias("image_id"), "label"
    )


def features_only(
    spark: SparkSession, data_dir: str, labels: tuple[int, ...] = TWO_CLASSES
) -> DataFrame:
    """Return the unlabelled model input for the given classes, one row per nonzero pixel."""
    unlabelled_df = select.drop_label(load_digit_points(spark, data_dir, labels=labels))
    return unlabelled_df.select(
        "split",
        col("id").alias("image_id"),
        posexplode("features").alias("dim", "value"),
    ).filter(col("value") != 0)
