"""Jobs that profile the images before fitting a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sqrt

from glyphmeans.functions.vectors import grid_position
from glyphmeans.layout import ALL_DIGITS, DIGIT_IMAGES
from glyphmeans.operators import explore
from glyphmeans.operators.quantiles import compute_dimension_quantiles
from glyphmeans.operators.select import with_validation_status
from glyphmeans.operators.silhouette import compute_class_pair_silhouettes
from glyphmeans.plans.inputs import load_digit_points
from glyphmeans.sources.libsvm import resolve_line_paths, parse_lines, read_lines
from glyphmeans.sources.tables import read_digits


def profile_libsvm(spark: SparkSession, source: str) -> DataFrame:
    """Profile raw LIBSVM lines per split: parse status counts, sparsity and vector length."""
    return explore.profile_lines(
        parse_lines(read_lines(spark, *resolve_line_paths(spark, source)))
    )


def profile_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows, labels, vector lengths and invalid vectors for 'train', 'test' and 'all'."""
    return explore.profile_splits(
        with_validation_status(read_digits(spark, data_dir), DIGIT_IMAGES)
    )


def preview_points(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return each split's first images by id, valid or not, with norm and nonzero pixel count."""
    preview = explore.preview(read_digits(spark, data_dir), DIGIT_IMAGES, count)
    return preview.withColumnRenamed("id", "image_id")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each label, including null, in 'train', 'test' and 'all'."""
    return explore.class_counts(read_digits(spark, data_dir))


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-pixel mean, variance, range and nonzero count, to find informative features."""
    return explore.dimension_stats(load_digit_points(spark, data_dir))


def pixel_quantiles(
    spark: SparkSession, data_dir: str, error: float = 0.005
) -> DataFrame:
    """Compute approximate quartiles per pixel, with a relative rank error of at most ``error``."""
    return compute_dimension_quantiles(
        load_digit_points(spark, data_dir), DIGIT_IMAGES, (25, 50, 75), error
    )


def intensity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each digit's intensity histogram, with pixel and image counts per level."""
    return explore.level_histogram(
        load_digit_points(spark, data_dir, labels=ALL_DIGITS)
    )


def class_mean_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each digit's mean and standard deviation as a pixel grid, to compare with centres."""
    stats = explore.dimension_stats(
        load_digit_points(spark, data_dir, labels=ALL_DIGITS), ["label"]
    )
    grid_columns = grid_position("dim", DIGIT_IMAGES.width)
    return stats.select(
        "label", *grid_columns, "n", "mean", sqrt("variance").alias("stddev")
    )


def class_pair_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the separability of each pair of digits, to help choose which classes to cluster."""
    return compute_class_pair_silhouettes(
        load_digit_points(spark, data_dir, labels=ALL_DIGITS)
    )
