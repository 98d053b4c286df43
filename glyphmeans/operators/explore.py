"""Exploratory profiling of a points table. All aggregations run inside the JVM."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    array_size,
    avg,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    posexplode_outer,
    try_divide,
    var_pop,
    when,
)

from glyphmeans.functions.counts import row_count, share_within
from glyphmeans.functions.vectors import STATUS_OK, is_valid, nnz, norm
from glyphmeans.layout import SPLITS, VectorSpec
from glyphmeans.operators.sparse import aggregate_nonzero
from glyphmeans.operators.sums import create_dataframe
from glyphmeans.sources.libsvm import MALFORMED, SKIPPED

ALL_SPLITS = "all"


def profile_splits(validated: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Profile row counts, labels, vector lengths and invalid vectors per split and for 'all'.

    ``validated`` is the output of ``with_validation_status``. Every split in ``splits`` gets a
    row, even if it is empty.
    """
    label_stats = validated.groupBy("split", "label").agg(
        row_count(),
        F.min("n_dims").alias("min_dim"),
        F.max("n_dims").alias("max_dim"),
        count_if(col("status") != STATUS_OK).alias("n_invalid"),
    )
    zero_counts = create_dataframe(
        validated.sparkSession,
        [(split, 0, 0) for split in splits],
        "split string, n bigint, n_invalid bigint",
    )
    return (
        _with_all_split(label_stats.unionByName(zero_counts, allowMissingColumns=True))
        .groupBy("split")
        .agg(
            F.sum("n").alias("n_rows"),
            count_distinct("label").alias("n_labels"),
            F.sum(when(isnull("label"), col("n")).otherwise(0)).alias("n_unlabelled"),
            F.min("min_dim").alias("min_dim"),
            F.max("max_dim").alias("max_dim"),
            F.sum("n_invalid").alias("n_invalid"),
        )
    )


def profile_lines(parsed: DataFrame) -> DataFrame:
    """Profile parsed LIBSVM lines per split: status counts, labels, vector length and sparsity."""
    label_stats = parsed.groupBy("split", "status", "label").agg(
        row_count(),
        F.max(array_max("indices")).alias("last_index"),
        F.sum(array_size("indices")).alias("items"),
    )
    status_counts = {
        status: F.sum(when(col("status") == status, col("n")).otherwise(0))
        for status in (STATUS_OK, SKIPPED, MALFORMED)
    }
    return label_stats.groupBy("split").agg(
        F.sum("n").alias("n_lines"),
        *[count.alias(f"n_{status}") for status, count in status_counts.items()],
        F.count("label").alias("n_labels"),
        F.max("last_index").alias("implied_length"),
        try_divide(F.sum("items"), status_counts[STATUS_OK]).alias("mean_items"),
    )


def preview(
    points: DataFrame, spec: VectorSpec, limit: int = 20, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Return the ``limit`` lowest ids per split with ``n_dims`` and, if valid, ``nnz``/``norm``.

    The cutoff id is computed without reading any vectors. Filtering on it then lets the scan
    skip the vectors of nearly all other rows.
    """

    def get_first_rows(split: str) -> DataFrame:
        split_points = points.filter(col("split") == split)
        cutoff_id = (
            split_points.select("id")
            .orderBy("id")
            .limit(limit)
            .agg(F.max("id"))
            .scalar()
        )
        return split_points.filter(col("id") <= cutoff_id)

    valid_features = when(is_valid("features", spec), col("features"))
    return reduce(DataFrame.unionByName, map(get_first_rows, splits)).select(
        "split",
        "id",
        "label",
        array_size("features").alias("n_dims"),
        nnz(valid_features).alias("nnz"),
        norm(valid_features).alias("norm"),
    )


def class_counts(points: DataFrame) -> DataFrame:
    """Compute each label's count ``n`` and ``share`` per split and for 'all'. Reads no vectors."""
    return (
        _with_all_split(points.groupBy("split", "label").agg(row_count()))
        .groupBy("split", "label")
        .agg(F.sum("n").alias("n"))
        .withColumn("share", share_within("split"))
    )


def dimension_stats(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample variance, range and nonzero count per ``dim`` of valid points."""
    nonzero_aggs = {
        "nnz": F.count("value"),
        "lit_mean": avg("value"),
        "lit_variance": var_pop("value"),
        "lit_min": F.min("value"),
        "lit_max": F.max("value"),
    }
    nonzero_stats = (
        aggregate_nonzero(
            points, by, [expr.alias(name) for name, expr in nonzero_aggs.items()]
        )
        .groupBy(*by, "dim")
        .agg(
            F.max("size").alias("n"),
            *[F.max(name).alias(name) for name in nonzero_aggs],
        )
        .fillna(0.0, ["lit_mean", "lit_variance"])
    )
    n, nonzero_mean = col("n"), col("lit_mean")
    density = col("nnz") / n
    variance = density * (
        col("lit_variance") + (1 - density) * nonzero_mean * nonzero_mean
    )
    implicit_zero = when(col("nnz") < n, 0.0)
    return nonzero_stats.select(
        *by,
        "dim",
        n,
        (density * nonzero_mean).alias("mean"),
        try_divide(variance * n, n - 1).alias("variance"),
        least("lit_min", implicit_zero).alias("min_value"),
        greatest("lit_max", implicit_zero).alias("max_value"),
        "nnz",
    )


def level_histogram(points: DataFrame) -> DataFrame:
    """Compute pixel count, pixel share and image count per label and integer intensity ``level``.

    Each image is exploded into one row for level 0, then its distinct nonzero levels, then its
    nonzero pixels. This lets one aggregation count both pixels and images without a distinct
    count over images. The points must be valid and non-negative.
    """
    nonzero_levels = array_remove(col("features").cast("array<int>"), 0)
    exploded = (
        points.select(
            "label", array_size("features").alias("n_dims"), nonzero_levels.alias("lit")
        )
        .withColumn("distinct", array_distinct("lit"))
        .select(
            "label",
            (col("n_dims") - array_size("lit")).alias("n_blank"),
            array_size("distinct").alias("n_distinct"),
            concat(lit([0]), "distinct", "lit").alias("levels"),
        )
        .select("*", posexplode_outer("levels").alias("position", "level"))
    )
    is_zero_level = col("position") == 0
    is_pixel = col("position") > col("n_distinct")
    pixel_count = when(is_zero_level, col("n_blank")).otherwise(is_pixel.cast("int"))
    is_image = when(is_zero_level, col("n_blank") > 0).otherwise(~is_pixel)
    return (
        exploded.groupBy("label", "level")
        .agg(F.sum(pixel_count).alias("n_pixels"), count_if(is_image).alias("n_images"))
        .filter(col("n_pixels") > 0)
        .withColumn("share", share_within("label", count="n_pixels"))
    )


def _with_all_split(counts: DataFrame) -> DataFrame:
    return counts.withColumn("split", explode(array("split", lit(ALL_SPLITS))))
