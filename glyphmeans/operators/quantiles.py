"""Per-dimension quantiles, computed by iterative histogram refinement instead of sorting.

Each pass counts a dimension's values in a fixed number of bins and records each bin's minimum and
maximum. If either is within the rank tolerance, it is used as the quantile; otherwise the next
pass re-bins only that range. Integer intensities get one bin each, so one pass is exact for them.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
    width_bucket,
)

from glyphmeans.layout import VectorSpec
from glyphmeans.operators.sparse import aggregate_nonzero
from glyphmeans.sources.folders import checkpoint_dataframe

NUM_BINS = 256


def compute_dimension_quantiles(
    points: DataFrame,
    spec: VectorSpec,
    percentiles: Sequence[int],
    relative_error: float,
) -> DataFrame:
    """Return the count ``n`` and percentiles such as ``p50`` for each ``dim`` of valid points.

    Each percentile is an observed value with a rank error of at most ``relative_error * n``.
    """
    values_df = points.select(posexplode("features").alias("dim", "value"))
    bins_df = (
        _build_initial_histogram(points, spec)
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("rank", greatest(ceil(col("n") * col("percent") / 100), lit(1)))
    )
    resolved_dfs = []
    while True:
        # One row per dimension and percentile, regardless of the number of points.
        ranges_df = checkpoint_dataframe(_find_rank_bins(bins_df, relative_error))
        resolved_dfs.append(ranges_df.filter(isnotnull("answer")))
        unresolved_df = ranges_df.filter(isnull("answer"))
        if unresolved_df.isEmpty():
            break
        in_range_df = values_df.join(broadcast(unresolved_df), "dim").filter(
            col("value").between(col("low"), col("high"))
        )
        bins_df = in_range_df.groupBy(
            "dim", "n", "percent", "rank", _bin_index(col("low"), col("high"))
        ).agg(count("*").alias("size"), *_value_range())

    columns = [
        F.max(when(col("percent") == percentile, col("answer"))).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    return reduce(DataFrame.unionByName, resolved_dfs).groupBy("dim", "n").agg(*columns)


def _build_initial_histogram(points: DataFrame, spec: VectorSpec) -> DataFrame:
    """Bin the full value range. Zeros get a dedicated bin, and no other bin spans zero."""
    keys = [
        _bin_index(lit(spec.low), lit(spec.high)),
        (col("value") > 0).alias("positive"),
    ]
    size = col("size")
    is_marker = col("is_marker")
    dim_window = Window.partitionBy("dim")
    n_zeros = F.sum(when(is_marker, size).otherwise(-size)).over(dim_window)
    return (
        aggregate_nonzero(points, keys, _value_range())
        .withColumns(
            {
                "n": F.max(size).over(dim_window),
                "size": when(is_marker, n_zeros).otherwise(size),
            }
        )
        .fillna(0.0, ["low", "high"])
    )


def _bin_index(low: Column, high: Column) -> Column:
    return width_bucket("value", low, high, NUM_BINS).alias("bin")


def _value_range() -> list[Column]:
    return [F.min("value").alias("low"), F.max("value").alias("high")]


def _find_rank_bins(bins_df: DataFrame, relative_error: float) -> DataFrame:
    """Return each target rank's bin, the ``rank`` within it, and the ``answer`` if resolved."""
    size, rank, low, high = map(col, ("size", "rank", "low", "high"))
    rank_offset = (
        F.sum(size).over(Window.partitionBy("dim", "percent").orderBy(low)) - size
    )
    tolerance = relative_error * col("n")
    quantile = when((low == high) | (rank - 1 <= tolerance), low).when(
        size - rank <= tolerance, high
    )
    return (
        bins_df.withColumn("rank", rank - rank_offset)
        .filter(rank.between(1, size))
        .select("dim", "n", "percent", rank, low, high, quantile.alias("answer"))
    )
