"""Sparse per-dimension aggregation that skips zeros, which make up most of an image.

A dimension's zero count is derived from the number of points. To count points in the same pass, a
null *marker* is appended to each vector: ``count(*)`` includes it and value aggregates ignore it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    when,
)


def aggregate_nonzero(
    points: DataFrame, keys: Sequence[Column | str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate the nonzero ``value``s by ``dim`` and ``keys``, and count them as ``size``.

    Each dimension also gets an ``is_marker`` row, whose ``size`` is the number of points.
    """
    dim = col("dim")
    features_with_marker = array_append("features", lit(None).cast("double"))
    output_dims = when(col("is_marker"), sequence(lit(0), dim - 1)).otherwise(
        array(dim)
    )
    return (
        points.select("*", posexplode(features_with_marker).alias("dim", "value"))
        .filter(~col("value").eqNullSafe(0))
        .groupBy(dim, *keys)
        .agg(
            count("*").alias("size"),
            (count("value") == 0).alias("is_marker"),
            *aggregates
        )
        .withColumn("dim", explode(output_dims))
    )
