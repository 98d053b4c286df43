"""Native column expressions for ``array<double>`` vectors. All run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_size,
    col,
    floor,
    isnull,
    lit,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

from glyphmeans.layout import VectorSpec

STATUS_OK = "ok"


def all_in_range(vector: Column | str, spec: VectorSpec) -> Column:
    """Return true if every element is a number in the allowed range, otherwise false or null."""
    # array_contains returns null instead of false if an element is null, so this rejects NaN and null.
    all_numeric = ~array_contains(vector, float("nan"))
    return (
        all_numeric & (array_min(vector) >= spec.low) & (array_max(vector) <= spec.high)
    )


def is_valid(vector: Column | str, spec: VectorSpec) -> Column:
    """Return true if the vector satisfies ``spec``, otherwise false or null."""
    return (array_size(vector) == spec.dims) & all_in_range(vector, spec)


def vector_status(vector: Column | str, spec: VectorSpec) -> Column:
    """Return the first matching status: 'null_vector', 'wrong_length', 'bad_value' or 'ok'."""
    return (
        when(isnull(vector), "null_vector")
        .when(array_size(vector) != spec.dims, "wrong_length")
        .when(all_in_range(vector, spec), STATUS_OK)
        .otherwise("bad_value")
    )


def nnz(vector: Column | str) -> Column:
    """Count the nonzero elements."""
    return array_size(_drop_zeros(vector))


def total(values: Column | str) -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def sparse_sum(vector: Column | str) -> Column:
    """Sum the elements of a sparse vector, skipping zeros."""
    return total(_drop_zeros(vector))


def norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(total(transform(_drop_zeros(vector), lambda x: x * x)))


def grid_position(dim_col: str, width: int) -> list[Column]:
    """Convert an element index in a row-major image to ``grid_row`` and ``grid_col``."""
    return [
        floor(col(dim_col) / width).cast("int").alias("grid_row"),
        (col(dim_col) % width).alias("grid_col"),
    ]


def deterministic_uniform(*seeds: int) -> Column:
    """Generate a uniform value in [0, 1) for each point.

    The value is a hash of the point, so it is stable across task retries and file layouts.
    """
    point_hash = xxhash64("id", "features", *map(lit, seeds))
    return shiftrightunsigned(point_hash, 11) / float(2**53)


def _drop_zeros(vector: Column | str) -> Column:
    return array_remove(vector, 0.0)
