"""Principal component analysis (PCA), for plotting points along the axes of highest variance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from glyphmeans.errors import ModelTooLargeError
from glyphmeans.functions.matrices import iter_blocks, map_vectors
from glyphmeans.operators.model import MAX_MODEL_VALUES
from glyphmeans.operators.sums import KeyedVectors, collect_sums, sum_vectors


def project_onto_principal_axes(
    points: DataFrame, dims: int, n_components: int = 2
) -> Column:
    """Return an array column of centred coordinates on the top ``n_components`` principal axes.

    A single pass computes the Gram matrix, whose size is independent of the number of points.
    The axes are the leading eigenvectors of the covariance matrix derived from it.
    """
    if dims * dims > MAX_MODEL_VALUES:
        raise ModelTooLargeError(f"The covariance of {dims} dimensions is too large")

    def aggregate_batch(batch: pa.RecordBatch) -> KeyedVectors:
        # Prepend a 1 so that row 0 of the Gram matrix holds the count and the vector sum.
        padded = (
            np.insert(vectors, 0, 1.0, axis=1)
            for _, _, vectors in iter_blocks(*batch.columns)
        )
        gram = sum(
            (block.T @ block for block in padded), np.zeros((dims + 1, dims + 1))
        )
        return (((row,), values) for row, values in enumerate(gram))

    rows = collect_sums(
        sum_vectors(points.select("features"), aggregate_batch, "position int")
    )
    if not rows:
        return lit(None).cast("array<double>")
    gram = np.stack([rows[row] for row in sorted(rows)]) / rows[(0,)][0]
    mean = gram[0, 1:].copy()
    _, eigenvectors = np.linalg.eigh(gram[1:, 1:] - np.outer(mean, mean))
    axes = eigenvectors.T[::-1][:n_components].copy()
    # Unlike matmul, einsum gives identical vectors exactly the same coordinates.
    return map_vectors(
        "features", lambda vectors: np.einsum("ij,aj->ia", vectors - mean, axes)
    )
