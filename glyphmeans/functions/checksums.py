"""Three checksums stored with each vector, so a table can be audited without reading the vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from glyphmeans.functions.matrices import iter_blocks

_CHECKSUM_FIELDS = ("nnz", "ink", "moment")


def checksums(vector: Column | str) -> dict[str, Column]:
    """Return ``nnz`` (nonzero count), ``ink`` (element sum) and ``moment`` (sum of index * value).

    The vector must be valid or null. Spark's higher-order functions can compute the same values,
    but they are interpreted per element and take five times as long.
    """
    checksum_struct = arrow_udf(
        _compute_checksums, "nnz int, ink double, moment double"
    )(vector)
    return {name: checksum_struct[name] for name in _CHECKSUM_FIELDS}


def _compute_checksums(vectors: pa.Array) -> pa.Array:
    nnz, sums, moments = (
        np.zeros(len(vectors), dtype) for dtype in (np.int32, float, float)
    )
    for _, row_indices, block in iter_blocks(vectors):
        nnz[row_indices] = np.count_nonzero(block, axis=1)
        sums[row_indices] = block.sum(axis=1)
        moments[row_indices] = (block * np.arange(block.shape[1])).sum(axis=1)
    return pa.StructArray.from_arrays(
        [nnz, sums, moments], _CHECKSUM_FIELDS, mask=vectors.is_null()
    )
