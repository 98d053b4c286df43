"""Vector conversions between Arrow batches and NumPy matrices.

A vector column is either ``array<double>`` or *packed*: a one-byte header with the element size,
followed by the elements in the narrowest lossless type. A packed 8-bit image is an eighth of the
size and is transferred to Python in a single copy rather than element by element.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Small enough for a block to stay in the CPU cache between operations.
BLOCK_ROWS = 512

_ELEMENT_TYPES = {1: np.uint8, 4: np.float32, 8: np.float64}

INVALID_VECTORS_MESSAGE = (
    "Vectors must be equally long lists of finite numbers; keep only valid points"
)


def unpack(vector: Column | str) -> Column:
    """Convert a column of packed, non-null vectors back to ``array<double>``."""
    return map_vectors(vector, lambda block: block)


def map_vectors(
    vector: Column | str,
    func: Callable[[np.ndarray], np.ndarray],
    element_type: str = "double",
) -> Column:
    """Apply ``func`` to non-null vectors block by block, returning one array per vector."""

    def transform_batch(vectors: pa.Array) -> pa.Array:
        return to_lists(
            np.vstack([func(block) for _, _, block in iter_blocks(vectors)])
        )

    return arrow_udf(transform_batch, f"array<{element_type}>")(vector)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert non-null vectors to matrix rows, preserving the stored element type."""
    n_rows = len(vectors) - vectors.null_count
    if n_rows == 0:
        return np.empty((0, 0))
    if not pa.types.is_nested(vectors.type):
        return _unpack(vectors.drop_null())
    values = vectors.flatten()
    if values.null_count or pc.count_distinct(vectors.value_lengths()).as_py() > 1:
        raise ValueError(INVALID_VECTORS_MESSAGE)
    return values.to_numpy().reshape(n_rows, -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_blocks(
    vectors: pa.Array, groups: pa.Array | None = None
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Split a batch's non-null vectors into float64 blocks, each within a single group.

    Yields the group key, the block's row indices in the batch, and the block. The key is
    ``(value,)``, or ``()`` if ``groups`` is omitted.
    """
    non_null_indices = np.flatnonzero(vectors.is_valid())
    # Unpack per block, because one vector with a wider dtype upcasts all those unpacked with it.
    matrix = to_matrix(vectors) if pa.types.is_nested(vectors.type) else None
    if groups is None:
        group_keys = [()]
        codes = np.zeros(len(non_null_indices), dtype=int)
    else:
        encoded = groups.take(non_null_indices).dictionary_encode(
            null_encoding="encode"
        )
        group_keys = list(zip(encoded.dictionary.to_pylist()))
        codes = encoded.indices.to_numpy()
    for code, group_key in enumerate(group_keys):
        group_rows = np.flatnonzero(codes == code)
        for start in range(0, len(group_rows), BLOCK_ROWS):
            rows = group_rows[start : start + BLOCK_ROWS]
            block = (
                to_matrix(vectors.take(non_null_indices[rows]))
                if matrix is None
                else matrix[rows]
            )
            yield group_key, non_null_indices[rows], block.astype(
                np.float64, copy=matrix is None
            )


def pack_batch(vectors: pa.Array) -> pa.Array:
    """Pack each vector using the narrowest lossless element type. Vectors must be valid or null."""
    matrix = to_matrix(vectors)
    pending_indices = np.flatnonzero(vectors.is_valid())
    chunks = []
    take_indices = np.full(len(vectors), -1)
    for itemsize, dtype in _ELEMENT_TYPES.items():
        with np.errstate(invalid="ignore", over="ignore"):
            downcast = matrix.astype(dtype)
        is_lossless = (downcast == matrix).all(axis=1)
        raw = np.insert(downcast[is_lossless].view(np.uint8), 0, itemsize, axis=1)
        take_indices[pending_indices[is_lossless]] = sum(map(len, chunks)) + np.arange(
            len(raw)
        )
        chunk = pa.Array.from_buffers(
            pa.binary(raw.shape[1]), len(raw), [None, pa.py_buffer(raw)]
        )
        chunks.append(chunk.cast(pa.binary()))
        pending_indices = pending_indices[~is_lossless]
        matrix = matrix[~is_lossless]
    if len(pending_indices):
        raise ValueError(INVALID_VECTORS_MESSAGE)
    return pa.concat_arrays(chunks).take(pa.array(take_indices, mask=take_indices < 0))


def _unpack(vectors: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(vectors).to_numpy()
    unique_lengths = np.unique(lengths)
    if len(unique_lengths) > 1:
        by_length = np.vstack(
            [_unpack(vectors.filter(lengths == length)) for length in unique_lengths]
        )
        return by_length[np.argsort(np.argsort(lengths, kind="stable"))]
    fixed_size = vectors.cast(pa.binary(int(unique_lengths[0])))
    raw = np.frombuffer(
        fixed_size.buffers()[1],
        np.uint8,
        lengths.sum(),
        fixed_size.offset * unique_lengths[0],
    )
    raw = raw.reshape(len(vectors), -1)
    return raw[:, 1:].view(_ELEMENT_TYPES[raw[0, 0]])
