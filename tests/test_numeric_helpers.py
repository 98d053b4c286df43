"""Tests for the per-batch packing, blocking and distance helpers. Spark is not required."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from glyphmeans.functions import matrices
from glyphmeans.functions.distances import find_nearest_per_set, sq_distances, sq_norms
from glyphmeans.operators.spaces import FixedPointSpace
from tests import brute_force

ELEMENTS = st.one_of(
    st.integers(0, 255).map(float),
    st.sampled_from([0.5, 83.5, -1.0, 256.0]),
    st.floats(allow_nan=False, allow_infinity=False),
)
VECTORS = st.lists(st.none() | st.lists(ELEMENTS, min_size=3, max_size=3), max_size=12)


def to_arrow_array(vectors) -> pa.Array:
    return pa.array(vectors, pa.list_(pa.float64()))


@settings(deadline=None, database=None)
@given(VECTORS, st.integers(0, 3))
def test_packing_round_trip_is_lossless(vectors, offset):
    packed = matrices.pack_batch(to_arrow_array(vectors))[offset:]
    assert packed.is_null().to_pylist() == [
        vector is None for vector in vectors[offset:]
    ]
    assert matrices.to_matrix(packed).tolist() == list(filter(None, vectors[offset:]))


def test_packing_uses_narrowest_dtype_per_vector():
    packed = matrices.pack_batch(
        to_arrow_array([[0.1, 2.0], [0.0, 255.0], [83.5, 1.0]])
    )
    assert [len(vector) for vector in packed.to_pylist()] == [17, 3, 9]


@pytest.mark.parametrize(
    "vectors", [[[1.0], [1.0, 2.0, 3.0]], [[1.0, None]], [[np.nan, 1.0]]]
)
def test_packing_rejects_invalid_vectors(vectors):
    with pytest.raises(ValueError, match="equally long lists of finite numbers"):
        matrices.pack_batch(to_arrow_array(vectors))


def test_iter_blocks_yields_each_vector_once_within_its_group():
    count = 4 * matrices.BLOCK_ROWS
    vectors = [None if row % 7 == 0 else [float(row)] for row in range(count)]
    groups = [("a", "b", None)[row % 3] for row in range(count)]
    seen = []
    for (group,), rows, block in matrices.iter_blocks(
        to_arrow_array(vectors), pa.array(groups)
    ):
        assert len(rows) <= matrices.BLOCK_ROWS
        assert {groups[row] for row in rows} == {group}
        assert block[:, 0].tolist() == rows.tolist()
        seen += rows.tolist()
    assert sorted(seen) == [row for row in range(count) if row % 7]


@settings(deadline=None, database=None)
@given(
    arrays(np.int64, (20, 3), elements=st.integers(0, 3)),
    arrays(np.int64, (7, 3), elements=st.integers(0, 3)),
    st.sampled_from([0.0, 1e9]),
)
def test_nearest_centre_is_exact_with_ties_and_large_offsets(vectors, centres, offset):
    centre_sets = [centres[:1], centres[1:3], centres[3:]]
    result = find_nearest_per_set(
        vectors + offset, [subset + offset for subset in centre_sets]
    )
    for subset, nearest in zip(centre_sets, result, strict=True):
        assert nearest.tolist() == brute_force.nearest(vectors, subset)[0].tolist()


def test_self_distance_is_zero():
    vectors = np.random.default_rng(0).uniform(0, 255, (40, 784))
    assert not np.diag(sq_distances(vectors, vectors)).any()


def test_small_distances_are_accurate_far_from_origin():
    vectors = np.random.default_rng(0).normal(size=(40, 64)) + 1e9
    assert sq_distances(vectors, vectors) == pytest.approx(
        brute_force.sq_distances(vectors, vectors)
    )


def test_squared_norm_is_independent_of_position_in_block():
    vector = np.random.default_rng(0).uniform(0, 255, 783)
    squared_norms = [
        sq_norms(np.tile(vector, (n_rows, 1))) for n_rows in (1, 2, 37, 512)
    ]
    assert len(set(np.concatenate(squared_norms))) == 1


def test_fixed_point_rejects_scale_that_loses_precision():
    with pytest.raises(ValueError, match="too large to be exact"):
        FixedPointSpace(10**6).embed(np.full((1, 784), 255.0))
