"""Tests that approximate jobs match the brute-force reference within their error bounds."""

from math import ceil, floor

import numpy as np
import pytest

from glyphmeans.layout import VectorSpec
from glyphmeans.operators.euclidean_silhouette import euclidean_silhouettes
from glyphmeans.operators.model import CentreSet, Model
from glyphmeans.operators.quantiles import compute_dimension_quantiles
from glyphmeans.plans import evaluation, exploration, interpretation
from tests import brute_force, made_up
from tests.brute_force import TASK_FOUR_LABELS
from tests.checking import collect_to_pandas


def values_within_rank_error(
    values: np.ndarray, quantile: float, rank_error: float
) -> np.ndarray:
    """Return the sorted values whose relative rank is within ``rank_error`` of ``quantile``."""
    min_rank = max(floor((quantile - rank_error) * len(values)), 1)
    return np.sort(values)[min_rank - 1 : ceil((quantile + rank_error) * len(values))]


def test_pixel_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    _, vectors = brute_force.load_images(data_dir, ("train", "test"))
    actual = collect_to_pandas(exploration.pixel_quantiles(spark, data_dir), "dim")
    assert actual.dim.tolist() == list(range(784))
    assert set(actual.n) == {len(vectors)}
    for percentile in (25, 50, 75):
        for values, estimate in zip(vectors.T, actual[f"p{percentile}"], strict=True):
            assert estimate in values_within_rank_error(values, percentile / 100, 0.005)


def test_quantiles_converge_to_exact_values_for_any_scale_and_sign(spark):
    noise = np.random.default_rng(0).normal(size=400)
    vectors = np.column_stack(
        [
            noise,
            np.where(noise > 2, 1e3, 7 + noise * 1e-9),
            np.where(abs(noise) < 0.5, 0, noise),
        ]
    )
    actual = compute_dimension_quantiles(
        made_up.make_points(spark, vectors), VectorSpec(3), (1, 50, 100), 0.0
    )
    expected = np.sort(vectors, axis=0)[[3, 199, 399]].T
    assert (
        collect_to_pandas(actual, "dim")[["p1", "p50", "p100"]].to_numpy().tolist()
        == expected.tolist()
    )


def test_radius_quantiles_are_within_rank_error(spark, data_dir):
    _, vectors = brute_force.load_images(data_dir, labels=TASK_FOUR_LABELS)
    actual = collect_to_pandas(interpretation.cluster_radius_quantiles(spark, data_dir))
    for k, (cluster_ids, centres) in brute_force.load_given_centres(
        data_dir, "four"
    ).items():
        nearest, sq_dist = brute_force.nearest(vectors, centres)
        assert sorted(actual[actual.k == k].cluster) == sorted(
            set(cluster_ids[nearest])
        )
        for row in actual[actual.k == k].itertuples():
            radii = np.sqrt(sq_dist[cluster_ids[nearest] == row.cluster])
            assert (row.n, row.max_distance) == pytest.approx((len(radii), radii.max()))
            for quantile, estimate in {
                0.5: row.p50,
                0.9: row.p90,
                0.99: row.p99,
            }.items():
                allowed_values = values_within_rank_error(radii, quantile, 0.005)
                assert allowed_values[0] - 1e-9 <= estimate <= allowed_values[-1] + 1e-9


def test_euclidean_silhouette_is_within_tolerance(spark, data_dir):
    _, vectors = brute_force.load_images(data_dir, labels=TASK_FOUR_LABELS)
    distances = np.sqrt(brute_force.pairwise_sq_distances(vectors))
    actual = collect_to_pandas(
        evaluation.silhouette_euclidean(spark, data_dir)
    ).set_index("k")
    for k, (_, centres) in brute_force.load_given_centres(data_dir, "four").items():
        clusters, _ = brute_force.nearest(vectors, centres)
        expected = brute_force.silhouette(distances, clusters)
        assert (actual.n[k], actual.n_clusters[k]) == (len(vectors), len(set(clusters)))
        assert actual.silhouette[k] == pytest.approx(expected, abs=0.01, nan_ok=True)


def test_euclidean_silhouette_is_within_tolerance_with_poor_proxy(spark):
    vectors = np.random.default_rng(0).standard_t(2, size=(3000, 2))
    vectors[::3] = [1.0, 0.0]
    centres = np.array([[-1.0, 0.0], [1.0, 0.0]])
    model = Model({(2,): CentreSet.of(centres)})
    (actual,) = euclidean_silhouettes(
        made_up.make_points(spark, vectors), model
    ).collect()
    distances = np.sqrt(brute_force.pairwise_sq_distances(vectors))
    expected = brute_force.silhouette(
        distances, brute_force.nearest(vectors, centres)[0]
    )
    assert actual.silhouette == pytest.approx(expected, abs=0.01)


def test_cluster_map_projects_onto_first_two_principal_components(spark, data_dir):
    rows, vectors = brute_force.load_images(data_dir, labels=TASK_FOUR_LABELS)
    actual = collect_to_pandas(
        interpretation.cluster_map_2d(spark, data_dir)
    ).set_index("image_id")
    assert len(actual) == len(rows)
    actual = actual.loc[rows.image_id]
    cluster_ids, centres = brute_force.load_given_centres(data_dir, "four")[4]
    assert (
        actual.cluster.tolist()
        == cluster_ids[brute_force.nearest(vectors, centres)[0]].tolist()
    )

    u, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    expected = u[:, :2] * singular_values[:2]
    coords = actual[["x", "y"]].to_numpy()
    assert coords == pytest.approx(
        expected * np.sign((expected * coords).sum(axis=0)), abs=1e-6
    )
    assert len(np.unique(coords, axis=0)) == len(np.unique(vectors, axis=0))
