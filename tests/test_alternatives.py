"""Tests for bisecting k-means, Gaussian mixtures, Spark ML k-means and their comparison."""

import numpy as np
import pytest

from glyphmeans.operators import bisecting, seeding, spark_ml
from glyphmeans.operators.kmeans import fit_kmeans
from glyphmeans.operators.mixture import fit_mixture
from glyphmeans.plans import alternatives
from tests import brute_force, made_up
from tests.brute_force import TASK_FOUR_LABELS
from tests.checking import (
    assert_best_k_flagged,
    assert_silhouettes_match_reference,
    record_calls,
    collect_to_pandas,
)


def test_bisecting_splits_one_cluster_per_level(spark, data_dir):
    images, vectors = brute_force.load_images(data_dir, labels=TASK_FOUR_LABELS)
    actual = collect_to_pandas(alternatives.bisecting_kmeans_sweep(spark, data_dir))
    assert len(actual) == 9 * len(images)
    actual = images.merge(actual, on=["image_id", "label"])
    # Earlier splits cannot be undone, which raises the cost far more on the small blended dataset.
    max_cost_ratio = 1.1 if len(images) >= 500 else 1.35
    prev_clusters = np.zeros(len(images), dtype=int)
    for k, level in actual.groupby("k"):
        clusters = level.cluster.to_numpy()
        assert set(clusters) == set(range(k))
        assert len(set(zip(prev_clusters, clusters, strict=True))) == k

        split_mask = prev_clusters == prev_clusters[clusters != prev_clusters][0]
        children = vectors[split_mask], clusters[split_mask]
        assert brute_force.cost_after_next_iteration(
            *children
        ) >= 0.99 * brute_force.scatter(*children)
        assert brute_force.scatter(
            vectors, clusters
        ) <= max_cost_ratio * brute_force.best_cost(vectors, k)
        prev_clusters = clusters
    assert_silhouettes_match_reference(actual, vectors)


def test_bisecting_stops_when_no_cluster_is_divisible(spark):
    fit = bisecting.fit_hierarchy(
        made_up.make_points(spark, [0, 0, 1, 9, 9]), range(2, 6)
    )
    assert collect_to_pandas(fit.totals(spark), "k").n_clusters.tolist() == [2, 3, 3, 3]


def test_bisecting_replans_split_with_empty_cluster(spark, monkeypatch):
    bad_plans = [
        [
            bisecting.Split(0, np.array([[5.0], [150.0]])),
            bisecting.Split(0, np.array([[5.0], [99.0]])),
        ]
    ]
    original = bisecting.plan_splits
    monkeypatch.setattr(
        bisecting,
        "plan_splits",
        lambda *args: bad_plans.pop() if bad_plans else original(*args),
    )
    fit = bisecting.fit_hierarchy(
        made_up.make_points(spark, [0, 0, 10, 100, 200, 200, 200]), [3, 4]
    )
    assert [sorted(level.counts) for level in fit.moments.values()] == [
        [1, 3, 3],
        [1, 1, 2, 3],
    ]


def test_mixture_converges_and_reports_correct_likelihood(spark, data_dir):
    _, vectors = brute_force.load_images(data_dir, labels=TASK_FOUR_LABELS)
    actual = collect_to_pandas(
        alternatives.gaussian_mixture(spark, data_dir), "cluster"
    )
    means = np.stack(actual.means)
    variances = np.stack(actual.variances)
    assert actual.cluster.tolist() == [0, 1, 2, 3]
    assert (actual.weight.sum(), variances.min()) == pytest.approx((1, 100))

    log_densities = brute_force.log_densities(vectors, actual.weight, means, variances)
    log_probs = np.logaddexp.reduce(log_densities, axis=1)
    assert actual.log_likelihood.to_numpy() == pytest.approx(log_probs.mean(), abs=1e-6)
    assert (
        actual.n.tolist()
        == np.bincount(log_densities.argmax(axis=1), minlength=4).tolist()
    )
    assert set(actual.n_images) == {len(vectors)}

    def log_likelihood(responsibilities: np.ndarray) -> float:
        return brute_force.log_likelihood_from_responsibilities(
            vectors, responsibilities, min_variance=100
        )

    assert (
        log_likelihood(np.exp(log_densities - log_probs[:, None])) - log_probs.mean()
        < 1
    )
    hard_assignments = np.eye(4)[brute_force.nearest(vectors, means)[0]]
    assert (
        log_probs.mean()
        > log_likelihood(hard_assignments) - 1
        > log_likelihood(np.ones((len(vectors), 1)))
    )

    baseline = log_likelihood(np.ones((len(vectors), 1)))
    best = max(
        brute_force.mixture_log_likelihood(vectors, 4, 100, seed) for seed in range(10)
    )
    assert log_probs.mean() - baseline >= 0.8 * (best - baseline)


def test_mixture_recovers_unequal_weights_and_variances(spark):
    rng = np.random.default_rng(0)
    df = made_up.make_points(spark, [*rng.normal(0, 1, 500), *rng.normal(20, 5, 1500)])
    fit = fit_mixture(df, fit_kmeans(df, [2]), min_variance=0.01, tolerance=1e-4)
    narrow, wide = sorted(fit.components(spark).collect(), key=lambda row: row.weight)
    assert (narrow.weight, wide.weight) == pytest.approx((0.25, 0.75), abs=0.01)
    assert (*narrow.variances, *wide.variances) == pytest.approx((1, 25), rel=0.15)


def test_mixture_has_k_components_with_fewer_distinct_vectors(spark):
    df = made_up.make_points(spark, [5, 5, 5])
    fit = fit_mixture(df, fit_kmeans(df, [3]), min_variance=1.0)
    actual = collect_to_pandas(fit.components(spark), "cluster")
    assert (actual.n.tolist(), actual.weight.sum()) == ([3, 0, 0], pytest.approx(1))


def compute_ground_truth_scores(data_dir: str, labels) -> tuple[float, float]:
    images, vectors = brute_force.load_images(data_dir, ("train", "test"), labels)
    classes = images.label.to_numpy()
    distances = brute_force.pairwise_sq_distances(vectors)
    return brute_force.silhouette(distances, classes), brute_force.scatter(
        vectors, classes
    )


def test_spark_ml_recovers_ground_truth_classes(spark, planted_dir):
    actual = collect_to_pandas(
        alternatives.spark_ml_sweep(spark, planted_dir, ks=(2, 3)), "k"
    )
    assert actual.is_best.tolist() == [True, False]
    expected = compute_ground_truth_scores(planted_dir, (0, 1))
    assert (actual.silhouette[0], actual.wssse[0]) == pytest.approx(expected)


def test_spark_ml_fits_reuse_cached_input(spark, monkeypatch):
    inputs, original_fit = [], spark_ml.KMeans.fit

    def spy_fit(estimator, vectors):
        inputs.append((id(vectors), vectors.storageLevel.useMemory))
        return original_fit(estimator, vectors)

    monkeypatch.setattr(spark_ml.KMeans, "fit", spy_fit)
    spark_ml.fit_with_spark_ml(
        made_up.make_points(spark, [0, 1, 10, 11, 20]), [2, 3, 4]
    )
    assert inputs == [(inputs[0][0], True)] * 3


def test_all_algorithms_recover_ground_truth_classes(spark, planted_dir, monkeypatch):
    moment_calls = record_calls(monkeypatch, seeding, "group_moments")
    actual = collect_to_pandas(
        alternatives.compare_algorithms(spark, planted_dir, ks=(2, 4))
    )
    assert len(moment_calls) == 1
    assert len(actual) == 2 * 3 * 2
    for _, rows in actual.groupby(["task", "algorithm"]):
        assert_best_k_flagged(rows)
    best = actual[actual.is_best]
    others = actual[~actual.is_best]
    assert set(zip(best.task, best.k, strict=True)) == {("two", 2), ("four", 4)}
    assert best[["purity", "ari", "nmi"]].to_numpy() == pytest.approx(1)
    expected = compute_ground_truth_scores(planted_dir, TASK_FOUR_LABELS)
    for row in best[best.task == "four"].itertuples():
        assert (row.silhouette, row.wssse) == pytest.approx(expected)
    assert set(best.silhouette_rank) == set(best.agreement_rank) == {1}
    assert others.silhouette_rank.min() == others.agreement_rank.min() == 4
