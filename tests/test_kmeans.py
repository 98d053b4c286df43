"""Tests that k-means finds near-optimal centres and reports correct metrics for them."""

import numpy as np
import pandas as pd
import pytest

from glyphmeans.errors import EmptyInputError
from glyphmeans.layout import DIGIT_IMAGES, VectorSpec
from glyphmeans.operators import convergence, moments, seeding
from glyphmeans.operators.kmeans import fit_in_few_passes, fit_kmeans, refine
from glyphmeans.operators.model import CentreSet, Model
from glyphmeans.operators.reproducible import fit_reproducibly
from glyphmeans.operators.saved import load_model
from glyphmeans.operators.select import filter_valid_points
from glyphmeans.operators.sweep import METHODS
from glyphmeans.plans import fitting
from glyphmeans.sources.folders import Folder
from tests import brute_force, made_up
from tests.brute_force import TASK_FOUR_LABELS
from tests.checking import (
    SimulatedCrash,
    assert_best_k_flagged,
    assert_near_optimal_centres,
    assert_near_optimal_clustering,
    assert_same_rows,
    record_calls,
    collect_to_pandas,
    crash_after_calls,
)

ALL_SPLITS = ("train", "test")


def load_saved_centres(spark, output: str, k: int) -> np.ndarray:
    return (
        load_model(Folder(spark, output) / "centres", DIGIT_IMAGES).sets[(k,)].vectors
    )


def test_fit_assigns_images_to_nearest_saved_centre(spark, data_dir, output):
    rows, vectors = brute_force.load_images(data_dir, ALL_SPLITS, TASK_FOUR_LABELS)
    actual = collect_to_pandas(fitting.kmeans_fit(spark, data_dir, output))
    assert len(actual) == len(rows)
    clusters = rows.merge(actual, on=["split", "image_id", "label"]).cluster.to_numpy()
    nearest, _ = brute_force.nearest(vectors, load_saved_centres(spark, output, 4))
    assert clusters.tolist() == nearest.tolist()
    assert_near_optimal_clustering(vectors, clusters, 4)


def test_fit_rejects_k_below_two_and_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="at least 2"):
        fitting.kmeans_fit(spark, empty_dir, k=1)
    with pytest.raises(EmptyInputError):
        fitting.kmeans_fit(spark, empty_dir)


@pytest.mark.parametrize("flawed", [None, [np.inf], [1.0, 2.0]], ids=str)
def test_fit_rejects_invalid_vectors(spark, flawed):
    df = spark.createDataFrame(
        [(0, [0.0]), (1, flawed)], "id bigint, features array<double>"
    )
    with pytest.raises(Exception, match="equally long lists of finite numbers"):
        fit_kmeans(df, [2])


@pytest.mark.parametrize("method", METHODS)
def test_centre_count_is_capped_at_distinct_vector_count(spark, method):
    vectors = [made_up.make_image(), made_up.make_image(p3=1)] * 2
    fit = METHODS[method].fit(made_up.make_points(spark, vectors), [5])
    assert fit.totals(spark).collect() == [(5, 4, 2, 0.0)]


def test_fit_finds_small_clusters_in_imbalanced_data(spark):
    """The first round of candidate sampling misses small clusters near the global mean."""
    means = np.repeat([-1000.0, 1000.0, -20.0, 20.0, 5000.0], [4000, 4000, 2, 2, 1])
    values = means + np.random.default_rng(0).normal(scale=0.01, size=len(means))
    fit = fit_kmeans(made_up.make_points(spark, values), [5])
    assert sorted(fit.moments[(5,)].counts) == [1, 2, 2, 4000, 4000]


def test_grouped_fit_is_near_optimal_on_imbalanced_blobs(spark):
    rng = np.random.default_rng(0)
    datasets = [made_up.make_imbalanced_blobs(rng) for _ in range(30)]
    labels = [label for label, dataset in enumerate(datasets) for _ in dataset]
    fit = fit_kmeans(
        made_up.make_points(spark, np.vstack(datasets), labels), [2, 6], by="label"
    )
    fits = collect_to_pandas(fit.clusters(spark)).groupby(["label", "k"])
    assert len(fits) == 2 * len(datasets)
    for (label, k), rows in fits:
        assert_near_optimal_centres(rows, datasets[label], k)


@pytest.mark.parametrize("fit", [fit_kmeans, fit_reproducibly])
def test_fit_is_independent_of_partitioning_and_labels(spark, fit):
    vectors = np.random.default_rng(0).integers(0, 256, (400, 6))
    single_partition_df = made_up.make_points(spark, vectors, partitions=1)
    repartitioned_df = made_up.make_points(
        spark, vectors, labels=range(400)
    ).repartition(5)
    first, second = (
        fit(df, [3, 6]).model.to_table()
        for df in (single_partition_df, repartitioned_df)
    )
    assert first == second


def test_sweep_scores_each_requested_k(spark, data_dir):
    _, vectors = brute_force.load_images(data_dir, ALL_SPLITS)
    distances = brute_force.pairwise_sq_distances(vectors)
    actual = collect_to_pandas(fitting.sweep_k(spark, data_dir, ks=(5, 20)))
    assert set(actual.k) == {5, 20}
    for k, rows in actual.groupby("k"):
        score = brute_force.silhouette(
            distances, assert_near_optimal_centres(rows, vectors, k)
        )
        assert rows.silhouette.to_numpy() == pytest.approx(score, abs=1e-9)
    assert_best_k_flagged(actual)


def test_fits_separate_model_per_class(spark, data_dir):
    images, vectors = brute_force.load_images(data_dir, labels=range(10))
    actual = collect_to_pandas(fitting.kmeans_per_class(spark, data_dir))
    assert set(actual.label) == set(images.label)
    for label, rows in actual.groupby("label"):
        assert_near_optimal_centres(rows, vectors[images.label == label], 3)


def test_restarts_report_agreement_with_lowest_cost_run(spark, data_dir):
    _, vectors = brute_force.load_images(data_dir, labels=TASK_FOUR_LABELS)
    actual = collect_to_pandas(fitting.kmeans_restarts(spark, data_dir), "wssse", "run")
    assignments = {
        run: assert_near_optimal_centres(rows, vectors, 4)
        for run, rows in actual.groupby("run")
    }
    best_run = actual.run[0]
    assert list(assignments) == [1, 2, 3, 4, 5]
    assert (actual.is_best == (actual.run == best_run)).all()
    for row in actual.itertuples():
        expected = brute_force.adjusted_rand_index(
            assignments[row.run], assignments[best_run]
        )
        assert row.agreement == pytest.approx(expected)


def test_holdout_fit_is_evaluated_on_test_split(spark, data_dir, output):
    train, train_vectors = brute_force.load_images(
        data_dir, ("train",), TASK_FOUR_LABELS
    )
    test, test_vectors = brute_force.load_images(data_dir, ("test",), TASK_FOUR_LABELS)
    actual = collect_to_pandas(
        fitting.kmeans_holdout(spark, data_dir, output), "cluster"
    )
    centres = load_saved_centres(spark, output, 4)
    assert np.array_equal(np.stack(actual.centre), centres)

    train_clusters, sq_dist = brute_force.nearest(train_vectors, centres)
    test_clusters, _ = brute_force.nearest(test_vectors, centres)
    assert_near_optimal_clustering(train_vectors, train_clusters, 4, sq_dist.sum())
    for row in actual.itertuples():
        train_labels = train.label[train_clusters == row.cluster]
        test_labels = test.label[test_clusters == row.cluster]
        majority_label, _ = brute_force.majority_label(train_labels)
        assert (row.n_train, row.n_test, row.majority_label) == (
            len(train_labels),
            len(test_labels),
            majority_label,
        )
        assert row.n_test_correct == sum(test_labels == majority_label)
        assert (row.total_train, row.total_test) == (len(train), len(test))


def test_approximate_fit_reports_exact_cost(spark, data_dir):
    _, vectors = brute_force.load_images(data_dir, ALL_SPLITS)
    actual = collect_to_pandas(fitting.kmeans_approximate(spark, data_dir), "cluster")
    clusters, sq_dist = brute_force.nearest(vectors, np.stack(actual.centre))
    assert actual.n.tolist() == np.bincount(clusters).tolist()
    assert set(actual.n_images) == {len(vectors)}
    assert actual.sq_dist_sum.tolist() == pytest.approx(
        np.bincount(clusters, sq_dist), abs=1e-3
    )
    assert sq_dist.sum() <= 1.1 * brute_force.best_cost(vectors, 10)


def test_approximate_fit_handles_mostly_invalid_input(spark):
    df = made_up.make_points(spark, [0, 1, 10, 11] + [np.nan] * 2000)
    fit = fit_in_few_passes(filter_valid_points(df, VectorSpec(dims=1)), k=2)
    assert sorted(fit.model.sets[(2,)].vectors[:, 0]) == [0.5, 10.5]


def test_approximate_fit_captures_rare_outliers_in_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(100, 108, (60_000, 20)).astype(float)
    vectors[::10_000] = rng.choice([0, 1500], (6, 20))
    sum_calls = record_calls(monkeypatch, moments, "sum_vectors")
    sampling_calls = record_calls(monkeypatch, seeding, "_draw_candidates")
    fit = fit_in_few_passes(made_up.make_points(spark, vectors), 10)
    assert fit.wssse((10,)) <= 1.1 * brute_force.best_cost(vectors, 10)
    assert len(sum_calls) + len(sampling_calls) <= 8


def test_slow_fit_iterates_until_convergence(spark):
    vectors = np.arange(600.0)[:, None]
    fit = refine(
        made_up.make_points(spark, vectors),
        Model({(8,): CentreSet.of(vectors[:8])}),
        min_gain=0.01,
    )
    clusters, sq_dist = brute_force.nearest(vectors, fit.model.sets[(8,)].vectors)
    assert fit.rounds[(8,)] > 20
    assert brute_force.scatter(vectors, clusters) >= 0.99 * sq_dist.sum()


def test_grouped_fit_handles_thousands_of_small_groups(spark):
    df = made_up.make_points(
        spark, [0, 1, 10] * 2000, labels=[i // 3 for i in range(6000)]
    )
    fit = fit_kmeans(df, [2], by="label")
    assert {key: fit.wssse(key) for key in fit.moments} == {
        (label, 2): 0.5 for label in range(2000)
    }


def test_cosine_fit_converges_to_unit_norm_centres(spark, data_dir):
    images, vectors = brute_force.load_images(data_dir, labels=TASK_FOUR_LABELS)
    labels = images.label[vectors.any(axis=1)]
    vectors = vectors[vectors.any(axis=1)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = collect_to_pandas(fitting.kmeans_cosine(spark, data_dir), "cluster")
    centres = np.stack(actual.centre)
    assert np.linalg.norm(centres, axis=1) == pytest.approx([1, 1, 1, 1])

    distances = 1 - unit_vectors @ centres.T
    clusters = distances.argmin(axis=1)
    cost = distances.min(axis=1).sum()
    assert actual.cost.to_numpy() == pytest.approx(cost)
    assert actual.n.tolist() == np.bincount(clusters).tolist()
    for row in actual.itertuples():
        member_labels = labels[clusters == row.cluster]
        assert (row.majority_label, row.purity) == brute_force.majority_label(
            member_labels
        )
    assert_near_optimal_clustering(unit_vectors, clusters, 4)


def test_warm_start_matches_reference_lloyd(spark, data_dir, output):
    _, vectors = brute_force.load_images(data_dir, labels=TASK_FOUR_LABELS)
    actual = collect_to_pandas(fitting.kmeans_warm_start(spark, data_dir, output))
    expected = []
    for k, (cluster_ids, initial_centres) in brute_force.load_given_centres(
        data_dir, "four"
    ).items():
        centres, n_iter, shift = initial_centres, 0, np.inf
        while n_iter < 20 and shift > 1e-4:
            new_centres = brute_force.update_centres(
                vectors, brute_force.nearest(vectors, centres)[0], centres
            )
            centres, n_iter, shift = (
                new_centres,
                n_iter + 1,
                max(np.linalg.norm(new_centres - centres, axis=1)),
            )
        clusters, sq_dist = brute_force.nearest(vectors, centres)
        displacement = np.linalg.norm(centres - initial_centres, axis=1)
        expected += [
            (
                k,
                cluster_id,
                n_iter,
                sum(clusters == i),
                sq_dist[clusters == i].sum(),
                displacement[i],
            )
            for i, cluster_id in enumerate(cluster_ids)
        ]
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
    assert load_saved_centres(spark, output, 10) == pytest.approx(centres)


def test_convergence_history_resumes_and_matches_reference_lloyd(
    spark, data_dir, output, monkeypatch
):
    _, vectors = brute_force.load_images(data_dir)
    (_, centres), prev_clusters, expected = (
        brute_force.load_given_centres(data_dir, "ten")[10],
        -1,
        [],
    )
    for iteration in range(1, 21):
        clusters, sq_dist = brute_force.nearest(vectors, centres)
        expected.append(
            (
                iteration,
                sq_dist.sum(),
                sum(clusters != prev_clusters),
                len(set(clusters)),
            )
        )
        if all(clusters == prev_clusters):
            break
        centres = brute_force.update_centres(vectors, clusters, centres)
        prev_clusters = clusters

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_calls(patch, convergence, "sum_by_cluster", calls=2)
        fitting.kmeans_convergence(spark, data_dir, output)
    crash_after_calls(
        monkeypatch, convergence, "sum_by_cluster", calls=len(expected) - 2
    )
    actual = collect_to_pandas(fitting.kmeans_convergence(spark, data_dir, output))
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_reproducible_sweep_fits_only_missing_k(spark, odd_dir, output, monkeypatch):
    full_sweep = collect_to_pandas(
        fitting.sweep_k_reproducible(spark, odd_dir, ks=(2, 3, 5))
    )
    fitted_ks = []

    def spy_fit(points, ks):
        fitted_ks.append(sorted(ks))
        return fit_reproducibly(points, ks)

    monkeypatch.setattr(fitting, "fit_reproducibly", spy_fit)
    fitting.sweep_k_reproducible(spark, odd_dir, output, ks=(3,))
    incremental_sweep = fitting.sweep_k_reproducible(
        spark, odd_dir, output, ks=(2, 3, 5)
    )
    assert_same_rows(collect_to_pandas(incremental_sweep), full_sweep)
    assert fitting.sweep_k_reproducible(spark, odd_dir, output, ks=(2, 5)).count() == 2
    assert fitted_ks == [[3], [2, 5]]
    centres = spark.read.parquet(f"{output}/fits").where("size(centre) = 784 AND n > 0")
    assert centres.count() == full_sweep.n_clusters.sum()
