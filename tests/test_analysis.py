"""End-to-end tests for analysis jobs: results, output tables, errors and resuming."""

import numpy as np
import pytest

from glyphmeans import cli
from glyphmeans.errors import EmptyInputError, NoScoreError
from glyphmeans.operators import kmeans, study
from glyphmeans.plans import (
    alternatives,
    analysis,
    evaluation,
    exploration,
    exploration_sql,
    fitting,
    interpretation,
)
from glyphmeans.sources.folders import Folder
from glyphmeans.sources.store import read_points
from glyphmeans.streaming import learning
from tests import brute_force, made_up
from tests.brute_force import TASK_FOUR_LABELS
from tests.checking import (
    SimulatedCrash,
    assert_best_k_flagged,
    assert_near_optimal_centres,
    assert_near_optimal_clustering,
    assert_matches_sql,
    assert_same_rows,
    assert_silhouettes_match_reference,
    collect_to_pandas,
    crash_after_calls,
)


@pytest.mark.parametrize(
    ("job", "labels"),
    [
        (analysis.analyse_two_classes, (0, 1)),
        (analysis.analyse_four_classes, TASK_FOUR_LABELS),
    ],
)
def test_analysis_matches_reference_and_saves_report(
    spark, data_dir, output, job, labels
):
    images, vectors = brute_force.load_images(data_dir, ("train", "test"), labels)
    distances = brute_force.pairwise_sq_distances(vectors)
    actual = collect_to_pandas(job(spark, data_dir, output), "k", "cluster")
    assignments = {
        k: assert_near_optimal_centres(rows, vectors, k)
        for k, rows in actual.groupby("k")
    }
    scores = {
        k: brute_force.silhouette(distances, clusters)
        for k, clusters in assignments.items()
    }
    assert list(assignments) == list(range(2, 11))
    for row in actual.itertuples():
        member_labels = images.label[assignments[row.k] == row.cluster]
        assert (row.majority_label, row.purity) == brute_force.majority_label(
            member_labels
        )
        assert row.silhouette == pytest.approx(scores[row.k], abs=1e-9)
    assert_best_k_flagged(actual)

    def read_output(table: str):
        return spark.read.parquet(f"{output}/{table}")

    assert_matches_sql(read_output("profile"), exploration_sql.IMAGE_PROFILE, data_dir)
    assert_matches_sql(
        read_output("class_counts"), exploration_sql.CLASS_SHARES, data_dir
    )
    assert_matches_sql(
        read_output("feature_stats"), exploration_sql.PIXEL_STATISTICS, data_dir
    )
    assert (
        read_output("set_aside").count()
        == collect_to_pandas(read_output("profile")).n_invalid.max()
        > 0
    )

    best = actual[actual.is_best]
    expected_counts = (
        images.assign(cluster=assignments[best.k.iloc[0]])
        .groupby(["cluster", "label"])
        .size()
    )
    contingency = collect_to_pandas(read_output("best_contingency")).set_index(
        ["cluster", "label"]
    )
    assert contingency.n.to_dict() == expected_counts.to_dict()
    grid = collect_to_pandas(
        read_output("best_centre_grid"), "cluster", "grid_row", "grid_col"
    )
    assert grid.value.tolist() == np.concatenate(best.centre.tolist()).tolist()
    assert (grid.grid_row.max(), grid.grid_col.max()) == (27, 27)


@pytest.mark.parametrize(
    ("job", "method", "k", "silhouette"),
    [
        (analysis.analyse_two_classes, "shared", 2, 0.964442),
        (analysis.analyse_four_classes, "reproducible", 4, 0.964093),
        (analysis.analyse_four_classes, "spark_ml", 4, 0.964093),
    ],
)
def test_analysis_recovers_ground_truth_classes(
    spark, planted_dir, job, method, k, silhouette
):
    actual = collect_to_pandas(job(spark, planted_dir, split="train", method=method))
    best = actual[actual.is_best]
    assert best.k.tolist() == [k] * k
    assert best.purity.tolist() == [1.0] * k
    assert best.silhouette.to_numpy() == pytest.approx(silhouette, abs=1e-6)


def test_analysis_raises_on_empty_input_or_identical_vectors(
    spark, empty_dir, tmp_path
):
    with pytest.raises(EmptyInputError):
        analysis.analyse_two_classes(spark, empty_dir)
    duplicates = [(i, i % 2, made_up.make_image(p5=0.1), None) for i in range(6)]
    with pytest.raises(NoScoreError):
        analysis.analyse_two_classes(
            spark, made_up.write_tables(tmp_path, digits_train=duplicates)
        )


def test_text_analysis_clusters_valid_lines_for_both_tasks(spark, odd_dir, output):
    actual = collect_to_pandas(
        analysis.analyse_text_files(spark, odd_dir, output), "line_id"
    )
    loaded = collect_to_pandas(read_points(Folder(spark, output) / "loaded"), "id")
    for task, labels in {"two": (0, 1), "four": TASK_FOUR_LABELS}.items():
        images = loaded[loaded.label.isin(labels)]
        rows = actual[actual.task == task]
        vectors = np.stack(images.features)
        assert set(rows.k) == set(range(2, 11))
        for k, assignments in rows.groupby("k"):
            assert assignments.line_id.tolist() == images.id.tolist()
            assert_near_optimal_clustering(vectors, assignments.cluster.to_numpy(), k)
        assert_silhouettes_match_reference(rows, vectors)

    counts = collect_to_pandas(spark.read.parquet(f"{output}/line_counts"))
    assert counts[counts.status == "malformed"].n.sum() == len(made_up.MALFORMED_LINES)


def test_text_analysis_reuses_completed_fits_on_resume(
    spark, medium_dir, output, monkeypatch
):
    def read_centre_metadata():
        return collect_to_pandas(spark.read.parquet(f"{output}/centres").drop("centre"))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_calls(patch, kmeans, "measure", calls=1)
        analysis.analyse_text_files(spark, medium_dir, output)
    assert 0 < len(read_centre_metadata()) < 2 * sum(range(2, 11))

    resumed = collect_to_pandas(analysis.analyse_text_files(spark, medium_dir, output))
    assert (
        len(read_centre_metadata())
        == len(read_centre_metadata().drop_duplicates())
        == 2 * sum(range(2, 11))
    )
    assert_same_rows(
        resumed, collect_to_pandas(analysis.analyse_text_files(spark, medium_dir))
    )

    crash_after_calls(monkeypatch, study, "score", calls=0)
    assert analysis.analyse_text_files(spark, medium_dir, output).count() == len(
        resumed
    )


def test_analysis_supports_generic_vector_tables(spark, data_dir, output):
    rows = brute_force.read(data_dir, "embeddings").sort_values("vec_id")
    is_valid = rows.embedding.map(
        lambda v: v is not None and len(v) == 64 and np.isfinite(v).all()
    )
    task_rows = rows[is_valid & rows.label.isin(TASK_FOUR_LABELS)]
    vectors = np.stack(task_rows.embedding).astype(float)
    actual = collect_to_pandas(
        analysis.analyse_embeddings(spark, data_dir, output), "vec_id"
    )
    for k, assignments in actual.groupby("k"):
        assert assignments.vec_id.tolist() == task_rows.vec_id.tolist()
        assert_near_optimal_clustering(vectors, assignments.cluster.to_numpy(), k)
    assert_silhouettes_match_reference(actual, vectors)

    assert spark.read.parquet(f"{output}/set_aside").count() == sum(~is_valid)
    best = collect_to_pandas(spark.read.parquet(f"{output}/best_clusters"), "cluster")
    assert best.n.tolist() == np.bincount(actual[actual.is_best].cluster).tolist()


@pytest.mark.parametrize(
    "job",
    [
        analysis.analyse_text_files,
        analysis.analyse_embeddings,
        exploration.pixel_quantiles,
        fitting.sweep_k,
        fitting.kmeans_convergence,
        fitting.kmeans_per_class,
        fitting.kmeans_restarts,
        fitting.kmeans_holdout,
        fitting.kmeans_approximate,
        fitting.kmeans_cosine,
        evaluation.silhouette_euclidean,
        interpretation.cluster_radius_quantiles,
        interpretation.cluster_map_2d,
        alternatives.bisecting_kmeans_sweep,
        alternatives.gaussian_mixture,
        alternatives.compare_algorithms,
        alternatives.spark_ml_sweep,
        alternatives.neighbour_graph_clusters,
        learning.stream_kmeans_update,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "offsets", [(0, 0), (1e6, 1e6), (3e6, 3e6), (-3e6, 3e6)], ids=str
)
def test_scores_are_translation_invariant(spark, tmp_path, offsets):
    """Check scores on four well-separated blobs, with each offset applied to two of them."""
    rng = np.random.default_rng(0)
    blob_ids = np.arange(600) % 4
    vectors = rng.normal(rng.normal(0, 1.5, (4, 64))[blob_ids], 0.8)
    vectors = (
        (vectors + np.array(offsets)[blob_ids % 2, None])
        .astype(np.float32)
        .astype(float)
    )
    rows = [
        (i, vector, brute_force.TASK_FOUR_LABELS[i % 4])
        for i, vector in enumerate(vectors.tolist())
    ]
    data_dir = made_up.write_tables(tmp_path, embeddings=rows)
    actual = collect_to_pandas(
        analysis.analyse_embeddings(spark, data_dir, ks=(2, 4, 8)), "k", "vec_id"
    )

    distances = brute_force.sq_distances(vectors, vectors)
    for k, assignments in actual.groupby("k"):
        score = brute_force.silhouette(distances, assignments.cluster.to_numpy())
        assert assignments.cluster.nunique() == k
        assert assignments.silhouette.to_numpy() == pytest.approx(score, abs=1e-8)
    assert brute_force.adjusted_rand_index(actual[actual.k == 4].cluster, blob_ids) == 1
    assert set(actual[actual.is_best].k) == {4 if offsets[0] == offsets[1] else 2}


def test_cli_runs_analysis(spark, small_dir, tmp_path, output):
    result_path = str(tmp_path / "result")
    options = [
        "--output",
        output,
        "--tasks",
        "low=0..3/oval=0,8",
        "--ks",
        "2..3",
        "--save",
        result_path,
    ]
    cli.main(["analyse_text_files", small_dir, *options], spark)
    fit_keys = spark.read.parquet(result_path).select("task", "k").distinct().collect()
    assert sorted(fit_keys) == [("low", 2), ("low", 3), ("oval", 2), ("oval", 3)]


def test_cli_reports_validation_error_in_one_line(spark, small_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["kmeans_fit", small_dir, "--k", "1"], spark)
    assert capsys.readouterr().err.startswith("kmeans_fit: k must be at least 2")
