"""Tests for jobs that reuse the centres saved by an earlier fit or analysis."""

import numpy as np
import pytest

from glyphmeans import cli
from glyphmeans.errors import EmptyInputError
from glyphmeans.operators.model import CentreSet, Model
from glyphmeans.operators.saved import save_model
from glyphmeans.plans import analysis, evaluation, interpretation, report
from glyphmeans.sources.folders import Folder
from glyphmeans.streaming import monitoring
from tests import brute_force
from tests.brute_force import TASK_FOUR_LABELS
from tests.checking import (
    assert_near_optimal_clustering,
    collect_to_pandas,
    crash_after_calls,
)


def test_report_matches_saved_centres(spark, data_dir, output):
    images, vectors = brute_force.load_images(data_dir, labels=TASK_FOUR_LABELS)
    result = collect_to_pandas(
        report.interpret_saved_model(spark, data_dir, output), "cluster"
    )

    def read_output(name: str, *sort_columns: str):
        return collect_to_pandas(spark.read.parquet(f"{output}/{name}"), *sort_columns)

    assert np.array_equal(
        np.stack(result.centre), np.stack(read_output("centres", "cluster").centre)
    )
    clusters, sq_dist = brute_force.nearest(vectors, np.stack(result.centre))
    assert_near_optimal_clustering(vectors, clusters, 4, sq_dist.sum())
    images = images.assign(cluster=clusters, distance=np.sqrt(sq_dist).round(6))
    for row, (_, members) in zip(
        result.itertuples(), images.groupby("cluster"), strict=True
    ):
        assert (row.n, row.n_images) == (len(members), len(images))
        assert (row.majority_label, row.purity) == brute_force.majority_label(
            members.label
        )
        for exemplar_ids, ascending in (
            (row.nearest_ids, True),
            (row.farthest_ids, False),
        ):
            ranked = members.sort_values(
                ["distance", "image_id"], ascending=[ascending, True]
            )
            assert exemplar_ids.tolist() == ranked.image_id[:5].tolist()
        outlier_threshold = members.distance.mean() + 2 * members.distance.std() + 1e-9
        assert row.n_outliers == sum(members.distance > outlier_threshold)

    score = brute_force.silhouette(brute_force.pairwise_sq_distances(vectors), clusters)
    assert read_output("scores").silhouette.tolist() == pytest.approx([score])
    grid = read_output(
        "centre_grid", "cluster", "grid_row", "grid_col"
    ).mean_value.to_numpy()
    assert grid == pytest.approx(brute_force.means(vectors, clusters).ravel())
    assert len(read_output("sketches")) == 4 * 28 and read_output(
        "contingency"
    ).n.sum() == len(images)
    singular_values = np.linalg.svd(vectors - vectors.mean(axis=0), compute_uv=False)[
        :2
    ]
    assert np.linalg.norm(read_output("members")[["x", "y"]], axis=0) == pytest.approx(
        singular_values
    )


def test_cli_fits_and_interprets_saved_centres(spark, small_dir, output):
    fit_dir = f"{output}/fit"
    centres = f"{output}/fit/centres"
    cli.main(
        ["kmeans_fit", small_dir, "--output", fit_dir, "--k", "3", "--show", "0"], spark
    )
    options = ["--centres", centres, "--count", "2", "--save", f"{output}/exemplars"]
    cli.main(["cluster_exemplars", small_dir, *options], spark)
    assignments = spark.read.parquet(f"{fit_dir}/assignments").where("split = 'train'")
    exemplars = spark.read.parquet(f"{output}/exemplars")
    assert exemplars.join(assignments, ["image_id", "cluster"]).count() == 3 * 2 * 2
    scans = monitoring.stream_assign(spark, small_dir, k=3, centres=centres)
    assert {row.cluster for row in scans.collect()} == {0, 1, 2, None}


def test_reuses_analysis_centres_without_refitting(
    spark, planted_dir, output, monkeypatch
):
    fitted = collect_to_pandas(
        analysis.analyse_four_classes(spark, planted_dir, output, "train", (2, 4))
    )
    centres = f"{output}/centres"
    crash_after_calls(monkeypatch, report, "fit_kmeans", calls=0)
    result = collect_to_pandas(
        report.interpret_saved_model(spark, planted_dir, centres=centres)
    )
    assert result.purity.tolist() == [1] * 4
    (best,) = evaluation.best_k(spark, planted_dir, centres).collect()
    assert best[:3] == ("four", 4, pytest.approx(fitted.silhouette.max()))
    with pytest.raises(ValueError, match=r"k in \[2, 4\], not 3"):
        interpretation.cluster_sketches(spark, planted_dir, k=3, centres=centres)


def test_raises_on_empty_input_and_missing_or_incompatible_model(
    spark, small_dir, empty_dir, output
):
    with pytest.raises(EmptyInputError):
        report.interpret_saved_model(spark, empty_dir)
    with pytest.raises(FileNotFoundError):
        report.interpret_saved_model(spark, small_dir, centres=output)
    save_model(Model({(4,): CentreSet.of(np.eye(4))}), Folder(spark, output))
    with pytest.raises(ValueError, match="no centres of length 784"):
        report.interpret_saved_model(spark, small_dir, centres=output)


def test_task_ten_includes_all_digits_and_unknown_task_is_rejected(spark, small_dir):
    images, _ = brute_force.load_images(small_dir, labels=range(10))
    sizes = collect_to_pandas(interpretation.cluster_sizes(spark, small_dir, "ten"))
    assert set(sizes.groupby("k").n.sum()) == {len(images)}
    assert evaluation.train_test_scores(spark, small_dir, "ten").count() == 18
    with pytest.raises(ValueError, match="task must be one of"):
        interpretation.cluster_sizes(spark, small_dir, "three")
