"""Check that every job expressible in SQL exactly matches its DuckDB reference query."""

from functools import partial

import pytest

from glyphmeans.plans import (
    analysis,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    fitting,
    fitting_sql,
    interpretation,
    interpretation_sql,
    loading,
    loading_sql,
)
from glyphmeans.session import run_concurrently
from glyphmeans.streaming import feed_sql, monitoring, upsert
from tests.checking import assert_matches_sql

STATEMENTS = {
    analysis.analyse_reproducible: fitting_sql.REPRODUCIBLE_BEST_CLUSTERS,
    loading.load_libsvm: loading_sql.VALIDATED_LINES,
    loading.load_points: loading_sql.VALIDATED_IMAGES,
    loading.load_embeddings: loading_sql.VALIDATED_EMBEDDINGS,
    loading.filter_labels: loading_sql.TASK_ROWS,
    loading.features_only: loading_sql.NONZERO_PIXELS,
    exploration.profile_libsvm: exploration_sql.LINE_PROFILE,
    exploration.profile_points: exploration_sql.IMAGE_PROFILE,
    exploration.preview_points: exploration_sql.FIRST_IMAGES,
    exploration.class_distribution: exploration_sql.CLASS_SHARES,
    exploration.feature_stats: exploration_sql.PIXEL_STATISTICS,
    exploration.intensity_histogram: exploration_sql.LEVEL_COUNTS,
    exploration.class_mean_images: exploration_sql.MEAN_IMAGES,
    exploration.class_pair_separability: exploration_sql.PAIR_SEPARABILITY,
    fitting.kmeans_reproducible: fitting_sql.REPRODUCIBLE_CENTRES,
    fitting.sweep_k_reproducible: fitting_sql.REPRODUCIBLE_SCORES,
    evaluation.assign_nearest_centre: evaluation_sql.NEAREST_CENTRES,
    evaluation.silhouette_by_k: evaluation_sql.MEAN_SILHOUETTES,
    evaluation.best_k: evaluation_sql.BEST_AND_RUNNER_UP,
    evaluation.silhouette_per_image: evaluation_sql.IMAGE_SILHOUETTES,
    evaluation.silhouette_per_cluster: evaluation_sql.CLUSTER_SILHOUETTES,
    evaluation.silhouette_of_classes: evaluation_sql.CLASS_SILHOUETTES,
    evaluation.wssse_by_k: evaluation_sql.ELBOW_CURVE,
    evaluation.validity_indices: evaluation_sql.DISPERSION_INDICES,
    evaluation.label_agreement: evaluation_sql.AGREEMENT_WITH_LABELS,
    evaluation.train_test_scores: evaluation_sql.SCORES_BY_SPLIT,
    interpretation.cluster_sizes: interpretation_sql.CLUSTER_SHARES,
    interpretation.contingency: interpretation_sql.LABEL_COUNTS,
    interpretation.cluster_purity: interpretation_sql.MAJORITY_LABELS,
    interpretation.centre_grid: interpretation_sql.CENTRE_PIXELS,
    interpretation.cluster_sketches: interpretation_sql.MEAN_IMAGES_AS_TEXT,
    interpretation.cluster_exemplars: interpretation_sql.NEAREST_AND_FARTHEST_MEMBERS,
    interpretation.cluster_outliers: interpretation_sql.CLUSTER_OUTLIERS,
    interpretation.cluster_minority_images: interpretation_sql.MINORITY_MEMBERS,
    interpretation.cluster_transitions: interpretation_sql.TRANSITIONS_TO_NEXT_K,
    interpretation.distinguishing_pixels: interpretation_sql.CONTRASTING_PIXELS,
    interpretation.writer_cluster_mix: interpretation_sql.CLUSTERS_BY_WRITER,
    interpretation.holdout_confusion: interpretation_sql.CONFUSION_MATRIX,
    monitoring.stream_assign: feed_sql.SCAN_CLUSTERS,
    monitoring.stream_daily_drift: feed_sql.DAILY_DRIFT,
    monitoring.stream_class_profile: feed_sql.SCANS_BY_LABEL,
    upsert.stream_upsert_points: feed_sql.LATEST_IMAGES,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, job):
    def compare(data_dir: str) -> None:
        assert_matches_sql(job(spark, data_dir), STATEMENTS[job], data_dir)

    run_concurrently(
        spark, *(partial(compare, path) for path in (small_dir, odd_dir, empty_dir))
    )
