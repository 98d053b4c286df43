"""Test operators against hand-computed examples and check parity with Spark ML."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator

from glyphmeans.layout import FOUR_CLASSES
from glyphmeans.operators import evaluate, explore, interpret
from glyphmeans.operators.assign import assign
from glyphmeans.operators.model import CentreSet, Model
from glyphmeans.operators.moments import measure
from glyphmeans.operators.silhouette import (
    compute_class_silhouettes,
    compute_silhouette_scores,
)
from glyphmeans.operators.spark_ml import to_ml_vectors
from glyphmeans.plans.inputs import load_digit_points
from tests.checking import collect_to_pandas
from tests.made_up import make_points

COUNTS_SCHEMA = "k int, cluster int, label int, n bigint"


def make_1d_model(*centres: float) -> Model:
    return Model({(len(centres),): CentreSet.of(np.array(centres)[:, None])})


@pytest.mark.parametrize(
    ("values", "silhouette", "wssse"),
    [
        ([0, 1, 10, 11], 1 - (1 / 110.5 + 1 / 90.5) / 2, 1.0),
        ([0, 1, 10], (99 / 100 + 80 / 81 + 0) / 3, 0.75),
        ([0, 1], None, 0.5),
    ],
    ids=["two pairs", "a lone point", "a single cluster"],
)
def test_silhouette_and_wssse(spark, values, silhouette, wssse):
    points_df = make_points(spark, values)
    (row,) = compute_silhouette_scores(
        points_df, measure(points_df, make_1d_model(0.5, 10.5))
    ).collect()
    assert (row.silhouette, row.wssse) == pytest.approx((silhouette, wssse))


def test_class_silhouette_is_zero_for_identical_points(spark):
    points_df = make_points(spark, [0.1] * 7, labels=[0, 0, 0, 1, 1, 1, 1])
    assert compute_class_silhouettes(points_df, {"both": (0, 1)}).collect() == [
        ("both", 7, 2, 0.0)
    ]


def test_assign_breaks_ties_by_lowest_cluster_id(spark):
    (row,) = assign(make_points(spark, [1]), make_1d_model(2, 0)).collect()
    assert (row.cluster, row.sq_dist) == (0, 1.0)


def test_majority_label_breaks_ties_by_lowest_label_and_excludes_null(spark):
    counts = [
        (3, 0, 0, 3),
        (3, 0, 1, 1),
        (3, 1, 8, 2),
        (3, 1, 7, 2),
        (3, 2, None, 4),
        (3, 2, 5, 1),
    ]
    purity_rows = (
        interpret.purity(spark.createDataFrame(counts, COUNTS_SCHEMA))
        .orderBy("cluster")
        .collect()
    )
    assert [(row.majority_label, row.purity) for row in purity_rows] == [
        (0, 0.75),
        (7, 0.5),
        (5, 0.2),
    ]


def test_selects_lowest_k_when_scores_tie_at_nine_decimals(spark):
    rows = [(2, None), (3, 0.5), (4, 0.5 + 1e-12)]
    scores_df = spark.createDataFrame(rows, "k int, silhouette double")
    assert collect_to_pandas(evaluate.mark_best(scores_df), "k").is_best.tolist() == [
        False,
        True,
        False,
    ]
    assert evaluate.best_and_runner_up(scores_df.where("k < 4")).collect() == [
        (3, 0.5, None, None)
    ]
    assert evaluate.best_and_runner_up(scores_df.where("k < 3")).collect() == []


def test_agreement_metrics_handle_edge_cases_and_large_counts(spark):
    large_count = 10**12
    counts = [
        (1, 0, 0, 1),
        (2, 0, 0, large_count),
        (3, 0, 1, large_count),
        (3, 1, 0, large_count),
    ]
    counts += [
        (4, cluster, label, large_count) for cluster in (0, 1) for label in (0, 1)
    ]
    metrics = collect_to_pandas(
        evaluate.agreement(spark.createDataFrame(counts, COUNTS_SCHEMA)), "k"
    )
    assert metrics.purity.tolist() == [1, 1, 1, 0.5]
    assert metrics.ari.tolist() == pytest.approx([1, 1, 1, 0], abs=1e-9)
    assert metrics.nmi.tolist() == pytest.approx([1, 1, 1, 0], abs=1e-9)


def test_cluster_with_equal_distances_has_no_outliers(spark):
    points_df = make_points(spark, [0.1] * 9 + [100] * 9 + [110], partitions=3)
    assert [
        row.id
        for row in interpret.find_outliers(
            points_df, make_1d_model(0, 100), 0.0
        ).collect()
    ] == [18]


def test_dimension_stats_include_implicit_zeros(spark):
    vectors = np.array([[0, -2, 254.9, 0], [0, -1, 254.9, 3], [0, 0, 254.9, -3]])
    stats = collect_to_pandas(
        explore.dimension_stats(make_points(spark, vectors)), "dim"
    )
    assert stats["mean"].tolist() == pytest.approx(vectors.mean(axis=0))
    assert stats.variance.tolist() == pytest.approx([0, 1, 0, 9], abs=0, rel=1e-12)
    assert stats.min_value.tolist() == vectors.min(axis=0).tolist()
    assert stats.max_value.tolist() == vectors.max(axis=0).tolist()
    assert stats.nnz.tolist() == [0, 2, 3, 2]


def test_assignments_and_silhouette_match_spark_ml(spark, small_dir):
    images_df = load_digit_points(spark, small_dir, "train", FOUR_CLASSES)
    vectors_df = to_ml_vectors(images_df, 784)
    spark_ml_model = KMeans(k=5, seed=1, maxIter=2).fit(vectors_df)
    predictions_df = spark_ml_model.transform(vectors_df)
    model = Model({(5,): CentreSet.of(np.array(spark_ml_model.clusterCenters()))})

    assignments_df = assign(images_df, model).select("id", "cluster")
    assert sorted(assignments_df.collect()) == sorted(
        predictions_df.select("id", "prediction").collect()
    )
    (scores,) = compute_silhouette_scores(
        images_df, measure(images_df, model)
    ).collect()
    assert scores.silhouette == pytest.approx(
        ClusteringEvaluator().evaluate(predictions_df), abs=1e-9
    )
