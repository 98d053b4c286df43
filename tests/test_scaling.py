"""Tests for running on a cluster: efficient query plans, size limits and fault tolerance."""

import re
import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql.functions import arrow_udf

from glyphmeans.errors import ModelTooLargeError
from glyphmeans.functions.matrices import iter_blocks, pack_batch, to_lists
from glyphmeans.operators import model as model_module
from glyphmeans.operators import moments, sums
from glyphmeans.operators.kmeans import fit_kmeans
from glyphmeans.operators.model import CentreSet, Model
from glyphmeans.operators.select import cached
from glyphmeans.plans import analysis, evaluation, exploration, interpretation, loading
from glyphmeans.plans.inputs import load_digit_points, load_given_model
from tests import made_up
from tests.checking import enforce_pack_size_limit

VECTORS = np.random.default_rng(0).integers(0, 256, (300, 4))


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def steps(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        evaluation.silhouette_by_k,
        evaluation.silhouette_per_cluster,
        evaluation.silhouette_of_classes,
        evaluation.validity_indices,
        evaluation.label_agreement,
        exploration.class_pair_separability,
        interpretation.cluster_purity,
        interpretation.cluster_exemplars,
        interpretation.cluster_transitions,
        interpretation.cluster_map_2d,
        interpretation.holdout_confusion,
    ],
)
def test_plan_pushes_down_filters_and_sends_each_vector_to_python_once(
    spark, small_dir, capsys, job
):
    plan = get_query_plan(job(spark, small_dir), capsys)
    assert plan.count("digits_train.parquet") == 1
    assert 1 <= steps(plan, "ArrowEvalPython") <= steps(plan, "Scan parquet")
    assert re.search(r"PushedFilters: \[.*In\(label", plan)
    assert "writer_id" not in plan
    assert not re.search(r"Cartesian|NestedLoop|BatchEvalPython", plan)
    assert not re.search(r"\) Exchange\nInput .*features#", plan)


def test_cluster_assignment_does_not_shuffle(spark, small_dir, capsys):
    assert "Exchange" not in get_query_plan(
        evaluation.assign_nearest_centre(spark, small_dir), capsys
    )


def test_exemplars_apply_window_group_limit_before_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(interpretation.cluster_exemplars(spark, small_dir), capsys)
    assert steps(plan, "WindowGroupLimit") == 2


@pytest.mark.parametrize("job", [exploration.class_distribution, loading.filter_labels])
def test_label_only_jobs_prune_features_column(spark, small_dir, capsys, job):
    assert "features" not in get_query_plan(job(spark, small_dir), capsys)


def test_fits_for_multiple_k_share_data_passes(spark, medium_dir, monkeypatch):
    passes = []
    monkeypatch.setattr(
        moments,
        "sum_vectors",
        lambda *args: passes.append(1) or sums.sum_vectors(*args),
    )
    fit_kmeans(load_digit_points(spark, medium_dir), range(2, 11))
    assert len(passes) <= 8


def test_salted_sums_match_unsalted_sums(spark, monkeypatch, capsys):
    df = made_up.make_points(spark, VECTORS).repartition(6)
    model = Model({(3,): CentreSet.of(VECTORS[:3])})
    unsalted = moments.sum_vectors_by_cluster(df, model)
    monkeypatch.setattr(sums, "PARTITIONS_PER_SALT", 2)
    salted = moments.sum_vectors_by_cluster(df, model)
    assert "salt" in get_query_plan(salted, capsys)
    assert sorted(salted.collect()) == sorted(unsalted.collect())


def test_fit_is_deterministic_under_task_retries_and_cache_loss(spark):
    @arrow_udf("bigint")
    def fail_first_attempt(ids: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")
        return ids

    df = made_up.make_points(spark, VECTORS)
    flaky_df = df.withColumn("id", fail_first_attempt("id"))
    retried_fit = fit_kmeans(
        flaky_df, [2, 7], on_fitted=lambda _: spark.catalog.clearCache()
    )
    assert retried_fit.model.to_table() == fit_kmeans(df, [2, 7]).model.to_table()


def test_fit_unpersists_cached_data(spark):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    fit_kmeans(made_up.make_points(spark, VECTORS), [2])
    assert set(get_persistent_rdds()) <= rdd_ids_before


def test_cache_uses_small_batches(spark):
    with cached(made_up.make_points(spark, VECTORS, partitions=1)) as points:
        cache_builder = points._jdf.queryExecution().withCachedData().cacheBuilder()
        assert cache_builder.cachedColumnBuffers().count() > 1


def test_limits_arrow_batch_size_for_large_text_file(
    untuned_spark, tmp_path, monkeypatch
):
    source = tmp_path / "train.txt"
    source.write_text("0 1:200\n1 784:200\n" * 1500)
    enforce_pack_size_limit(monkeypatch, 9 << 20)
    result = analysis.analyse_text_files(
        untuned_spark, str(source), tasks={"two": [0, 1]}, ks=[2]
    )
    assert [n for *_, n in result.groupBy("label", "cluster").count().collect()] == [
        1500,
        1500,
    ]
    assert (
        untuned_spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None)
        is None
    )


def test_single_fractional_image_does_not_upcast_whole_batch():
    images = np.random.default_rng(0).integers(0, 256, (10_000, 784)).astype(float)
    images[700, 3] = 0.1
    batch = pack_batch(to_lists(images))
    tracemalloc.start()
    try:
        n_equal = sum(
            (block == images[rows]).all(axis=1).sum()
            for _, rows, block in iter_blocks(batch)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_equal == len(images) and peak_bytes < images.nbytes / 3


def test_rejects_too_many_centres_or_groups(spark, small_dir, monkeypatch):
    monkeypatch.setattr(model_module, "MAX_MODEL_VALUES", 20 * 784)
    assert len(load_given_model(spark, small_dir, "ten", 10).sets[(10,)]) == 10
    with pytest.raises(ModelTooLargeError):
        load_given_model(spark, small_dir, "ten")
    with pytest.raises(ModelTooLargeError):
        Model({(21,): CentreSet.of(np.zeros((21, 784)))})
    monkeypatch.setattr(moments, "MAX_MODEL_VALUES", 1000)
    with pytest.raises(ModelTooLargeError):
        fit_kmeans(
            made_up.make_points(spark, VECTORS, labels=range(300)), [2], by="label"
        )


def test_broadcasts_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(sums, "MAX_BROADCAST_ROWS", 5)
    large_df = spark.range(6)
    assert sums.broadcast_if_small(large_df) is large_df
    assert sums.broadcast_if_small(spark.range(5)).count() == 5


def test_pickled_model_works_without_package_installed():
    model = Model({(2,): CentreSet.of(np.array([[0.0], [10.0]]))})
    task = cloudpickle.dumps(lambda: model.place((), np.array([[9.0]]))[(2,)].tolist())
    script = "import pickle, sys; sys.modules['glyphmeans'] = None; "
    script += "print(pickle.load(sys.stdin.buffer)())"
    result = subprocess.run(
        [sys.executable, "-c", script], input=task, capture_output=True
    )
    assert result.stdout.strip() == b"[1]", result.stderr
