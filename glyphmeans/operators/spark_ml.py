"""A fit method backed by Spark ML's ``KMeans``, for when results must come from Spark ML."""

from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from glyphmeans.functions.matrices import unpack
from glyphmeans.layout import DEFAULT_SEED
from glyphmeans.operators.kmeans import (
    DEFAULT_MAX_ROUNDS,
    FitCallback,
    validate_ks,
    refine,
)
from glyphmeans.operators.model import CentreSet, ModelKey, Model
from glyphmeans.operators.moments import Fit, group_moments
from glyphmeans.operators.select import cached, is_packed
from glyphmeans.session import run_concurrently

# Spark ML stops silently at maxIter. Keep refining any fit that could still improve by this much.
_CONVERGENCE_GAIN_THRESHOLD = 0.01


def to_ml_vectors(points: DataFrame, dims: int) -> DataFrame:
    """Convert the ``features`` of valid points to Spark ML vectors, sparse when more compact."""
    features = unpack("features") if is_packed(points) else col("features")
    dense_df = points.withColumn("dense", array_to_vector(features)).drop("features")
    sized_df = VectorSizeHint(
        inputCol="dense", size=dims, handleInvalid="optimistic"
    ).transform(dense_df)
    return (
        VectorAssembler(inputCols=["dense"], outputCol="features")
        .transform(sized_df)
        .drop("dense")
    )


def fit_with_spark_ml(
    points: DataFrame,
    ks: Iterable[int],
    by: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    on_fitted: FitCallback = None,
) -> Fit:
    """Fit like ``fit_kmeans``, but with separate passes per k and partition-dependent results."""
    ks = validate_ks(ks)
    empty_model = Model.blank(points, by)

    def fit_centre_set(
        vectors_df: DataFrame, key: ModelKey
    ) -> tuple[ModelKey, CentreSet]:
        # The block solver fails when there are fewer distinct vectors than k.
        ml_model = KMeans(k=key[-1], seed=seed, maxIter=max_rounds, solver="row").fit(
            vectors_df
        )
        return key, CentreSet.of(np.array(ml_model.clusterCenters()))

    centre_sets, moments = {}, {}
    with cached(points) as points:
        for group, group_stats in group_moments(points, empty_model).items():
            group_df = points.filter(col(by).eqNullSafe(group[0])) if by else points
            # Persist so KMeans does not cache its own copy, and materialise before the fits start.
            vectors_df = to_ml_vectors(
                group_df.select("features"), group_stats.means.shape[1]
            ).persist()
            try:
                vectors_df.count()
                fit_jobs = [
                    partial(fit_centre_set, vectors_df, (*group, k)) for k in ks
                ]
                model = empty_model.with_sets(
                    dict(run_concurrently(points.sparkSession, *fit_jobs))
                )
            finally:
                vectors_df.unpersist()
            fit = refine(
                group_df,
                model,
                min_gain=_CONVERGENCE_GAIN_THRESHOLD,
                on_fitted=on_fitted,
            )
            centre_sets, moments = centre_sets | fit.model.sets, moments | fit.moments
    return Fit(empty_model.with_sets(centre_sets), moments)
