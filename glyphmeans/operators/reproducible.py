"""Deterministic k-means, with bitwise identical centres across runs and data partitionings.

It uses no randomness and works in integers, so sums are independent of aggregation order.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct

from glyphmeans.functions.matrices import iter_blocks
from glyphmeans.operators.kmeans import FitCallback, validate_ks
from glyphmeans.operators.model import MAX_MODEL_VALUES, CentreSet, Model
from glyphmeans.operators.moments import (
    Fit,
    collect_sums_by_set,
    count_and_vector,
    measure,
    sum_by_cluster,
)
from glyphmeans.operators.select import cached
from glyphmeans.operators.spaces import FixedPointSpace
from glyphmeans.operators.sums import broadcast_if_small, collect_vectors

FIXED_POINT_SPACE = FixedPointSpace(scale=1000)
DEFAULT_ITERATIONS = 5


def fit_reproducibly(
    points: DataFrame,
    ks: Iterable[int],
    by: str | None = None,
    *,
    space: FixedPointSpace = FIXED_POINT_SPACE,
    rounds: int = DEFAULT_ITERATIONS,
    on_fitted: FitCallback = None,
) -> Fit:
    """Fit every k in shared passes, initialising from the k points with the lowest ids.

    Each iteration updates the centres to their cluster means, rounded down, and drops empty
    clusters. The remaining clusters keep their ids.
    """
    ks = validate_ks(ks)
    with cached(points) as points:
        template = Model.blank(points, by, space)
        model = template.with_sets(
            {
                (*group, k): CentreSet.of(vectors[:k])
                for group, vectors in _select_initial_centres(
                    points, template, max(ks)
                ).items()
                for k in ks
            }
        )
        for _ in range(rounds if model.sets else 0):
            sums_df = sum_by_cluster(
                points, model, count_and_vector, whole_numbers=True
            )
            model = model.with_sets(
                {
                    key: _compute_floored_means(model.sets[key], totals)
                    for key, totals in collect_sums_by_set(sums_df, model).items()
                }
            )
        if on_fitted:
            on_fitted(model)
        return measure(points, model)


def _compute_floored_means(centres: CentreSet, totals: np.ndarray) -> CentreSet:
    non_empty = totals[:, 0] > 0
    means = totals[non_empty, 1:] // totals[non_empty, :1]
    return CentreSet(centres.numbers[non_empty], means.astype(np.float64))


def _select_initial_centres(
    points: DataFrame, template: Model, max_k: int
) -> dict[tuple, np.ndarray]:
    """Return each group's vectors with the ``max_k`` lowest ids, sorted by id and then value."""
    # Rank only the ids; each task keeps just its lowest few before the shuffle.
    join_key = struct(*template.group_columns, "id").alias("identity")
    if template.by:
        rank = row_number().over(Window.partitionBy(template.by.name).orderBy("id"))
        ids_df = points.select(join_key, rank.alias("place")).filter(
            col("place") <= max_k
        )
    else:
        ids_df = points.select(join_key).orderBy("identity").limit(max_k)
    keyed_df = points.select(join_key, "id", *template.input_columns)
    initial_df = keyed_df.join(
        broadcast_if_small(ids_df), "identity", "left_semi"
    ).drop("identity")
    table = collect_vectors(initial_df, "features", MAX_MODEL_VALUES)

    points_by_group = defaultdict(list)
    for ids, *columns in (batch.columns for batch in table.to_batches()):
        for group, rows, vectors in iter_blocks(*columns):
            points_by_group[group] += zip(
                ids.take(rows).to_pylist(), vectors.tolist(), strict=True
            )
    return {
        group: template.space.embed(np.array([vector for _, vector in sorted(pairs)]))
        for group, pairs in points_by_group.items()
    }
