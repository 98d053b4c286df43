"""K-means fitting that checkpoints every round and can resume from the latest checkpoint."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from glyphmeans.functions.distances import sq_norms
from glyphmeans.operators.kmeans import DEFAULT_MAX_ROUNDS, update_centres
from glyphmeans.operators.model import Model, CentresByKey
from glyphmeans.operators.moments import (
    Moments,
    collect_sums_by_set,
    moment_terms,
    sum_by_cluster,
)
from glyphmeans.operators.select import cached
from glyphmeans.sources.folders import Folder

_HISTORY_SCHEMA = (
    "round int, k int, cluster int, centre array<double>, "
    "n bigint, n_changed bigint, sq_dist_sum double"
)


def track_convergence(
    points: DataFrame,
    start: Model,
    checkpoint_dir: Folder,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Refine one centre set until no point changes cluster, checkpointing after each round.

    Returns one row per ``round`` with its assignment cost (``wssse``), the number of points
    reassigned since the previous round (``n_changed``) and the number of nonempty clusters
    (``n_clusters``). Rounds already saved in ``checkpoint_dir`` are not recomputed.
    """
    if len(start.sets) > 1:
        raise ValueError("A fit can be followed for one set of centres at a time")
    previous, current = None, start
    with cached(points) as points:
        for round_number in range(1, max_rounds + 1):
            round_dir = checkpoint_dir / f"round={round_number}"
            state = (
                round_dir.read_small()
                if round_dir.exists()
                else _run_round(points, current, previous)
            )
            if state is None:
                break
            round_dir.write_small(state)
            if not state["n_changed"].to_numpy().any():
                break
            previous, current = current, start.with_table(state)
    return (
        checkpoint_dir.read(_HISTORY_SCHEMA)
        .filter(col("round") <= max_rounds)
        .groupBy("round")
        .agg(
            F.sum("sq_dist_sum").alias("wssse"),
            F.sum("n_changed").alias("n_changed"),
            count_if(col("n") > 0).cast("int").alias("n_clusters"),
        )
    )


def _run_round(
    points: DataFrame, current: Model, previous: Model | None
) -> pa.Table | None:
    """Run one round. Return the updated centres and cluster statistics, or None for empty input."""

    def compute_terms(
        vectors: np.ndarray, assignments: CentresByKey
    ) -> list[np.ndarray]:
        # Recomputing the previous assignments is cheaper than storing every point's cluster.
        ((key, indices),) = assignments.items()
        previous_indices = previous.place(key[:-1], vectors)[key] if previous else -1
        costs = sq_norms(vectors - current.sets[key].vectors[indices])
        return [indices != previous_indices, costs, *moment_terms(vectors)]

    totals_by_set = collect_sums_by_set(
        sum_by_cluster(points, current, compute_terms), current
    )
    if not totals_by_set:
        return None
    ((key, totals),) = totals_by_set.items()
    centres = current.sets[key]
    moments = Moments(totals[:, 2:])
    return (
        current.with_sets({key: update_centres(centres, moments, current.space)})
        .to_table()
        .append_column("n", pa.array(moments.counts))
        .append_column("n_changed", pa.array(totals[:, 0].astype(np.int64)))
        .append_column("sq_dist_sum", pa.array(totals[:, 1]))
    )
