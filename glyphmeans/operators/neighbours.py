"""Approximate nearest neighbour search using an inverted file (IVF) index of k-means cells.

Each distinct vector is indexed in the cell of its nearest centre and probes the cells of its few
nearest centres. The number of probes is calibrated by running an exact search for a bounded
sample of queries against all vectors. Large cells are split into blocks, so each task compares a
bounded number of queries with a bounded number of cell members.

Larger tables get more cells rather than larger ones, so the cost per query stays roughly
constant. Centres are fitted on a sample of ``FIT_SAMPLE`` vectors or ``FIT_SAMPLE_PER_CELL`` per
cell, whichever is larger; every vector is then indexed and queried.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from glyphmeans.functions.distances import (
    CANCELLATION_THRESHOLD,
    sq_distances,
    sq_norms,
)
from glyphmeans.functions.matrices import iter_blocks, map_vectors, to_lists, to_matrix
from glyphmeans.functions.vectors import deterministic_uniform
from glyphmeans.layout import DEFAULT_SEED
from glyphmeans.operators.kmeans import refine
from glyphmeans.operators.model import MAX_MODEL_VALUES, CentreSet, Model
from glyphmeans.operators.select import packed
from glyphmeans.sources.scratch import ScratchScope

RECALL_SAMPLE_SIZE = 500
FIT_SAMPLE = 100_000
FIT_SAMPLE_PER_CELL = 48

# Maximum average number of vectors per cell, provided the centres fit the model size limit.
CELL_VECTORS = 1280

# A block's members are replicated for each query partition, so query partitions are kept large.
_QUERIES_PER_MEMBER = 8
_QUERY_BATCH_SIZE = 256


def find_nearest_neighbours(
    points: DataFrame,
    count: int,
    scratch: ScratchScope,
    recall: float = 0.98,
    block_rows: int = 2048,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace valid points' features with the ids of ``count`` ``neighbours``, nearest first.

    ``recall`` is the approximate fraction that are true nearest neighbours. Ids must be unique.
    """
    hashed_df = scratch.save(
        packed(points).withColumn("vector", unhex(sha2("features", 256)))
    )
    # At most count + 1 copies of a vector are needed; each task drops the rest before the shuffle.
    copy_number = row_number().over(Window.partitionBy("vector").orderBy("id"))
    numbered_df = hashed_df.select(
        "vector", "id", "features", copy_number.alias("copy")
    )
    vectors = scratch.save(numbered_df.filter(col("copy") <= count + 1))
    rows_df = hashed_df.drop("features")
    total = vectors.count()
    if not total:
        return rows_df.drop("vector").withColumn(
            "neighbours", array().cast("array<bigint>")
        )
    centres, n_probes = _build_ivf_index(vectors, total, count + 1, recall, seed)
    probe_cells = map_vectors(
        "features", partial(_SearchIndex(centres).ranked, wanted=n_probes), "bigint"
    )
    assigned_df = scratch.save(vectors.withColumn("cells", probe_cells))
    scratch.drop(vectors)

    nearest_first = sort_array(flatten(collect_list(arrays_zip("sq_dist", "id"))))
    neighbours_df = scratch.save(
        _search_blocks(assigned_df, count + 1, block_rows)
        .groupBy("vector")
        .agg(F.slice(nearest_first["id"], 1, count + 1).alias("neighbours"))
    )
    other_ids = F.slice(array_remove("neighbours", col("id")), 1, count)
    return (
        rows_df.join(neighbours_df, "vector")
        .drop("vector")
        .withColumn("neighbours", other_ids)
    )


def _build_ivf_index(
    vectors: DataFrame, total: int, wanted: int, recall: float, seed: int
) -> tuple[np.ndarray, int]:
    """Return the cell centres and the number of probes needed to reach the target recall."""
    dims = _collect_feature_matrix(vectors.limit(1)).shape[1]
    n_cells = min(
        max(isqrt(total) // 2, total // CELL_VECTORS) + 1, MAX_MODEL_VALUES // dims
    )
    size = n_cells + RECALL_SAMPLE_SIZE
    rand = deterministic_uniform(seed)
    sample = _collect_feature_matrix(
        vectors.filter(rand < 2 * size / total).orderBy(rand).limit(size)
    )
    train_fraction = max(FIT_SAMPLE, FIT_SAMPLE_PER_CELL * n_cells) / total
    train_df = vectors.filter(deterministic_uniform(seed, 1) < train_fraction)
    fit = refine(
        train_df, Model({(n_cells,): CentreSet.of(sample[:n_cells])}), max_rounds=2
    )
    # Drop small cells so that a vector's own cell always holds enough neighbours.
    cell_sizes = fit.moments[(n_cells,)].counts
    centres = fit.model.sets[(n_cells,)].vectors[
        cell_sizes >= min(wanted, cell_sizes.max())
    ]
    if cell_sizes.max() < wanted:
        return centres[:1], 1

    queries = sample[-RECALL_SAMPLE_SIZE:]
    candidates_df = vectors.select("id", "features").mapInArrow(
        partial(_exact_search, queries, wanted),
        "question int, sq_dist double, id bigint",
    )
    rank = row_number().over(Window.partitionBy("question").orderBy("sq_dist", "id"))
    ground_truth = candidates_df.withColumn("place", rank).filter(
        col("place") <= wanted
    )
    nearest_cell = map_vectors(
        "features", partial(_SearchIndex(centres).ranked, wanted=1), "bigint"
    )[0]
    ground_truth = (
        vectors.join(broadcast(ground_truth), "id")
        .select("question", nearest_cell, "place")
        .toArrow()
    )
    query_idx, cell_idx, rank = (column.to_numpy() for column in ground_truth.columns)
    # Skip the first match, which is the query itself.
    probe_ranks = np.argsort(_rank_cells_by_distance(queries, centres), axis=1)[
        query_idx, cell_idx
    ][rank > 1]
    return centres, int(np.quantile(probe_ranks, recall, method="higher")) + 2


def _collect_feature_matrix(sample_df: DataFrame) -> np.ndarray:
    return _to_feature_matrix(sample_df.select("features").toArrow())


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    return to_matrix(table["features"].combine_chunks()).astype(float)


def _rank_cells_by_distance(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort(sq_distances(vectors, centres).T, axis=1, kind="stable")


def _select_top_k(
    distances: np.ndarray, ids: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``wanted`` smallest distances in each row, unsorted, and their ids."""
    top_idx = np.argpartition(distances, min(wanted, distances.shape[1]) - 1, axis=1)[
        :, :wanted
    ]
    ids = np.broadcast_to(ids, distances.shape)
    return np.take_along_axis(distances, top_idx, 1), np.take_along_axis(
        ids, top_idx, 1
    )


class _SearchIndex:
    """Vectors with precomputed distance terms for repeated nearest neighbour searches."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lengths = sq_norms(vectors)
        # Skip dimensions that are zero in every vector, as they add nothing to the dot products.
        self.used = np.flatnonzero(vectors.any(axis=0))
        self.factors = -2 * vectors.take(self.used, axis=1)

    def nearest(
        self, questions: np.ndarray, wanted: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's smallest squared distances, unsorted, and their row indices."""
        row_ids = np.arange(len(self.vectors))
        query_sq_norms = sq_norms(questions)[:, None]
        scores = questions.take(self.used, axis=1) @ self.factors.T
        scores += self.lengths
        distances, rows = _select_top_k(scores, row_ids, wanted)
        distances += query_sq_norms
        imprecise = distances <= CANCELLATION_THRESHOLD * (
            query_sq_norms + self.lengths[rows]
        )
        distances[imprecise] = sq_norms(
            questions[imprecise.nonzero()[0]] - self.vectors[rows[imprecise]]
        )
        # If cancellation affects even the farthest match, the top-k selection is unreliable too.
        if (needs_exact := imprecise.all(axis=1)).any():
            exact = sq_distances(self.vectors, questions[needs_exact])
            distances[needs_exact], rows[needs_exact] = _select_top_k(
                exact, row_ids, wanted
            )
        return distances, rows

    def ranked(self, questions: np.ndarray, wanted: int) -> np.ndarray:
        """Return the row indices of each query's nearest vectors, nearest first."""
        distances, rows = self.nearest(questions, wanted)
        return np.take_along_axis(rows, np.lexsort((rows, distances)), 1)


def _exact_search(
    questions: np.ndarray, wanted: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the squared distances and ids of each query's nearest vectors in one partition."""
    top_dists = np.empty((len(questions), 0))
    top_ids = np.empty((len(questions), 0), np.int64)
    for batch in batches:
        for _, batch_rows, block in iter_blocks(batch["features"]):
            distances, rows = _SearchIndex(block).nearest(questions, wanted)
            ids = np.hstack([top_ids, batch["id"].to_numpy()[batch_rows[rows]]])
            top_dists, top_ids = _select_top_k(
                np.hstack([top_dists, distances]), ids, wanted
            )
    query_idx = np.repeat(np.arange(len(questions), dtype=np.int32), top_dists.shape[1])
    yield pa.record_batch(
        [query_idx, top_dists.ravel(), top_ids.ravel()], ["question", "sq_dist", "id"]
    )


def _search_blocks(assigned_df: DataFrame, wanted: int, block_rows: int) -> DataFrame:
    """Return the nearest members' ``sq_dist`` and ``id`` per ``vector`` and probed block."""
    probes_df = assigned_df.select(
        "vector", "id", "features", "copy", posexplode("cells").alias("turn", "cell")
    )
    is_member = col("turn") == 0
    is_query = col("copy") == 1
    queries_per_block = _QUERIES_PER_MEMBER * block_rows
    # Safe to broadcast: one row per cell, and the model size limit bounds the number of cells.
    partition_counts_df = probes_df.groupBy("cell").agg(
        ceil((count_if(is_member) + 1) / block_rows).alias("member_parts"),
        ceil((count_if(is_query) + 1) / queries_per_block).alias("asking_parts"),
    )

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        return probes_df.join(broadcast(partition_counts_df), "cell").withColumns(
            {
                f"{side}_part": pmod(xxhash64("id"), col(f"{side}_parts")),
                f"{other_side}_part": explode(
                    sequence(lit(0), col(f"{other_side}_parts") - 1)
                ),
                "is_member": lit(side == "member"),
            }
        )

    def search_block(block: pa.Table) -> pa.Table:
        member_mask = block["is_member"].to_numpy()
        members = block.filter(member_mask)
        queries = block.filter(~member_mask & member_mask.any())
        result_columns = [
            pa.array([], pa.list_(dtype)) for dtype in (pa.float64(), pa.int64())
        ]
        if len(queries):
            index = _SearchIndex(_to_feature_matrix(members))
            batch_results = [
                index.nearest(
                    _to_feature_matrix(queries.slice(start, _QUERY_BATCH_SIZE)), wanted
                )
                for start in range(0, len(queries), _QUERY_BATCH_SIZE)
            ]
            distances, rows = map(np.vstack, zip(*batch_results, strict=True))
            result_columns = [
                to_lists(distances),
                to_lists(members["id"].to_numpy()[rows]),
            ]
        return pa.table(
            [queries["vector"], *result_columns], ["vector", "sq_dist", "id"]
        )

    members_df = salt_and_replicate("member", "asking").filter(is_member)
    return (
        members_df.unionByName(salt_and_replicate("asking", "member").filter(is_query))
        .groupBy("cell", "member_part", "asking_part")
        .applyInArrow(
            search_block, "vector binary, sq_dist array<double>, id array<bigint>"
        )
    )
