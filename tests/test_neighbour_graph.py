"""Compare nearest-neighbour search with brute force, and graph cuts with spectral clustering."""

from itertools import combinations

import numpy as np
import pytest

from glyphmeans.operators import graph_cut
from glyphmeans.operators import neighbours as search
from glyphmeans.operators.kmeans import refine
from glyphmeans.operators.neighbours import find_nearest_neighbours
from glyphmeans.plans import alternatives
from glyphmeans.sources.scratch import ScratchScope
from tests import brute_force, made_up
from tests.checking import collect_to_pandas


def recall(vectors: np.ndarray, neighbours: np.ndarray) -> float:
    distances = brute_force.pairwise_sq_distances(vectors)
    np.fill_diagonal(distances, np.inf)
    knn_distances = np.take_along_axis(distances, neighbours, axis=1)
    assert all(len(set(row)) == neighbours.shape[1] for row in neighbours)
    assert (
        np.isfinite(knn_distances).all()
        and (np.diff(knn_distances, axis=1) >= -1e-6).all()
    )
    return np.mean(
        knn_distances <= np.sort(distances, axis=1)[:, [neighbours.shape[1] - 1]] + 1e-6
    )


def normalised_cut(adjacency: np.ndarray, clusters: np.ndarray) -> float:
    masks = [clusters == cluster for cluster in set(clusters)]
    return sum(
        adjacency[mask][:, ~mask].sum() / adjacency[mask].sum() for mask in masks
    )


def spectral_cut(adjacency: np.ndarray, k: int) -> float:
    degrees = adjacency.sum(axis=1)
    embedding = np.linalg.eigh(adjacency / np.sqrt(np.outer(degrees, degrees)))[1][
        :, -k:
    ]
    embedding /= np.linalg.norm(embedding, axis=1, keepdims=True)
    return normalised_cut(adjacency, brute_force.best_fit(embedding, k, 10, 0)[1])


def test_graph_clustering_has_high_recall_and_low_normalised_cut(
    spark, data_dir, output
):
    images, vectors = brute_force.load_images(
        data_dir, labels=brute_force.TASK_FOUR_LABELS
    )
    result = collect_to_pandas(
        alternatives.neighbour_graph_clusters(spark, data_dir, output)
    )
    result = images.merge(result, on=["image_id", "label"], validate="1:1")
    index_by_id = {image_id: i for i, image_id in enumerate(images.image_id)}
    neighbours = np.vectorize(index_by_id.get)(np.stack(result.neighbours))
    assert neighbours.shape == (len(images), 10) and recall(vectors, neighbours) >= 0.95

    adjacency = np.zeros((len(images), len(images)))
    np.put_along_axis(adjacency, neighbours, 1, axis=1)
    adjacency = np.maximum(adjacency, adjacency.T)
    assert set(result.cluster) == {0, 1, 2, 3}
    assert (
        normalised_cut(adjacency, result.cluster.to_numpy())
        <= 1.1 * spectral_cut(adjacency, 4) + 0.03
    )
    purity = collect_to_pandas(
        spark.read.parquet(f"{output}/purity"), "cluster"
    ).purity.tolist()
    assert purity == [
        brute_force.majority_label(members.label)[1]
        for _, members in result.groupby("cluster")
    ]


@pytest.mark.parametrize("size", [1, 4, 600])
def test_recall_with_small_blocks_and_duplicate_vectors(spark, size):
    vectors = np.random.default_rng(size).normal(size=(size, 12))
    vectors[: size // 3] = vectors[0]
    with ScratchScope() as scratch:
        result = find_nearest_neighbours(
            made_up.make_points(spark, vectors), 10, scratch, block_rows=32
        )
        neighbours = np.stack(collect_to_pandas(result, "id").neighbours)
    assert neighbours.shape == (size, min(10, size - 1))
    assert size == 1 or recall(vectors, neighbours) >= 0.95


def test_large_table_fits_more_cells_from_sample_and_maintains_recall(
    spark, monkeypatch
):
    fitted_moments = []

    def refine_spy(*args, **kwargs):
        fit = refine(*args, **kwargs)
        fitted_moments.extend(fit.moments.values())
        return fit

    monkeypatch.setattr(search, "refine", refine_spy)
    for name, size in {
        "CELL_VECTORS": 50,
        "FIT_SAMPLE": 100,
        "FIT_SAMPLE_PER_CELL": 24,
    }.items():
        monkeypatch.setitem(vars(search), name, size)
    vectors = np.random.default_rng(0).normal(size=(3000, 6))
    with ScratchScope() as scratch:
        result = collect_to_pandas(
            find_nearest_neighbours(made_up.make_points(spark, vectors), 10, scratch),
            "id",
        )
    (cells,) = fitted_moments
    assert len(cells) >= 3000 / 50 and cells.counts.sum() < 30 * len(cells)
    assert len(result) == 3000 and recall(vectors, np.stack(result.neighbours)) >= 0.95


def test_neighbour_search_is_numerically_stable_far_from_origin(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 5))
    with ScratchScope() as scratch:
        result = collect_to_pandas(
            find_nearest_neighbours(
                made_up.make_points(spark, vectors + 1e8), 10, scratch
            ),
            "id",
        )
    assert recall(vectors, np.stack(result.neighbours)) >= 0.95


def test_multilevel_coarsening_preserves_communities(spark, monkeypatch):
    """Cut two rings joined by one edge and a separate third ring with a small clique attached."""
    monkeypatch.setattr(graph_cut, "SMALL_GRAPH_NODES", 40)
    edges = [
        (i, i // 100 * 100 + (i + step) % 100)
        for i in range(300)
        for step in range(1, 6)
    ]
    edges += [(0, 100), (200, 300), *combinations(range(300, 312), 2)]
    edges_df = spark.createDataFrame(edges, "id bigint, other bigint")
    with ScratchScope() as scratch:
        result = collect_to_pandas(graph_cut.cut_graph(edges_df, 4, scratch), "id")
    assert brute_force.adjusted_rand_index(result.cluster, np.arange(312) // 100) == 1
