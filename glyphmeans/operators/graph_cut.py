"""Cutting a large graph into clusters with a low normalised cut (Shi and Malik 2000).

That cut adds up, over the clusters, the links leaving each divided by all link ends inside it.
Eigenvectors of the whole graph would take hundreds of passes. Instead, as in Dhillon, Guan and
Kulis (2007), linked nodes are merged until a small graph is left, that one is cut spectrally, and
single nodes of the whole graph then change sides for as long as it helps.
"""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from glyphmeans.functions.distances import membership_matrix
from glyphmeans.layout import DEFAULT_SEED
from glyphmeans.operators.cells import cluster_cells
from glyphmeans.operators.kmeans import validate_ks
from glyphmeans.operators.moments import Moments, moment_terms
from glyphmeans.operators.spaces import UnitNormSpace
from glyphmeans.operators.sums import create_dataframe
from glyphmeans.sources.scratch import ScratchScope

# The merged graph that is collected has at most this many nodes with a link to another.
SMALL_GRAPH_NODES = 1000

# Moving nodes goes on while a pass lowers the cut by more than this.
MIN_CUT_GAIN = 0.002

_LEADER_SAMPLING_MODULUS = 3
_SPECTRAL_STARTS = 4


def cut_graph(
    links: DataFrame, k: int, scratch: ScratchScope, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The ``cluster``, of at most k, of every ``id`` in unweighted links (``id``, ``other``)."""
    validate_ks([k])
    both_ways = (
        links.select("id", "other").union(links.select("other", "id")).distinct()
    )
    whole = graph = scratch.save(both_ways.withColumn("weight", lit(1).cast("bigint")))
    levels = []
    for level in count():
        levels.append(scratch.save(_assign_leaders(graph, seed + level)))
        graph = scratch.save(_coarsen_graph(graph, levels[-1]))
        if _linked_nodes(graph).count() <= SMALL_GRAPH_NODES:
            break

    clusters = _cut_small_graph(graph, k, seed)
    for heads in reversed(levels):
        above = clusters.withColumnRenamed("id", "head")
        clusters = (
            heads.join(above, "head", "left")
            .select("id", "cluster")
            .fillna(0, "cluster")
        )
    return _refine_cut(whole, scratch.save(clusters), k, scratch, seed)


def normalised_cut(between: np.ndarray) -> float:
    """The cut, from the weights between every two clusters. An empty cluster counts as 1."""
    return float((1 - np.diag(between) / np.maximum(between.sum(axis=1), 1)).sum())


def _assign_leaders(graph: DataFrame, seed: int) -> DataFrame:
    """A hash makes some nodes heads. Any other joins the head it is most strongly linked with.

    A node whose best link to a head is much weaker than its strongest link waits for a later pass.
    So do the few with the lowest share of outside links, which may be clusters of their own.
    """

    def is_head(node: str) -> Column:
        return pmod(xxhash64(node, lit(seed)), lit(_LEADER_SAMPLING_MODULUS)) == 0

    outward = col("id") != col("other")
    offer = struct("weight", xxhash64("id", "other").alias("lot"), "other")
    best = graph.groupBy("id").agg(
        F.max(when(is_head("other") & ~is_head("id"), offer)).alias("offer"),
        F.max(when(outward, col("weight"))).alias("strongest"),
        (F.sum(when(outward, col("weight"))) / F.sum("weight")).alias("leaving"),
    )
    loosest = best.orderBy(asc_nulls_last("leaving"), "id").limit(
        SMALL_GRAPH_NODES // 20
    )
    marked = best.join(
        broadcast(loosest.select("id", lit(True).alias("loose"))), "id", "left"
    )
    joins = isnull("loose") & (2 * col("offer.weight") > col("strongest"))
    return marked.select(
        "id", coalesce(when(joins, col("offer.other")), "id").alias("head")
    )


def _coarsen_graph(graph: DataFrame, heads: DataFrame) -> DataFrame:
    """The graph with every node replaced by its head; inner links become loops."""
    return (
        graph.join(heads, "id")
        .join(heads.toDF("other", "theirs"), "other")
        .groupBy(col("head").alias("id"), col("theirs").alias("other"))
        .agg(F.sum("weight").alias("weight"))
    )


def _linked_nodes(graph: DataFrame) -> DataFrame:
    return graph.filter(col("id") != col("other")).select("id").distinct()


def _cut_small_graph(graph: DataFrame, k: int, seed: int) -> DataFrame:
    """Nodes without outside links cost nothing in any cluster, so only the k heaviest take part."""
    linked = _linked_nodes(graph)
    apart = graph.join(linked, "id", "left_anti").orderBy(desc("weight"), "id").limit(k)
    table = graph.join(linked, "id", "left_semi").union(apart).toArrow()
    ids, weights = _to_adjacency_matrix(
        *(table[name].to_numpy() for name in ("id", "other", "weight"))
    )
    positions = np.arange(len(ids))
    if len(ids) > k:
        degrees = weights.sum(axis=1)
        _, vectors = np.linalg.eigh(weights / np.sqrt(np.outer(degrees, degrees)))
        rows = np.column_stack(
            moment_terms(UnitNormSpace().embed(vectors[:, -k:].round(9)))
        )
        cells = Moments(rows * degrees[:, None])
        random = np.random.default_rng(seed)
        tries = (
            _refine_small_cut(weights, cluster_cells(cells, k, random), k)
            for _ in range(_SPECTRAL_STARTS)
        )
        _, positions = min(tries, key=lambda found: found[0])
    rows = zip(ids, positions, strict=True)
    return broadcast(
        create_dataframe(graph.sparkSession, rows, "id bigint, cluster int")
    )


def _to_adjacency_matrix(
    one: np.ndarray, other: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.unique(one)
    matrix = np.zeros((len(ids), len(ids)))
    matrix[np.searchsorted(ids, one), np.searchsorted(ids, other)] = weight
    return ids, matrix


def _refine_small_cut(
    weights: np.ndarray, positions: np.ndarray, k: int
) -> tuple[float, np.ndarray]:
    """Make the best move of one node of a small graph until none helps. This fills all clusters."""
    degrees = weights.sum(axis=1)
    loops = np.diag(weights)
    nodes = np.arange(len(weights))
    while True:
        members = membership_matrix(positions, k)
        towards = members @ weights
        between = towards @ members.T
        inner = np.diag(between)[:, None]
        volume = between.sum(axis=1, keepdims=True)
        kept = inner / np.maximum(volume, 1)
        joining = (inner + 2 * towards + loops) / (volume + degrees) - kept
        leaving = (inner - 2 * towards + loops) / np.maximum(volume - degrees, 1) - kept
        # Filling an empty cluster comes before any gain, and emptying one is never worth it.
        gain = (
            joining
            + 2 * (volume == 0)
            + (leaving - 4 * (volume == degrees))[positions, nodes]
        )
        gain[positions, nodes] = 0
        if gain.max() <= 1e-9:
            return normalised_cut(between), positions
        cluster, node = np.unravel_index(gain.argmax(), gain.shape)
        positions[node] = cluster


def _refine_cut(
    graph: DataFrame, clusters: DataFrame, k: int, scratch: ScratchScope, seed: int
) -> DataFrame:
    """Let most nodes at once move to where they lower the cut, and keep the best outcome."""
    best, lowest, filled = clusters, np.inf, 0
    for turn in count():
        theirs = clusters.select(
            col("id").alias("other"), col("cluster").alias("theirs")
        )
        towards = array(*(count_if(col("theirs") == cluster) for cluster in range(k)))
        nodes = scratch.save(
            graph.join(theirs, "other")
            .groupBy("id")
            .agg(towards.alias("towards"))
            .join(clusters, "id")
        )
        between = np.zeros((k, k))
        sums = [F.sum(col("towards")[cluster]) for cluster in range(k)]
        for cluster, *weights in nodes.groupBy("cluster").agg(*sums).collect():
            between[cluster] = weights
        cut = normalised_cut(between)
        volume = between.sum(axis=1)
        if cut >= lowest or np.count_nonzero(volume) < filled:
            return best
        best = nodes.select("id", "cluster")
        gain = lowest - cut
        lowest = cut
        if min(gain, cut) <= MIN_CUT_GAIN or not volume.any():
            return best

        # Some stay put in each pass, so that two neighbours cannot swap sides for ever.
        waits = pmod(xxhash64("id", lit(seed), lit(turn)), lit(5)) == 0
        chosen = when(waits, col("cluster")).otherwise(_best_cluster(between))
        clusters = nodes.select("id", chosen.alias("cluster"))
        filled = np.count_nonzero(volume)


def _best_cluster(between: np.ndarray) -> Column:
    """The cluster whose share of inner links a node raises most, to first order."""
    towards = col("towards")
    volume = between.sum(axis=1)
    degree = sum(towards[cluster] for cluster in range(len(between)))
    offers = []
    for cluster in np.flatnonzero(volume).tolist():
        inner_share = between[cluster, cluster] / volume[cluster]
        gain = (2 * towards[cluster] - degree * inner_share) / volume[cluster]
        offers.append(struct(gain.alias("gain"), lit(cluster).alias("cluster")))
    return array_max(array(*offers))["cluster"]
