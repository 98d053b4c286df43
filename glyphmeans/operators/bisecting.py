"""Bisecting k-means: a hierarchy in which each level splits one cluster of the level before.

Fitting the splits one after another takes several passes for each. Here the whole tree is laid
out on the summary cells, and all its splits are then refined together on the points.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from glyphmeans.functions.distances import find_nearest_per_set
from glyphmeans.layout import DEFAULT_SEED
from glyphmeans.operators.assign import memberships
from glyphmeans.operators.cells import cluster_cells
from glyphmeans.operators.kmeans import DEFAULT_MIN_GAIN, validate_ks, improves_cost
from glyphmeans.operators.model import CentreSet, Model, CentresByKey
from glyphmeans.operators.moments import Fit, Moments, measure
from glyphmeans.operators.seeding import build_coresets
from glyphmeans.operators.select import cached


@dataclass(frozen=True)
class Split:
    """Members of ``parent`` that are nearer to the second of two centres form a new cluster."""

    parent: int
    centres: np.ndarray


@dataclass(frozen=True)
class Hierarchy(Model):
    """Level k applies the first k - 1 splits, and the i-th split makes cluster i."""

    splits: Sequence[Split] = ()

    @classmethod
    def of(
        cls, splits: Sequence[Split], ks: Iterable[int], root: np.ndarray
    ) -> Hierarchy:
        """The given levels of a tree whose single top cluster has the centre ``root``."""
        levels = [root[None]]
        for split in splits:
            level = np.vstack([levels[-1], split.centres[1]])
            level[split.parent] = split.centres[0]
            levels.append(level)
        sets = {(k,): CentreSet.of(levels[:k][-1]) for k in ks}
        return cls(sets, splits=tuple(splits))

    def place(self, group: tuple, vectors: np.ndarray) -> CentresByKey:
        levels = [np.zeros(len(vectors), dtype=int)]
        sides = find_nearest_per_set(vectors, [split.centres for split in self.splits])
        for split, side in zip(self.splits, sides, strict=True):
            leaving = (levels[-1] == split.parent) & (side == 1)
            levels.append(np.where(leaving, len(levels), levels[-1]))
        return {key: levels[: key[-1]][-1] for key in self.keys_of(group)}


def fit_hierarchy(
    points: DataFrame,
    ks: Iterable[int],
    seed: int = DEFAULT_SEED,
    cells: Moments | None = None,
) -> Fit:
    """Split, each time, the cluster whose 2-means split lowers the cost most.

    Once no cluster has two distinct vectors, the remaining levels repeat the last grouping.
    ``cells`` is the summary of the points, if it is already at hand.
    """
    ks = validate_ks(ks)
    n_splits = max(ks) - 1
    with cached(points) as points:
        leaves = (
            [cells]
            if cells
            else list(build_coresets(points, Model({}), max(ks), seed).values())
        )
        if not leaves:
            return Fit(Hierarchy({}), {})
        root = leaves[0].united()
        splits, levels = [], [root]
        while planned := plan_splits(
            leaves, n_splits - len(splits), np.random.default_rng(seed)
        ):
            known = len(splits)
            splits, levels = _refine_splits(points, [*splits, *planned], root)
            if not known < len(splits) < n_splits:
                break
            leaves = _summarise_leaves(points, splits, root, seed)
    model = Hierarchy.of(splits, ks, root.means[0])
    return Fit(model, {(k,): levels[:k][-1] for k in ks})


def plan_splits(
    leaves: Sequence[Moments], count: int, random: np.random.Generator
) -> list[Split]:
    """Up to ``count`` further splits, chosen from the cells of each present cluster."""

    def halve(cells: Moments) -> tuple[float, Moments, np.ndarray]:
        sides = cluster_cells(cells, 2, random)
        gain = cells.united().scatter.sum() - cells.merged(sides).scatter.sum()
        return (gain if sides.any() else -np.inf), cells, sides

    options = [halve(cells) for cells in leaves]
    planned = []
    while len(planned) < count:
        parent = int(np.argmax([gain for gain, _, _ in options]))
        _, cells, sides = options[parent]
        if not sides.any():
            break
        planned.append(Split(parent, cells.merged(sides).means))
        options[parent] = halve(cells[sides == 0])
        options.append(halve(cells[sides == 1]))
    return planned


def _refine_splits(
    points: DataFrame, splits: list[Split], root: Moments
) -> tuple[list[Split], list[Moments]]:
    """Run 2-means rounds on all splits at once; returns them and the moments of each level.

    A split settles after those above it have. One that is left with an empty side is given up,
    along with the later ones.
    """
    while True:
        tree = Hierarchy.of(splits, range(2, len(splits) + 2), root.means[0])
        levels = [root, *measure(points, tree).moments.values()]
        moves = {}
        for number, split in enumerate(splits):
            halves = levels[number + 1][[split.parent, number + 1]]
            if not halves.filled.all():
                splits = splits[:number]
                break
            if improves_cost(halves, split.centres, halves.means, DEFAULT_MIN_GAIN):
                moves[number] = replace(split, centres=halves.means)
        if not moves:
            return splits, levels[: len(splits) + 1]
        splits = [moves.get(number, split) for number, split in enumerate(splits)]


def _summarise_leaves(
    points: DataFrame, splits: Sequence[Split], root: Moments, seed: int
) -> list[Moments]:
    deepest = Hierarchy.of(splits, [len(splits) + 1], root.means[0])
    placed = points.withColumn("leaf", get(memberships(deepest), 0)["cluster"])
    cells = build_coresets(placed, Model.blank(placed, "leaf"), 2, seed)
    return [cells[leaf] for leaf in sorted(cells)]
