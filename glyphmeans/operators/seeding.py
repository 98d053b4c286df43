"""Starting centres for any number of fits from one shared summary of the points.

As in k-means|| (Bahmani et al. 2012), some points are drawn as candidates, far ones more
readily, and every point is counted with its nearest candidate. The resulting *cells* carry the
exact moments of all points, and their number depends on k alone. Grouping the cells gives
starts so close to a solution that a few passes over the points finish the fit.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from glyphmeans.functions.distances import sq_norms
from glyphmeans.functions.matrices import iter_blocks, to_matrix
from glyphmeans.functions.vectors import deterministic_uniform
from glyphmeans.operators.model import CentreSet, ModelKey, Model
from glyphmeans.operators.moments import Fit, Moments, group_moments, measure
from glyphmeans.operators.sums import collect_bounded

MIN_CANDIDATES = 96
CANDIDATES_PER_CENTRE = 8

# After this many draws, another follows only if the last one has at least halved the scatter.
DEFAULT_SAMPLING_ROUNDS = 3

# A cell with this many times an even share of the scatter may hide a cluster: draw again.
COARSE_CELL_FACTOR = 10


def build_coresets(
    points: DataFrame,
    blank: Model,
    max_k: int,
    seed: int,
    versions: int = 1,
    max_draws: int | None = None,
) -> dict[ModelKey, Moments]:
    """Condense each group of points into cells that are fine enough for ``max_k`` clusters.

    The keys are the group and the number, from 1, of one of several independent ``versions``.
    """
    size = max(MIN_CANDIDATES // versions, CANDIDATES_PER_CENTRE * max_k)
    numbers = range(1, versions + 1)
    wholes = group_moments(points, blank)
    cells = {
        (*group, number): whole for group, whole in wholes.items() for number in numbers
    }
    anchors = {key: CentreSet.of(whole.means) for key, whole in cells.items()}
    coarse = dict(cells)
    for draw in islice(count(), max_draws):
        coarse = {
            key: cells[key]
            for key, before in coarse.items()
            if _is_too_coarse(cells[key], size, max_k)
            and (
                draw < DEFAULT_SAMPLING_ROUNDS
                or 2 * cells[key].scatter.sum() <= before.scatter.sum()
            )
        }
        if not coarse:
            break
        tickets = array(
            [deterministic_uniform(seed, draw, number) for number in numbers]
        )
        current = Fit(blank.with_sets(anchors).only(coarse), coarse)
        for key, drawn in _draw_candidates(points, current, size, tickets).items():
            # The overall mean is no candidate: in many dimensions it would take every point.
            earlier = [anchors[key].vectors] if draw else []
            anchors[key] = CentreSet.of(
                _deduplicate_vectors(np.vstack([*earlier, *drawn]))
            )
        cells |= measure(points, blank.with_sets(anchors).only(coarse)).moments
    return {key: moments[moments.filled] for key, moments in cells.items()}


def _is_too_coarse(cells: Moments, size: int, max_k: int) -> bool:
    """Whether there are too few cells to choose from, or one may hold several clusters."""
    tolerated = COARSE_CELL_FACTOR / size if len(cells) >= 2 * max_k else 0.0
    return cells.scatter.max() > tolerated * cells.scatter.sum()


def _draw_candidates(
    points: DataFrame, current: Fit, size: int, tickets: Column
) -> dict[ModelKey, list[np.ndarray]]:
    """About ``size`` points for each set: half evenly, half by squared distance to an anchor."""
    model = current.model
    totals = {
        key: (moments.counts.sum(), moments.cost(model.sets[key].vectors).sum())
        for key, moments in current.moments.items()
    }

    def winners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entrants = batch.drop_columns("tickets")
            held = to_matrix(batch["tickets"])
            for rows, vectors, placement in model.walk(*entrants.columns):
                for key, nearest in placement.items():
                    (n, cost), version = totals[key], key[-1]
                    far = sq_norms(vectors - model.sets[key].vectors[nearest]) / cost
                    won = rows[held[rows, version - 1] < size * (1 / n + far) / 2]
                    if len(won):
                        versions = pa.array([version] * len(won), pa.int32())
                        yield entrants.take(won).append_column("version", versions)

    entrants = points.select(*model.input_columns, tickets.alias("tickets"))
    won = entrants.mapInArrow(winners, entrants.schema[:-1].add("version", "integer"))
    drawn = defaultdict(list)
    # Copies of a row all win or all lose, so only distinct winners are sure to be few.
    for batch in collect_bounded(won.distinct(), 4 * size * len(totals)).to_batches():
        *columns, versions = batch.columns
        for group, rows, vectors in iter_blocks(*columns):
            for row, vector in zip(rows, model.space.embed(vectors), strict=True):
                drawn[(*group, versions[row].as_py())].append(vector)
    return drawn


def _deduplicate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Each vector once, in an order that does not depend on the order they arrived in."""
    by_content = {vector.tobytes(): vector for vector in vectors}
    return np.stack([by_content[content] for content in sorted(by_content)])
