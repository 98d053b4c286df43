"""Lloyd's k-means for many values of k, groups or restarts at once.

Each iteration makes one pass over the points regardless of the number of fits, and only
per-cluster sums are shuffled. Converged fits are excluded from later passes.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from glyphmeans.functions.distances import sq_norms
from glyphmeans.layout import DEFAULT_SEED
from glyphmeans.operators.cells import cluster_cells
from glyphmeans.operators.model import CentreSet, ModelKey, Model
from glyphmeans.operators.moments import Fit, Moments, measure
from glyphmeans.operators.seeding import DEFAULT_SAMPLING_ROUNDS, build_coresets
from glyphmeans.operators.select import cached
from glyphmeans.operators.spaces import UNSCALED_SPACE, FeatureSpace

# For jobs that run and report a fixed number of iterations. Other fits run until convergence.
DEFAULT_MAX_ROUNDS = 20

# Convergence threshold: a relative cost reduction no larger than this does not justify another pass.
DEFAULT_MIN_GAIN = 0.002

# Called with centre sets as soon as they are final.
FitCallback = Callable[[Model], None] | None


def fit_kmeans(
    points: DataFrame,
    ks: Iterable[int],
    by: str | None = None,
    *,
    space: FeatureSpace = UNSCALED_SPACE,
    seed: int = DEFAULT_SEED,
    max_rounds: int | None = None,
    min_gain: float = DEFAULT_MIN_GAIN,
    on_fitted: FitCallback = None,
) -> Fit:
    """Fit k-means to valid points for every k, separately for each value of the column ``by``.

    Returns fewer than k centres if there are fewer than k distinct vectors, and none for empty
    input. If ``max_rounds`` is None, every fit runs until convergence.
    """
    ks = validate_ks(ks)
    with cached(points) as points:
        empty_model = Model.blank(points, by, space)
        initial_model = initialise_centres(
            build_coresets(points, empty_model, max(ks), seed), empty_model, ks, seed
        )
        return refine(points, initial_model, max_rounds, min_gain, on_fitted=on_fitted)


def initialise_centres(
    coresets: Mapping[ModelKey, Moments],
    empty_model: Model,
    ks: Iterable[int],
    seed: int,
) -> Model:
    """Initialise centres for every k and group from the cells returned by ``build_coresets``."""
    return empty_model.with_sets(
        {
            (*group, k): _initialise_centre_set(cells, k, empty_model.space, (seed, k))
            for (*group, _), cells in coresets.items()
            for k in ks
        }
    )


def fit_restarts(
    points: DataFrame, k: int, n_runs: int, seed: int = DEFAULT_SEED
) -> Fit:
    """Fit the same k from independent random initialisations, keyed by ``run`` (starting at 1)."""
    validate_ks([k])
    with cached(points) as points:
        empty_model = Model({}, set_column="run")
        initial_sets = {
            (run,): _initialise_centre_set(cells, k, empty_model.space, (seed, k, run))
            for (run,), cells in build_coresets(
                points, empty_model, k, seed, versions=n_runs
            ).items()
        }
        return refine(
            points, empty_model.with_sets(initial_sets), min_gain=DEFAULT_MIN_GAIN
        )


def fit_in_few_passes(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> Fit:
    """Fit centres on the coreset alone and compute their exact cost, in four to eight passes.

    Every point contributes to the coreset and distant points are the most likely to be sampled,
    so a small group of rare points gets its own centre regardless of table size.
    """
    validate_ks([k])
    with cached(points) as points:
        coresets = build_coresets(
            points, Model({}), k, seed, max_draws=DEFAULT_SAMPLING_ROUNDS
        )
        return measure(points, initialise_centres(coresets, Model({}), [k], seed))


def refine(
    points: DataFrame,
    start: Model,
    max_rounds: int | None = None,
    min_gain: float | None = None,
    max_shift: float = 0.0,
    on_fitted: FitCallback = None,
) -> Fit:
    """Run Lloyd iterations from ``start`` and compute the cluster moments for the final centres.

    A centre set converges when no centre moves farther than ``max_shift`` in an iteration. With
    ``min_gain``, it also stops before an update that would reduce its cost by at most that fraction.
    """
    centre_sets = dict(start.sets)
    iterations = dict.fromkeys(start.sets, 0)
    moments_by_key = {}
    # Moments must be recomputed whenever a set's centres change, even if the set has converged.
    stale_keys = list(centre_sets)
    active_keys = list(centre_sets)
    with cached(points) as points:
        while stale_keys:
            moments_by_key |= measure(
                points, start.with_sets(centre_sets).only(stale_keys)
            ).moments
            stale_keys, finished_keys, next_active_keys = [], [], []
            for key in active_keys:
                old_centres = centre_sets[key].vectors
                moments = moments_by_key.get(key) or Moments.empty(*old_centres.shape)
                updated_set = update_centres(centre_sets[key], moments, start.space)
                should_update = min_gain is None or improves_cost(
                    moments, old_centres, updated_set.vectors, min_gain
                )
                if should_update and (
                    max_rounds is None or iterations[key] < max_rounds
                ):
                    centre_sets[key] = updated_set
                    iterations[key] += 1
                shift = np.sqrt(sq_norms(centre_sets[key].vectors - old_centres)).max()
                if shift > 0:
                    stale_keys.append(key)
                (finished_keys if shift <= max_shift else next_active_keys).append(key)
            active_keys = next_active_keys
            if on_fitted:
                on_fitted(start.with_sets(centre_sets).only(finished_keys))
    return Fit(start.with_sets(centre_sets), moments_by_key, iterations)


def update_centres(
    centres: CentreSet, moments: Moments, space: FeatureSpace = UNSCALED_SPACE
) -> CentreSet:
    """Move each centre to its cluster's mean. Centres of empty clusters are unchanged."""
    new_centres = np.where(
        moments.filled[:, None], space.centres(moments.means), centres.vectors
    )
    return replace(centres, vectors=new_centres)


def improves_cost(
    moments: Moments, old_centres: np.ndarray, new_centres: np.ndarray, min_gain: float
) -> bool:
    """Return whether the relative cost reduction under the current assignments exceeds ``min_gain``."""
    return (
        moments.cost(new_centres).sum()
        < (1 - min_gain) * moments.cost(old_centres).sum()
    )


def validate_ks(ks: Iterable[int]) -> list[int]:
    """Return the sorted, distinct values of k, failing fast if there are none or any is below 2."""
    ks = sorted(set(ks))
    if not ks or ks[0] < 2:
        raise ValueError(f"k must be at least 2, but the values given are {ks}")
    return ks


def _initialise_centre_set(
    cells: Moments, k: int, space: FeatureSpace, seeds: tuple[int, ...]
) -> CentreSet:
    assignments = cluster_cells(cells, k, np.random.default_rng(seeds))
    return CentreSet.of(space.centres(cells.merged(assignments).means))
