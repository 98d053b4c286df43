"""Feature spaces for k-means. Each uses Euclidean distance on the embedded vectors."""

from dataclasses import dataclass

import numpy as np

from glyphmeans.functions.distances import sq_norms

# Below this squared norm, the integer sums and products in a distance are exact as doubles.
_MAX_EXACT_SQ_NORM = 2.0**51


@dataclass(frozen=True)
class FeatureSpace:
    """The identity feature space. One feature unit corresponds to ``scale`` units in the space."""

    scale: int = 1

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """Map feature vectors into this space."""
        return vectors

    def centres(self, means: np.ndarray) -> np.ndarray:
        """Return the optimal centres, given the mean embedded vector of each cluster."""
        return means


@dataclass(frozen=True)
class UnitNormSpace(FeatureSpace):
    """L2-normalised vectors, whose squared distance is twice their cosine distance."""

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.sqrt(sq_norms(vectors))
        return vectors / np.where(norms > 0, norms, 1.0)[:, None]

    def centres(self, means: np.ndarray) -> np.ndarray:
        return self.embed(means)


@dataclass(frozen=True)
class FixedPointSpace(FeatureSpace):
    """Features multiplied by ``scale`` and rounded to integers, so that arithmetic is exact."""

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        quantised = np.floor(vectors * self.scale + 0.5)
        if not np.all(sq_norms(quantised) < _MAX_EXACT_SQ_NORM):
            raise ValueError(
                f"At scale {self.scale} distances are too large to be exact"
            )
        return quantised


UNSCALED_SPACE = FeatureSpace()
