"""Data model: vector constraints and the sets of classes that are analysed together.

Operators exchange *points*: DataFrames with the columns ``id bigint``, ``label int`` and
``features array<double>``, and usually ``split string``. An id is unique within its split.
Other columns are passed through.
"""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

ClassSets = Mapping[str, Sequence[int]]


@dataclass(frozen=True)
class VectorSpec:
    """Constraints for a valid vector: exactly ``dims`` numbers, each in ``[low, high]``.

    The default range allows any finite number. ``width`` is the image width in pixels
    if the vectors are images.
    """

    dims: int
    low: float = -sys.float_info.max
    high: float = sys.float_info.max
    width: int | None = None


DIGIT_IMAGES = VectorSpec(dims=28 * 28, low=0.0, high=255.0, width=28)


def build_vector_spec(dims: int, low: float, high: float) -> VectorSpec:
    """Build a ``VectorSpec``, treating vectors as images if ``dims`` matches a digit image."""
    return VectorSpec(
        dims, low, high, DIGIT_IMAGES.width if dims == DIGIT_IMAGES.dims else None
    )


SPLITS = ("train", "test")

TWO_CLASSES = (0, 1)
FOUR_CLASSES = (0, 8, 7, 1)
ALL_DIGITS = tuple(range(10))

# A task is a named set of classes that is clustered independently.
TASKS: ClassSets = MappingProxyType({"two": TWO_CLASSES, "four": FOUR_CLASSES})
ALL_TASKS: ClassSets = MappingProxyType({**TASKS, "ten": ALL_DIGITS})

DEFAULT_KS = tuple(range(2, 11))
DEFAULT_SEED = 42
