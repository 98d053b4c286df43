"""A clustering model holding any number of centre sets, all applied in one pass over the points."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from glyphmeans.errors import ModelTooLargeError
from glyphmeans.functions.distances import find_nearest_per_set
from glyphmeans.functions.matrices import iter_blocks, to_matrix
from glyphmeans.functions.vectors import is_valid
from glyphmeans.layout import VectorSpec
from glyphmeans.operators.spaces import UNSCALED_SPACE, FeatureSpace
from glyphmeans.operators.sums import collect_bounded, create_arrow_table

# Maximum number of values in a model (128 MiB), since it is sent to every executor.
MAX_MODEL_VALUES = 2**24

# ``(k,)``, or ``(group, k)`` in a grouped model.
ModelKey = tuple

# Maps each set's key to the index of every vector's assigned centre within that set.
CentresByKey = dict[ModelKey, np.ndarray]


@dataclass(frozen=True)
class CentreSet:
    """The centres of one clustering, sorted by ascending cluster ID."""

    numbers: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> CentreSet:
        """Create a centre set with cluster IDs starting at 0."""
        return cls(np.arange(len(vectors)), np.asarray(vectors, dtype=np.float64))

    def __len__(self) -> int:
        return len(self.numbers)


@dataclass(frozen=True)
class Model:
    """Centre sets that each assign a point to its nearest centre, with ties going to the lowest ID.

    If ``by`` is set, points are grouped by that column and each group has its own centre sets.
    ``set_column`` names the integer column that identifies a set within its group.
    """

    sets: Mapping[ModelKey, CentreSet]
    by: StructField | None = None
    space: FeatureSpace = UNSCALED_SPACE
    set_column: str = "k"

    def __post_init__(self) -> None:
        size = sum(centres.vectors.size for centres in self.sets.values())
        if size > MAX_MODEL_VALUES:
            raise ModelTooLargeError(
                f"The centres hold {size} numbers and the limit is {MAX_MODEL_VALUES}; "
                "work on fewer values of k at a time"
            )

    @classmethod
    def blank(
        cls,
        points: DataFrame,
        by: str | None = None,
        space: FeatureSpace = UNSCALED_SPACE,
    ) -> Model:
        """Create a model with no centres, taking the ``by`` field from the schema of ``points``."""
        return cls({}, points.schema[by] if by else None, space)

    @classmethod
    def from_frame(
        cls,
        centres: DataFrame,
        spec: VectorSpec,
        by: str | None = None,
        space: FeatureSpace = UNSCALED_SPACE,
    ) -> Model:
        """Load a model from ``k``, ``cluster`` and ``centre`` columns, dropping invalid centres."""
        empty_model = cls.blank(centres, by, space)
        columns = [*empty_model.key_columns, "cluster", "centre"]
        valid_centres = centres.filter(is_valid("centre", spec)).select(columns)
        return empty_model.with_table(
            collect_bounded(valid_centres, MAX_MODEL_VALUES // spec.dims)
        )

    @property
    def group_columns(self) -> list[str]:
        return [self.by.name] if self.by else []

    @property
    def key_columns(self) -> list[str]:
        """The columns that identify a centre set, in ``ModelKey`` order."""
        return [*self.group_columns, self.set_column]

    @property
    def key_schema(self) -> str:
        """The DDL schema string for ``key_columns``."""
        group_ddl = (
            f"`{self.by.name}` {self.by.dataType.simpleString()}, " if self.by else ""
        )
        return f"{group_ddl}{self.set_column} int"

    @property
    def input_columns(self) -> list[str]:
        """The input columns expected by ``walk``."""
        return ["features", *self.group_columns]

    def keys_of(self, group: tuple) -> list[ModelKey]:
        """Return the keys of the centre sets that apply to a group."""
        return self._keys_by_group.get(group, [])

    @cached_property
    def _keys_by_group(self) -> dict[tuple, list[ModelKey]]:
        keys = defaultdict(list)
        for key in self.sets:
            keys[key[:-1]].append(key)
        return keys

    def with_sets(self, sets: Mapping[ModelKey, CentreSet]) -> Model:
        """Return a copy of this model with its centre sets replaced."""
        return replace(self, sets=dict(sets))

    def only(self, keys: Iterable[ModelKey]) -> Model:
        """Return a copy of this model containing only the centre sets for ``keys``."""
        return self.with_sets({key: self.sets[key] for key in keys})

    def with_table(self, table: pa.Table) -> Model:
        """Return a copy of this model with centres loaded from a table in ``to_table`` format."""
        table = table.sort_by("cluster")
        cluster_ids = table["cluster"].to_numpy()
        vectors = self.space.embed(to_matrix(table["centre"].combine_chunks()))
        indices_by_key = defaultdict(list)
        for i, key in enumerate(table.select(self.key_columns).to_pylist()):
            indices_by_key[tuple(key.values())].append(i)
        return self.with_sets(
            {
                key: CentreSet(cluster_ids[indices], vectors[indices])
                for key, indices in indices_by_key.items()
            }
        )

    def to_table(self) -> pa.Table:
        """Return an Arrow table of key columns, ``cluster`` and ``centre``, in original feature units."""
        rows = [
            (*key, cluster_id, vector / self.space.scale)
            for key, centres in self.sets.items()
            for cluster_id, vector in zip(centres.numbers, centres.vectors, strict=True)
        ]
        return create_arrow_table(
            rows, f"{self.key_schema}, cluster int, centre array<double>"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the output of ``to_table`` as a DataFrame."""
        return spark.createDataFrame(self.to_table())

    def place(self, group: tuple, vectors: np.ndarray) -> CentresByKey:
        """Assign a block of embedded vectors to the nearest centre in each of their group's sets."""
        keys = self.keys_of(group)
        nearest = find_nearest_per_set(
            vectors, [self.sets[key].vectors for key in keys]
        )
        return dict(zip(keys, nearest, strict=True))

    def walk(
        self, *columns: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, CentresByKey]]:
        """Yield the row indices, embedded vectors and cluster assignments for each block of a batch."""
        for group, row_indices, vectors in iter_blocks(*columns):
            if self.keys_of(group):
                embedded = self.space.embed(vectors)
                yield row_indices, embedded, self.place(group, embedded)
