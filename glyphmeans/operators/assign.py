"""Cluster assignment. The model is sent to the executors, so the points are never shuffled."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from glyphmeans.functions.distances import sq_norms
from glyphmeans.operators.model import ModelKey, Model, CentresByKey

# Yields, for each centre set in assignment order, one array of per-vector values per extra field.
DetailsFn = Callable[[np.ndarray, CentresByKey], Iterable[Sequence[np.ndarray]]]


def assign(points: DataFrame, model: Model, distances: bool = True) -> DataFrame:
    """Return one row per point and centre set, with ``k``, ``cluster`` and ``sq_dist`` columns.

    ``distances=False`` omits ``sq_dist``, which saves about half of the computation.
    """
    return points.select(
        "*", inline(nearest_centres(model) if distances else memberships(model))
    )


def nearest_centres(
    model: Model, anchors: Mapping[ModelKey, np.ndarray] | None = None
) -> Column:
    """Return ``memberships`` with ``sq_dist`` to the cluster's centre, or its row of ``anchors``.

    The distance is a sum of squared differences, so it is never negative and is identical for
    equal vectors.
    """

    def compute_distances(
        vectors: np.ndarray, assignments: CentresByKey
    ) -> Iterable[Sequence[np.ndarray]]:
        for key, indices in assignments.items():
            diffs = (anchors[key] if anchors else model.sets[key].vectors)[indices]
            diffs -= vectors
            yield [sq_norms(diffs) / model.space.scale**2]

    return memberships(model, ["sq_dist double"], compute_distances)


def memberships(
    model: Model, fields: Sequence[str] = (), details_fn: DetailsFn | None = None
) -> Column:
    """Build an array column with one ``(k, cluster, *fields)`` per centre set of a point's group.

    A null vector produces an empty array, and NaN values from ``details_fn`` become null.
    """
    entry_schema = StructType.fromDDL(
        ", ".join([f"{model.set_column} int", "cluster int", *fields])
    )
    entry_type = pa.struct(to_arrow_schema(entry_schema))

    def to_struct_array(columns: Sequence[np.ndarray]) -> pa.Array:
        arrays = [
            pa.array(values, field.type, from_pandas=True)
            for values, field in zip(columns, entry_type, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(entry_type))

    def place_points(*columns: pa.Array) -> pa.Array:
        row_indices = [np.empty(0, dtype=int)]
        entries = [pa.array([], entry_type)]
        for rows, vectors, assignments in model.walk(*columns):
            extras = (
                details_fn(vectors, assignments)
                if details_fn
                else [()] * len(assignments)
            )
            columns_by_set = [
                (np.full(len(rows), key[-1]), model.sets[key].numbers[indices], *extra)
                for (key, indices), extra in zip(
                    assignments.items(), extras, strict=True
                )
            ]
            row_indices.append(np.tile(rows, len(columns_by_set)))
            entries.append(
                to_struct_array(
                    [
                        np.concatenate(parts)
                        for parts in zip(*columns_by_set, strict=True)
                    ]
                )
            )
        return _group_entries_by_row(
            pa.concat_arrays(entries), np.concatenate(row_indices), len(columns[0])
        )

    return arrow_udf(place_points, ArrayType(entry_schema))(*model.input_columns)


def _group_entries_by_row(
    entries: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group the entries into one list per row, preserving their relative order."""
    ends = np.cumsum(np.bincount(row_indices, minlength=n_rows))
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, entries.take(np.argsort(row_indices, kind="stable"))
    )
