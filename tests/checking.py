"""Assertions and tools that several test modules use."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from glyphmeans.operators import select
from tests import brute_force, made_up


class Stop(Exception):
    """Stands in for a crash in the middle of a job."""


def stop_after(monkeypatch, owner, name: str, calls: int) -> None:
    """Let a function work ``calls`` times and raise ``Stop`` from then on."""
    original = getattr(owner, name)
    allowed = iter(range(calls))

    def limited(*arguments, **options):
        if next(allowed, None) is None:
            raise Stop
        return original(*arguments, **options)

    monkeypatch.setattr(owner, name, limited)


def record_calls(monkeypatch, owner, name: str) -> list[tuple]:
    """A list that receives the arguments of every later call of a function."""
    original, calls = getattr(owner, name), []

    def recorded(*arguments, **options):
        calls.append(arguments)
        return original(*arguments, **options)

    monkeypatch.setattr(owner, name, recorded)
    return calls


def refuse_to_pack_more_than(monkeypatch, max_bytes: int) -> None:
    """Fail any task that is handed a larger batch of vectors to pack."""
    original = select.pack_batch

    def limited(vectors):
        if vectors.nbytes > max_bytes:
            raise MemoryError(f"A batch of {vectors.nbytes} bytes")
        return original(vectors)

    monkeypatch.setattr(select, "pack_batch", limited)


def rows_of(frame, *order: str) -> pd.DataFrame:
    rows = frame.toArrow().to_pandas()
    return rows.sort_values(list(order), ignore_index=True) if order else rows


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, name: str = "rows"
) -> None:
    """Equal but for the order of the rows and the last digits of doubles."""

    def in_order(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(list(rows.columns), ignore_index=True)

    pd.testing.assert_frame_equal(
        in_order(actual),
        in_order(expected),
        check_dtype=False,
        rtol=1e-9,
        atol=1e-6,
        obj=name,
    )


def assert_matches_sql(frame, statement: str, data_dir: str) -> None:
    """The frame has the columns, types and rows that DuckDB finds for the statement."""
    with duckdb.connect() as database:
        for table in made_up.SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            database.read_parquet(files).create_view(table)
        expected = database.sql(statement).to_arrow_table()
    actual = frame.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pandas(), expected.to_pandas(), f"rows from {data_dir}")


def assert_good_grouping(
    vectors: np.ndarray, clusters: np.ndarray, k: int, cost=None
) -> None:
    """The grouping has settled, uses all the clusters it can, and is near the best."""
    cost = brute_force.scatter(vectors, clusters) if cost is None else cost
    assert set(clusters) == set(range(min(k, len(np.unique(vectors, axis=0)))))
    assert brute_force.cost_after_another_round(vectors, clusters) >= 0.99 * cost - 1e-6
    assert cost <= 1.1 * brute_force.best_cost(vectors, k) + 1e-6


def assert_good_centres(rows: pd.DataFrame, vectors: np.ndarray, k: int) -> np.ndarray:
    """The figures of one fit's rows are true and the fit is good. Returns each vector's cluster."""
    rows = rows.sort_values("cluster")
    clusters, sq_dist = brute_force.nearest(vectors, np.stack(rows.centre))
    assert rows.n.tolist() == np.bincount(clusters).tolist()
    assert set(rows.n_images) == {len(vectors)}
    assert rows.wssse.to_numpy() == pytest.approx(sq_dist.sum(), rel=1e-9, abs=1e-6)
    assert_good_grouping(vectors, clusters, k, sq_dist.sum())
    return clusters


def assert_best_is_marked(rows: pd.DataFrame) -> None:
    best = rows.sort_values(["silhouette", "k"], ascending=[False, True]).k.iloc[0]
    assert (rows.is_best == (rows.k == best)).all()


def assert_true_silhouettes(rows: pd.DataFrame, vectors: np.ndarray) -> None:
    """For rows that list, for each k, the cluster of every vector in order."""
    distances = brute_force.all_sq_distances(vectors)
    for _, level in rows.groupby("k"):
        score = brute_force.silhouette(distances, level.cluster.to_numpy())
        assert level.silhouette.to_numpy() == pytest.approx(score, abs=1e-9)
    assert_best_is_marked(rows)
