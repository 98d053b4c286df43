"""Temporary tables, stored in the checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from glyphmeans.session import preferred_settings
from glyphmeans.sources.folders import Folder, get_checkpoint_folder

# Upstream shuffle files are not read again once a table is written, so free their disk space.
# Small Arrow batches reduce off-heap memory use in both the JVM and Python.
_SCRATCH_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class ScratchScope:
    """A context manager that deletes its temporary tables on exit.

    Besides truncating lineage, writing a table gives the planner accurate size statistics. Spark
    then broadcasts it only if it is small, and can apply skew join optimisation, which it cannot
    do when one side of the join is still an aggregation.
    """

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, Folder]] = []

    def __enter__(self) -> ScratchScope:
        return self

    def __exit__(self, *_) -> None:
        self.drop(*(saved_df for saved_df, _ in self._tables))

    def save(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a temporary table for use within this scope."""
        self._tables.append(_write_temp_table(df))
        return self._tables[-1][0]

    def drop(self, *dfs: DataFrame) -> None:
        """Delete the temporary tables backing the given DataFrames."""
        for saved_df, folder in self._tables:
            if any(saved_df is df for df in dfs):
                folder.retire()


def materialise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a temporary table that is deleted on application exit."""
    saved_df, folder = _write_temp_table(df)
    folder.retire_at_exit()
    return saved_df


def _write_temp_table(df: DataFrame) -> tuple[DataFrame, Folder]:
    spark = df.sparkSession
    folder = get_checkpoint_folder(spark) / f"scratch-{uuid.uuid4().hex}"
    with preferred_settings(spark, _SCRATCH_SETTINGS):
        folder.write_once(df)
    return folder.read(df.schema), folder
