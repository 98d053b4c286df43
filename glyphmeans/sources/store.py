"""Storage for loaded points: a ``points`` table, and a ``quarantine`` table for invalid rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from glyphmeans.functions.vectors import STATUS_OK
from glyphmeans.sources.folders import Folder
from glyphmeans.sources.libsvm import SKIPPED
from glyphmeans.sources.tables import resolve_splits

LOADED_DIR = "loaded"
POINTS_TABLE = "points"
QUARANTINE_TABLE = "quarantine"
POINTS_SCHEMA = "id bigint, label int, features array<double>, split string"


def store_points(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Route rows to tables by ``status`` in one pass, and return the union of the saved tables.

    Valid rows go to ``points``, blank and comment lines to ``skipped`` and all others to
    ``quarantine``. The tables are committed together atomically, and the write is idempotent.
    """
    status = col("status")
    target_table = (
        when(status == STATUS_OK, POINTS_TABLE)
        .when(status == SKIPPED, SKIPPED)
        .otherwise(QUARANTINE_TABLE)
    )
    folder.write_routed(df, target_table, partition_by)
    saved_dfs = [
        (folder / name).read(df.schema) for name in folder.names() or [POINTS_TABLE]
    ]
    return reduce(DataFrame.unionByName, saved_dfs)


def read_points(folder: Folder, split: str = "all") -> DataFrame:
    """Read the valid points written by ``store_points``, for one split or all splits."""
    points_df = (folder / POINTS_TABLE).read(POINTS_SCHEMA)
    return (
        points_df
        if split == "all"
        else points_df.filter(col("split").isin(*resolve_splits(split)))
    )
