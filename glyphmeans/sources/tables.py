"""Read a data folder's Parquet tables with explicit schemas and convert them to points."""

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    when,
)

from glyphmeans.layout import SPLITS
from glyphmeans.sources.folders import Folder

_DIGITS_SCHEMA = "image_id bigint, label int, features array<double>, writer_id bigint"

SCHEMAS = {
    "digits_train": _DIGITS_SCHEMA,
    "digits_test": _DIGITS_SCHEMA,
    "digit_lines": "line_id bigint, split string, line string",
    "digit_scans": f"scan_id bigint, {_DIGITS_SCHEMA}, scanned_at timestamp, received_at timestamp",
    "given_centres": "task string, k int, cluster int, centre array<double>",
}

# For tables without predefined splits, one in every SPLIT_MODULUS ids goes to the test split.
SPLIT_MODULUS = 7


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return ``get_table_path``, falling back to the ``name`` folder written by a loading job."""
    path = get_table_path(data_dir, name)
    fallback_folder = Folder(spark, data_dir) / name
    return (
        fallback_folder.path
        if not Folder(spark, path).exists() and fallback_folder.exists()
        else path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` without transforming it."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def resolve_splits(split: str) -> tuple[str, ...]:
    """The splits that 'train', 'test' or 'all' stands for."""
    if split not in (*SPLITS, "all"):
        raise ValueError(f"split must be 'train', 'test' or 'all', not {split!r}")
    return SPLITS if split == "all" else (split,)


def get_digit_paths(data_dir: str, split: str = "all") -> list[str]:
    """Return the paths of the tables that ``read_digits`` reads."""
    return [
        get_table_path(data_dir, f"digits_{split_name}")
        for split_name in resolve_splits(split)
    ]


def read_digits(spark: SparkSession, data_dir: str, split: str = "all") -> DataFrame:
    """Read the train images, test images or both as unvalidated points with a ``split`` column."""
    split_dfs = [
        read_table(spark, data_dir, f"digits_{split_name}").withColumn(
            "split", lit(split_name)
        )
        for split_name in resolve_splits(split)
    ]
    return reduce(DataFrame.unionByName, split_dfs).withColumnRenamed("image_id", "id")


def as_points(
    df: DataFrame,
    id_column: str | None = None,
    label_column: str = "label",
    vector_column: str = "features",
) -> DataFrame:
    """Convert labelled arrays or Spark ML vectors to unvalidated points.

    Rows are split 6:1 into train and test by id. If ``id_column`` is omitted, ids are generated
    and depend on the partitioning.
    """
    point_id = (
        col(id_column).cast("bigint") if id_column else monotonically_increasing_id()
    )
    label = col(label_column)
    vector = col(vector_column)
    if isinstance(df.schema[vector_column].dataType, VectorUDT):
        vector = when(vector.isNotNull(), vector_to_array(vector))
    label_error = raise_error(lit(f"Labels in {label_column} must be whole numbers"))
    is_test = pmod("id", lit(SPLIT_MODULUS)) == SPLIT_MODULUS - 1
    return df.select(
        point_id.alias("id"),
        when(label != floor(label), label_error)
        .otherwise(label.cast("int"))
        .alias("label"),
        vector.cast("array<double>").alias("features"),
    ).withColumn("split", when(is_test, "test").otherwise("train"))
