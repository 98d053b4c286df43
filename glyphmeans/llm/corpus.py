"""Helpers for reading corpus tables and joining results back to document rows.

The join key of a document is its ID plus a hash of its text. Rows with a null ID, or with the same
ID but different texts, therefore each get their own result, while rows with the same ID and text
share one.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from glyphmeans.sources.tables import get_table_path

DOC_KEY_SCHEMA = "doc struct<doc_id: bigint, text_hash: bigint>"

# Word delimiters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> Column:
    """Return the document join key as the struct column ``doc``."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(doc_key(), text_or_empty())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and nest all input columns in the ``row`` struct."""
    return docs.select(doc_key(), struct("*").alias("row"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if lambdas reference it."""
    return transform(array(value), lambda x: func(x))[0]


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a decimal threshold to a fraction so that comparisons at the boundary are exact."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10**6)
