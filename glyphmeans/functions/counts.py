"""Column expressions for pre-aggregated tables with a count column ``n``."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, struct, when


def row_count() -> Column:
    """Return a row count aggregate aliased as ``n``."""
    return F.count("*").alias("n")


def share_within(*partition_cols: str, count: str = "n") -> Column:
    """Return each row's count as a fraction of the total for its ``partition_cols`` group."""
    return col(count) / F.sum(count).over(Window.partitionBy(*partition_cols))


def most_frequent(value_col: str, among: Column | None = None) -> Column:
    """Aggregate to the non-null value with the largest ``n``, breaking ties by lowest value."""
    is_eligible = (
        isnotnull(value_col) if among is None else isnotnull(value_col) & among
    )
    return min_by(value_col, when(is_eligible, struct(-col("n"), value_col)))
